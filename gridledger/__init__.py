"""Power-grid reliability reporting on Spark.

Two terms are used throughout. END is the energy not served because of an outage. TMC is the
equivalent outage time: END divided by the grid's mean power, i.e. the duration of a grid-wide
outage that would lose the same amount of energy.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python helpers that run inside tasks are serialized with the task and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
