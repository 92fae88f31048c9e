"""Entry point for ``python -m gridledger`` and ``spark-submit``."""

import sys

from gridledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
