"""Manually maintained lookup tables joined to events: TMC targets and the unit hierarchy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, isnotnull, when, year

from gridledger.functions.text import strip
from gridledger.sources.tables import Source, read_table

HIERARCHY = ("imputation", "groupement", "segment")


def with_target_to_date(
    targets: DataFrame, order_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``cumul_obj_tmc``, the running total of each year's targets ordered by ``order_col``.

    Rows with a null month or target get null and do not reset the running total.
    """
    ytd_window = Window.partitionBy(*keys, year("debut_mois")).orderBy(order_col)
    is_valid = isnotnull("debut_mois") & isnotnull("objectif_tmc")
    return targets.withColumn(
        "cumul_obj_tmc", when(is_valid, F.sum("objectif_tmc").over(ytd_window))
    )


def strip_hierarchy(structures: DataFrame) -> DataFrame:
    """Trim whitespace from the unit, group and segment names."""
    return structures.withColumns({level: strip(level) for level in HIERARCHY})


def objective_targets(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly TMC targets with year-to-date totals, exact and rounded to whole minutes."""
    targets = with_target_to_date(read_table(spark, source, "tmc_objectives"), "ligne")
    return targets.withColumn("obj_tmc", bround("cumul_obj_tmc"))


def structure_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Return the group and segment of each responsible unit, trimmed and deduplicated."""
    return strip_hierarchy(read_table(spark, source, "unit_structures")).distinct()
