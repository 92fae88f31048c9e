"""Reports on the assets, causes and days with the most unserved energy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    explode,
    expr,
    lit,
    log,
    sequence,
    stddev_samp,
    try_divide,
    when,
    year,
)

from gridledger.operators.frames import filter_not_null
from gridledger.operators.ranking import rank_within_groups, top
from gridledger.plans.events import clean_incidents
from gridledger.plans.outages import reported_outages
from gridledger.reports.totals import event_totals, outage_totals
from gridledger.settings import DEFAULTS, Settings
from gridledger.sources.tables import Source

# Threshold and lookback period of the IEEE 1366 "2.5 beta" method for major event days.
MAJOR_DAY_DEVIATIONS = 2.5
MAJOR_DAY_YEARS = 5


def worst_assets(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, top_n: int = 10
) -> DataFrame:
    """Return the top assets by unserved energy for each year and segment."""
    asset_totals = (
        filter_not_null(reported_outages(spark, source, settings), "ouvrage")
        .groupBy("annee", "segment", "ouvrage")
        .agg(*outage_totals())
        .filter("counted_mwh > 0")
    )
    return top(
        asset_totals, ["annee", "segment"], "counted_mwh", "ouvrage", top_n
    ).select(
        "annee", "segment", "place", "ouvrage", "events", "counted_mwh", "tmc_minutes"
    )


def cause_pareto(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank incident causes by unserved energy per year, with their share and cumulative share.

    Causes are labels from the code table, so its size bounds each year's window partition.
    """
    cause_totals = (
        clean_incidents(spark, source, settings)
        .groupBy(year("date").alias("annee"), "cause_incident")
        .agg(*event_totals("incident_count"))
    )
    rank_window = Window.partitionBy("annee").orderBy("place")
    year_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    year_mwh = F.sum("counted_mwh").over(year_window)
    return rank_within_groups(
        cause_totals, ["annee"], "counted_mwh", "cause_incident"
    ).select(
        "annee",
        "cause_incident",
        "place",
        "incident_count",
        "counted_mwh",
        try_divide("counted_mwh", year_mwh).alias("share"),
        try_divide(F.sum("counted_mwh").over(rank_window), year_mwh).alias(
            "cumulative_share"
        ),
    )


def major_event_days(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily unserved energy and flag high outliers against the previous five years.

    Daily losses are roughly log-normal, so the threshold is computed on a log scale. Each day is
    exploded into one row for its own year and one for each later year whose baseline includes it.
    """
    baseline_log_mwh = when(col("_years_on") > 0, log("counted_mwh"))
    year_window = Window.partitionBy("_year")
    log_margin = MAJOR_DAY_DEVIATIONS * stddev_samp(baseline_log_mwh).over(year_window)
    return (
        clean_incidents(spark, source, settings)
        .groupBy("date")
        .agg(*event_totals("incident_count"))
        .filter("counted_mwh > 0")
        .withColumn("_years_on", explode(sequence(lit(0), lit(MAJOR_DAY_YEARS))))
        .withColumn("_year", year("date") + col("_years_on"))
        .withColumn(
            "threshold_mwh", exp(avg(baseline_log_mwh).over(year_window) + log_margin)
        )
        .filter("_years_on = 0")
        .drop("_years_on", "_year")
        .withColumn("major", expr("(counted_mwh > threshold_mwh) IS TRUE"))
    )
