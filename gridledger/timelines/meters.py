"""Daily time series analyses of feeder meter readings.

Readings are aggregated to one row per feeder and day before any window function is applied, so a
window partition has at most one row per calendar day, regardless of how often a meter reports.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    datediff,
    lag,
    lead,
    row_number,
    struct,
    to_date,
    when,
)
from pyspark.sql.window import WindowSpec

from gridledger.functions.clock import day_start
from gridledger.operators.asof import as_of
from gridledger.operators.frames import select_not_null, filter_not_null
from gridledger.sources.schemas import ASSET, ENTERED_AT, START
from gridledger.sources.tables import Source, read_table


def usable_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return readings from all years with a non-null feeder (``depart``), timestamp and value.

    A ``date`` column is derived from the timestamp.
    """
    readings = _feeder_readings(spark, source, "energie_livree")
    return readings.select(
        "depart", "date", "date_releve", "energie_livree", ENTERED_AT
    )


def daily_reading_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each missing day by linear interpolation between the nearest days with readings."""
    gaps = (
        _aggregate_daily(
            usable_readings(spark, source), avg("energie_livree").alias("kwh")
        )
        .select(
            "depart",
            "kwh",
            col("date").alias("previous_date"),
            lead("date").over(_feeder_day_window()).alias("next_date"),
            lead("kwh").over(_feeder_day_window()).alias("next_kwh"),
        )
        .withColumn("days", datediff("next_date", "previous_date"))
        .filter("days > 1")
    )
    return gaps.selectExpr("*", "explode(sequence(1, days - 1)) AS day").selectExpr(
        "depart",
        "previous_date + day AS date",
        "previous_date",
        "next_date",
        "kwh + (next_kwh - kwh) * day / days AS estimate_kwh",
    )


def meter_fault_runs(
    spark: SparkSession, source: Source, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days on which a meter's readings were missing or stuck."""
    window = _feeder_day_window()
    is_repeat = (lag("date").over(window) == date_sub("date", 1)) & (
        lag("kwh").over(window) == col("kwh")
    )
    daily_readings = (
        _aggregate_daily(
            usable_readings(spark, source), F.max("energie_livree").alias("kwh")
        )
        .withColumns(
            {
                "changed_on": when(is_repeat, None).otherwise(col("date")),
                "next_date": lead("date").over(window),
                "next_kwh": lead("kwh").over(window),
            }
        )
        .withColumn("same_since", F.max("changed_on").over(window))
    )
    # The last consecutive day with a given value ends a stuck run and may be followed by a gap.
    runs = daily_readings.filter(
        "(next_date = date + 1 AND next_kwh = kwh) IS NOT TRUE"
    ).selectExpr(
        "depart",
        """stack(2, same_since, date, 'stuck', kwh, date + 1, next_date - 1, 'missing', NULL)
           AS (first_date, last_date, fault, stuck_kwh)""",
    )
    return runs.selectExpr(
        "depart",
        "first_date",
        "last_date",
        "fault",
        "datediff(last_date, first_date) + 1L AS day_count",
        "stuck_kwh",
    ).filter(col("day_count") >= min_days)


def feeder_assignment_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build the SCD Type 2 history of feeder-to-substation assignments.

    Each day is assigned the substation of its latest reading, with ties going to the first by
    name. The current assignment has a null ``valid_to``.
    """
    latest_first = (day_start("date") - col("date_releve")).alias("time_left")
    substation = F.min(struct(latest_first, "libelle_ouvrage"))["libelle_ouvrage"]
    window = _feeder_day_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "before": lag("poste_source").over(window),
        "days_to_come": count("*").over(unbounded_window) - row_number().over(window),
    }
    days_read = col("days_to_come") - lead("days_to_come", 1, -1).over(window)
    readings = _feeder_readings(spark, source, "libelle_ouvrage")
    daily_assignments = _aggregate_daily(
        readings, substation.alias("poste_source")
    ).withColumns(window_cols)
    return daily_assignments.filter("before IS DISTINCT FROM poste_source").select(
        "depart",
        col("date").alias("valid_from"),
        lead("date").over(window).alias("valid_to"),
        "poste_source",
        days_read.alias("days_read"),
    )


def incident_last_reading(
    spark: SparkSession, source: Source, max_age_days: int = 7
) -> DataFrame:
    """As-of join incidents to their feeder's latest prior reading, to check the interrupted power.

    Ties on reading time are broken by latest entry time, then by highest value.
    """
    incidents = select_not_null(read_table(spark, source, "incidents"), ASSET, START)
    readings = usable_readings(spark, source).select(
        col("depart").alias(ASSET),
        col("date_releve").alias(START),
        ENTERED_AT,
        "energie_livree",
    )
    return as_of(
        incidents, readings, [ASSET], START, timedelta(days=max_age_days)
    ).selectExpr(
        ASSET,
        START,
        f"observed.{START} AS date_releve",
        "observed.energie_livree",
        "observed.energie_livree / 24 AS mean_kw",
    )


def _feeder_readings(
    spark: SparkSession, source: Source, required_col: str
) -> DataFrame:
    readings = read_table(spark, source, "meter_readings")
    return (
        filter_not_null(readings, "libelle_depart", "date_releve", required_col)
        .withColumnRenamed("libelle_depart", "depart")
        .withColumn("date", to_date("date_releve"))
    )


def _aggregate_daily(readings: DataFrame, agg_expr: Column) -> DataFrame:
    return readings.groupBy("depart", "date").agg(agg_expr)


def _feeder_day_window() -> WindowSpec:
    return Window.partitionBy("depart").orderBy("date")
