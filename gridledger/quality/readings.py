"""Checks for duplicate, conflicting, late and outlier readings that distort delivered energy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_add,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    to_date,
    try_divide,
    when,
)

from gridledger.functions.columns import coalesce_zero, total
from gridledger.functions.periods import day_literal, in_or_after_year, month_start
from gridledger.operators.frames import filter_not_null
from gridledger.operators.quantiles import with_median
from gridledger.operators.skew import apply_with_skew_split
from gridledger.plans.energy import feeder_month_totals
from gridledger.plans.extracts import readings_by_month
from gridledger.scratch import materialize
from gridledger.settings import DEFAULTS, LAST_CLOSE_DAY, Settings
from gridledger.sources.schemas import ENTERED_AT
from gridledger.sources.tables import Source
from gridledger.timelines.meters import usable_readings


def history_live_overlap(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find feeder months present in both history and live readings, and flag double counting."""
    history = filter_not_null(feeder_month_totals(spark, source), "energie")
    live = (
        usable_readings(spark, source)
        .groupBy("depart", month_start("date").alias("debut_mois"))
        .agg(
            F.sum("energie_livree").alias("live_kwh"),
            # A day-of-month bitmask gives an exact distinct count without an extra shuffle.
            expr("bigint(bit_count(bit_or(shiftleft(1L, day(date))))) AS live_days"),
        )
    )
    first_overlap_year = max(settings.first_year, settings.first_live_year)
    return (
        history.withColumnRenamed("energie", "history_kwh")
        .join(live, ["depart", "debut_mois"])
        .withColumns(
            {
                "ratio": try_divide("live_kwh", "history_kwh"),
                "counted_twice": in_or_after_year("debut_mois", first_overlap_year),
            }
        )
    )


def reading_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find feeder days with multiple readings, which the refresh sums, and their latest entry."""

    def find_conflicts(df: DataFrame, hot: bool) -> DataFrame:
        if not hot:
            # Almost all days have one reading; filtering them out is cheaper than aggregating them.
            daily_count = count("*").over(Window.partitionBy("depart", "date"))
            df = df.withColumn("same_day", daily_count).filter("same_day > 1")
        return (
            df.groupBy("depart", "date", col("energie_livree").alias("kwh"))
            .agg(count("*").alias("copies"), F.max(ENTERED_AT).alias("entered"))
            .groupBy("depart", "date")
            .agg(
                F.sum("copies").alias("readings"),
                count("*").alias("distinct_values"),
                expr("sum(kwh * copies) AS summed_kwh"),
                expr("max(struct(entered, kwh)).kwh AS latest_kwh"),
            )
            .filter("readings > 1")
        )

    return apply_with_skew_split(
        usable_readings(spark, source), ["depart"], find_conflicts
    )


def closing_day_completeness(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the completeness of each month's readings as of every possible closing day.

    Energy that is still missing when a month closes lowers its mean power and inflates its outage
    time proportionally. The result shows the impact of closing earlier or later.
    """
    close_date = date_add(add_months("date_mois", 1), col("close_day") - 1)
    is_on_time = isnull("entered") | (col("entered") < close_date)
    return (
        readings_by_month(spark, source, settings, keep=[ENTERED_AT])
        .groupBy("date_mois", to_date(ENTERED_AT).alias("entered"))
        .agg(count("*").alias("readings"), F.sum("energie").alias("kwh"))
        .withColumn("close_day", explode(sequence(lit(1), lit(LAST_CLOSE_DAY))))
        .filter(close_date <= day_literal(settings.run_date))
        .groupBy("date_mois", "close_day")
        .agg(
            coalesce_zero(F.sum(when(is_on_time, col("readings")))).alias(
                "readings_known"
            ),
            F.sum("readings").alias("readings"),
            total(when(is_on_time, col("kwh"))).alias("kwh_known"),
            total("kwh").alias("kwh"),
        )
        .withColumn("share_known", try_divide("kwh_known", "kwh"))
    )


def reading_outliers(
    spark: SparkSession, source: Source, mad_threshold: float = 10
) -> DataFrame:
    """Find outlier readings per feeder and month using the median absolute deviation (MAD)."""
    keys = ["depart", "month"]
    readings = usable_readings(spark, source).select(
        "depart", month_start("date").alias("month"), "date_releve", "energie_livree"
    )

    def with_mad(df: DataFrame, hot: bool) -> DataFrame:
        df = materialize(df.distinct()) if hot else df.distinct()
        medians = with_median(df, keys, "energie_livree", "median_kwh", hot=hot)
        deviations = medians.withColumn(
            "distance", expr("abs(energie_livree - median_kwh)")
        )
        return with_median(deviations, keys, "distance", "mad_kwh", hot=hot)

    is_outlier = (col("mad_kwh") > 0) & (
        col("distance") > col("mad_kwh") * mad_threshold
    )
    return (
        apply_with_skew_split(readings, keys, with_mad)
        .filter(is_outlier)
        .drop("month", "distance")
    )
