"""Analyses that treat outages as time intervals instead of attributing them to their start date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    least,
    sequence,
    to_date,
)

from gridledger.functions.clock import (
    elapsed_hours,
    elapsed_minutes,
    last_day_covered,
    day_start,
)
from gridledger.functions.columns import total
from gridledger.functions.measures import kilo_to_mega
from gridledger.functions.periods import in_or_after_year
from gridledger.operators.frames import append, select_not_null
from gridledger.operators.intervals import aggregate_active_spans, with_chain_start
from gridledger.operators.quantiles import aggregate_with_quantiles
from gridledger.operators.running import with_running_aggregates
from gridledger.operators.skew import apply_with_skew_split
from gridledger.settings import DEFAULTS, Settings
from gridledger.sources.schemas import ASSET, DIRECTORATE, END, POWER, START, SUBSTATION
from gridledger.sources.tables import Source, read_events, read_table


def unserved_energy_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each directorate's outage hours and unserved energy to the days they occurred on.

    Outages are pre-aggregated by first and last day before exploding into days, so even for
    multi-year outages the row count depends on the date ranges, not on the number of outages.
    """
    first_day_hours = elapsed_hours(
        START, least(END, day_start(date_add("first_day", 1)))
    )
    last_day_hours = elapsed_hours(day_start("last_day"), END)
    range_totals = (
        _with_days(read_events(spark, source, DIRECTORATE, ASSET, START, END, POWER))
        .groupBy(DIRECTORATE, "first_day", "last_day")
        .agg(
            count("*").alias("outages"),
            F.sum(POWER).alias("kw"),
            F.sum(first_day_hours).alias("first_hours"),
            F.sum(first_day_hours * col(POWER)).alias("first_kwh"),
            F.sum(last_day_hours).alias("last_hours"),
            F.sum(last_day_hours * col(POWER)).alias("last_kwh"),
        )
    )
    hours_sql = """CASE date WHEN first_day THEN first_hours WHEN last_day THEN last_hours
               ELSE 24 * outages END"""
    kwh_sql = "CASE date WHEN first_day THEN first_kwh WHEN last_day THEN last_kwh ELSE 24 * kw END"
    return (
        range_totals.withColumn("date", explode(sequence("first_day", "last_day")))
        .groupBy(DIRECTORATE, "date")
        .agg(
            F.sum("outages").alias("outages"),
            F.sum(expr(hours_sql)).alias("outage_hours"),
            kilo_to_mega(total(expr(kwh_sql))).alias("end_mwh"),
        )
    )


def daily_peak_interruption(spark: SparkSession, source: Source) -> DataFrame:
    """Return each day's peak concurrent interrupted power and the time it was first reached.

    Interrupted load is a running sum of deltas: power is added at an outage's start, subtracted at
    its end, and carried over at midnight while it is ongoing. The sum covers the whole grid, so
    every day is treated as a hot key.
    """
    intervals = read_events(spark, source, ASSET, START, END, POWER).filter(
        col(POWER) > 0
    )
    outages = _with_days(intervals).withColumn("kw", ceil(POWER))
    boundary_deltas = outages.selectExpr(
        f"stack(2, first_day, {START}, kw, 1, last_day, {END}, -kw, -1) AS (date, at, kw, outages)"
    )
    carryover = (
        outages.filter("first_day < last_day")
        .groupBy("first_day", "last_day")
        .agg(F.sum("kw").alias("kw"), count("*").alias("outages"))
        .selectExpr(
            "explode(sequence(first_day + 1, last_day)) AS date", "kw", "outages"
        )
        .withColumn("at", day_start("date"))
    )
    deltas = (
        append(boundary_deltas, carryover)
        .groupBy("date", "at")
        .agg(F.sum("kw").alias("kw"), F.sum("outages").alias("outages"))
    )
    interrupted_load = with_running_aggregates(
        deltas, ["date"], ["at"], {"kw": F.sum, "outages": F.sum}, hot=True
    )
    return (
        interrupted_load.groupBy("date")
        .agg(expr("min(struct(-kw AS minus_kw, at, outages)) AS peak"))
        .selectExpr(
            "date",
            "-peak.minus_kw AS peak_kw",
            "peak.at AS peak_at",
            "peak.outages AS outages_at_peak",
        )
    )


def asset_downtime_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each asset's overlapping or adjacent outages to avoid double-counting downtime."""
    outages = select_not_null(
        read_events(spark, source, ASSET, START, END), ASSET, START, END
    )

    def merge_intervals(df: DataFrame, hot: bool) -> DataFrame:
        return (
            with_chain_start(df.distinct(), [ASSET], START, END, hot=hot)
            .groupBy(ASSET, col("chain_start").alias("spell_start"))
            .agg(
                F.max(END).alias("spell_end"),
                count("*").alias("outages"),
                elapsed_minutes(F.min(START), F.max(END)).alias("down_minutes"),
                F.sum(elapsed_minutes(START, END)).alias("booked_minutes"),
            )
        )

    return apply_with_skew_split(
        outages.filter(col(END) > col(START)), [ASSET], merge_intervals
    )


def incidents_during_works(spark: SparkSession, source: Source) -> DataFrame:
    """Return the incidents that started during planned work at the same substation."""
    incidents = select_not_null(
        read_table(spark, source, "incidents"), SUBSTATION, ASSET, START
    )
    works = select_not_null(
        read_table(spark, source, "manoeuvres"), SUBSTATION, ASSET, START, END
    )
    renames = {START: "start", END: "end"}
    matched = aggregate_active_spans(
        incidents.withColumnsRenamed(renames),
        works.withColumnsRenamed(renames),
        SUBSTATION,
        ASSET,
    )
    return matched.withColumnsRenamed(
        {
            "start": START,
            "spans": "works",
            "own_spans": "works_same_asset",
            "latest_start": "latest_work_start",
        }
    )


def time_between_failures(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    repeat_hours: float = 72,
) -> DataFrame:
    """Compute time between failures per asset, and count recurrences within ``repeat_hours``."""
    failures = select_not_null(read_table(spark, source, "incidents"), ASSET, START)

    def compute_failure_stats(df: DataFrame, hot: bool) -> DataFrame:
        starts = df.distinct().withColumn("previous", col(START))
        with_previous = with_running_aggregates(
            starts, [ASSET], [START], {"previous": F.max}, hot=hot, inclusive=False
        )
        return aggregate_with_quantiles(
            with_previous.withColumn("gap", elapsed_hours("previous", START)),
            [ASSET],
            "gap",
            {"median_gap_hours": 0.5},
            count("*").alias("failures"),
            F.min(START).alias("first_failure"),
            F.max(START).alias("last_failure"),
            avg("gap").alias("mean_gap_hours"),
            count_if(col("gap") <= repeat_hours).alias("quick_repeats"),
            hot=hot,
        )

    failures_in_period = failures.filter(in_or_after_year(START, settings.first_year))
    return apply_with_skew_split(
        failures_in_period, [ASSET], compute_failure_stats
    ).select(
        ASSET,
        "failures",
        "first_failure",
        "last_failure",
        "mean_gap_hours",
        "median_gap_hours",
        "quick_repeats",
    )


def _with_days(intervals: DataFrame) -> DataFrame:
    """Return the distinct positive-length intervals, with the first and last day each covers."""
    valid_intervals = intervals.filter(col(END) > col(START)).distinct()
    return valid_intervals.withColumns(
        {"first_day": to_date(START), "last_day": last_day_covered(END)}
    )
