"""Grid operations reports: supply restoration times and the impact of planned work."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping_id, year

from gridledger.functions.clock import elapsed_minutes
from gridledger.functions.columns import total
from gridledger.functions.measures import kilo_to_mega, outage_seconds, unserved_kwh
from gridledger.functions.periods import in_or_after_year
from gridledger.functions.text import strip
from gridledger.operators.quantiles import aggregate_with_quantiles
from gridledger.operators.skew import apply_with_skew_split
from gridledger.plans.extracts import extract_manoeuvres
from gridledger.settings import DEFAULTS, Settings
from gridledger.sources.schemas import ASSET, DIRECTORATE, END, POWER, START
from gridledger.sources.tables import Source, read_table

RESTORATION_PERCENTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}


def restoration_time_percentiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact incident duration percentiles per directorate, year and restoration mode."""
    group_keys = [DIRECTORATE, "annee", "reen_mode"]
    closed_incidents = (
        read_table(spark, source, "incidents")
        .filter(in_or_after_year(START, settings.first_year) & (col(END) >= col(START)))
        .withColumn("annee", year(START))
        .select(*group_keys, ASSET, START, END)
    )

    def aggregate_durations(df: DataFrame, hot: bool) -> DataFrame:
        return aggregate_with_quantiles(
            df.distinct().select(
                *group_keys, elapsed_minutes(START, END).alias("minutes")
            ),
            group_keys,
            "minutes",
            RESTORATION_PERCENTILES,
            count("*").alias("outages"),
            count_if(col("minutes") <= settings.short_outage_minutes).alias(
                "short_outages"
            ),
            F.max("minutes").alias("max_minutes"),
            hot=hot,
        )

    return apply_with_skew_split(
        closed_incidents, group_keys, aggregate_durations
    ).select(
        *group_keys, "outages", "short_outages", *RESTORATION_PERCENTILES, "max_minutes"
    )


def manoeuvre_cube(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a yearly cube of planned work by directorate, work type and voltage level.

    ``summed_over`` is the grouping ID, which distinguishes subtotals from null dimension values.
    Its bits are 4 for directorate, 2 for work type and 1 for voltage level.
    """
    dimensions = [DIRECTORATE, "nature", "niveau_tension"]
    metrics = ["operations", "outage_hours", "end_mwh"]
    seconds = outage_seconds(START, END)
    base_totals = (
        extract_manoeuvres(spark, source, settings)
        .distinct()
        .withColumns({"annee": year(START), "nature": strip("nature")})
        .groupBy("annee", *dimensions)
        .agg(
            count("*").alias("operations"),
            F.sum(seconds / 3600).alias("outage_hours"),
            total(kilo_to_mega(unserved_kwh(POWER, seconds))).alias("end_mwh"),
        )
    )
    grouping_sets = [
        ["annee", *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    return (
        base_totals.groupingSets(grouping_sets, "annee", *dimensions)
        .agg(
            grouping_id().cast("int").alias("summed_over"),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .select("annee", "summed_over", *dimensions, *metrics)
    )
