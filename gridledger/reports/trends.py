"""Reliability trends: weekly per segment, daily per unit, and changes between runs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    unix_date,
    when,
)

from gridledger.functions.columns import total
from gridledger.functions.measures import kilo_to_mega
from gridledger.functions.periods import month_start, week_start
from gridledger.operators.frames import append, scalar_aggregate
from gridledger.plans.events import (
    INCIDENT,
    MANOEUVRE,
    event_extracts,
    incident_events,
    manoeuvre_events,
)
from gridledger.plans.outages import reported_outages
from gridledger.scratch import materialize
from gridledger.settings import DEFAULTS, Settings
from gridledger.sources.schemas import ENTERED_AT
from gridledger.sources.tables import Source, entered_before


def weekly_reliability(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate incidents and manoeuvres per segment and week, zero-filling missing weeks."""

    def build_metrics(event_type: str) -> list[Column]:
        matches_type = col("typologie") == event_type
        return [
            count_if(matches_type).alias(f"{event_type.lower()}_count"),
            total(when(matches_type, col("tmc_mm_pmoyh"))).alias(
                f"{event_type.lower()}_tmc"
            ),
        ]

    weekly_totals = materialize(
        reported_outages(spark, source, settings)
        .groupBy("segment", week_start("date").alias("debut_semaine"))
        .agg(
            *build_metrics(INCIDENT),
            *build_metrics(MANOEUVRE),
            total("end_mwh_2").alias("counted_mwh"),
        )
    )
    week_starts = expr(
        "sequence(min(debut_semaine), max(debut_semaine), INTERVAL 7 DAYS)"
    )
    return (
        weekly_totals.select("segment")
        .distinct()
        .withColumn("_mondays", scalar_aggregate(weekly_totals, week_starts))
        .select("segment", explode("_mondays").alias("debut_semaine"))
        .join(weekly_totals, ["segment", "debut_semaine"], "left")
        .fillna(0)
    )


def rolling_unit_tmc(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily equivalent outage minutes per unit, with rolling 30-day and 365-day totals."""
    unit_window = Window.partitionBy("imputation").orderBy("_day")
    rolling_totals = {
        f"tmc_{days}_days": F.sum("tmc_day").over(unit_window.rangeBetween(1 - days, 0))
        for days in (30, 365)
    }
    return (
        reported_outages(spark, source, settings)
        .groupBy("imputation", "date")
        .agg(total("tmc_mm_pmoyj").alias("tmc_day"))
        .withColumn("_day", unix_date("date"))
        .withColumns(rolling_totals)
        .drop("_day")
    )


def refresh_changes(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    days_back: int = 183,
) -> DataFrame:
    """Return monthly unit metrics that are new or restated since a run ``days_back`` days ago.

    Both snapshots are computed in a single pass: during deduplication, each row is flagged if any
    of its duplicates was entered before the earlier run.
    """
    earlier_run = settings.run_date - timedelta(days=days_back)

    def deduplicate(df: DataFrame) -> DataFrame:
        dedup_keys = df.drop(ENTERED_AT).columns
        return df.groupBy(*dedup_keys).agg(
            bool_or(entered_before(earlier_run)).alias("known")
        )

    incidents, manoeuvres = map(
        deduplicate, event_extracts(spark, source, settings, keep=[ENTERED_AT])
    )
    events = append(
        incident_events(incidents, settings, keep=["known"]),
        manoeuvre_events(manoeuvres, settings, keep=["known"]),
    )
    counted_mwh = kilo_to_mega("end_kwh_2")
    prior_event_count = count_if("known")
    return (
        events.groupBy(month_start("date").alias("debut_mois"), "imputation")
        .agg(
            when(prior_event_count == 0, "new")
            .otherwise("restated")
            .alias("change_kind"),
            prior_event_count.alias("events_before"),
            count("*").alias("events_after"),
            total(when(col("known"), counted_mwh)).alias("counted_mwh_before"),
            total(counted_mwh).alias("counted_mwh_after"),
        )
        .filter("events_before <> events_after")
    )
