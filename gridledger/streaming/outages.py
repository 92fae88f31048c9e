"""Outage metrics, kept current between batch refreshes by running the same stages on streams."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, expr, isnull, year

from gridledger.functions.clock import elapsed_minutes, interval, slot_number
from gridledger.functions.columns import coalesce_zero
from gridledger.functions.measures import equivalent_hours
from gridledger.functions.periods import day_literal
from gridledger.operators.frames import (
    select_not_null,
    deduplicate_rows,
    filter_not_null,
)
from gridledger.plans.events import clean_incidents
from gridledger.plans.extracts import INCIDENT_INPUTS
from gridledger.plans.outages import accountable_events, with_power
from gridledger.plans.power import monthly_power
from gridledger.reports.totals import event_totals
from gridledger.settings import Settings
from gridledger.sinks.warehouse import Warehouse
from gridledger.sources.schemas import (
    ASSET,
    END,
    ENTERED_AT,
    POWER,
    REFRESH_INPUTS,
    START,
)
from gridledger.sources.tables import Source, validate_inputs, read_table
from gridledger.streaming.runner import StreamRunner

CLEAN_TABLE = "live_clean_incidents"
SEGMENT_TABLE = "live_segment_tmc"
POWER_TABLE = "live_monthly_power"
OPEN_TABLE = "open_outages"
FAULTS_TABLE = "faults_after_work"

FAULT_FOLLOWS_WITHIN = timedelta(hours=24)


def start_clean_incidents(
    spark: SparkSession, source: Source, settings: Settings, runner: StreamRunner
) -> None:
    """Decode and clean incoming incidents, and append them to a table exactly once."""
    validate_inputs(spark, source, INCIDENT_INPUTS)
    runner.append(clean_incidents(spark, source, settings), CLEAN_TABLE)


def read_clean_incidents(warehouse: Warehouse) -> DataFrame:
    """Return the cleaned incidents ingested so far."""
    return warehouse.read(CLEAN_TABLE)


def start_segment_tmc(
    spark: SparkSession, source: Source, settings: Settings, runner: StreamRunner
) -> None:
    """Maintain monthly unserved energy and outage time per segment.

    Only energy is stored. It is converted to minutes on read, using a power series refreshed on
    each new run date, so all segments in a month share the same up-to-date conversion factor.
    """
    validate_inputs(spark, source, REFRESH_INPUTS)
    _refresh_power_table(spark, source, settings, runner.warehouse)
    totals = (
        accountable_events(spark, source, settings)
        .groupBy("annee", "debut_mois", "segment")
        .agg(*event_totals(), F.max("cumul_obj_tmc").alias("target_ytd"))
    )
    runner.upsert(totals, SEGMENT_TABLE, "annee", ["debut_mois", "segment"])


def read_segment_tmc(warehouse: Warehouse) -> DataFrame:
    """Return the current event count, MWh, outage minutes and target per month and segment."""
    minutes = coalesce_zero(equivalent_hours("counted_mwh", "pmoyh") * 60).alias(
        "tmc_minutes"
    )
    return with_power(
        warehouse.read(SEGMENT_TABLE), warehouse.read(POWER_TABLE)
    ).select("debut_mois", "segment", "events", "counted_mwh", minutes, "target_ytd")


def start_open_outages(
    spark: SparkSession, source: Source, settings: Settings, runner: StreamRunner
) -> None:
    """Maintain a table of incidents that have been reported but not closed.

    Closed incidents stay in the state store, so a late-arriving opening notice cannot reopen one.
    """
    incidents = (
        filter_not_null(read_table(spark, source, "incidents"), ASSET, START)
        .groupBy(ASSET, START)
        .agg(
            count("*").alias("notices"),
            F.max(POWER).alias(POWER),
            F.min(ENTERED_AT).alias("first_entered"),
            bool_and(isnull(END)).alias("is_open"),
        )
        .withColumn("annee", year(START))
    )
    runner.upsert(incidents, OPEN_TABLE, "annee", [ASSET, START], keep="is_open")


def read_open_outages(warehouse: Warehouse) -> DataFrame:
    """Return the currently open incidents."""
    return warehouse.read(OPEN_TABLE).drop("is_open", "annee")


def start_faults_after_work(
    spark: SparkSession, source: Source, settings: Settings, runner: StreamRunner
) -> None:
    """Flag each incident that starts within 24 hours after work starts on the same asset.

    The stream-stream join is keyed on asset and day, with each work record replicated to the next
    day. This spreads a hot asset's state across keys and limits matching to works close in time.
    """

    def read_start_times(table: str, start_col: str) -> DataFrame:
        df = deduplicate_rows(
            select_not_null(read_table(spark, source, table), ASSET, START)
        )
        return df.toDF(ASSET, start_col).withColumn(
            "slot", slot_number(start_col, FAULT_FOLLOWS_WITHIN)
        )

    works = read_start_times("manoeuvres", "work_start")
    works = works.withColumn("slot", expr("explode(array(slot, slot + 1))"))
    window_end = col("work_start") + interval(FAULT_FOLLOWS_WITHIN)
    faults = (
        read_start_times("incidents", "incident_start")
        .join(works, [ASSET, "slot"])
        .filter(col("incident_start").between(col("work_start"), window_end))
        .drop("slot")
        .withColumn("minutes_after", elapsed_minutes("work_start", "incident_start"))
    )
    runner.append(faults, FAULTS_TABLE)


def read_faults_after_work(warehouse: Warehouse) -> DataFrame:
    """Return the (work, subsequent fault) pairs matched so far."""
    return warehouse.read(FAULTS_TABLE)


def _refresh_power_table(
    spark: SparkSession, source: Source, settings: Settings, warehouse: Warehouse
) -> None:
    """Rebuild the power table only once per run date, since it needs a full scan of readings."""
    stored_row = (
        warehouse.read(POWER_TABLE).first() if warehouse.exists(POWER_TABLE) else None
    )
    if stored_row is None or stored_row.run_date != settings.run_date:
        power = monthly_power(spark, source, settings)
        warehouse.replace(
            POWER_TABLE, power.withColumn("run_date", day_literal(settings.run_date))
        )
