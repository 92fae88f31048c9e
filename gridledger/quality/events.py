"""Event quality checks: rejected rows, double-counted outages and source reconciliation."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
    year,
)

from gridledger.functions.clock import elapsed_seconds
from gridledger.functions.columns import total
from gridledger.functions.measures import kilo_to_mega, unserved_kwh
from gridledger.functions.periods import in_or_after_year, month_start
from gridledger.functions.text import strip
from gridledger.operators.frames import append, filter_not_null
from gridledger.plans.extracts import CODE_TABLES, INCIDENT_INPUTS
from gridledger.plans.lookups import strip_hierarchy
from gridledger.plans.outages import reported_outages
from gridledger.settings import DEFAULTS, Settings
from gridledger.sinks.destination import Destination
from gridledger.sinks.warehouse import Warehouse
from gridledger.sources.schemas import (
    ASSET,
    END,
    ENTERED_AT,
    EVENT_INPUTS,
    POWER,
    START,
    SUBSTATION,
)
from gridledger.sources.tables import Source, validate_inputs, read_table

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "event_quarantine"
COUNTS_TABLE = "event_quarantine_counts"

REJECTION_INPUTS = (*INCIDENT_INPUTS, "manoeuvres", "tmc_objectives", "unit_structures")
REJECTION_COLUMNS = ("source_table", "reason", START, ASSET, "imputation", POWER)


def find_rejected_events(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    """Return the full rows excluded from the outage table, with ``source_table`` and ``reason``."""
    return filter_not_null(
        _with_rejection_reason(
            spark, source, _read_all_with_source_table(spark, source), settings
        ),
        "reason",
    )


def rejected_events(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    destination: Destination | None = None,
) -> DataFrame:
    """Quarantine and return events excluded from the outage table, with the first failed check.

    Full rows are written to ``event_quarantine``. Input and rejected row counts per source and
    reason are written to ``event_quarantine_counts`` and logged.
    """
    validate_inputs(spark, source, REJECTION_INPUTS)
    destination = destination or Warehouse.trial(spark)
    quarantined = destination.replace(
        QUARANTINE_TABLE, find_rejected_events(spark, source, settings)
    )

    input_counts = (
        _read_all_with_source_table(spark, source)
        .groupBy("source_table")
        .agg(count("*").alias("rows_read"))
    )
    rejected_counts = quarantined.groupBy("source_table", "reason").agg(
        count("*").alias("rows_rejected")
    )
    counts = destination.replace(
        COUNTS_TABLE,
        input_counts.join(rejected_counts, "source_table", "left").fillna(0),
    )
    # Safe to collect: one row per source and reason.
    for row in counts.collect():
        log.info(
            "%(source_table)s: %(rows_rejected)d of %(rows_read)d rows rejected (%(reason)s)",
            row.asDict(),
        )
    return quarantined.select(*REJECTION_COLUMNS)


def overcounted_outages(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of each month's reported outage time that comes from duplicates.

    Corrections, whitespace variants and duplicate lookup keys all add rows for the same outage.
    Rows are deduplicated by event type, asset and start time, keeping the maximum outage time.
    Rows with a null asset cannot be identified as duplicates, so each counts separately.
    """
    has_asset = isnotnull("ouvrage")
    minutes = col("tmc_mm_pmoyh")
    return (
        reported_outages(spark, source, settings)
        .groupBy("debut_mois", "typologie", "ouvrage", START)
        .agg(
            count("*").alias("copies"),
            when(has_asset, 1).otherwise(count("*")).alias("outages"),
            F.sum(minutes).alias("reported"),
            when(has_asset, F.max(minutes)).otherwise(F.sum(minutes)).alias("once"),
        )
        .groupBy("debut_mois")
        .agg(
            F.sum("copies").alias("reported_rows"),
            F.sum("outages").alias("outages"),
            total("reported").alias("reported_tmc"),
            total("once").alias("tmc_counted_once"),
        )
        .withColumn(
            "overcounted_share", 1 - try_divide("tmc_counted_once", "reported_tmc")
        )
    )


def source_end_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile source unserved energy against power times duration, per substation and year."""
    event_dfs = (
        filter_not_null(
            _read_with_source_table(spark, source, name), END, POWER, "energie_non_dist"
        )
        .filter(in_or_after_year(START, settings.first_year))
        .drop(ENTERED_AT)
        .distinct()
        for name in EVENT_INPUTS
    )
    recomputed_kwh = unserved_kwh(POWER, elapsed_seconds(START, END))
    return (
        append(*event_dfs)
        .groupBy("source_table", SUBSTATION, year(START).alias("annee"))
        .agg(
            count("*").alias("compared"),
            F.sum(kilo_to_mega("energie_non_dist")).alias("source_mwh"),
            F.sum(kilo_to_mega(recomputed_kwh)).alias("recomputed_mwh"),
        )
        .withColumn("ratio", try_divide("source_mwh", "recomputed_mwh"))
    )


def _read_with_source_table(
    spark: SparkSession, source: Source, name: str
) -> DataFrame:
    return read_table(spark, source, name).withColumn("source_table", lit(name))


def _read_all_with_source_table(spark: SparkSession, source: Source) -> DataFrame:
    return append(
        *(_read_with_source_table(spark, source, name) for name in EVENT_INPUTS)
    )


def _with_rejection_reason(
    spark: SparkSession, source: Source, events: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``reason``: the first failed check in refresh order, or null for a valid event."""
    units = filter_not_null(
        strip_hierarchy(read_table(spark, source, "unit_structures")), "segment"
    )
    targets = read_table(spark, source, "tmc_objectives")
    lookups = {
        table.name: (
            read_table(spark, source, table.name),
            table.key,
            col(table.incident_column),
        )
        for table in CODE_TABLES
    }
    lookups["objective"] = (targets, "debut_mois", month_start(START))
    lookups["unit"] = (units, "imputation", strip("imputation"))
    joined = events
    for name, (lookup, lookup_key, event_key) in lookups.items():
        distinct_keys = lookup.select(col(lookup_key).alias(name)).distinct()
        joined = joined.join(distinct_keys, event_key == col(name), "left")

    is_incident = col("source_table") == "incidents"
    has_unknown_code = expr(
        " OR ".join(f"{table.name} IS NULL" for table in CODE_TABLES)
    )
    reason = (
        when(isnull(START), "no_start")
        .when(
            ~in_or_after_year(START, settings.first_year),
            f"before_{settings.first_year}",
        )
        .when(is_incident & has_unknown_code, "unknown_code")
        .when(isnull("imputation"), "no_imputation")
        .when(~is_incident & isnull("resp_end"), "no_resp_end")
        .when(isnull("objective"), "no_objective")
        .when(isnull("unit"), "no_segment")
    )
    return joined.withColumn("reason", reason).drop(*lookups)
