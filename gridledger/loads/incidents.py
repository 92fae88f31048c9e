"""Incident loads: upsert the latest version of each incident and parse text timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from gridledger.functions.clock import parse_timestamp
from gridledger.functions.periods import month_start
from gridledger.operators.frames import filter_not_null
from gridledger.sinks.destination import Destination
from gridledger.sinks.partitioned import PartitionedTable
from gridledger.sinks.warehouse import Warehouse
from gridledger.sources.schemas import ASSET, END, ENTERED_AT, POWER, START
from gridledger.sources.tables import Source, validate_inputs, read_table

VERSION_TABLE = "incident_versions"
QUARANTINE_TABLE = "incidents_without_key"
TEXT_LOAD_TABLE = "incidents_from_text"

TIMESTAMP_TEXT_COLUMNS = {START: "start_text", END: "end_text"}

# The row that sorts highest by these columns is the latest version. Entry time comes first; the
# rest are tie-breakers that make the result independent of arrival order.
_VERSION_COLUMNS = (ENTERED_AT, END, POWER, "imputation")


def merge_incident_load(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    load_number: int = 1,
) -> DataFrame:
    """Upsert initial reports, closures and corrections, keeping each incident's latest version.

    Rewrites only the affected month partitions and returns the full table. Rows with a null asset
    or start time have no merge key and overwrite the quarantine partition for ``load_number``.
    Loads are idempotent and may arrive in any order.
    """
    validate_inputs(spark, source, ["incidents"])
    warehouse = warehouse or Warehouse.trial(spark)
    batch = read_table(spark, source, "incidents")
    null_key_rows = batch.filter(isnull(ASSET) | isnull(START))
    PartitionedTable(warehouse, QUARANTINE_TABLE, "load_number").replace_partitions(
        null_key_rows.withColumn("load_number", lit(load_number)), [load_number]
    )
    versions = filter_not_null(batch, ASSET, START).select(
        ASSET,
        START,
        *_VERSION_COLUMNS,
        col(ENTERED_AT).alias("first_entered"),
        month_start(START).alias("debut_mois"),
    )
    PartitionedTable(warehouse, VERSION_TABLE, "debut_mois").merge(versions, _latest)
    return warehouse.read(VERSION_TABLE).drop("debut_mois")


def load_text_times(
    incidents: DataFrame, pattern: str, strict: bool, destination: Destination
) -> DataFrame:
    """Parse ``start_text`` and ``end_text`` with ``pattern``, then write and return the incidents.

    Keeps the input columns and adds both timestamps and a per-row ``bad_values`` count. A
    ``strict`` load fails on the first malformed value and writes nothing; otherwise malformed
    values become null.
    """
    timestamps = {
        name: parse_timestamp(text_col, pattern, strict)
        for name, text_col in TIMESTAMP_TEXT_COLUMNS.items()
    }
    error_flags = (
        (isnotnull(text_col) & isnull(name)).cast("int")
        for name, text_col in TIMESTAMP_TEXT_COLUMNS.items()
    )
    parsed = incidents.withColumns(timestamps).withColumn(
        "bad_values", sum(error_flags)
    )
    return destination.replace(TEXT_LOAD_TABLE, parsed)


def _latest(stored: DataFrame, new: DataFrame) -> DataFrame:
    return (
        stored.unionByName(new)
        .groupBy("debut_mois", ASSET, START)
        .agg(
            F.max(struct(*_VERSION_COLUMNS)).alias("winner"),
            F.min("first_entered").alias("first_entered"),
        )
        .select(ASSET, START, "winner.*", "first_entered", "debut_mois")
    )
