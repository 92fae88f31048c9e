"""Monthly energy history per feeder, with corrections upserted from regional spreadsheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from gridledger.functions.periods import month_start
from gridledger.loads.spreadsheets import read_workbooks
from gridledger.operators.frames import filter_not_null
from gridledger.plans.energy import feeder_month_totals
from gridledger.scratch import materialize
from gridledger.sinks.partitioned import PartitionedTable
from gridledger.sinks.warehouse import Warehouse
from gridledger.sources.tables import Source, validate_inputs

HISTORY_TABLE = "feeder_energy_history"

_MERGE_KEY = ["annee", "depart", "debut_mois"]
_NULL_ORIGIN = "CAST(NULL AS struct<modified_at: timestamp_ntz, file_path: string, sheet_row: int>)"


def merge_history_workbooks(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert spreadsheet values into the history table, giving precedence to the latest file.

    The first run initializes the table from the history input. Each value records its source file
    and row, so merges are idempotent and late-arriving older files never overwrite newer values.
    """
    validate_inputs(spark, source, ["energy_history"])
    warehouse = warehouse or Warehouse.trial(spark)
    table = PartitionedTable(warehouse, HISTORY_TABLE, "annee")
    if not table.notes():
        totals = feeder_month_totals(spark, source).selectExpr(
            "*",
            f"{_NULL_ORIGIN} AS origin",
            "'kept' AS outcome",
            "year(debut_mois) AS annee",
        )
        table.replace_partitions(totals)
        table.set_notes({"history": {"filled": "yes"}})
    changes = get_latest_changes(read_workbooks(spark, source, "history", warehouse))
    table.merge(materialize(changes), _upsert_changes)
    return table.read().select(
        "depart", "debut_mois", "energie", "origin.file_path", "outcome"
    )


def get_latest_changes(sheet_rows: DataFrame) -> DataFrame:
    """Return the latest value per feeder and month, by file modification time, path and row."""
    origin = struct("modified_at", "file_path", "sheet_row").alias("origin")
    return (
        filter_not_null(sheet_rows, "depart", "date_mois", "energie")
        .groupBy("depart", month_start("date_mois").alias("debut_mois"))
        .agg(F.max(struct(origin, "energie")).alias("winner"))
        .selectExpr(
            "depart",
            "debut_mois",
            "winner.energie",
            "winner.origin",
            "'inserted' AS outcome",
            "year(debut_mois) AS annee",
        )
    )


def _upsert_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    is_newer = (
        "new.origin IS NOT NULL AND (old.origin IS NULL OR new.origin > old.origin)"
    )
    return (
        stored.alias("old")
        .join(changes.alias("new"), _MERGE_KEY, "full")
        .selectExpr(
            *_MERGE_KEY,
            f"IF({is_newer}, new.energie, old.energie) AS energie",
            f"IF({is_newer}, new.origin, old.origin) AS origin",
            f"""CASE WHEN old.outcome IS NULL THEN 'inserted' WHEN {is_newer} THEN 'updated'
                ELSE old.outcome END AS outcome""",
        )
    )
