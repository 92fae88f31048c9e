"""Regional spreadsheet ingestion: validation and a reader for each kind of workbook."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridledger.plans.lookups import HIERARCHY, strip_hierarchy, with_target_to_date
from gridledger.scratch import materialize
from gridledger.sinks.destination import Destination
from gridledger.sinks.warehouse import Warehouse
from gridledger.sources.tables import Source, validate_inputs, read_table
from gridledger.sources.workbooks import (
    LAYOUTS,
    UNUSABLE_STATUSES,
    file_statuses,
    inspect_workbooks,
    sheet_rows,
    parse_workbooks,
)

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "workbook_quarantine"
STATUS_COLUMNS = ("file_path", "file_kind", "status", "missing_headers", "data_rows")


def filter_unusable_files(statuses: DataFrame) -> DataFrame:
    """Return the status rows of files that failed validation and yield no data."""
    return statuses.filter(col("status").isin(*UNUSABLE_STATUSES))


def validate_workbooks(
    spark: SparkSession, source: Source, destination: Destination | None = None
) -> DataFrame:
    """Check that each workbook is readable and has the required headers, and quarantine failures.

    The quarantine table stores each full file with its status so it can be returned to the sender.
    """
    validate_inputs(spark, source, ["workbooks"])
    statuses = materialize(inspect_workbooks(read_table(spark, source, "workbooks")))
    (destination or Warehouse.trial(spark)).replace(
        QUARANTINE_TABLE, filter_unusable_files(statuses)
    )
    return statuses.select(*STATUS_COLUMNS)


def read_workbooks(
    spark: SparkSession,
    source: Source,
    kind: str,
    destination: Destination | None = None,
) -> DataFrame:
    """Read valid workbooks of ``kind`` and record invalid ones in ``skipped_<kind>_workbooks``."""
    validate_inputs(spark, source, ["workbooks"])
    destination = destination or Warehouse.trial(spark)
    files = read_table(spark, source, "workbooks").filter(col("file_kind") == kind)
    parsed = materialize(parse_workbooks(files))
    report_table = f"skipped_{kind}_workbooks"
    if skipped_count := destination.replace(
        report_table, filter_unusable_files(file_statuses(parsed))
    ).count():
        log.warning(
            "Skipped %d workbooks; see %s",
            skipped_count,
            destination.identifier(report_table),
        )
    return sheet_rows(parsed, LAYOUTS[kind])


def read_history_workbooks(
    spark: SparkSession, source: Source, destination: Destination | None = None
) -> DataFrame:
    """Read all energy-history workbook rows, with their source file and row number."""
    return _transform_history(read_workbooks(spark, source, "history", destination))


def read_objective_workbooks(
    spark: SparkSession, source: Source, destination: Destination | None = None
) -> DataFrame:
    """Read the monthly TMC targets and compute the year-to-date target within each workbook."""
    return _transform_objectives(
        read_workbooks(spark, source, "objectives", destination)
    )


def read_structure_workbooks(
    spark: SparkSession, source: Source, destination: Destination | None = None
) -> DataFrame:
    """Read, trim and deduplicate each workbook's unit hierarchy, keeping the first occurrence."""
    return _transform_structures(
        read_workbooks(spark, source, "structures", destination)
    )


def _transform_history(rows: DataFrame) -> DataFrame:
    return rows.drop("modified_at")


def _transform_objectives(rows: DataFrame) -> DataFrame:
    return with_target_to_date(rows.drop("modified_at"), "sheet_row", ["file_path"])


def _transform_structures(rows: DataFrame) -> DataFrame:
    dedup_keys = [*HIERARCHY, "site"]
    return (
        strip_hierarchy(rows)
        .groupBy("file_path", *dedup_keys)
        .agg(F.min("sheet_row").alias("sheet_row"))
        .select("file_path", "sheet_row", *dedup_keys)
    )


# Maps each workbook kind to the transform that builds its output table from raw sheet rows.
SHEET_READERS = {
    "history": _transform_history,
    "objectives": _transform_objectives,
    "structures": _transform_structures,
}
