"""Ingestion job that publishes the parsed spreadsheets and both quarantine tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from gridledger.loads.spreadsheets import (
    SHEET_READERS,
    STATUS_COLUMNS,
    filter_unusable_files,
)
from gridledger.operators.frames import append
from gridledger.plans.refresh import commit_all, stage_all
from gridledger.quality.events import (
    REJECTION_COLUMNS,
    REJECTION_INPUTS,
    find_rejected_events,
)
from gridledger.scratch import materialize
from gridledger.settings import DEFAULTS, Settings
from gridledger.sinks.destination import Destination
from gridledger.sinks.warehouse import Warehouse
from gridledger.sources.tables import Source, validate_inputs, read_table
from gridledger.sources.workbooks import (
    LAYOUTS,
    file_statuses,
    sheet_rows,
    parse_workbooks,
)

SHEET_TABLES = {
    "history": "history_sheets",
    "objectives": "objective_sheets",
    "structures": "structure_sheets",
}
REJECTED_WORKBOOKS_TABLE = "rejected_workbooks"
REJECTED_EVENTS_TABLE = "rejected_events"


def lakehouse_intake(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    destination: Destination | None = None,
) -> DataFrame:
    """Overwrite the sheet and quarantine tables, and return row counts by table and origin.

    Each workbook is parsed once. All five tables are staged before any is committed, and a failure
    aborts the run. ``destination`` may be a lakehouse catalog or a plain warehouse.
    """
    validate_inputs(spark, source, ["workbooks", *REJECTION_INPUTS])
    destination = destination or Warehouse.trial(spark)
    parsed = materialize(parse_workbooks(read_table(spark, source, "workbooks")))
    tables = {}
    for kind, name in SHEET_TABLES.items():
        rows = sheet_rows(parsed.filter(col("file_kind") == kind), LAYOUTS[kind])
        tables[name] = SHEET_READERS[kind](rows)
    rejected_files = filter_unusable_files(file_statuses(parsed))
    tables[REJECTED_WORKBOOKS_TABLE] = rejected_files.select(*STATUS_COLUMNS)
    rejected_events = find_rejected_events(spark, source, settings)
    tables[REJECTED_EVENTS_TABLE] = rejected_events.select(*REJECTION_COLUMNS)
    commit_all(destination, stage_all(destination, tables))

    def read_origins(name: str) -> DataFrame:
        origin_col = "source_table" if name == REJECTED_EVENTS_TABLE else "file_path"
        return (
            destination.read(name)
            .select(lit(name), origin_col)
            .toDF("table_name", "origin")
        )

    origins = append(*map(read_origins, tables))
    return origins.groupBy("table_name", "origin").agg(count("*").alias("row_count"))
