"""Streaming ingestion of the energy history workbooks sent by the regions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from gridledger.functions.columns import total
from gridledger.functions.periods import month_start
from gridledger.settings import Settings
from gridledger.sinks.warehouse import Warehouse
from gridledger.sources.tables import Source, read_table
from gridledger.sources.workbooks import LAYOUTS, sheet_rows, parse_workbooks
from gridledger.streaming.runner import StreamRunner

INTAKE_TABLE = "received_history_rows"


def start_workbook_intake(
    spark: SparkSession, source: Source, settings: Settings, runner: StreamRunner
) -> None:
    """Append each new history workbook's rows to a table exactly once, skipping invalid files."""
    files = read_table(spark, source, "workbooks").filter("file_kind = 'history'")
    runner.append(sheet_rows(parse_workbooks(files), LAYOUTS["history"]), INTAKE_TABLE)


def read_workbook_intake(warehouse: Warehouse) -> DataFrame:
    """Return the ingested file count, row count and total kWh for each month."""
    return (
        warehouse.read(INTAKE_TABLE)
        .groupBy(month_start("date_mois").alias("debut_mois"))
        .agg(
            count_distinct("file_path").alias("files"),
            count("*").alias("sheet_rows"),
            total("energie").alias("energie"),
        )
    )
