"""Read Excel workbooks into a single typed DataFrame.

Files are distributed across executors and parsed one at a time; the format limits a sheet to
1,048,576 rows. A file that is unreadable or missing a header yields no rows and does not affect
other files.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    get,
    isnotnull,
    lit,
    regexp_extract,
    when,
    year,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType

from gridledger.functions.clock import parse_timestamp
from gridledger.sources.schemas import DATE, NUMBER, SOURCE_COLUMN_ALIASES, TEXT
from gridledger.sources.xlsx import read_first_sheet

UNUSABLE_STATUSES = ("unreadable", "missing_headers")
TEXT_DATE_FORMAT = "yyyy-MM-dd"


@dataclass(frozen=True)
class Layout:
    """The expected lowercase headers for one workbook type.

    Attributes:
        required: Required headers, mapped to their data types.
        optional: Headers whose text cells are read if the column is present.
        extra: Site-specific headers, whose text and numeric cells are both read as strings.
    """

    required: Mapping[str, DataType]
    optional: Sequence[str] = ()
    extra: Sequence[str] = ()

    @property
    def columns(self) -> dict[str, DataType]:
        """All headers in order, with their types."""
        return {**self.required, **dict.fromkeys([*self.optional, *self.extra], TEXT)}


LAYOUTS = {
    "history": Layout(
        {"date_mois": DATE, "energie": NUMBER, "depart": TEXT, "poste_source": TEXT},
        ["observation"],
    ),
    "objectives": Layout({"debut mois": DATE, "objectif tmc": NUMBER}),
    "structures": Layout(
        {"imputation": TEXT, "groupement": TEXT, "segment": TEXT}, ["site"]
    ),
}

_PARSED_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "file_kind": pa.string(),
        "modified_at": pa.timestamp("us"),
        "file_bytes": pa.binary(),
        "error": pa.string(),
        "missing_headers": pa.string(),
        "data_rows": pa.int64(),
        "sheet_row": pa.int32(),
        "dates_from_1904": pa.bool_(),
        "texts": pa.list_(pa.string()),
        "numbers": pa.list_(pa.float64()),
    }
)
_BATCH_ROWS = 10_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_workbook_files(
    reader: DataFrameReader | DataStreamReader, path: str, kind: str | None = None
) -> DataFrame:
    """Load the .xlsx files at ``path`` (a file, directory or glob) as the workbooks input.

    If ``kind`` is omitted, it is inferred from each file's parent directory names.
    """
    reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.load(
        path, recursiveFileLookup=True, pathGlobFilter="*.[xX][lL][sS][xX]"
    )
    inferred_kind = regexp_extract("path", f".*/({'|'.join(LAYOUTS)})/", 1)
    return files_df.select(
        col("path").alias("file_path"),
        (lit(kind) if kind else inferred_kind).alias("file_kind"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        col("content").alias("file_bytes"),
    )


def parse_workbooks(
    files_df: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Parse each file once, producing the input for both ``sheet_rows`` and ``file_statuses``."""
    return _parse_workbooks(files_df, layouts, with_rows=True)


def inspect_workbooks(
    files_df: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Return each file's status without emitting its data rows."""
    return file_statuses(_parse_workbooks(files_df, layouts, with_rows=False))


def file_statuses(parsed_df: DataFrame) -> DataFrame:
    """Return each file's status and error details. Only unusable files retain their bytes."""
    status = (
        when(isnotnull("error"), "unreadable")
        .when(isnotnull("missing_headers"), "missing_headers")
        .when(col("data_rows") == 0, "empty")
        .otherwise("ok")
    )
    return parsed_df.where("sheet_row IS NULL").select(
        "file_path",
        "file_kind",
        status.alias("status"),
        "missing_headers",
        "data_rows",
        "error",
        "modified_at",
        "file_bytes",
    )


def sheet_rows(parsed_df: DataFrame, layout: Layout) -> DataFrame:
    """Return typed data rows for files sharing ``layout``. Cells of the wrong type become null."""
    columns = []
    for position, (header, dtype) in enumerate(layout.columns.items()):
        text = get("texts", position)
        number = get("numbers", position)
        if dtype == DATE:
            value = parse_cell_date(text, number)
        elif dtype == NUMBER:
            value = number
        elif header in layout.extra:
            value = coalesce(text, _format_plain_number(number))
        else:
            value = text
        columns.append(value.alias(SOURCE_COLUMN_ALIASES.get(header, header)))
    rows_df = parsed_df.where("sheet_row IS NOT NULL")
    return rows_df.select("file_path", "modified_at", "sheet_row", *columns)


def parse_cell_date(
    text: Column, serial: Column, pattern: str = TEXT_DATE_FORMAT, strict: bool = False
) -> Column:
    """Parse an Excel serial number or text as a date; null if invalid or outside years 1-9999.

    If ``strict``, text that does not match ``pattern`` fails the job. Excel's 1900 date system
    assigns serial 60 to the nonexistent 29 February 1900.
    """
    epoch = (
        when(col("dates_from_1904"), expr("DATE '1904-01-01'"))
        .when(serial >= 61, expr("DATE '1899-12-30'"))
        .when(serial < 60, expr("DATE '1899-12-31'"))
    )
    in_range = (serial >= 0) & (serial < datediff(expr("DATE '9999-12-31'"), epoch) + 1)
    serial_date = date_add(epoch, serial.try_cast("int"))
    text_date = parse_timestamp(text, pattern, strict).cast("date")
    return when(in_range, serial_date).when(year(text_date).between(1, 9999), text_date)


def _format_plain_number(number: Column) -> Column:
    """Format a number without scientific notation: ``12000000`` where a cast gives ``1.2E7``."""
    return call_function("format_number", number, lit("0." + "#" * 15))


def _parse_workbooks(
    files_df: DataFrame, layouts: Mapping[str, Layout], with_rows: bool
) -> DataFrame:
    # Parsing costs far more per byte than a shuffle, so repartition if cores would be left idle.
    # Skip the shuffle when the input already has enough partitions.
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if files_df.isStreaming or files_df.rdd.getNumPartitions() < parallelism:
        files_df = files_df.repartition(parallelism, "file_path")
    return files_df.mapInArrow(
        partial(_parse_batches, layouts=layouts, with_rows=with_rows),
        from_arrow_schema(_PARSED_SCHEMA, prefer_timestamp_ntz=True),
    )


def _parse_batches(
    batches: Iterator[pa.RecordBatch], layouts: Mapping[str, Layout], with_rows: bool
) -> Iterator[pa.RecordBatch]:
    builder = _WorkbookBatchBuilder()
    for batch in batches:
        for file in batch.to_pylist():
            builder.add(file, layouts.get(file["file_kind"], Layout({})), with_rows)
            if len(builder.owners) >= _BATCH_ROWS:
                yield from builder.batches()
                builder = _WorkbookBatchBuilder()
        yield from builder.batches()
        builder = _WorkbookBatchBuilder()


class _WorkbookBatchBuilder:
    """Buffers one metadata record per file, plus the data rows of valid files in columnar form."""

    def __init__(self) -> None:
        self.files: list[dict] = []
        self.owners: list[int] = []
        self.cells: dict[str, list] = {"sheet_row": [], "texts": [], "numbers": []}

    def add(self, file: dict, layout: Layout, with_rows: bool) -> None:
        self.files.append(file)
        try:
            rows, dates_from_1904 = read_first_sheet(file["file_bytes"])
        except MemoryError:
            raise
        except Exception as error:
            # Corrupt archives and XML raise many exception types; none should block other files.
            file["error"] = repr(error)
            return
        headers = rows.pop(1, {}).items()
        header_index = {
            text.lower(): i for i, text in reversed(headers) if isinstance(text, str)
        }
        file["data_rows"] = len(rows)
        if missing := [
            header for header in layout.required if header not in header_index
        ]:
            file["missing_headers"] = ",".join(missing)
            return

        file |= {"file_bytes": None, "dates_from_1904": dates_from_1904}
        if with_rows:
            column_indices = [header_index.get(header) for header in layout.columns]
            values = [[cells.get(i) for i in column_indices] for cells in rows.values()]
            self.owners += [len(self.files) - 1] * len(rows)
            self.cells["sheet_row"] += rows
            for name, dtype in (("texts", str), ("numbers", float)):
                typed = (
                    [cell if type(cell) is dtype else None for cell in row]
                    for row in values
                )
                self.cells[name] += typed

    def batches(self) -> Iterator[pa.RecordBatch]:
        file_batch = pa.RecordBatch.from_pylist(self.files, _PARSED_SCHEMA)
        yield file_batch
        row_metadata = file_batch.take(pa.array(self.owners, pa.int32()))
        columns = dict(zip(_PARSED_SCHEMA.names, row_metadata.columns)) | self.cells
        yield pa.RecordBatch.from_pydict(columns, _PARSED_SCHEMA)
