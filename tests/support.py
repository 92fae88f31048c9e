"""Shared test helpers for creating a local SparkSession, building inputs and comparing results."""

import io
import math
import os
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gridledger.sources.schemas import DATE, SCHEMAS, TIMESTAMP_NTZ
from gridledger.streaming.runner import session_settings


def local_session(base_dir: Path) -> SparkSession:
    """Return a local SparkSession in a time zone with DST to expose time zone dependencies."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "Europe/Paris")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .getOrCreate()
    )
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    return spark


def sample_folder(name: str) -> Path:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(root) / name


def run_concurrently[Result](
    **actions: Callable[[], Result],
) -> dict[str, Future[Result]]:
    """Run independent jobs concurrently, since one job on tiny tables leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(action) for name, action in actions.items()}


def physical_plan(rows: DataFrame) -> str:
    """Return the ``explain`` output with scan filters untruncated."""
    with session_settings(
        rows.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}
    ):
        with redirect_stdout(io.StringIO()) as output:
            rows.explain()
    return output.getvalue()


def arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named input.

    Missing columns default to null. Dates and timestamps may be given as ISO strings.
    """
    parsers = {DATE: date.fromisoformat, TIMESTAMP_NTZ: datetime.fromisoformat}

    def parse_value(column: str, value: object) -> object:
        parser = parsers.get(SCHEMAS[table_name][column].dataType)
        return parser(value) if parser and isinstance(value, str) else value

    parsed_rows = [
        {column: parse_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(parsed_rows, to_arrow_schema(SCHEMAS[table_name]))


def write_inputs(input_dir: Path, **tables: Iterable[dict]) -> Path:
    """Write all input tables as Parquet and return the directory. Unspecified tables are empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in {**SCHEMAS, **tables}:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), input_dir / f"{name}.parquet"
        )
    return input_dir


def run_sql(
    input_dir: Path | str, sql: str, tables: Iterable[str] = SCHEMAS
) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def to_sorted_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a table's rows as sorted tuples, optionally selecting only ``columns``."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if columns:
        table = table.select(columns)
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: Iterable[Sequence], expected: Iterable[Sequence], rel: float = 1e-9
) -> None:
    """Assert that rows match in any order, including duplicates, within a float tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        is_match = actual_row == expected_row or all(
            _is_close(*pair, rel) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert (
            is_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, actual.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type == expected_field.type
        ), f"{actual_field.name} is {actual_field.type}, expected {expected_field.type}"
    assert_rows_equal(to_sorted_tuples(actual), to_sorted_tuples(expected))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float columns first so that floating-point error does not affect the order."""
    rows = [tuple(row) for row in rows]
    column_indices = range(len(rows[0])) if rows else ()
    float_indices = [
        i for i in column_indices if any(isinstance(row[i], float) for row in rows)
    ]
    non_float_indices = [i for i in column_indices if i not in float_indices]

    def sort_key(row: tuple) -> list:
        values = [row[i] for i in non_float_indices]
        values += [
            None if row[i] is None else float(f"{row[i]:.7e}") for i in float_indices
        ]
        return [(value is not None, value) for value in values]

    return sorted(rows, key=sort_key)


def _is_close(actual: object, expected: object, rel: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=1e-9)
    return actual == expected
