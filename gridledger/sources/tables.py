"""Read inputs and conform them to their declared schemas.

Every job takes a ``source``: either a directory containing ``<input>.parquet``, or a mapping from
input name to a Parquet path, a database table, a DataFrame (batch or streaming) or a callable that
returns one.
"""

from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructField

from gridledger.functions.clock import timestamp_literal
from gridledger.functions.columns import quoted
from gridledger.functions.periods import in_or_after_year
from gridledger.operators.frames import (
    append,
    drop_duplicate_columns,
    lowercase_column_names,
)
from gridledger.parallel import run_in_parallel
from gridledger.sources.database import DatabaseInput
from gridledger.sources.drift import find_missing_columns
from gridledger.sources.schemas import (
    ENTERED_AT,
    EVENT_INPUTS,
    NUMBER,
    INPUTS_ALLOWING_EXTRA_COLUMNS,
    OPTIONAL_COLUMNS,
    SCHEMAS,
    SOURCE_COLUMN_ALIASES,
    TIME_COLUMNS,
)

Location = str | PathLike
Input = Location | DatabaseInput | DataFrame | Callable[[], DataFrame]
Source = Location | Mapping[str, Input]


class InputError(ValueError):
    """Raised when an input is missing or invalid."""


class ColumnError(InputError):
    """Raised on a schema mismatch. ``faults`` maps each ``input.column`` to its error."""

    def __init__(self, errors: Mapping[str, str]):
        super().__init__(
            "; ".join(f"{column} is {error}" for column, error in errors.items())
        )
        self.faults = errors


def read_table(
    spark: SparkSession, source: Source, name: str, first_year: int | None = None
) -> DataFrame:
    """Read the named input with its declared schema, converting NaN to null.

    For large inputs, ``first_year`` excludes earlier rows. The filter is pushed down to the source.
    """
    resolved = _resolve_input(source, name)
    if isinstance(resolved, Location):
        raw_df = spark.read.schema(SCHEMAS[name]).parquet(str(resolved))
        df = raw_df.selectExpr(
            *(_conform_column_sql(field, field.name) for field in SCHEMAS[name])
        )
    elif isinstance(resolved, DatabaseInput):
        df = conform_to_schema(
            resolved.open(spark, date(first_year, 1, 1) if first_year else None), name
        )
    else:
        df = conform_to_schema(
            resolved if isinstance(resolved, DataFrame) else resolved(), name
        )
    return (
        df.filter(in_or_after_year(TIME_COLUMNS[name], first_year))
        if first_year
        else df
    )


def read_events(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Union the given columns of the raw incidents and manoeuvres."""
    return append(
        *(read_table(spark, source, name).select(*columns) for name in EVENT_INPUTS)
    )


def override_inputs(source: Source, overrides: Mapping[str, Input]) -> Source:
    """Return a copy of ``source`` with the given inputs overridden."""
    names = SCHEMAS if isinstance(source, Location) else source
    return {**{name: _resolve_input(source, name) for name in names}, **overrides}


def entered_before(cutoff: date | datetime, column: str = ENTERED_AT) -> Column:
    """Return a predicate matching rows entered before ``cutoff`` or with a null entry time."""
    return isnull(column) | (col(column) < timestamp_literal(cutoff))


def source_as_of(
    spark: SparkSession, source: Source, cutoff: date | datetime
) -> Source:
    """Return a point-in-time view of the inputs as of ``cutoff``."""
    snapshots = {
        name: read_table(spark, source, name).filter(entered_before(cutoff))
        for name, schema in SCHEMAS.items()
        if ENTERED_AT in schema.names
    }
    return override_inputs(source, snapshots)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Conform a DataFrame from any source to the declared schema of input ``name``.

    Column case and order are ignored. A value that cannot be cast fails the job under Spark's
    default ANSI mode.
    """
    df = drop_duplicate_columns(
        lowercase_column_names(df).withColumnsRenamed(SOURCE_COLUMN_ALIASES)
    )
    present, schema = set(df.columns), SCHEMAS[name]
    missing = [
        column for column in schema.names if column not in {*present, *OPTIONAL_COLUMNS}
    ]
    if missing:
        raise ColumnError({f"{name}.{column}": "missing" for column in missing})
    exprs = [
        _conform_column_sql(field, field.name if field.name in present else "NULL")
        for field in schema
    ]
    if name in INPUTS_ALLOWING_EXTRA_COLUMNS:
        exprs += [quoted(column) for column in df.columns if column not in schema.names]
    return df.selectExpr(*exprs)


def validate_inputs(spark: SparkSession, source: Source, names: Iterable[str]) -> None:
    """Check that the inputs have their required columns, raising all errors in a ``ColumnError``.

    Parquet files must also match the declared types. Without this check, a column missing from a
    file would silently be read as null, so every job that writes a table runs it first.
    """
    results = run_in_parallel(
        spark, lambda name: _find_schema_errors(spark, source, name), names
    )
    if errors := {
        column: error for result in results for column, error in result.items()
    }:
        raise ColumnError(errors)


def _find_schema_errors(
    spark: SparkSession, source: Source, name: str
) -> Mapping[str, str]:
    resolved = _resolve_input(source, name)
    if isinstance(resolved, DatabaseInput):
        # Only the schema is needed, so skip the row counts of a partitioned read.
        resolved = resolved.database.read(spark, resolved.relation)
    if not isinstance(resolved, Location):
        try:
            read_table(spark, {name: resolved}, name)
        except ColumnError as error:
            return error.faults
        return {}

    df = spark.read.parquet(str(resolved))
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    errors = {}
    for field in SCHEMAS[name]:
        dtype, expected_type = (
            actual_types.get(field.name),
            field.dataType.simpleString(),
        )
        if dtype is None and field.name not in OPTIONAL_COLUMNS:
            errors[f"{name}.{field.name}"] = "missing"
        elif dtype not in (None, expected_type):
            errors[f"{name}.{field.name}"] = f"{dtype}, not {expected_type}"
    if errors or len(df._jdf.inputFiles()) < 2:
        return errors
    required = [field for field in SCHEMAS[name] if field.name not in OPTIONAL_COLUMNS]
    missing = sorted(find_missing_columns(spark, str(resolved), required))
    return {f"{name}.{column}": "missing from some files" for column in missing}


def _resolve_input(source: Source, name: str) -> Input:
    if isinstance(source, Location):
        return f"{str(source).rstrip('/')}/{name}.parquet"
    if name not in source:
        raise InputError(f"No source is given for input {name}")
    return source[name]


def _conform_column_sql(field: StructField, expr: str) -> str:
    expr = f"CAST({expr} AS {field.dataType.simpleString()})"
    if field.dataType == NUMBER:
        # Adding zero normalises -0.0 to 0.0; streaming state would treat them as distinct.
        expr = f"nanvl({expr}, NULL) + 0D"
    return f"{expr} AS {field.name}"
