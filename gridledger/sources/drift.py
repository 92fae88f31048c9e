"""Detect schema drift: columns missing from only some of an input's Parquet files.

Spark infers a directory's schema from one file and fills columns missing from other files with
their defaults. Using a sentinel as the default lets a filter detect those files on the executors.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from gridledger.sources.schemas import (
    DATE,
    NUMBER,
    OPTIONAL_COLUMNS,
    SCHEMAS,
    TEXT,
    TIMESTAMP_NTZ,
    INTEGER,
)

# Far outside any realistic range, so min/max statistics let Spark skip valid files.
_MISSING_COLUMN_SENTINELS = {
    TEXT: "'\N{REPLACEMENT CHARACTER} absent column'",
    NUMBER: "-1.2345E300D",
    INTEGER: "-9123456789012345678L",
    DATE: "DATE '9876-05-04'",
    TIMESTAMP_NTZ: "TIMESTAMP_NTZ '9876-05-04 03:02:01.123456'",
}


def find_missing_columns(
    spark: SparkSession, path: str, fields: Iterable[StructField]
) -> set[str]:
    """Return the names of ``fields`` missing from any non-empty file, ignoring binary fields."""
    sentinel_fields = [
        _with_sentinel_default(field)
        for field in fields
        if field.dataType in _MISSING_COLUMN_SENTINELS
    ]
    # Check TIMESTAMP_NTZ separately: it has no data skipping and would force a scan of the rest.
    ntz_fields = [field for field in sentinel_fields if field.dataType == TIMESTAMP_NTZ]
    other_fields = [
        field for field in sentinel_fields if field.dataType != TIMESTAMP_NTZ
    ]
    return {
        name
        for group in (ntz_fields, other_fields)
        if group
        for name in _find_sentinel_columns(spark, path, group)
    }


def read_validated_stream(reader: DataStreamReader, path: str, name: str) -> DataFrame:
    """Stream the Parquet files of input ``name``, failing on any file with a missing column.

    The check is embedded in each column expression, so it needs no extra scan and only applies to
    columns the job uses. Optional and binary columns are not checked. A failed batch is not
    committed: replace the file, keeping the same name, and restart the stream.
    """
    fields, exprs = [], []
    for field in SCHEMAS[name]:
        if (
            field.name in OPTIONAL_COLUMNS
            or field.dataType not in _MISSING_COLUMN_SENTINELS
        ):
            fields.append(field)
            exprs.append(field.name)
        else:
            error = f"raise_error('{name}.{field.name} is missing from ' || _metadata.file_path)"
            fields.append(_with_sentinel_default(field))
            exprs.append(
                f"if({_sentinel_condition(field)}, {error}, {field.name}) AS {field.name}"
            )
    return reader.schema(StructType(fields)).parquet(path).selectExpr(*exprs)


def _with_sentinel_default(field: StructField) -> StructField:
    metadata = {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType]}
    return StructField(field.name, field.dataType, metadata=metadata)


def _sentinel_condition(field: StructField) -> str:
    return f"{field.name} = {_MISSING_COLUMN_SENTINELS[field.dataType]}"


def _find_sentinel_columns(
    spark: SparkSession, path: str, fields: list[StructField]
) -> list[str]:
    conditions = [_sentinel_condition(field) for field in fields]
    sentinel_df = (
        spark.read.schema(StructType(fields))
        .parquet(path)
        .filter(" OR ".join(conditions))
    )
    flags = sentinel_df.selectExpr(
        *(f"bool_or({condition})" for condition in conditions)
    ).first()
    return [field.name for field, is_missing in zip(fields, flags) if is_missing]
