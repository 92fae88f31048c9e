"""Column-level profiling of the large input tables, for use before a refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from gridledger.functions.text import strip
from gridledger.operators.frames import append, literal_table
from gridledger.sources.schemas import (
    DATE,
    LARGE_INPUTS,
    NUMBER,
    SCHEMAS,
    TEXT,
    TIMESTAMP_NTZ,
    INTEGER,
)
from gridledger.sources.tables import Source, validate_inputs, read_table

# One value column per data type keeps distinct counts exact and avoids casting to string.
_VALUE_FIELD_TYPES = {
    "text": TEXT,
    "number": NUMBER,
    "whole": INTEGER,
    "day": DATE,
    "moment": TIMESTAMP_NTZ,
}


def input_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count null, distinct, blank and whitespace-padded values per column of the four large inputs.

    Each table is scanned once. Value counts are partially aggregated before the shuffle, and string
    checks run once per distinct value.
    """
    validate_inputs(spark, source, LARGE_INPUTS)
    fields = [(table, field) for table in LARGE_INPUTS for field in SCHEMAS[table]]
    column_metadata = literal_table(
        spark,
        [
            (i, table, field.name, field.dataType == TEXT)
            for i, (table, field) in enumerate(fields)
        ],
        "position int, table_name string, column_name string, is_text boolean",
    )

    def unpivot_table(table: str) -> DataFrame:
        stack_args = [str(len(SCHEMAS[table]))]
        for field in SCHEMAS[table]:
            stack_args.append(str(fields.index((table, field))))
            for data_type in _VALUE_FIELD_TYPES.values():
                stack_args.append(field.name if field.dataType == data_type else "NULL")
        stack_expr = f"stack({', '.join(stack_args)}) AS (position, {', '.join(_VALUE_FIELD_TYPES)})"
        return read_table(spark, source, table).selectExpr(stack_expr)

    is_null_expr = " AND ".join(
        f"{value_col} IS NULL" for value_col in _VALUE_FIELD_TYPES
    )
    column_stats = (
        append(*map(unpivot_table, LARGE_INPUTS))
        .groupBy("position", *_VALUE_FIELD_TYPES)
        .agg(count("*").alias("copies"))
        .withColumns({"absent": expr(is_null_expr), "bare": strip("text")})
        .groupBy("position")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(copies) FILTER (WHERE absent) AS missing"),
            expr("count_if(NOT absent) AS distinct_values"),
            expr("sum(copies) FILTER (WHERE bare = '') AS blank"),
            expr("sum(copies) FILTER (WHERE bare NOT IN ('', text)) AS padded"),
            expr("max(length(text)) AS max_length"),
        )
    )
    return column_metadata.join(column_stats, "position", "left").selectExpr(
        "table_name",
        "column_name",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("row_count", "missing", "distinct_values")
        ),
        *(
            f"IF(is_text, coalesce({name}, 0), NULL) AS {name}"
            for name in ("blank", "padded")
        ),
        "max_length",
    )
