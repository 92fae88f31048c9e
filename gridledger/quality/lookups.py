"""Referential integrity checks between events and the lookup tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, stack

from gridledger.functions.periods import month_start
from gridledger.functions.text import strip
from gridledger.operators.frames import append, filter_not_null
from gridledger.operators.spelling import find_closest_names
from gridledger.plans.extracts import CODE_TABLES
from gridledger.scratch import materialize
from gridledger.sources.schemas import START
from gridledger.sources.tables import Source, read_events, read_table


def lookup_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the lookup rows and event rows for each join key of the five lookup tables.

    A missing key drops its events from the join, and a duplicate key can cause fan-out.
    """

    def unpivot_keys(table: str, keys: dict[str, Column]) -> DataFrame:
        stack_args = [
            arg for name, key in keys.items() for arg in (lit(name), key.cast("string"))
        ]
        return read_table(spark, source, table).select(
            lit(table in keys).alias("listed"),
            stack(lit(len(keys)), *stack_args).alias("lookup_table", "key_text"),
        )

    lookup_keys = {table.name: col(table.key) for table in CODE_TABLES}
    lookup_keys |= {
        "tmc_objectives": col("debut_mois"),
        "unit_structures": strip("imputation"),
    }
    incident_keys = {table.name: col(table.incident_column) for table in CODE_TABLES}
    shared_keys = {
        "tmc_objectives": month_start(START),
        "unit_structures": strip("imputation"),
    }
    key_occurrences = append(
        unpivot_keys("incidents", incident_keys | shared_keys),
        unpivot_keys("manoeuvres", shared_keys),
        *(unpivot_keys(name, {name: key}) for name, key in lookup_keys.items()),
    )
    status = """CASE WHEN lookup_rows = 0 THEN 'missing' WHEN lookup_rows > 1 THEN 'repeated'
                     WHEN event_rows = 0 THEN 'unused' ELSE 'ok' END"""
    return (
        filter_not_null(key_occurrences, "key_text")
        .groupBy("lookup_table", "key_text")
        .agg(
            expr("count_if(listed) AS lookup_rows"),
            expr("count_if(!listed) AS event_rows"),
        )
        .withColumn("status", expr(status))
    )


def unit_name_suggestions(
    spark: SparkSession, source: Source, max_edits: int = 2
) -> DataFrame:
    """Return event unit names missing from the hierarchy, with the closest fuzzy match, if any."""

    def clean_unit_names(df: DataFrame) -> DataFrame:
        return df.withColumn("imputation", strip("imputation")).filter(
            "imputation <> ''"
        )

    known_units = clean_unit_names(
        read_table(spark, source, "unit_structures").select("imputation")
    ).distinct()
    raw_name_counts = (
        read_events(spark, source, "imputation").groupBy("imputation").count()
    )
    unmatched_units = materialize(
        clean_unit_names(raw_name_counts)
        .groupBy("imputation")
        .agg(F.sum("count").alias("event_rows"))
        .join(known_units, "imputation", "left_anti")
    )
    closest_matches = find_closest_names(
        unmatched_units, known_units, "imputation", max_edits
    )
    return unmatched_units.join(closest_matches, "imputation", "left")
