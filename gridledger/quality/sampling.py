"""Stratified sampling of incidents for manual audit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, least, lit, row_number, xxhash64, year

from gridledger.functions.periods import in_or_after_year
from gridledger.operators.frames import select_not_null
from gridledger.settings import DEFAULTS, Settings
from gridledger.sources.schemas import ASSET, DIRECTORATE, START
from gridledger.sources.tables import Source, read_table


def incident_audit_sample(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    rows_per_stratum: int = 25,
    seed: int = 1,
) -> DataFrame:
    """Return a random sample stratified by directorate and year, with sampling weights.

    The incidents with the lowest seeded hashes are selected, so the sample is independent of row
    order and each task emits at most ``rows_per_stratum`` rows for each stratum.
    """
    stratum_keys = [DIRECTORATE, "annee"]
    incidents = (
        select_not_null(
            read_table(spark, source, "incidents"), DIRECTORATE, ASSET, START
        )
        .filter(in_or_after_year(START, settings.first_year))
        .distinct()
        .withColumn("annee", year(START))
    )
    row_hash = xxhash64(lit(seed), DIRECTORATE, ASSET, START)
    rank = row_number().over(
        Window.partitionBy(*stratum_keys).orderBy(row_hash, START, ASSET)
    )
    sample = incidents.withColumn("draw", rank).filter(col("draw") <= rows_per_stratum)
    stratum_sizes = incidents.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    weight = col("stratum_size") / least("stratum_size", lit(rows_per_stratum))
    return sample.join(stratum_sizes, stratum_keys).select(
        DIRECTORATE, ASSET, START, "annee", "stratum_size", weight.alias("weight")
    )
