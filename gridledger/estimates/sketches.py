"""Approximate distinct counts, quantiles and heavy hitters using fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
    year,
)

from gridledger.functions.periods import in_or_after_year, month_start, year_month
from gridledger.functions.text import strip
from gridledger.operators.frames import filter_not_null
from gridledger.plans.extracts import recent_readings
from gridledger.settings import DEFAULTS, Settings
from gridledger.sinks.warehouse import Warehouse
from gridledger.sources.schemas import ASSET, DIRECTORATE, START
from gridledger.sources.tables import Source, read_events, read_table

ASSET_SKETCH_TABLE = "asset_sketches"

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
READING_QUANTILES = {"p05_kwh": 0.05, "p50_kwh": 0.5, "p95_kwh": 0.95, "p99_kwh": 0.99}

# This many counters bound the error in a location's count to 0.05% of all rows.
LOCATION_COUNTERS = 6000
MERGE_GROUPS = 256


def approx_assets_affected(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Estimate the distinct assets with an outage per directorate, by month, year and all time.

    The ``asset_sketches`` table stores one sketch per directorate and month. Longer periods are
    unions of these, so other periods can be queried later without rescanning the events.
    """
    events_df = filter_not_null(
        read_events(spark, source, DIRECTORATE, ASSET, START), DIRECTORATE, ASSET
    )
    # Hash the asset name first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(ASSET), HLL_REGISTER_BITS)
    monthly_df = (
        events_df.filter(in_or_after_year(START, settings.first_year))
        .groupBy(DIRECTORATE, month_start(START).alias("debut_mois"))
        .agg(count("*").alias("event_rows"), sketch.alias("sketch"))
    )
    sketches_df = (warehouse or Warehouse.trial(spark)).replace(
        ASSET_SKETCH_TABLE, monthly_df
    )
    labels = array(
        year_month("debut_mois"), year("debut_mois").cast("string"), lit("all")
    )
    return (
        sketches_df.withColumn("period_label", explode(labels))
        .groupBy(DIRECTORATE, "period_label")
        .agg(
            F.sum("event_rows").alias("event_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("assets"),
        )
    )


def approx_reading_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate quantiles of daily feeder energy per directorate and month."""
    quantiles = percentile_approx(
        "energie_livree", list(READING_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_not_null(recent_readings(spark, source, settings), "energie_livree")
        .groupBy(
            col("libelle_direction").alias("dr"),
            month_start("date_releve").alias("date_mois"),
        )
        .agg(count("*").alias("readings"), quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[idx] for idx, name in enumerate(READING_QUANTILES)}
        )
        .drop("quantiles")
    )


def approx_fault_hotspots(
    spark: SparkSession, source: Source, min_share: float = 0.003
) -> DataFrame:
    """Return fault locations whose estimated share of incident rows is at least ``min_share``.

    Locations are free text with a long tail. Each task keeps a fixed number of counters and only
    these are shuffled; they are merged in two stages so that no single task receives them all.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError(
            f"The counters can only resolve shares from 0.001 to 1, got {min_share}"
        )
    partial_df = (
        read_table(spark, source, "incidents")
        .select(strip("lieu_defaut_hta").alias("location"))
        .filter("location <> ''")
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("total_rows"),
            expr(f"approx_top_k_accumulate(location, {LOCATION_COUNTERS}) AS counters"),
        )
    )
    # Group by a constant so empty input yields no rows; a global merge of zero sketches would fail.
    merged_df = partial_df.groupBy(lit("all")).agg(
        F.sum("total_rows").alias("total_rows"),
        expr(f"approx_top_k_combine(counters, {LOCATION_COUNTERS}) AS counters"),
    )
    return (
        merged_df.selectExpr(
            f"inline(approx_top_k_estimate(counters, {LOCATION_COUNTERS}))",
            "total_rows",
        )
        .toDF("fault_location", "mentions", "total_rows")
        .filter(col("mentions") >= col("total_rows") * min_share)
    )
