"""Models that impute missing incident attributes and forecast future incidents.

Each is trained on the years before ``year`` and applied from ``year`` onward. ``year`` defaults to
the last complete year. The output includes both actual and predicted values, so it also serves as
a holdout evaluation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    isnotnull,
    log,
    when,
)

from gridledger.estimates.categorical import predict_additive_model, predict_naive_bayes
from gridledger.functions.clock import elapsed_minutes
from gridledger.functions.periods import in_or_after_year
from gridledger.operators.frames import (
    select_not_null,
    join_null_safe,
    scalar_aggregate,
    filter_not_null,
)
from gridledger.scratch import materialize
from gridledger.settings import DEFAULTS, Settings
from gridledger.sources.schemas import ASSET, DIRECTORATE, END, START
from gridledger.sources.tables import Source, read_table

CAUSE_FEATURES = ("signalisation", "code_origine_bcc", "reen_mode")
DURATION_FEATURES = (DIRECTORATE, "reen_mode", "cause")


def incident_cause_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    year: int | None = None,
) -> DataFrame:
    """Predict incident cause codes from signal, origin and restoration mode using naive Bayes."""
    year = year or settings.run_date.year - 1
    codes_df = read_table(spark, source, "cause_codes").select("code_cause").distinct()
    columns = [ASSET, START, *CAUSE_FEATURES, "cause"]
    incidents_df = (
        _read_distinct_incidents(spark, source, columns)
        .join(codes_df, col("cause") == col("code_cause"), "left")
        .select(*columns, isnotnull("code_cause").alias("labelled"))
    )
    train_df = materialize(
        incidents_df.filter(~in_or_after_year(START, year) & col("labelled"))
        .groupBy(*CAUSE_FEATURES, col("cause").alias("label"))
        .agg(count("*").alias("cases"))
    )
    test_df = materialize(incidents_df.filter(in_or_after_year(START, year)))
    predictions_df = predict_naive_bayes(
        train_df, test_df.select(*CAUSE_FEATURES).distinct(), CAUSE_FEATURES
    )
    predictions_df = materialize(
        predictions_df.withColumnRenamed("label", "predicted_cause")
    )
    return join_null_safe(test_df, predictions_df, CAUSE_FEATURES, "left")


def outage_duration_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    year: int | None = None,
) -> DataFrame:
    """Predict incident duration in minutes from directorate, restoration mode and cause.

    Durations range from seconds to weeks, so the additive model is fitted on log duration.
    """
    year = year or settings.run_date.year - 1
    columns = [ASSET, START, END, *DURATION_FEATURES]
    minutes = when(col(END) > col(START), elapsed_minutes(START, END))
    incidents_df = _read_distinct_incidents(spark, source, columns).withColumn(
        "actual_minutes", minutes
    )
    train_df = materialize(
        filter_not_null(
            incidents_df.filter(~in_or_after_year(START, year)), "actual_minutes"
        )
        .groupBy(*DURATION_FEATURES)
        .agg(avg(log("actual_minutes")).alias("outcome"), count("*").alias("cases"))
    )
    return predict_additive_model(
        train_df, incidents_df.filter(in_or_after_year(START, year)), DURATION_FEATURES
    ).select(*incidents_df.columns, exp("estimate").alias("predicted_minutes"))


def asset_failure_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    year: int | None = None,
    history_years: int = 5,
) -> DataFrame:
    """Return the expected and actual incident counts for each asset in ``year``.

    Per-asset counts over the last ``history_years`` are noisy, so they are shrunk toward the grid
    mean by the fraction of between-asset variance due to sampling noise (a gamma-Poisson model).
    The result is scaled to the grid's total failures in the previous year.
    """
    year = year or settings.run_date.year - 1
    history_col = "failures_before"
    prior_year_col = f"failures_{year - 1}"
    actual_col = f"failures_{year}"
    years_ago = year - F.year(START)
    assets_df = materialize(
        select_not_null(read_table(spark, source, "incidents"), ASSET, START)
        .distinct()
        .groupBy(ASSET)
        .agg(
            count_if(years_ago >= 1).alias(history_col),
            count_if(years_ago == 1).alias(prior_year_col),
            count_if(years_ago == 0).alias(actual_col),
            count_if(years_ago.between(1, history_years)).alias("recent"),
        )
        .filter(col(history_col) > 0)
    )
    grid_stats = expr(
        f"""struct(
            avg(recent) AS mean,
            coalesce(least(try_divide(avg(recent), var_pop(recent)), 1), 1) AS chance,
            coalesce(try_divide(sum({prior_year_col}), sum(recent)), 0) AS to_one_year)"""
    )
    expected_sql = (
        "(grid.chance * grid.mean + (1 - grid.chance) * recent) * grid.to_one_year"
    )
    return assets_df.withColumn(
        "grid", scalar_aggregate(assets_df, grid_stats)
    ).selectExpr(
        ASSET,
        history_col,
        prior_year_col,
        actual_col,
        f"{expected_sql} AS expected_{year}",
    )


def _read_distinct_incidents(
    spark: SparkSession, source: Source, columns: Sequence[str]
) -> DataFrame:
    return (
        filter_not_null(read_table(spark, source, "incidents"), START)
        .select(*columns)
        .distinct()
    )
