"""Imputation, forecasting and backtesting of monthly energy."""

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_except,
    array_max,
    array_position,
    avg,
    col,
    count,
    date_from_unix_date,
    exp,
    explode,
    expr,
    from_json,
    inline,
    least,
    lit,
    log,
    median,
    posexplode,
    sequence,
    signum,
    struct,
    transform,
    unix_date,
)

from gridledger.functions.columns import coalesce_zero
from gridledger.functions.periods import day_literal, month_number, year_start_literal
from gridledger.operators.frames import literal_table, filter_not_null
from gridledger.operators.two_way import fit_column_factors
from gridledger.plans.energy import delivered_energy, feeder_month_totals
from gridledger.plans.power import first_open_month
from gridledger.scratch import materialize
from gridledger.settings import DEFAULTS, Settings
from gridledger.sources.tables import Source


def observed_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return the historical monthly feeder totals with plausible, positive energy."""
    return feeder_month_totals(spark, source).filter("energie > 0")


def carry_forward_backtest(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute carry-forward forecast errors on closed months, per substation and horizon."""
    is_closed = col("date_mois") < first_open_month(
        day_literal(settings.run_date), settings.close_day
    )
    substation_window = Window.partitionBy("poste_source").orderBy("month")
    lagged_actuals = [
        F.sum("actual").over(substation_window.rangeBetween(-horizon, -horizon))
        for horizon in range(1, settings.carried_months + 1)
    ]
    return (
        filter_not_null(
            delivered_energy(spark, source, settings), "poste_source", "energie"
        )
        .filter(is_closed)
        .groupBy("poste_source", month_number("date_mois").alias("month"))
        .agg(F.sum("energie").alias("actual"))
        .withColumn("carried", array(*lagged_actuals).cast("array<double>"))
        .select(
            "poste_source", "actual", posexplode("carried").alias("lead", "forecast")
        )
        .filter("forecast IS NOT NULL")
        .selectExpr("*", "lead + 1 AS horizon", "abs(actual - forecast) AS miss")
        .groupBy("poste_source", "horizon")
        .agg(
            count("*").alias("pairs"),
            avg("miss").alias("mae_kwh"),
            expr("sqrt(avg(miss * miss)) AS rmse_kwh"),
            expr("try_divide(sum(miss), sum(abs(actual))) AS wape"),
        )
    )


def feeder_energy_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    year: int | None = None,
    min_months: int = 24,
    longest_trend: float = 1.0,
) -> DataFrame:
    """Forecast each feeder's monthly energy for ``year`` using only earlier years.

    ``year`` defaults to the last year before meter readings replaced the historical data. The
    output includes the actual value and a carry-forward baseline for comparison. ``longest_trend``
    caps the absolute trend adjustment of each value, in natural log units, regardless of its age.
    """
    year = year or settings.first_live_year - 1
    monthly_df = observed_months(spark, source)
    train_df = monthly_df.filter(col("debut_mois") < year_start_literal(year))
    fitted_df = fit_seasonal_growth(train_df, year, longest_trend)
    forecast_df = (
        fitted_df.filter(col("months") >= min_months)
        .select(
            "depart",
            "carried_kwh",
            posexplode("forecasts").alias("month", "forecast_kwh"),
        )
        .withColumn("debut_mois", add_months(year_start_literal(year), "month"))
    )
    actual_df = monthly_df.filter(F.year("debut_mois") == year).withColumnRenamed(
        "energie", "actual_kwh"
    )
    return forecast_df.join(actual_df, ["depart", "debut_mois"], "left").select(
        "depart", "debut_mois", "actual_kwh", "carried_kwh", "forecast_kwh"
    )


def fit_seasonal_growth(
    monthly_df: DataFrame, year: int, max_log_trend: float
) -> DataFrame:
    """Return each feeder's count of ``months``, last value and twelve ``forecasts`` for ``year``.

    Growth is the median year-over-year change in log energy. Each past value is extrapolated to
    ``year``, and a calendar month's forecast is the median of its extrapolated values. Medians make
    both estimates robust to double-counted and mistyped months in the manually maintained history.
    """
    feeder_window = Window.partitionBy("depart")
    prior_year_window = feeder_window.orderBy("month").rangeBetween(-12, -12)
    trend = col("growth") * (year - F.year("debut_mois"))
    clipped_trend = signum(trend) * least(F.abs(trend), lit(max_log_trend))
    seasonal_df = (
        monthly_df.withColumns(
            {"month": month_number("debut_mois"), "level": log("energie")}
        )
        .withColumn("change", col("level") - F.sum("level").over(prior_year_window))
        .withColumn("growth", coalesce_zero(median("change").over(feeder_window)))
        .groupBy("depart", F.month("debut_mois").alias("season"))
        .agg(
            median(col("level") + clipped_trend).alias("level"),
            count("*").alias("months"),
            F.max(struct("month", "energie")).alias("last"),
        )
    )
    # Calendar months with no observations fall back to the feeder's average level.
    return (
        seasonal_df.groupBy("depart")
        .agg(
            F.sum("months").alias("months"),
            F.max("last")["energie"].alias("carried_kwh"),
            expr("map_from_entries(collect_list(struct(season, level))) AS levels"),
            avg("level").alias("average"),
        )
        .selectExpr(
            "depart",
            "months",
            "carried_kwh",
            "transform(sequence(1, 12), m -> exp(coalesce(levels[m], average))) AS forecasts",
        )
    )


def history_gap_fill(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute gaps in each feeder's history as the feeder's level times the month's factor.

    A month is imputed only if observations link it to the feeder (same connected component).
    """
    feeders_df = materialize(
        observed_months(spark, source)
        .filter(col("debut_mois") >= year_start_literal(settings.first_year))
        .groupBy("depart")
        .agg(expr("sort_array(collect_list(struct(debut_mois, energie))) AS cells"))
    )
    # Only one row per month is collected to the driver.
    monthly_means = sorted(
        feeders_df.select(inline("cells"))
        .groupBy(unix_date("debut_mois"))
        .agg(avg("energie"))
        .collect()
    )
    if not monthly_means:
        return literal_table(
            spark, [], "depart string, debut_mois date, estimate_kwh double"
        )

    epoch_days, means = map(list, zip(*monthly_means))
    epoch_day_array = _array_literal(epoch_days, "int")
    month_indices = transform(
        "cells.debut_mois",
        lambda month: array_position(epoch_day_array, unix_date(month)) - 1,
    )
    matrix_df = feeders_df.select(
        "depart", month_indices.cast("array<int>"), "cells.energie"
    )
    matrix_df = matrix_df.toDF("depart", "columns", "values")
    log_factors, components = fit_column_factors(matrix_df, means)
    log_factor_array = _array_literal(log_factors, "double")
    component_array = _array_literal(components, "int")
    first_idx = col("columns")[0]
    gap_idx = col("hole")

    def relative_factor(idx: Column) -> Column:
        return exp(log_factor_array[idx] - log_factor_array[first_idx])

    total_kwh = aggregate("values", lit(0.0), lambda acc, value: acc + value)
    factor_sum = aggregate(
        "columns", lit(0.0), lambda acc, idx: acc + relative_factor(idx)
    )
    gap_indices = array_except(sequence(first_idx, array_max("columns")), "columns")
    return (
        matrix_df.withColumn("level", total_kwh / factor_sum)
        .withColumn("hole", explode(gap_indices))
        .filter(component_array[gap_idx] == component_array[first_idx])
        .select(
            "depart",
            date_from_unix_date(epoch_day_array[gap_idx]).alias("debut_mois"),
            (col("level") * relative_factor(gap_idx)).alias("estimate_kwh"),
        )
    )


def _array_literal(values: list[int] | list[float], element_type: str) -> Column:
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
