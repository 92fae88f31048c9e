"""Year-end forecast of equivalent outage time (TMC) against the annual target."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    sqrt,
    try_divide,
    when,
)

from gridledger.functions.columns import coalesce_zero
from gridledger.functions.periods import day_literal
from gridledger.plans.outages import reported_outages
from gridledger.settings import DEFAULTS, Settings
from gridledger.sources.tables import Source, read_table


def year_end_target_outlook(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    coverage: float = 0.8,
    history_years: int = 5,
) -> DataFrame:
    """Forecast year-end TMC and the probability of missing the target, as of each month's start.

    Past years are included with their actual TMC so that forecast accuracy can be assessed.
    """
    monthly_df = (
        reported_outages(spark, source, settings)
        .groupBy("debut_mois")
        .agg(F.sum("tmc_mm_pmoyh").alias("tmc"))
    )
    targets_df = read_table(spark, source, "tmc_objectives")
    return project_year_end(monthly_df, targets_df, settings, coverage, history_years)


def project_year_end(
    monthly_df: DataFrame,
    targets_df: DataFrame,
    settings: Settings,
    coverage: float,
    history_years: int,
) -> DataFrame:
    """Project the reported monthly ``tmc`` to the end of each year in ``targets_df``.

    Elapsed months use their reported values. Each remaining month is forecast as its mean over the
    previous ``history_years``, with the pooled variance of those years around their monthly means.
    Months are assumed independent and their sum normally distributed; ``coverage`` is the nominal
    coverage of the prediction interval. Years with no prior history get no forecast.

    The outage table repeats a month once per entry in the target sheet, so it may be missing or
    duplicated. This multiplicity is known in advance, so it is divided out of the history and
    applied to the forecast.
    """
    current_month = day_literal(settings.run_date.replace(day=1))
    history_df = monthly_df.filter(col("debut_mois") < current_month)
    target_months_df = _expand_target_months(targets_df).join(
        history_df, "debut_mois", "left"
    )
    stats_df = _with_prior_year_stats(target_months_df, history_years)

    year_window = Window.partitionBy("annee")
    elapsed_window = year_window.orderBy("as_of").rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_window = year_window.orderBy("as_of").rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    pooled_variance = try_divide(
        F.sum("squares").over(year_window),
        expr("sum(greatest(years - 1, 0))").over(year_window),
    )
    projected_df = stats_df.withColumns(
        {
            "expected": coalesce("usual", avg("usual").over(year_window))
            * col("listings"),
            "variance": pooled_variance
            * expr("(1 + 1 / greatest(years, 1)) * listings * listings"),
            "tmc_so_far": coalesce_zero(F.sum("tmc").over(elapsed_window)),
            "actual_tmc": when(
                col("annee") < settings.run_date.year, F.sum("tmc").over(year_window)
            ),
        }
    ).withColumns(
        {
            "forecast_tmc": col("tmc_so_far")
            + F.sum("expected").over(remaining_window),
            "deviation": sqrt(F.sum("variance").over(remaining_window)),
        }
    )

    forecast = col("forecast_tmc")
    excess = expr("forecast_tmc - annual_target")
    margin = col("deviation") * NormalDist().inv_cdf((1 + coverage) / 2)
    lower_bound = when(margin.isNotNull(), greatest(forecast - margin, "tmc_so_far"))
    miss_probability = (
        when(expr("tmc_so_far > annual_target"), 1.0)
        .when(col("deviation") == 0, (excess > 0).cast("double"))
        .otherwise(_normal_cdf(try_divide(excess, "deviation")))
    )
    return projected_df.filter(col("as_of") <= current_month).select(
        "annee",
        "as_of",
        "tmc_so_far",
        forecast,
        lower_bound.alias("forecast_low"),
        (forecast + margin).alias("forecast_high"),
        "annual_target",
        miss_probability.alias("miss_probability"),
        "actual_tmc",
    )


def _expand_target_months(targets_df: DataFrame) -> DataFrame:
    """Expand each year in the target sheet to twelve months and count the entries for each."""
    return (
        targets_df.filter("debut_mois IS NOT NULL")
        .selectExpr(
            "debut_mois AS listed", "objectif_tmc", "explode(sequence(1, 12)) AS month"
        )
        .groupBy(expr("make_date(year(listed), month, 1) AS debut_mois"))
        .agg(
            expr("count_if(month(listed) = month AND day(listed) = 1) AS listings"),
            F.sum("objectif_tmc").alias("annual_target"),
        )
    )


def _with_prior_year_stats(monthly_df: DataFrame, history_years: int) -> DataFrame:
    """Add the TMC mean, count and sum of squared deviations for the same month in prior years."""
    return (
        monthly_df.selectExpr("*", f"explode(sequence(0, {history_years})) AS years_on")
        .selectExpr(
            "add_months(debut_mois, 12 * years_on) AS as_of",
            "IF(years_on = 0, struct(tmc, listings, annual_target), NULL) AS own",
            "IF(years_on > 0, try_divide(tmc, listings), NULL) AS earlier",
        )
        .groupBy("as_of")
        .agg(
            F.max("own").alias("own"),
            avg("earlier").alias("usual"),
            count("earlier").alias("years"),
            expr("var_pop(earlier) * count(earlier) AS squares"),
        )
        .filter("own IS NOT NULL")
        .selectExpr(
            "year(as_of) AS annee", "as_of", "own.*", "usual", "years", "squares"
        )
    )


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 0.00015 (logistic fit, Bowling et al. 2009)."""
    return 1 / (1 + exp(-(0.07056 * z**3 + 1.5976 * z)))
