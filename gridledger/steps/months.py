"""Steps that transform delivered energy into the grid's monthly power series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from gridledger.functions.periods import day_literal
from gridledger.plans.energy import delivered_energy, sum_by_month
from gridledger.plans.power import (
    forward_fill_months,
    drop_open_months,
    with_mean_power,
    with_year_to_date,
)
from gridledger.settings import DEFAULTS, Settings
from gridledger.sources.tables import Source


def month_hours(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each month's delivered energy and the hours it covers."""
    return sum_by_month(delivered_energy(spark, source, settings))


def latest_months(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, count: int = 5
) -> DataFrame:
    """Return the latest ``count`` months, unfiltered, to expose open months and mistyped dates."""
    return month_hours(spark, source, settings).orderBy(desc("debut_mois")).limit(count)


def closed_months(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the months that are closed as of the run date."""
    months = month_hours(spark, source, settings)
    return drop_open_months(
        months, [], day_literal(settings.run_date), settings.close_day
    )


def extended_months(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the closed months, extended by forward-filling the last one."""
    return forward_fill_months(
        closed_months(spark, source, settings), [], settings.carried_months
    )


def month_mean_power(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute mean power values for every month, including open months."""
    return with_mean_power(month_hours(spark, source, settings))


def months_to_date(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute year-to-date energy, hours and mean power for every month, including open months."""
    return with_year_to_date(month_hours(spark, source, settings), [])
