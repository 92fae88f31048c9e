"""Monthly mean power, used to convert unserved energy into equivalent outage time.

Readings keep arriving for a few days after month end. These open months would understate mean
power, so they are dropped and forward-filled from the last closed month.

The ``keys`` argument partitions the data into independent series. Each series has one row per
month, so array and window sizes are bounded by the number of months, regardless of input volume.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    dayofmonth,
    explode,
    inline,
    lit,
    sequence,
    struct,
    to_date,
    when,
    year,
)

from gridledger.functions.measures import (
    DAILY_BASIS_HOURS,
    WEEKLY_BASIS_HOURS,
    mean_power_mw,
)
from gridledger.functions.periods import day_literal, hours_in_month, month_start
from gridledger.operators.frames import append, filter_not_null
from gridledger.plans.energy import delivered_energy, history_rows, sum_by_month
from gridledger.plans.extracts import readings_by_month
from gridledger.settings import DEFAULTS, Settings
from gridledger.sources.schemas import ENTERED_AT
from gridledger.sources.tables import Source


def first_open_month(run_date: Column, close_day: int) -> Column:
    """Return the start of the run month, or of the previous month if before ``close_day``."""
    return add_months(
        month_start(run_date), -(dayofmonth(run_date) < close_day).cast("int")
    )


def drop_open_months(
    months: DataFrame, keys: Sequence[str], run_date: Column, close_day: int
) -> DataFrame:
    """Drop the months that are still open on ``run_date``.

    Only trailing months are dropped: a series that extends past the run month is left unchanged.
    """
    is_closed = col("debut_mois") < first_open_month(run_date, close_day)
    has_future_months = col("_latest") > month_start(run_date)
    return (
        _with_latest_month(months, keys)
        .filter(is_closed | has_future_months)
        .drop("_latest")
    )


def with_mean_power(months: DataFrame) -> DataFrame:
    """Add the mean power in MW over 31 days, over four weeks and over the month's actual hours."""
    return months.withColumns(
        {
            "pmoyj": mean_power_mw("energie", DAILY_BASIS_HOURS),
            "pmoyh": mean_power_mw("energie", WEEKLY_BASIS_HOURS),
            "pmoym": mean_power_mw("energie", "nombre_heures"),
        }
    )


def forward_fill_months(
    months: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Forward-fill each series by ``count`` months, recomputing only the hours in each month."""
    fill_count = when(col("debut_mois") == col("_latest"), count).otherwise(0)
    month = add_months("debut_mois", "_ahead")
    is_filled = col("_ahead") > 0
    hours = when(is_filled, hours_in_month(month)).otherwise(col("nombre_heures"))
    return (
        _with_latest_month(months, keys)
        .withColumn("_ahead", explode(sequence(lit(0), fill_count)))
        .withColumns(
            {"debut_mois": month, "nombre_heures": hours, "carried_forward": is_filled}
        )
        .drop("_latest", "_ahead")
    )


def with_year_to_date(months: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add year-to-date energy, hours and mean power."""
    ytd_window = Window.partitionBy(*keys, year("debut_mois")).orderBy("debut_mois")
    return months.withColumns(
        {
            "energie_cumul": F.sum("energie").over(ytd_window),
            "nbh_cumul": F.sum("nombre_heures").over(ytd_window),
        }
    ).withColumn("pmoya", mean_power_mw("energie_cumul", "nbh_cumul"))


def power_series(
    energy: DataFrame, keys: Sequence[str], run_date: Column, settings: Settings
) -> DataFrame:
    """Build a monthly power series per ``keys`` from the ``date_mois`` and ``energie`` columns."""
    closed_months = drop_open_months(
        sum_by_month(energy, keys), keys, run_date, settings.close_day
    )
    filled = forward_fill_months(
        with_mean_power(closed_months), keys, settings.carried_months
    )
    return with_year_to_date(filled, keys).selectExpr(
        *keys,
        "year(debut_mois) AS annee",
        "month(debut_mois) AS mois",
        "energie",
        "nombre_heures",
        "energie_cumul",
        "nbh_cumul",
        "pmoyj",
        "pmoyh",
        "pmoym",
        "pmoya",
        "carried_forward",
    )


def monthly_power(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute grid-wide monthly mean power, with year-to-date totals and forward-filled months."""
    energy = delivered_energy(spark, source, settings)
    return power_series(energy, [], day_literal(settings.run_date), settings).drop(
        "carried_forward"
    )


def feeder_monthly_power(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a monthly power series per feeder, each trimmed and forward-filled independently."""
    energy = filter_not_null(delivered_energy(spark, source, settings), "depart")
    return power_series(
        energy, ["depart"], day_literal(settings.run_date), settings
    ).drop("carried_forward")


def monthly_power_replay(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Recompute the power series as of each run date, excluding readings not yet entered.

    ``run_dates`` defaults to each closing day of the previous year and the day before it. Inputs
    are scanned once and pre-aggregated by month and entry date before exploding by run date.
    """
    if run_dates is None:
        close_dates = [
            date(settings.run_date.year - 1, m, settings.close_day)
            for m in range(1, 13)
        ]
        run_dates = [
            day - timedelta(days=offset) for day in close_dates for offset in (1, 0)
        ]
    energy_by_entry_date = (
        append(
            history_rows(spark, source, settings),
            readings_by_month(spark, source, settings, keep=[ENTERED_AT]),
        )
        .groupBy(
            month_start("date_mois").alias("date_mois"),
            to_date(ENTERED_AT).alias("entered"),
        )
        .agg(F.sum("energie").alias("energie"))
    )
    run_date_col = explode(array(*map(day_literal, sorted(set(run_dates)))))
    snapshots = energy_by_entry_date.withColumn("run_date", run_date_col).filter(
        "entered IS NULL OR entered < run_date"
    )
    return power_series(snapshots, ["run_date"], col("run_date"), settings)


def _with_latest_month(months: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest_month = F.max("debut_mois")
    if keys:
        return months.withColumn(
            "_latest", latest_month.over(Window.partitionBy(*keys))
        )
    aggregated = months.agg(
        collect_list(struct("*")).alias("_months"), latest_month.alias("_latest")
    )
    return aggregated.select(inline("_months"), "_latest")
