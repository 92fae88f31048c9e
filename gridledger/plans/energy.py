"""Delivered energy from the manually maintained monthly history and later daily meter readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, month, try_divide, year

from gridledger.functions import periods
from gridledger.functions.columns import coalesce_zero, total
from gridledger.functions.measures import metered_hours
from gridledger.operators.date_dimension import with_calendar
from gridledger.operators.frames import append
from gridledger.plans.extracts import readings_by_month
from gridledger.settings import DEFAULTS, Settings
from gridledger.sources.tables import Source, read_table


def read_deduplicated_history(spark: SparkSession, source: Source) -> DataFrame:
    """Read the full energy history and deduplicate it on all columns, including the remark."""
    return read_table(spark, source, "energy_history").distinct()


def history_rows(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the history for the reporting years, with the schema of ``readings_by_month``."""
    return (
        read_deduplicated_history(spark, source)
        .filter(periods.in_or_after_year("date_mois", settings.first_year))
        .selectExpr(
            "date_mois", "energie", "depart", "poste_source", "year(date_mois) AS annee"
        )
    )


def delivered_energy(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union the history and meter readings, keeping rows from both where they overlap."""
    return append(
        history_rows(spark, source, settings),
        readings_by_month(spark, source, settings),
    )


def describe_energy_day(day: Column, first_day: Column) -> dict[str, Column]:
    """Build the energy calendar columns. The week index counts 7-day periods from ``first_day``."""
    return {
        "debut_mois": periods.month_start(day),
        "numsem_iso": periods.iso_week(day),
        "annee_iso": year(day),
        "mois_mmm": periods.month_name(day),
        "mois_mmm_aa": periods.month_label(day),
        "rg_semaine": periods.week_index(day, first_day),
        "num_sem": periods.year_week_label(day),
        "num_mois": month(day),
        "mois": periods.year_month(day),
    }


def energy_readings(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return history rows and readings with the calendar columns that dashboards filter on."""
    history_df = read_table(spark, source, "energy_history")
    dates_df = append(
        history_df.filter(
            periods.in_or_after_year("date_mois", settings.first_year)
        ).select("date_mois"),
        readings_by_month(spark, source, settings).select("date_mois"),
    )
    return with_calendar(
        delivered_energy(spark, source, settings), dates_df, describe_energy_day
    )


def sum_by_month(energy_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum ``energie`` by ``keys`` and ``debut_mois``, and add ``nombre_heures``.

    Both measures are 0 for a month in which every ``energie`` is null.
    """
    by_month = energy_df.groupBy(
        *keys, periods.month_start("date_mois").alias("debut_mois")
    )
    return by_month.agg(F.sum("energie").alias("energie")).withColumns(
        {
            "energie": coalesce_zero("energie"),
            "nombre_heures": metered_hours("debut_mois", "energie"),
        }
    )


def monthly_energy(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return grid-wide delivered kWh and metered hours per month."""
    return sum_by_month(delivered_energy(spark, source, settings)).select(
        year("debut_mois").alias("annee"),
        month("debut_mois").alias("mois"),
        periods.month_label("debut_mois").alias("mois_mmm_aa"),
        "energie",
        "nombre_heures",
    )


def energy_by_month_label(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return grid-wide delivered kWh per month label, such as ``Jan-25``."""
    monthly_df = monthly_energy(spark, source, settings)
    return monthly_df.groupBy("mois_mmm_aa").agg(total("energie").alias("energie_mois"))


def readings_with_month_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the month's grid-wide energy and mean power in kW to each history row and reading."""
    energy_df = delivered_energy(spark, source, settings)
    label_window = Window.partitionBy(periods.month_label("debut_mois"))
    totals_df = sum_by_month(energy_df).select(
        "debut_mois", F.sum("energie").over(label_window).alias("energie_mois")
    )
    hours = metered_hours("date_mois", "energie")
    return (
        energy_df.withColumn("debut_mois", periods.month_start("date_mois"))
        # Safe to broadcast: the totals have 12 rows per year regardless of grid size.
        .join(broadcast(totals_df), "debut_mois").select(
            "date_mois",
            "energie",
            "depart",
            "poste_source",
            hours.alias("nombre_heures"),
            "energie_mois",
            try_divide("energie_mois", hours).alias("pmoym"),
        )
    )


def feeder_month_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the full history's ``energie`` by feeder and ``debut_mois``; all-null sums stay null."""
    return (
        read_deduplicated_history(spark, source)
        .filter("depart IS NOT NULL AND date_mois IS NOT NULL")
        .groupBy("depart", periods.month_start("date_mois").alias("debut_mois"))
        .agg(F.sum("energie").alias("energie"))
    )
