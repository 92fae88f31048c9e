"""Streaming aggregations of meter readings into monthly energy totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    expr,
    lit,
    when,
    year,
)

from gridledger.functions.clock import day_start
from gridledger.functions.columns import total
from gridledger.functions.measures import mean_power_mw
from gridledger.functions.periods import hours_in_month, month_start
from gridledger.operators.frames import scalar_aggregate
from gridledger.plans.extracts import readings_by_month, recent_readings
from gridledger.settings import Settings
from gridledger.sinks.warehouse import Warehouse
from gridledger.sources.schemas import ENTERED_AT
from gridledger.sources.tables import Source
from gridledger.streaming.runner import StreamRunner

ENERGY_TABLE = "live_substation_energy"
CLOSE_TABLE = "live_month_close"
LATE_TABLE = "late_readings"


def start_monthly_energy(
    spark: SparkSession, source: Source, settings: Settings, runner: StreamRunner
) -> None:
    """Maintain monthly energy and mean power per substation."""
    totals = (
        readings_by_month(spark, source, settings)
        .groupBy("poste_source", "date_mois")
        .agg(
            count("*").alias("readings"),
            total("energie").alias("energie"),
            mean_power_mw(F.sum("energie"), hours_in_month("date_mois")).alias("pmoym"),
        )
        .withColumn("annee", year("date_mois"))
    )
    runner.upsert(totals, ENERGY_TABLE, "annee", ["poste_source", "date_mois"])


def read_monthly_energy(warehouse: Warehouse) -> DataFrame:
    """Return the current reading count, kWh and mean MW per substation and month."""
    totals = warehouse.read(ENERGY_TABLE)
    return totals.select("poste_source", "date_mois", "readings", "energie", "pmoym")


def start_month_close(
    spark: SparkSession, source: Source, settings: Settings, runner: StreamRunner
) -> None:
    """Close each month on its closing day, and route late readings to a separate table.

    Lateness is based on entry time rather than processing time, so replays are deterministic.
    """
    closes_at = day_start(date_add(add_months("date_mois", 1), settings.close_day - 1))
    readings = (
        recent_readings(spark, source, settings)
        .withColumn("date_mois", month_start("date_releve"))
        .withColumn("closes_at", closes_at)
    )
    is_late = expr(f"({ENTERED_AT} >= closes_at) IS TRUE")

    def build_aggregates(prefix: str, condition: Column) -> list[Column]:
        kwh = total(when(condition, col("energie_livree")))
        return [count_if(condition).alias(f"{prefix}_rows"), kwh.alias(f"{prefix}_kwh")]

    totals = (
        readings.groupBy(col("libelle_direction").alias("dr"), "date_mois", "closes_at")
        .agg(
            *build_aggregates("on_time", ~is_late),
            *build_aggregates("late", is_late),
            F.max(ENTERED_AT).alias("last_entry"),
        )
        .withColumn("annee", year("date_mois"))
    )
    runner.upsert(totals, CLOSE_TABLE, "annee", ["dr", "date_mois"])
    runner.append(readings.filter(is_late), LATE_TABLE)


def read_month_close(warehouse: Warehouse) -> DataFrame:
    """Return on-time and late reading totals per directorate and month.

    A month is closed once the latest entry time across all readings reaches its closing time.
    """
    totals = warehouse.read(CLOSE_TABLE)
    is_closed = coalesce(
        scalar_aggregate(totals, F.max("last_entry")) >= col("closes_at"), lit(False)
    )
    return totals.withColumn("closed", is_closed).drop(
        "closes_at", "last_entry", "annee"
    )
