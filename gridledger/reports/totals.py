"""Aggregate expressions for the three outage metrics shared by most reports."""

from pyspark.sql import Column
from pyspark.sql.functions import count

from gridledger.functions.columns import total
from gridledger.functions.measures import kilo_to_mega


def outage_totals() -> list[Column]:
    """Return ``events``, ``counted_mwh`` and ``tmc_minutes`` aggregates for the outage table."""
    return [
        count("*").alias("events"),
        total("end_mwh_2").alias("counted_mwh"),
        total("tmc_mm_pmoyh").alias("tmc_minutes"),
    ]


def event_totals(count_alias: str = "events") -> list[Column]:
    """Return row count and ``counted_mwh`` aggregates for cleaned events, converting from kWh."""
    return [
        count("*").alias(count_alias),
        total(kilo_to_mega("end_kwh_2")).alias("counted_mwh"),
    ]
