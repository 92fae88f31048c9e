"""Unserved energy, mean power and equivalent outage time."""

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit, try_divide, when

from gridledger.functions.clock import elapsed_seconds
from gridledger.functions.columns import ColumnOrName, as_column, coalesce_zero
from gridledger.functions.periods import hours_in_month

# Nominal month lengths: 31 days for the daily mean power, four weeks for the weekly one.
DAILY_BASIS_HOURS = 744
WEEKLY_BASIS_HOURS = 672


def kilo_to_mega(value: ColumnOrName) -> Column:
    """Convert kW to MW, or kWh to MWh."""
    return as_column(value) / 1e3


def kilo_to_giga(value: ColumnOrName) -> Column:
    """Convert kWh to GWh."""
    return as_column(value) / 1e6


def outage_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the outage duration in seconds, or 0 if the outage is still open."""
    return coalesce_zero(elapsed_seconds(start, end))


def unserved_kwh(power_kw: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Return the energy in kWh that a load of ``power_kw`` would have drawn over ``seconds``."""
    return as_column(power_kw) * (as_column(seconds) / 3600)


def counted_kwh(
    energy_kwh: ColumnOrName, seconds: ColumnOrName, threshold_minutes: float
) -> Column:
    """Return the unserved energy counted against the target; 0 for outages up to the threshold."""
    return when(as_column(seconds) / 60 <= threshold_minutes, 0.0).otherwise(
        as_column(energy_kwh)
    )


def metered_hours(day: ColumnOrName, energy: ColumnOrName) -> Column:
    """Return the hours in the metered month, or 0 if ``energy`` is null."""
    return when(isnotnull(energy), hours_in_month(day)).otherwise(0)


def mean_power_mw(energy_kwh: ColumnOrName, hours: ColumnOrName | int) -> Column:
    """Return the mean power in MW over ``hours``, or null if ``hours`` is zero."""
    return kilo_to_mega(
        try_divide(energy_kwh, lit(hours) if isinstance(hours, int) else hours)
    )


def equivalent_hours(unserved_mwh: ColumnOrName, power_mw: ColumnOrName) -> Column:
    """Convert unserved energy to hours of total blackout; null if power is zero or null."""
    return try_divide(unserved_mwh, power_mw)
