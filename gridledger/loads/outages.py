"""Incremental load of the outage table that overwrites only the affected month partitions.

A month's rows depend on its events, its row in the power series, the lookup tables and the week of
the earliest event overall. Each run saves this state per month with the table, and the next run
compares against it to detect changes. The driver holds only a few values per calendar month.
"""

import json
import math
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from gridledger.functions.columns import quoted
from gridledger.functions.periods import day_literal, in_months, month_start, week_start
from gridledger.loads.progress import LoadProgress, digest, find_changes
from gridledger.operators.date_dimension import with_calendar
from gridledger.operators.frames import append, literal_table
from gridledger.parallel import run_in_parallel
from gridledger.plans.energy import history_rows
from gridledger.plans.events import all_events, describe_event_day
from gridledger.plans.extracts import readings_by_month
from gridledger.plans.lookups import objective_targets, structure_dimension
from gridledger.plans.outages import POWER_COLUMNS, with_outage_metrics, with_segments
from gridledger.plans.power import power_series
from gridledger.scratch import materialize
from gridledger.settings import DEFAULTS, Settings
from gridledger.sinks.partitioned import PartitionedTable
from gridledger.sinks.warehouse import Warehouse
from gridledger.sources.schemas import (
    EVENT_INPUTS,
    LARGE_INPUTS,
    REFRESH_INPUTS,
    START,
    TIME_COLUMNS,
)
from gridledger.sources.tables import Source, validate_inputs, read_table

OUTAGES_TABLE = "outages_by_month"

# Relative tolerance for floating-point differences caused by summation order.
_FLOAT_TOLERANCE = 1e-12


def update_outage_table(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Incrementally update the outage table and return the months that were rewritten.

    Reads only recently entered events and readings, plus the months they affect. Set ``rebuild``
    to rewrite every month and pick up deleted or backdated rows.
    """
    validate_inputs(spark, source, REFRESH_INPUTS)
    table = PartitionedTable(
        warehouse or Warehouse.trial(spark), OUTAGES_TABLE, "debut_mois"
    )
    old_state, new_state = table.notes(), {
        "rules": _fingerprint_dependencies(spark, source, settings)
    }
    stored_months = set(map(date.fromisoformat, table.partitions()))
    affected_months: set[date] = set()
    if rebuild or old_state["rules"] != new_state["rules"]:
        old_state.clear()
        affected_months |= stored_months

    def find_input_changes(name: str) -> LoadProgress:
        year = settings.first_year if name in EVENT_INPUTS else settings.first_live_year
        df = read_table(spark, source, name, year)
        month_col = month_start(TIME_COLUMNS[name])
        return find_changes(df, month_col, old_state[name], settings.run_date)

    tracked_inputs = ["meter_readings", *EVENT_INPUTS]
    progress = dict(
        zip(tracked_inputs, run_in_parallel(spark, find_input_changes, tracked_inputs))
    )
    new_state |= {
        name: input_progress.notes for name, input_progress in progress.items()
    }
    affected_months = affected_months.union(
        *(progress[name].months for name in EVENT_INPUTS)
    )

    new_state["kwh"] = _refresh_metered_energy(
        spark, source, settings, old_state["kwh"], progress["meter_readings"].months
    )
    power = _build_power_series(spark, source, settings, new_state["kwh"])
    new_state["power"], repriced_months = _find_repriced_months(
        old_state["power"], power
    )
    affected_months |= repriced_months & stored_months

    events = materialize(
        all_events(spark, source, settings).filter(in_months(START, affected_months))
    )
    first_weeks = events.groupBy(month_start("date")).agg(week_start(F.min("date")))
    new_state["first_week"] = _update_monthly_state(
        old_state["first_week"], affected_months, first_weeks
    )
    old_first_week, new_first_week = (
        min(state["first_week"].values(), default=None)
        for state in (old_state, new_state)
    )
    if new_first_week != old_first_week and not stored_months <= affected_months:
        remaining_events = all_events(spark, source, settings).filter(
            in_months(START, stored_months - affected_months)
        )
        events, affected_months = (
            append(events, materialize(remaining_events)),
            affected_months | stored_months,
        )

    first_day = lit(new_first_week).cast("date")
    enriched_events = with_calendar(
        events, events.select("date"), lambda day, _: describe_event_day(day, first_day)
    )
    outages = with_outage_metrics(
        enriched_events, objective_targets(spark, source), power
    )
    table.replace_partitions(
        with_segments(outages, structure_dimension(spark, source)), affected_months
    )
    table.set_notes(new_state)
    return literal_table(
        spark, [(month,) for month in sorted(affected_months)], "debut_mois date"
    )


def _fingerprint_dependencies(
    spark: SparkSession, source: Source, settings: Settings
) -> dict[str, str]:
    """Fingerprint the lookups and settings that all months depend on, excluding the run date."""
    lookups = {
        name: read_table(spark, source, name)
        for name in REFRESH_INPUTS
        if name not in LARGE_INPUTS
    }
    digests = append(
        *(
            df.select(lit(name), digest(*map(quoted, df.columns))).toDF(
                "name", "digest"
            )
            for name, df in lookups.items()
        )
    )
    dependencies = {**dict(digests.collect()), **vars(settings)}
    return {
        name: str(value) for name, value in dependencies.items() if name != "run_date"
    }


def _update_monthly_state(
    state: Mapping[str, str], months: Collection[date], updates: DataFrame
) -> dict[str, str]:
    """Return ``state`` with the entries for ``months`` replaced by (month, value) ``updates``."""
    unchanged = {
        key: value
        for key, value in state.items()
        if date.fromisoformat(key) not in months
    }
    return unchanged | {str(month): str(value) for month, value in updates.collect()}


def _refresh_metered_energy(
    spark: SparkSession,
    source: Source,
    settings: Settings,
    state: Mapping[str, str],
    months: Collection[date],
) -> dict[str, str]:
    """Return monthly kWh totals with ``months`` recomputed, using NaN if all readings are null."""
    readings = readings_by_month(spark, source, settings, keep=["date_releve"])
    by_month = readings.filter(in_months("date_releve", months)).groupBy("date_mois")
    return _update_monthly_state(
        state, months, by_month.agg(coalesce(F.sum("energie"), lit(math.nan)))
    )


def _build_power_series(
    spark: SparkSession,
    source: Source,
    settings: Settings,
    kwh_by_month: Mapping[str, str],
) -> DataFrame:
    totals = [
        (date.fromisoformat(month), float(kwh)) for month, kwh in kwh_by_month.items()
    ]
    metered_energy = literal_table(
        spark, totals, "date_mois date, energie double"
    ).replace(math.nan, None)
    energy = append(history_rows(spark, source, settings), metered_energy)
    return materialize(
        power_series(energy, [], day_literal(settings.run_date), settings)
    )


def _find_repriced_months(
    state: Mapping[str, str], power: DataFrame
) -> tuple[dict, set[date]]:
    """Return the power values used to price each month, and the months whose values changed."""
    new_state, changed_months = {}, set(state)
    for month, *values in power.selectExpr(
        "make_date(annee, mois, 1)", *POWER_COLUMNS
    ).collect():
        stored_json = state.get(str(month))
        if stored_json and all(map(_is_close, json.loads(stored_json), values)):
            changed_months.remove(str(month))
            new_state[str(month)] = stored_json
        else:
            changed_months.add(str(month))
            new_state[str(month)] = json.dumps(values)
    return new_state, set(map(date.fromisoformat, changed_months))


def _is_close(one: float | None, other: float | None) -> bool:
    if one is None or other is None:
        return one is other
    return math.isclose(one, other, rel_tol=_FLOAT_TOLERANCE)
