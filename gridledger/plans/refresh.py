"""Full refresh of the four warehouse tables from the nine input tables."""

import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from gridledger.functions.columns import quoted
from gridledger.functions.periods import day_literal, month_start
from gridledger.operators.frames import append, literal_table
from gridledger.parallel import run_in_parallel
from gridledger.plans.energy import history_rows
from gridledger.plans.events import build_events_with_calendar
from gridledger.plans.extracts import (
    extract_incidents,
    extract_manoeuvres,
    readings_by_month,
)
from gridledger.plans.lookups import objective_targets, structure_dimension
from gridledger.plans.outages import (
    DISPLAY_HEADERS,
    with_outage_metrics,
    to_display_headers,
    with_segments,
)
from gridledger.plans.power import power_series
from gridledger.settings import DEFAULTS, Settings
from gridledger.sinks.destination import Destination, StagedTable
from gridledger.sinks.warehouse import Warehouse
from gridledger.sources.schemas import POWER, REFRESH_INPUTS, START
from gridledger.sources.tables import ColumnError, Source, validate_inputs

log = logging.getLogger(__name__)

# The published tables in commit order, each with the column summed for its control total.
OUTAGE_TABLE = "data"
MANOEUVRE_TABLE = "db_man_htb_hta_2"
INCIDENT_TABLE = "db_inci_htb"
READING_TABLE = "db_tcel_hta"
CONTROL_COLUMNS = {
    OUTAGE_TABLE: "end_mwh_2",
    MANOEUVRE_TABLE: POWER,
    INCIDENT_TABLE: POWER,
    READING_TABLE: "energie",
}
# Same as CONTROL_COLUMNS, but the outage table is measured in outage minutes instead of MWh.
REPORTED_COLUMNS = CONTROL_COLUMNS | {OUTAGE_TABLE: DISPLAY_HEADERS["tmc_mm_pmoyh"]}


class RefreshError(RuntimeError):
    """Raised when the refresh fails on ``table``; ``replaced`` lists tables already committed."""

    def __init__(self, table: str, replaced: list[str]):
        super().__init__(
            f"Could not replace {table}; already replaced: {', '.join(replaced) or 'none'}. "
            "Every table is whole, and the refresh can simply be started again."
        )
        self.table = table
        self.replaced = replaced


def full_refresh(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    destination: Destination | None = None,
) -> DataFrame:
    """Rebuild the four warehouse tables from the nine inputs and return a summary of each.

    All four are staged before the first commit, so invalid input fails the run without changing
    the existing tables. Runs are stateless and safe to retry after any failure. If no destination
    is given, tables are published to a trial warehouse in the scratch directory.
    """
    destination = destination or Warehouse.trial(spark)
    validate_inputs(spark, source, REFRESH_INPUTS)
    replaced = commit_all(
        destination, _stage_tables(spark, source, settings, destination)
    )
    table_stats = run_in_parallel(spark, destination.read_back, replaced)
    return literal_table(
        spark,
        [
            (name, order, *counts)
            for order, (name, *counts) in enumerate(table_stats, 1)
        ],
        "table_name string, write_order int, row_count long, column_count int, preview_count int",
    )


def validate_and_refresh(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    destination: Destination | None = None,
) -> DataFrame:
    """Run the refresh if the input batch passes schema validation, and report the outcome.

    Returns one row per table with the ``accepted`` flag, any missing or mistyped columns in
    ``faults``, and the current control totals. A rejected batch leaves all tables unchanged.
    """
    destination, schema_errors = destination or Warehouse.trial(spark), None
    try:
        full_refresh(spark, source, settings, destination)
    except ColumnError as error:
        log.error("Delivery refused: %s", error)
        schema_errors = ",".join(sorted(error.faults))
    totals = control_totals(destination, REPORTED_COLUMNS).collect()
    return literal_table(
        spark,
        [
            (name, schema_errors is None, schema_errors, *metrics)
            for name, *metrics in totals
        ],
        "table_name string, accepted boolean, faults string, row_count long, total double",
    )


def control_totals(
    destination: Destination, columns: Mapping[str, str] = CONTROL_COLUMNS
) -> DataFrame:
    """Return each table's row count and control total, for reconciliation between runs.

    Both are null for a table that has never been published.
    """

    def compute_totals(name: str) -> DataFrame:
        if not destination.exists(name):
            schema = "table_name string, row_count long, total double"
            return literal_table(destination.spark, [(name, None, None)], schema)
        df = destination.read(name)
        return df.select(
            lit(name).alias("table_name"), *_control_aggregates(columns[name])
        )

    return append(*map(compute_totals, columns))


def monthly_totals(destination: Destination) -> DataFrame:
    """Return monthly row counts and ``REPORTED_COLUMNS`` totals for each published table."""

    def compute_totals(name: str) -> DataFrame:
        month = month_start("date_mois" if name == READING_TABLE else START).alias(
            "debut_mois"
        )
        grouped = destination.read(name).groupBy(lit(name).alias("table_name"), month)
        return grouped.agg(*_control_aggregates(REPORTED_COLUMNS[name]))

    return append(*map(compute_totals, REPORTED_COLUMNS))


def stage_all(
    destination: Destination, tables: Mapping[str, DataFrame]
) -> list[StagedTable]:
    """Stage tables in parallel. A failure raises ``RefreshError`` and publishes nothing."""

    def stage_table(name: str) -> StagedTable:
        with _wrap_refresh_errors(name, replaced=[]):
            return destination.draft(name, tables[name])

    return run_in_parallel(destination.spark, stage_table, tables)


def commit_all(
    destination: Destination, staged_tables: Iterable[StagedTable]
) -> list[str]:
    """Commit staged tables in order and return their names. Fails fast with ``RefreshError``."""
    replaced: list[str] = []
    for staged_table in staged_tables:
        with _wrap_refresh_errors(staged_table.name, replaced):
            destination.commit(staged_table)
        replaced.append(staged_table.name)
    return replaced


def _control_aggregates(column: str) -> list[Column]:
    return [count("*").alias("row_count"), F.sum(quoted(column)).alias("total")]


def _stage_tables(
    spark: SparkSession, source: Source, settings: Settings, destination: Destination
) -> list[StagedTable]:
    """Stage the extracts, then build and stage the outage table from them.

    Each operational source is therefore read once, and all tables reflect the same snapshot of it.
    """
    extracts = {
        MANOEUVRE_TABLE: extract_manoeuvres(spark, source, settings),
        INCIDENT_TABLE: extract_incidents(spark, source, settings),
        READING_TABLE: readings_by_month(spark, source, settings),
    }
    manoeuvres, incidents, readings = stage_all(destination, extracts)

    energy = append(history_rows(spark, source, settings), readings.rows)
    metrics = with_outage_metrics(
        build_events_with_calendar(incidents.rows, manoeuvres.rows, settings),
        objective_targets(spark, source),
        power_series(energy, [], day_literal(settings.run_date), settings),
    )
    outages = to_display_headers(
        with_segments(metrics, structure_dimension(spark, source))
    )
    return [
        *stage_all(destination, {OUTAGE_TABLE: outages}),
        manoeuvres,
        incidents,
        readings,
    ]


@contextmanager
def _wrap_refresh_errors(table: str, replaced: list[str]) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise RefreshError(table, replaced) from error
