"""Steps that filter and join rows, and select and rename columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators.frames import (
    drop_duplicate_columns,
    lowercase_column_names,
    filter_not_null,
)
from gridledger.plans.energy import energy_readings
from gridledger.plans.events import (
    MANOEUVRE_REQUIRED_COLUMNS,
    all_events,
    event_calendar,
    event_days,
    event_extracts,
)
from gridledger.plans.extracts import extract_manoeuvres
from gridledger.plans.lookups import objective_targets, structure_dimension
from gridledger.plans.outages import (
    outage_table,
    with_power,
    with_segments,
    with_targets,
)
from gridledger.plans.power import monthly_power
from gridledger.plans.publish import incident_extract
from gridledger.settings import DEFAULTS, Settings
from gridledger.sinks.destination import PREVIEW_ROWS
from gridledger.sources.schemas import START
from gridledger.sources.tables import Source, read_table


def accountable_manoeuvres(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the extracted manoeuvres with a non-null unit and responsible team."""
    return filter_not_null(
        extract_manoeuvres(spark, source, settings), *MANOEUVRE_REQUIRED_COLUMNS
    )


def incidents_with_origin(spark: SparkSession, source: Source) -> DataFrame:
    """Join raw incidents to their origin labels, dropping the duplicate join key."""
    incidents, origins = (
        read_table(spark, source, name) for name in ("incidents", "origin_codes")
    )
    join_condition = incidents["code_origine_bcc"] == origins["code_origine_bcc"]
    return drop_duplicate_columns(incidents.join(origins, join_condition))


def event_kinds(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each cleaned event's type: incident or manoeuvre."""
    return all_events(spark, source, settings).select("ouvrage", START, "typologie")


def first_event_day(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the date of the earliest cleaned event, which defines week 1."""
    days = event_days(*event_extracts(spark, source, settings))
    return days.agg(F.min("date").alias("first_day"))


def event_week_index(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sequential week index of each event."""
    events = event_calendar(spark, source, settings)
    return events.select("ouvrage", "date", "debut_semaine", "rg_semaine")


def energy_week_index(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sequential week index of each history row and reading."""
    return energy_readings(spark, source, settings).select(
        "depart", "date_mois", "rg_semaine"
    )


def events_with_targets(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Inner join events to targets by month, producing one row per match."""
    return with_targets(
        event_calendar(spark, source, settings), objective_targets(spark, source)
    )


def events_with_power(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left join events to monthly energy and mean power."""
    events = event_calendar(spark, source, settings)
    return with_power(events, monthly_power(spark, source, settings))


def events_with_segments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Inner join events to segments by unit, producing one row per match."""
    return with_segments(
        all_events(spark, source, settings), structure_dimension(spark, source)
    )


def outages_in_lower_case(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the outage table as it appears in a catalog that lowercases column names."""
    return lowercase_column_names(outage_table(spark, source, settings))


def incident_preview(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the preview rows read back by a trial publish of the incident extract."""
    return incident_extract(spark, source, settings).limit(PREVIEW_ROWS)
