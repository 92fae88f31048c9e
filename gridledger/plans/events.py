"""Clean incidents and manoeuvres and combine them into one events table.

Deduplication runs before names are trimmed, so rows that differ only in surrounding whitespace are
both kept. The sources' unserved energy is unreliable and is recomputed from power and duration.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, month, to_date

from gridledger.functions import periods
from gridledger.functions.clock import time_of_day
from gridledger.functions.measures import counted_kwh, outage_seconds, unserved_kwh
from gridledger.functions.text import strip
from gridledger.operators.date_dimension import with_calendar
from gridledger.operators.frames import append, deduplicate_rows, filter_not_null
from gridledger.plans.extracts import extract_incidents, extract_manoeuvres
from gridledger.scratch import materialize
from gridledger.settings import DEFAULTS, Settings
from gridledger.sources.schemas import ASSET, END, POWER, START, SUBSTATION
from gridledger.sources.tables import Source

# Values of ``typologie``. Spelling and case must match the dashboard filters.
INCIDENT = "incident"
MANOEUVRE = "Manoeuvre"

# Events with a null in these columns cannot be attributed to a responsible party and are dropped.
INCIDENT_REQUIRED_COLUMNS = ("imputation",)
MANOEUVRE_REQUIRED_COLUMNS = ("imputation", "resp_end")


def incident_events(
    extract_df: DataFrame, settings: Settings, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert the incident extract to events, dropping rows with a null required column."""
    return _with_event_metrics(
        filter_not_null(extract_df, *INCIDENT_REQUIRED_COLUMNS), INCIDENT, settings
    ).selectExpr(
        START,
        "duree_incident AS duree",
        "imputation",
        "poste_source AS poste",
        "ouvrage",
        "end_kwh",
        "end_kwh_2",
        "respo",
        POWER,
        "cause AS cause_incident",
        "signalisation",
        "date",
        "heure",
        "typologie",
        *keep,
    )


def manoeuvre_events(
    extract_df: DataFrame, settings: Settings, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert the manoeuvre extract to events, dropping rows with a null required column."""
    return _with_event_metrics(
        filter_not_null(extract_df, *MANOEUVRE_REQUIRED_COLUMNS), MANOEUVRE, settings
    ).selectExpr(
        START,
        "_seconds / 60 AS duree",
        "imputation",
        "end_kwh",
        "end_kwh_2",
        POWER,
        "nature AS nature_manoeuvre",
        f"{ASSET} AS ouvrage",
        f"{SUBSTATION} AS poste",
        "date",
        "heure",
        "typologie",
        *keep,
    )


def combine_events(incidents_df: DataFrame, manoeuvres_df: DataFrame) -> DataFrame:
    """Union incident and manoeuvre events, filling missing columns with null."""
    return append(
        incidents_df,
        manoeuvres_df.withColumn("nature_manoeuvre", strip("nature_manoeuvre")),
    )


def clean_events(
    incidents_df: DataFrame, manoeuvres_df: DataFrame, settings: Settings
) -> DataFrame:
    """Deduplicate both extracts, batch or streaming, and combine them into events."""
    return combine_events(
        incident_events(deduplicate_rows(incidents_df), settings),
        manoeuvre_events(deduplicate_rows(manoeuvres_df), settings),
    )


def event_days(incidents_df: DataFrame, manoeuvres_df: DataFrame) -> DataFrame:
    """Select each event's ``date`` directly from the extracts, skipping deduplication."""
    return append(
        filter_not_null(incidents_df, *INCIDENT_REQUIRED_COLUMNS).select(
            to_date(START).alias("date")
        ),
        filter_not_null(manoeuvres_df, *MANOEUVRE_REQUIRED_COLUMNS).select(
            to_date(START).alias("date")
        ),
    )


def describe_event_day(day: Column, first_day: Column) -> dict[str, Column]:
    """Build the outage calendar columns. The week index counts from the first event's week."""
    year = F.year(day)
    week_start = periods.week_start(day)
    return {
        "annee": year,
        "debut_semaine": week_start,
        "debut_mois": periods.month_start(day),
        "annee_mois": periods.year_month(day, ""),
        "mois": periods.year_month(day),
        "mois_mmm": periods.month_name(day),
        "num_mois": month(day),
        "mois_mmm_aa": periods.month_label(day),
        "numsem_iso": periods.iso_week(day),
        "annee_iso": year,
        "rg_semaine": periods.week_index(week_start, periods.week_start(first_day)),
        "semaine": periods.week_label(day),
        "yearstart": periods.year_start(day),
        "yearstartday": periods.year_start_weekday(day),
        "semaine_full": periods.year_week_label(day),
    }


def build_events_with_calendar(
    incidents_df: DataFrame, manoeuvres_df: DataFrame, settings: Settings
) -> DataFrame:
    """Build events with calendar columns from the materialized extracts, scanning each twice."""
    events_df = clean_events(incidents_df, manoeuvres_df, settings)
    return with_calendar(
        events_df, event_days(incidents_df, manoeuvres_df), describe_event_day
    )


def with_event_calendar(events_df: DataFrame) -> DataFrame:
    """Add the calendar columns to materialized events. The input is scanned twice."""
    return with_calendar(events_df, events_df.select("date"), describe_event_day)


def clean_incidents(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return decoded, deduplicated incidents with unserved energy recomputed."""
    return incident_events(
        deduplicate_rows(extract_incidents(spark, source, settings)), settings
    )


def clean_manoeuvres(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return deduplicated switching operations with unserved energy recomputed."""
    return manoeuvre_events(
        deduplicate_rows(extract_manoeuvres(spark, source, settings)), settings
    )


def all_events(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the union of cleaned incidents and manoeuvres."""
    return clean_events(*event_extracts(spark, source, settings), settings)


def event_calendar(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all cleaned events with their week, month and year columns."""
    return with_event_calendar(materialize(all_events(spark, source, settings)))


def event_extracts(
    spark: SparkSession, source: Source, settings: Settings, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the incident and manoeuvre extracts."""
    return (
        extract_incidents(spark, source, settings, keep),
        extract_manoeuvres(spark, source, settings, keep),
    )


def _with_event_metrics(
    df: DataFrame, event_type: str, settings: Settings
) -> DataFrame:
    unserved_energy = unserved_kwh(POWER, "_seconds")
    return df.withColumn("_seconds", outage_seconds(START, END)).withColumns(
        {
            "imputation": strip("imputation"),
            "end_kwh": unserved_energy,
            "end_kwh_2": counted_kwh(
                unserved_energy, "_seconds", settings.short_outage_minutes
            ),
            "date": to_date(START),
            "heure": time_of_day(START),
            "typologie": lit(event_type),
        }
    )
