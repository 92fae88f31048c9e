"""Steps that compute row-level derived columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import add_months, get, month, to_date, year

from gridledger.functions import clock, measures, periods, text
from gridledger.plans.energy import delivered_energy
from gridledger.plans.extracts import readings_by_month
from gridledger.plans.outages import outage_metrics
from gridledger.settings import DEFAULTS, Settings
from gridledger.sources.schemas import ASSET, END, POWER, START
from gridledger.sources.tables import Source, read_events, read_table
from gridledger.sources.workbooks import (
    TEXT_DATE_FORMAT,
    parse_cell_date,
    parse_workbooks,
)
from gridledger.steps.tables import events_with_targets


def stripped_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return each event's raw unit and the trimmed value used as the hierarchy join key."""
    return read_events(spark, source, "imputation").withColumn(
        "stripped", text.strip("imputation")
    )


def trimmed_teams(spark: SparkSession, source: Source) -> DataFrame:
    """Return each incident's raw responsible team and the right-trimmed value that is published."""
    incidents = read_table(spark, source, "incidents")
    return incidents.select(
        "resp_incident", text.rstrip_whitespace("resp_incident").alias("respo")
    )


def history_date_cells(
    spark: SparkSession,
    source: Source,
    pattern: str = TEXT_DATE_FORMAT,
    strict: bool = False,
) -> DataFrame:
    """Return the raw and parsed value of each date cell in the history workbooks.

    Text that does not match ``pattern`` becomes null, or fails the job if ``strict``.
    """
    files_df = read_table(spark, source, "workbooks").filter("file_kind = 'history'")
    raw_text = get("texts", 0).alias("text")
    serial = get("numbers", 0).alias("serial")
    parsed_date = parse_cell_date(raw_text, serial, pattern, strict).alias("date_mois")
    return (
        parse_workbooks(files_df)
        .filter("sheet_row > 1")
        .select("file_path", "sheet_row", raw_text, serial, parsed_date)
    )


def start_day_and_time(spark: SparkSession, source: Source) -> DataFrame:
    """Split each event's start timestamp into date and time of day."""
    return _read_event_starts(
        spark, source, date=to_date(START), heure=clock.time_of_day(START)
    )


def start_year_and_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return the calendar year and month number of each event."""
    return _read_event_starts(spark, source, annee=year(START), num_mois=month(START))


def start_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first day of each event's week, month and year."""
    return _read_event_starts(
        spark,
        source,
        debut_semaine=periods.week_start(START),
        debut_mois=periods.month_start(START),
        yearstart=periods.year_start(START),
    )


def start_month_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each event's month in all four label formats."""
    return _read_event_starts(
        spark,
        source,
        mois_mmm=periods.month_name(START),
        mois_mmm_aa=periods.month_label(START),
        mois=periods.year_month(START),
        annee_mois=periods.year_month(START, ""),
    )


def start_iso_week(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ISO week of each event."""
    return _read_event_starts(spark, source, numsem_iso=periods.iso_week(START))


def start_week_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the short and long week labels for each event."""
    short_label = periods.week_label(START)
    long_label = periods.year_week_label(START)
    return _read_event_starts(
        spark, source, semaine=short_label, semaine_full=long_label
    )


def start_year_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Return the weekday of 1 January in each event's year."""
    return _read_event_starts(
        spark, source, yearstartday=periods.year_start_weekday(START)
    )


def event_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Select the raw event columns needed to compute unserved energy."""
    return read_events(spark, source, ASSET, START, END, POWER)


def whole_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each event's duration truncated to whole minutes, as reported for incidents."""
    return event_spans(spark, source).withColumn(
        "minutes", clock.whole_minutes(START, END)
    )


def exact_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each event's duration in fractional minutes and hours."""
    return event_spans(spark, source).withColumns(
        {
            "minutes": clock.elapsed_minutes(START, END),
            "hours": clock.elapsed_hours(START, END),
        }
    )


def booked_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each event's outage duration in seconds. Open events accrue no time."""
    return event_spans(spark, source).withColumn(
        "seconds", measures.outage_seconds(START, END)
    )


def recomputed_energy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each event's unserved kWh from its power and outage duration."""
    unserved = measures.unserved_kwh(POWER, "seconds")
    return booked_durations(spark, source).withColumn("end_kwh", unserved)


def counted_energy(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each event's unserved kWh before and after applying the short-outage threshold."""
    counted = measures.counted_kwh("end_kwh", "seconds", settings.short_outage_minutes)
    return recomputed_energy(spark, source).withColumn("end_kwh_2", counted)


def reading_month_hours(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the metered hours covered by each history row and reading."""
    hours = measures.metered_hours("date_mois", "energie")
    return delivered_energy(spark, source, settings).withColumn("nombre_heures", hours)


def reading_month_neighbours(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the previous month and the next (closing) month to each reading."""
    previous_month = add_months("date_mois", -1)
    next_month = add_months("date_mois", 1)
    readings = readings_by_month(spark, source, settings)
    return readings.withColumns(
        {"previous_month": previous_month, "next_month": next_month}
    )


def reading_units(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each reading in kWh, MWh and GWh."""
    return readings_by_month(spark, source, settings).withColumns(
        {
            "mwh": measures.kilo_to_mega("energie"),
            "gwh": measures.kilo_to_giga("energie"),
        }
    )


def event_whole_targets(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each event's year-to-date target, exact and rounded half-even to whole minutes."""
    events = events_with_targets(spark, source, settings)
    return events.select("ouvrage", START, "cumul_obj_tmc", "obj_tmc")


def event_outage_time(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each event's counted energy, mean powers and five derived outage time metrics."""
    metrics = outage_metrics(spark, source, settings)
    tmc_columns = [name for name in metrics.columns if name.startswith("tmc_")]
    return metrics.select("ouvrage", START, "end_mwh_2", "pmoyh", "pmoyj", *tmc_columns)


def _read_event_starts(
    spark: SparkSession, source: Source, **derived_columns: Column
) -> DataFrame:
    return read_events(spark, source, ASSET, START).withColumns(derived_columns)
