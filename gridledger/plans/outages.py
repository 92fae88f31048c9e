"""Build the outage table: events enriched with outage metrics, targets and the unit hierarchy.

Events are joined only to lookup tables here, so they are not shuffled again after deduplication.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, year

from gridledger.functions.measures import equivalent_hours, kilo_to_giga, kilo_to_mega
from gridledger.functions.periods import month_start
from gridledger.operators.frames import join_preserving_column_order, filter_not_null
from gridledger.parallel import run_in_parallel
from gridledger.plans.events import all_events, with_event_calendar
from gridledger.plans.lookups import objective_targets, structure_dimension
from gridledger.plans.power import monthly_power
from gridledger.scratch import materialize
from gridledger.settings import DEFAULTS, Settings
from gridledger.sources.tables import Source

# Columns joined to each event from the monthly power series.
POWER_COLUMNS = ("energie", "energie_cumul", "pmoyj", "pmoyh", "pmoym", "pmoya")

# Internal column names mapped to the published outage table's headers, where they differ.
DISPLAY_HEADERS = {
    "end_mwh": "end (mwh)",
    "cause_incident": "cause incident",
    "nature_manoeuvre": "nature manoeuvre",
    "debut_semaine": "debut semaine",
    "debut_mois": "debut mois",
    "annee_mois": "annee-mois",
    "mois_mmm": "mois MMM",
    "num_mois": "NUM mois",
    "mois_mmm_aa": "mois MMM-AA",
    "numsem_iso": "NUMSEM ISO",
    "annee_iso": "annee ISO",
    "rg_semaine": "RG semaine",
    "semaine_full": "semaine FULL",
    "cumul_obj_tmc": "cumul obj tmc",
    "obj_tmc": "obj tmc",
    "energie_cumul": "energie_Cumul",
    "pmoyj": "PmoyJ",
    "pmoyh": "PmoyH",
    "pmoym": "PmoyM",
    "pmoya": "PmoyA",
    "energie_liv_gwh": "energie Liv (GWh)",
    "energie_cum_liv_gwh": "energie cum Liv (GWh)",
    "tmc_hh_pmoyh": "TMC hh (PmoyH)",
    "tmc_hh_pmoyj": "TMC hh (PmoyJ)",
    "tmc_jj_pmoyh": "TMC jj (PmoyH)",
    "tmc_mm_pmoyh": "TMC mm (PmoyH)",
    "tmc_mm_pmoyj": "TMC mm (PmoyJ)",
}


def with_targets(events: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the month's year-to-date target, dropping events whose month has no target row."""
    targets_by_month = targets.select("debut_mois", "cumul_obj_tmc", "obj_tmc")
    return join_preserving_column_order(events, targets_by_month, "debut_mois")


def with_power(events: DataFrame, power: DataFrame) -> DataFrame:
    """Add the monthly energy and mean power columns; null for months outside the series."""
    power_by_month = power.selectExpr(
        "make_date(annee, mois, 1) AS debut_mois", *POWER_COLUMNS
    )
    # Safe to broadcast: twelve rows per year, regardless of grid size.
    return join_preserving_column_order(
        events, broadcast(power_by_month), "debut_mois", "left"
    )


def with_outage_time(events: DataFrame) -> DataFrame:
    """Convert energy columns to MWh and GWh, and add the TMC in hours, days and minutes."""
    events_mwh = events.withColumns(
        {"end_kwh": kilo_to_mega("end_kwh"), "end_kwh_2": kilo_to_mega("end_kwh_2")}
    ).withColumnsRenamed({"end_kwh": "end_mwh", "end_kwh_2": "end_mwh_2"})
    weekly_basis_tmc = equivalent_hours("end_mwh_2", "pmoyh")
    daily_basis_tmc = equivalent_hours("end_mwh_2", "pmoyj")
    return events_mwh.withColumns(
        {
            "energie_liv_gwh": kilo_to_giga("energie"),
            "energie_cum_liv_gwh": kilo_to_giga("energie_cumul"),
            "tmc_hh_pmoyh": weekly_basis_tmc,
            "tmc_hh_pmoyj": daily_basis_tmc,
            "tmc_jj_pmoyh": weekly_basis_tmc / 24,
            "tmc_mm_pmoyh": weekly_basis_tmc * 60,
            "tmc_mm_pmoyj": daily_basis_tmc * 60,
        }
    )


def with_segments(events: DataFrame, structures: DataFrame) -> DataFrame:
    """Add the unit's group and segment, dropping events with no matching segment."""
    return join_preserving_column_order(
        events, filter_not_null(structures, "segment"), "imputation"
    )


def with_outage_metrics(
    events: DataFrame, targets: DataFrame, power: DataFrame
) -> DataFrame:
    """Enrich events with the monthly target, mean power and equivalent outage time."""
    return with_outage_time(with_power(with_targets(events, targets), power))


def to_display_headers(outages: DataFrame) -> DataFrame:
    """Rename the columns to the headers of the published table."""
    return outages.withColumnsRenamed(DISPLAY_HEADERS)


def from_display_headers(outages: DataFrame) -> DataFrame:
    """Rename the published table's headers back to the internal column names."""
    return outages.withColumnsRenamed(
        {header: name for name, header in DISPLAY_HEADERS.items()}
    )


def outage_metrics(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return events with their monthly target, mean power and equivalent outage time.

    Each source is read once, so a concurrent source update cannot introduce event dates that are
    missing from the calendar.
    """
    events, power = run_in_parallel(
        spark,
        lambda plan: materialize(plan(spark, source, settings)),
        [all_events, monthly_power],
    )
    return with_outage_metrics(
        with_event_calendar(events), objective_targets(spark, source), power
    )


def outage_table(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the full outage table with display headers, ready to publish."""
    metrics = outage_metrics(spark, source, settings)
    return to_display_headers(
        with_segments(metrics, structure_dimension(spark, source))
    )


def accountable_events(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return reportable events with their target and segment, without computing outage time."""
    events = all_events(spark, source, settings).withColumns(
        {"annee": year("date"), "debut_mois": month_start("date")}
    )
    events_with_targets = with_targets(events, objective_targets(spark, source))
    return with_segments(events_with_targets, structure_dimension(spark, source))


def reported_outages(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the outage table's rows without the calendar columns, which reports do not need."""
    events = accountable_events(spark, source, settings)
    return with_outage_time(with_power(events, monthly_power(spark, source, settings)))
