"""Tests for reports, checks and individual steps against hand-calculated results."""

from datetime import date, datetime

import pytest

from gridledger.jobs import batch_jobs
from tests.support import (
    assert_rows_equal,
    run_concurrently,
    to_sorted_tuples,
    write_inputs,
)
from tests.test_rules import LOOKUPS, incident

OCTOBER = date(2023, 10, 1)
MARCH = date(2025, 3, 1)

# October has a mean power of 1 MW over four weeks, so a 30-minute outage at 1,200 kW adds 36 TMC minutes.
GRID_INPUTS = LOOKUPS | {
    "energy_history": [{"date_mois": OCTOBER, "energie": 672_000}],
    "incidents": [
        incident("corrected"),
        incident("corrected", power=600),
        incident(None, power=200),
        incident(None, power=400),
        incident("brief", seconds=180),
    ],
    "meter_readings": [
        {"date_releve": "2025-03-31", "date_saisie": entered_at, "energie_livree": kwh}
        for entered_at, kwh in [
            (None, 1000),
            ("2025-04-01 08:00", 3000),
            ("2025-04-05", 6000),
        ]
    ],
}
# Job name -> (filter condition, columns to compare, expected rows).
REPORT_CASES = {
    "overcounted_outages": (
        "true",
        "reported_rows outages reported_tmc tmc_counted_once overcounted_share",
        [(5, 4, 72.0, 54.0, 0.25)],
    ),
    "closing_day_completeness": (
        "close_day IN (1, 2, 5, 6)",
        "close_day readings_known share_known",
        [(1, 1, 0.1), (2, 2, 0.4), (5, 2, 0.4), (6, 3, 1.0)],
    ),
    "tmc_vs_target": (
        "true",
        "debut_mois events tmc_ytd target_used over_target",
        [(OCTOBER, 5, 72.0, 28.8, True)],
    ),
    "tmc_accountability_rollup": (
        "tier IN ('year', 'unit')",
        "tier imputation counted_mwh share_of_year",
        [("unit", "unit", 1.2, 1.0), ("year", None, 1.2, 1.0)],
    ),
    "worst_assets": (
        "true",
        "place ouvrage events tmc_minutes",
        [(1, "corrected", 2, 54.0)],
    ),
    "cause_pareto": (
        "true",
        "cause_incident incident_count counted_mwh",
        [("wind", 5, 1.2)],
    ),
    "counted_energy": (
        "nom_expl = 'brief'",
        "seconds end_kwh end_kwh_2",
        [(180.0, 60.0, 0.0)],
    ),
    "reading_units": ("energie = 3000", "mwh gwh", [(3.0, 0.003)]),
    "reading_month_neighbours": (
        "energie = 3000",
        "previous_month date_mois next_month",
        [(date(2025, 2, 1), MARCH, date(2025, 4, 1))],
    ),
    "event_whole_targets": ("ouvrage = 'brief'", "cumul_obj_tmc obj_tmc", [(2.5, 2.0)]),
}

# 2021-01-01 is a Friday in the last ISO week of 2020.
NEW_YEAR_INPUTS = {
    "incidents": [
        incident("a", seconds=270, start=datetime(2021, 1, 1, 7, 5, 9, 900_000))
    ]
}
EXPECTED_STEP_OUTPUTS = {
    "start_day_and_time": (date(2021, 1, 1), datetime(1900, 1, 1, 7, 5, 9)),
    "start_year_and_month": (2021, 1),
    "start_periods": (date(2020, 12, 28), date(2021, 1, 1), date(2021, 1, 1)),
    "start_month_labels": ("Jan", "Jan-21", "2021-01", "202101"),
    "start_week_labels": ("Sem 53", "2021 - S 53"),
    "start_year_weekday": (5,),
    "whole_durations": (4,),
    "exact_durations": (4.5, 0.075),
    "recomputed_energy": (270.0, 90.0),
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    source = write_inputs(tmp_path_factory.mktemp("grid"), **GRID_INPUTS)

    def make_task(name):
        condition, columns, _ = REPORT_CASES[name]
        return lambda: to_sorted_tuples(
            batch_jobs()[name](spark, source).filter(condition), *columns.split()
        )

    return run_concurrently(**{name: make_task(name) for name in REPORT_CASES})


@pytest.mark.parametrize("name", REPORT_CASES)
def test_report_returns_expected_rows(reports, name):
    assert_rows_equal(reports[name].result(), REPORT_CASES[name][2])


@pytest.mark.parametrize("name", EXPECTED_STEP_OUTPUTS)
def test_step_returns_expected_values(spark, tmp_path, name):
    (row,) = to_sorted_tuples(
        batch_jobs()[name](spark, write_inputs(tmp_path, **NEW_YEAR_INPUTS))
    )
    assert_rows_equal(
        [row[-len(EXPECTED_STEP_OUTPUTS[name]) :]], [EXPECTED_STEP_OUTPUTS[name]]
    )
