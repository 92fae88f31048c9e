"""Test the refresh's business rules against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from gridledger.functions.text import WHITESPACE
from gridledger.plans.energy import readings_with_month_totals, monthly_energy
from gridledger.plans.events import clean_incidents, clean_manoeuvres, event_calendar
from gridledger.plans.extracts import reading_extract
from gridledger.plans.lookups import objective_targets, structure_dimension
from gridledger.plans.outages import outage_metrics, outage_table
from gridledger.plans.power import feeder_monthly_power, monthly_power
from gridledger.settings import Settings
from gridledger.steps.tables import outages_in_lower_case
from tests.support import assert_rows_equal, to_sorted_tuples, write_inputs

START = datetime(2023, 10, 9, 8, 30, 15, 250_000)
LOOKUPS = {
    "signal_codes": [{"code_signal": 1, "description": "trip"}],
    "cause_codes": [{"code_cause": 1, "description": "wind"}],
    "origin_codes": [{"code_origine_bcc": 1, "description": "line"}],
    "tmc_objectives": [
        {"ligne": 2, "debut_mois": "2023-10-01", "objectif_tmc": 2.5},
        {"ligne": 3, "debut_mois": "2026-06-01", "objectif_tmc": 2.5},
    ],
    "unit_structures": [
        {"imputation": "unit", "groupement": "g", "segment": "s"},
        {"imputation": "shared", "groupement": "g", "segment": "s"},
        {"imputation": "shared", "groupement": "g", "segment": "t"},
        {"imputation": "orphan", "groupement": "g"},
    ],
}
ENERGY_HISTORY = [
    {"date_mois": "2023-10-01", "energie": 744_000},
    {"date_mois": "2023-11-01", "energie": 1_440_000},
    {"date_mois": "2023-12-01", "energie": 2_232_000},
    {"date_mois": "2024-01-01", "energie": 100_000},
]


def make_event(asset, seconds=1800, power=1200, start=START, unit="unit"):
    return {
        "nom_expl": asset,
        "date_heure_debut": start,
        "date_heure_fin": (
            None if seconds is None else start + timedelta(seconds=seconds)
        ),
        "puissance_coupee": power,
        "imputation": unit,
    }


def incident(*args, **kwargs):
    return make_event(*args, **kwargs) | {
        "signalisation": 1,
        "cause": 1,
        "code_origine_bcc": 1,
    }


def make_manoeuvre(*args, **kwargs):
    return make_event(*args, **kwargs) | {"resp_end": "team"}


EXPECTED_OCTOBER = (2023, 10, 744e3, 744, 744e3, 744, 1.0, 1.107143, 1.0, 1.0)
EXPECTED_NOVEMBER = (
    2023,
    11,
    1440e3,
    720,
    2184e3,
    1464,
    1.935484,
    2.142857,
    2.0,
    1.491803,
)


@pytest.mark.parametrize(
    "run_date, later_months",
    [
        (
            date(2024, 1, 4),
            [
                (
                    2023,
                    12,
                    1440e3,
                    744,
                    3624e3,
                    2208,
                    1.935484,
                    2.142857,
                    2.0,
                    1.641304,
                ),
                (2024, 1, 1440e3, 744, 1440e3, 744, 1.935484, 2.142857, 2.0, 1.935484),
            ],
        ),
        (
            date(2024, 1, 5),
            [
                (2023, 12, 2232e3, 744, 4416e3, 2208, 3.0, 3.321429, 3.0, 2.0),
                (2024, 1, 2232e3, 744, 2232e3, 744, 3.0, 3.321429, 3.0, 3.0),
                (2024, 2, 2232e3, 696, 4464e3, 1440, 3.0, 3.321429, 3.0, 3.1),
            ],
        ),
    ],
)
def test_previous_month_stays_open_until_close_day(
    spark, tmp_path, run_date, later_months
):
    source = write_inputs(tmp_path, energy_history=ENERGY_HISTORY)
    power_df = monthly_power(spark, source, Settings(run_date=run_date))
    assert_rows_equal(
        to_sorted_tuples(power_df),
        [EXPECTED_OCTOBER, EXPECTED_NOVEMBER, *later_months],
        rel=1e-6,
    )


@pytest.mark.parametrize(
    "settings, months",
    [
        (Settings(run_date=date(2023, 12, 3)), [10, 11, 12, 1, 2, 3]),
        (Settings(run_date=date(2024, 1, 4), carried_months=0), [10, 11]),
        (Settings(run_date=date(2024, 1, 4), first_year=2024), []),
    ],
    ids=["a future month stops the trimming", "nothing carried", "nothing closed"],
)
def test_monthly_power_covers_expected_months(spark, tmp_path, settings, months):
    power_df = monthly_power(
        spark, write_inputs(tmp_path, energy_history=ENERGY_HISTORY), settings
    )
    assert [month for _, month in to_sorted_tuples(power_df, "annee", "mois")] == months


def test_inactive_feeder_is_forward_filled_from_its_last_month(spark, tmp_path):
    history = [
        {"depart": "old", "date_mois": "2021-12-01", "energie": 5},
        {"depart": "only open", "date_mois": "2026-01-01", "energie": 7},
    ]
    power_df = feeder_monthly_power(
        spark, write_inputs(tmp_path, energy_history=history)
    )
    assert to_sorted_tuples(power_df, "depart", "annee", "mois", "energie_cumul") == [
        ("old", 2021, 12, 5),
        ("old", 2022, 1, 5),
        ("old", 2022, 2, 10),
    ]


def test_missing_readings_do_not_duplicate_months_or_divide_by_zero(spark, tmp_path):
    readings = [
        {"date_releve": "2025-01-01", "energie_livree": 744_000},
        {"date_releve": "2025-01-02", "energie_livree": float("nan")},
        {"date_releve": "2025-02-01"},
    ]
    source = write_inputs(tmp_path, meter_readings=readings)
    assert to_sorted_tuples(monthly_energy(spark, source)) == [
        (2025, 1, "Jan-25", 744_000, 744),
        (2025, 2, "Feb-25", 0, 0),
    ]
    assert to_sorted_tuples(monthly_power(spark, source), "mois", "pmoyj", "pmoym")[
        :2
    ] == [
        (1, 1, 1),
        (2, 0, None),
    ]


def test_month_totals_group_by_label_across_centuries(spark, tmp_path):
    history = [
        {"date_mois": "2024-01-01", "energie": 1},
        {"date_mois": "2124-01-01", "energie": 2},
    ]
    totals_df = readings_with_month_totals(
        spark, write_inputs(tmp_path, energy_history=history)
    )
    assert to_sorted_tuples(totals_df, "energie", "energie_mois") == [(1, 3), (2, 3)]


def test_durations_and_three_minute_threshold(spark, tmp_path):
    # Inputs: seconds, kW. Expected: incident minutes, manoeuvre minutes, END, END after the threshold.
    cases = {
        "exactly three minutes": (180, 1200, 3, 3.0, 60.0, 0.0),
        "just over": (210, 1200, 3, 3.5, 70.0, 70.0),
        "half an hour": (1800, 1200, 30, 30.0, 600.0, 600.0),
        "open": (None, 1200, None, 0.0, 0.0, 0.0),
        "backwards": (-90, 1200, -1, -1.5, -30.0, 0.0),
        "no power": (1800, None, 30, 30.0, None, None),
        "short, no power": (60, None, 1, 1.0, None, 0.0),
    }
    source = write_inputs(
        tmp_path,
        incidents=[incident(name, *case[:2]) for name, case in cases.items()],
        manoeuvres=[make_manoeuvre(name, *case[:2]) for name, case in cases.items()],
        **LOOKUPS,
    )
    for clean_events, minutes_index in ((clean_incidents, 2), (clean_manoeuvres, 3)):
        cleaned = clean_events(spark, source).toArrow()
        expected = [
            (name, case[minutes_index], *case[4:]) for name, case in cases.items()
        ]
        assert_rows_equal(
            to_sorted_tuples(cleaned, "ouvrage", "duree", "end_kwh", "end_kwh_2"),
            expected,
        )
        assert set(to_sorted_tuples(cleaned, "heure")) == {
            (datetime(1900, 1, 1, 8, 30, 15),)
        }


def test_equivalent_outage_time(spark, tmp_path):
    source = write_inputs(
        tmp_path, incidents=[incident("a")], energy_history=ENERGY_HISTORY, **LOOKUPS
    )
    metrics = outage_metrics(spark, source).first().asDict()
    expected = {
        "end_mwh_2": 0.6,
        "energie_liv_gwh": 0.744,
        "tmc_hh_pmoyj": 0.6,
        "tmc_mm_pmoyj": 36,
        "tmc_hh_pmoyh": 0.541935,
        "tmc_jj_pmoyh": 0.022581,
        "tmc_mm_pmoyh": 32.516129,
    }
    assert {name: metrics[name] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )


def test_week_labels_combine_calendar_year_and_iso_week(spark, tmp_path):
    days = [datetime(2021, 1, 1), datetime(2021, 1, 4), datetime(2024, 12, 30)]
    null_unit_manoeuvre = make_manoeuvre(
        "earlier", start=datetime(2020, 6, 1), unit=None
    )
    manoeuvres = [
        null_unit_manoeuvre,
        *(make_manoeuvre("a", start=day) for day in days),
    ]
    events_df = event_calendar(spark, write_inputs(tmp_path, manoeuvres=manoeuvres))
    columns = (
        "debut_semaine",
        "semaine_full",
        "mois_mmm_aa",
        "yearstartday",
        "rg_semaine",
    )
    assert to_sorted_tuples(events_df, *columns) == [
        (date(2020, 12, 28), "2021 - S 53", "Jan-21", 5, 1),
        (date(2021, 1, 4), "2021 - S 01", "Jan-21", 5, 2),
        (date(2024, 12, 30), "2024 - S 01", "Dec-24", 1, 210),
    ]


def test_targets_accumulate_in_sheet_order_and_round_half_to_even(spark, tmp_path):
    sheet = [
        ("2023-01-01", 2.5, 2.5, 2),
        ("2023-02-01", 1, 3.5, 4),
        ("2023-03-01", None, None, None),
        ("2023-04-01", 1, 4.5, 4),
        ("2024-01-01", 0.5, 0.5, 0),
        ("2023-01-01", 1, 5.5, 6),
        (None, 9, None, None),
    ]
    rows = [
        {"ligne": row_number, "debut_mois": month, "objectif_tmc": target}
        for row_number, (month, target, *_) in enumerate(sheet)
    ]
    targets_df = objective_targets(spark, write_inputs(tmp_path, tmc_objectives=rows))
    assert to_sorted_tuples(targets_df, "ligne", "cumul_obj_tmc", "obj_tmc") == [
        (row_number, *row[2:]) for row_number, row in enumerate(sheet)
    ]


def test_outage_table_filters_deduplicates_and_joins_events(spark, tmp_path):
    incidents = [
        incident("copied"),
        incident("copied"),
        incident("padded"),
        incident("padded", unit="unit\t"),
        incident("no unit", unit=None),
        incident("no target", start=datetime(2023, 11, 1)),
        incident("no power", start=datetime(2026, 6, 1)),
        incident("unlisted", unit="stranger"),
        incident("no segment", unit="orphan"),
        incident("two segments", unit="shared"),
        incident("unknown code") | {"cause": 9},
    ]
    source = write_inputs(
        tmp_path,
        incidents=incidents,
        manoeuvres=[make_manoeuvre("no team") | {"resp_end": None}],
        energy_history=ENERGY_HISTORY,
        **LOOKUPS,
    )
    assert to_sorted_tuples(
        outage_table(spark, source), "ouvrage", "TMC mm (PmoyJ)"
    ) == [
        ("copied", 36),
        ("no power", None),
        ("padded", 36),
        ("padded", 36),
        ("two segments", 36),
        ("two segments", 36),
    ]


def test_trims_all_whitespace_types_and_preserves_other_characters(spark, tmp_path):
    padded_rows = [
        {"imputation": f" {space}a b{space} {space}"} for space in WHITESPACE
    ]
    source = write_inputs(
        tmp_path, unit_structures=[*padded_rows, {"imputation": "\u200baà"}]
    )
    assert len(WHITESPACE) == 29
    assert to_sorted_tuples(structure_dimension(spark, source), "imputation") == [
        ("a b",),
        ("\u200baà",),
    ]


def test_readings_are_sorted_by_date_descending(spark, awkward, scattered):
    dates = [row.date for row in reading_extract(spark, awkward).collect()]
    assert dates == sorted(dates, reverse=True)


def test_lowercasing_column_names_preserves_rows(spark, awkward):
    lowercase_df = outages_in_lower_case(spark, awkward)
    original_df = outage_table(spark, awkward)
    assert lowercase_df.columns == [name.lower() for name in original_df.columns]
    assert_rows_equal(to_sorted_tuples(lowercase_df), to_sorted_tuples(original_df))


@pytest.mark.parametrize(
    "wrong", [{"close_day": 0}, {"close_day": 31}, {"carried_months": -1}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)
