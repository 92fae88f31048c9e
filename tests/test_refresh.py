"""Test the full refresh's output tables and the warehouse state after a failure."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridledger.jobs import batch_jobs
from gridledger.plans.refresh import (
    CONTROL_COLUMNS,
    full_refresh,
)
from gridledger.quality.events import rejected_events
from gridledger.quality.profile import input_profile
from gridledger.sources.schemas import OPTIONAL_COLUMNS
from gridledger.sources.tables import (
    InputError,
    validate_inputs,
    read_table,
)
from tests.awkward import generate_edge_case_inputs
from tests.support import arrow_table, to_sorted_tuples, write_inputs


@pytest.fixture
def stale(spark, warehouse):
    for table_name, column in CONTROL_COLUMNS.items():
        warehouse.replace(table_name, spark.sql(f"SELECT -1D AS {column}"))
    return warehouse


def find_stale_tables(warehouse):
    return {
        table_name
        for table_name in CONTROL_COLUMNS
        if len(warehouse.read(table_name).columns) == 1
    }


def test_empty_inputs_produce_four_empty_tables(spark, tmp_path, stale):
    report_df = full_refresh(spark, write_inputs(tmp_path), destination=stale)
    assert to_sorted_tuples(
        report_df, "write_order", "row_count", "column_count", "preview_count"
    ) == [
        (1, 0, 47, 0),
        (2, 0, 13, 0),
        (3, 0, 15, 0),
        (4, 0, 5, 0),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "approx_fault_hotspots",
        "asset_failure_forecast",
        "daily_peak_interruption",
        "feeder_load_clusters",
        "history_gap_fill",
        "incidents_during_works",
        "lakehouse_intake",
        "load_new_readings",
        "merge_history_workbooks",
        "merge_incident_load",
        "outage_cascades",
        "update_outage_table",
        "weekly_reliability",
    ],
)
def test_jobs_with_eager_actions_accept_empty_input(spark, tmp_path, name):
    assert batch_jobs()[name](spark, write_inputs(tmp_path)).collect() == []


@pytest.mark.parametrize("job", [full_refresh, input_profile])
def test_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path, job):
    path = write_inputs(tmp_path) / "incidents.parquet"
    incomplete_table = pq.read_table(path).drop_columns(["cause", "reen_mode"])
    pq.write_table(
        incomplete_table.append_column("cause", pa.array([], pa.string())), path
    )
    expected_error = (
        "incidents.reen_mode is missing; incidents.cause is string, not bigint"
    )
    with pytest.raises(InputError, match=expected_error):
        job(spark, tmp_path)


def rename_column(input_dir, table_name, column):
    path = input_dir / f"{table_name}.parquet"
    pq.write_table(pq.read_table(path).rename_columns({column: "renamed"}), path)


@pytest.mark.parametrize(
    "job, table, name, column",
    [
        ("rejected_events", "event_quarantine", "incidents", "imputation"),
    ],
)
def test_renamed_input_column_fails_without_modifying_target_table(
    spark, tmp_path, warehouse, job, table, name, column
):
    warehouse.replace(table, spark.range(3))
    rename_column(write_inputs(tmp_path), name, column)
    with pytest.raises(InputError, match=f"{name}.{column} is missing"):
        batch_jobs()[job](spark, tmp_path, destination=warehouse)
    assert warehouse.read(table).count() == 3


@pytest.mark.parametrize(
    "name, columns",
    [
        ("incidents", ["cause", "date_heure_fin", "nom_expl"]),
        ("energy_history", ["date_mois", "energie"]),
    ],
)
def test_validation_reports_columns_missing_only_from_later_file(
    spark, tmp_path, name, columns
):
    null_row_table = arrow_table(name, [{}])
    required_columns = [
        column
        for column in null_row_table.column_names
        if column not in OPTIONAL_COLUMNS
    ]
    pq.write_table(
        arrow_table(name, generate_edge_case_inputs(seed=1)[name]),
        tmp_path / "0.parquet",
    )
    pq.write_table(null_row_table.select(required_columns), tmp_path / "1.parquet")
    validate_inputs(spark, {name: tmp_path}, [name])

    pq.write_table(null_row_table.drop_columns(columns), tmp_path / "2.parquet")
    with pytest.raises(InputError, match="missing from some files") as exc_info:
        validate_inputs(spark, {name: tmp_path}, [name])
    assert list(exc_info.value.faults) == [f"{name}.{column}" for column in columns]


def test_profile_lists_columns_of_empty_tables(spark, tmp_path):
    profile = to_sorted_tuples(input_profile(spark, write_inputs(tmp_path)))
    assert len(profile) == 40
    assert {row[2:] for row in profile} == {
        (0, 0, 0, 0, 0, None),
        (0, 0, 0, None, None, None),
    }
