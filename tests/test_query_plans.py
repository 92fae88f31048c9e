"""Test physical plan properties that affect performance at scale but are not visible in results."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from gridledger.functions.periods import in_months
from gridledger.jobs import batch_jobs
from gridledger.loads.progress import filter_since_watermark
from gridledger.plans.extracts import recent_readings
from tests.support import physical_plan


@pytest.fixture
def plan_of(spark, awkward):
    return lambda job_name: physical_plan(batch_jobs()[job_name](spark, awkward))


@pytest.fixture
def plans_written_by(spark, awkward, monkeypatch):
    def capture_write_plans(job_name):
        written_dfs = []
        original_write = DataFrameWriter.parquet

        def record_write(writer, *args, **kwargs):
            written_dfs.append(writer._df)
            original_write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
        batch_jobs()[job_name](spark, awkward)
        return "".join(map(physical_plan, written_dfs))

    return capture_write_plans


def test_monthly_power_prunes_columns_and_pushes_down_date_filters(plan_of):
    plan = plan_of("monthly_power")
    assert "ReadSchema: struct<date_releve:timestamp_ntz,energie_livree:double>" in plan
    assert "GreaterThanOrEqual(date_releve,2025-01-01T00:00)" in plan
    assert "GreaterThanOrEqual(date_mois,2020-01-01)" in plan


def test_incremental_load_pushes_down_watermark_and_month_filters(spark, awkward):
    readings_df = recent_readings(spark, awkward)
    plan = physical_plan(filter_since_watermark(readings_df, {"entered": "2025-12-19"}))
    assert (
        "Or(GreaterThanOrEqual(date_saisie,2025-12-19T00:00),IsNull(date_saisie))"
        in plan
    )
    months = [date(2025, 2, 1), date(2025, 11, 1), date(2025, 12, 1)]
    plan = physical_plan(readings_df.filter(in_months("date_releve", months)))
    for start, end in (("2025-02", "2025-03"), ("2025-11", "2026-01")):
        assert (
            f"(date_releve,{start}-01T00:00),LessThan(date_releve,{end}-01T00:00))"
            in plan
        )


@pytest.mark.parametrize("name", ["worst_assets", "incident_audit_sample"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "asset_downtime_spells",
        "incident_last_reading",
        "reading_outliers",
        "time_between_failures",
    ],
)
def test_unskewed_groups_use_single_shuffle(plan_of, name):
    assert plan_of(name).count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "energy_readings",
        "major_event_days",
        "monthly_power_replay",
        "outage_table",
        "unit_name_suggestions",
        "weekly_reliability",
        "year_end_target_outlook",
    ],
)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Cartesian|NestedLoop|Python|MapInArrow", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)
