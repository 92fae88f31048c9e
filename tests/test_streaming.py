"""Test streaming jobs against brute-force references, with out-of-order input and crash recovery."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridledger.operators.frames import deduplicate_rows, literal_table, row_hash
from gridledger.settings import DEFAULTS, Settings
from gridledger.sinks.partitioned import PartitionedTable
from gridledger.statements import load_statement
from gridledger.streaming.jobs import STREAM_JOBS
from gridledger.streaming.readings import LATE_TABLE
from gridledger.streaming.runner import StreamRunner, read_landing
from tests.awkward import generate_edge_case_inputs
from tests.sheets import HISTORY_HEADERS, make_workbook, workbook_row
from tests.support import (
    arrow_table,
    assert_rows_equal,
    assert_tables_equal,
    run_sql,
    to_sorted_tuples,
    write_inputs,
)

INPUTS = generate_edge_case_inputs(seed=1)
MINUTE = timedelta(minutes=1)


class StreamingJobRunner:
    """Write input batches to a streaming job's landing directory, restarting the job for each batch."""

    def __init__(self, job_name, source, landing, warehouse):
        self.job = STREAM_JOBS[job_name]
        self.source = source
        self.landing = landing
        self.runner = StreamRunner(warehouse, state_partitions=2)
        self.delivered = 0

    def deliver(self, settings=DEFAULTS, without=(), **tables):
        for table_name, rows in tables.items():
            table_dir = self.landing / table_name
            table_dir.mkdir(exist_ok=True)
            table = arrow_table(table_name, rows).drop_columns(without)
            pq.write_table(table, table_dir / f"{self.delivered}.parquet")
        self.delivered += 1
        self.job.run(self.source, self.landing, self.runner, settings)
        return self.job.read(self.runner.warehouse)

    def crash(self):
        """Simulate a crash after the last batch is written but before its checkpoint commit."""
        checkpoint_dir = (
            Path(urlparse(self.runner.warehouse.root).path) / "_checkpoints"
        )
        last_batch_id = self.delivered - 1
        commit_files = list(checkpoint_dir.glob(f"*/commits/{last_batch_id}"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
            commit_file.with_name(f".{last_batch_id}.crc").unlink(missing_ok=True)

    def replay(self, inputs):
        def get_batch(batch_id):
            return {
                table_name: inputs[table_name][batch_id::2]
                for table_name in self.job.streamed
            }

        self.deliver(**get_batch(0))
        self.crash()
        return self.deliver(**get_batch(1))


@pytest.fixture
def feed(awkward, tmp_path, warehouse):
    return lambda job_name: StreamingJobRunner(job_name, awkward, tmp_path, warehouse)


def group(rows, key_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def group_by_columns(table_name, *columns):
    groups = group(
        INPUTS[table_name], lambda row: tuple(row[column] for column in columns)
    )
    return {key: rows for key, rows in groups.items() if None not in key}


def values(rows, column):
    non_null_values = (row[column] for row in rows if row[column] is not None)
    return [
        value
        for value in non_null_values
        if not (isinstance(value, float) and math.isnan(value))
    ]


def readings_by_month(column):
    recent_rows = [
        r
        for r in INPUTS["meter_readings"]
        if (r["date_releve"] or date.min).year >= 2025
    ]
    return group(
        recent_rows, lambda row: (row[column], row["date_releve"].date().replace(day=1))
    )


def test_monthly_energy(feed):
    expected = []
    for (substation, month), rows in readings_by_month("libelle_ouvrage").items():
        kwh = values(rows, "energie_livree")
        hours = ((month + timedelta(31)).replace(day=1) - month).days * 24
        power = sum(kwh) / hours / 1000 if kwh else None
        expected.append((substation, month, len(rows), float(sum(kwh)), power))
    assert_rows_equal(to_sorted_tuples(feed("monthly_energy").replay(INPUTS)), expected)


def test_month_close(feed, warehouse):
    monthly_readings = readings_by_month("libelle_direction")
    expected = []
    latest_entry_time = max(
        entry
        for rows in monthly_readings.values()
        for entry in values(rows, "date_saisie")
    )
    for (directorate, month), rows in monthly_readings.items():
        close_time = datetime(month.year + month.month // 12, month.month % 12 + 1, 5)
        rows_by_lateness = group(
            rows, lambda row: (row["date_saisie"] or datetime.min) >= close_time
        )
        metrics = [
            metric
            for is_late in (False, True)
            for metric in (
                len(rows_by_lateness[is_late]),
                float(sum(values(rows_by_lateness[is_late], "energie_livree"))),
            )
        ]
        expected.append((directorate, month, *metrics, latest_entry_time >= close_time))
    assert_rows_equal(to_sorted_tuples(feed("month_close").replay(INPUTS)), expected)
    assert warehouse.read(LATE_TABLE).count() == sum(row[4] for row in expected)


def test_clean_incidents(feed, awkward):
    stored_df = feed("clean_incidents").replay(INPUTS)
    assert_tables_equal(stored_df, run_sql(awkward, load_statement("clean_incidents")))


def test_restart_after_close_day_recomputes_tmc_for_segments_without_new_events(
    tmp_path, warehouse
):
    def make_manoeuvre(unit, day):
        timestamps = {
            "date_heure_debut": f"2025-12-{day}",
            "date_heure_fin": f"2025-12-{day} 01:00",
        }
        return timestamps | {
            "puissance_coupee": 1000,
            "imputation": unit,
            "resp_end": "team",
        }

    source = write_inputs(
        tmp_path / "source",
        meter_readings=[
            {"date_releve": "2025-11-10", "energie_livree": 672_000},
            {"date_releve": "2025-12-10", "energie_livree": 1_344_000},
        ],
        tmc_objectives=[{"ligne": 1, "debut_mois": "2025-12-01"}],
        unit_structures=[
            {"imputation": unit, "segment": unit} for unit in ("busy", "quiet")
        ],
    )
    stream = StreamingJobRunner("segment_tmc", source, tmp_path, warehouse)
    stored_df = stream.deliver(
        incidents=[],
        manoeuvres=[make_manoeuvre("busy", 10), make_manoeuvre("quiet", 10)],
    )
    assert to_sorted_tuples(stored_df, "segment", "tmc_minutes") == [
        ("busy", 60),
        ("quiet", 60),
    ]
    stored_df = stream.deliver(
        Settings(run_date=date(2026, 1, 5)), manoeuvres=[make_manoeuvre("busy", 11)]
    )
    assert to_sorted_tuples(stored_df, "segment", "tmc_minutes") == [
        ("busy", 60),
        ("quiet", 30),
    ]


def test_deduplication_state_keys_have_fixed_width(spark, tmp_path, warehouse):
    rows = [
        {"lieu_defaut_hta": location} for location in (None, "", "x" * 5000, "x" * 5000)
    ]
    pq.write_table(arrow_table("incidents", rows), tmp_path / "0.parquet")
    runner = StreamRunner(warehouse, state_partitions=1)
    runner.append(deduplicate_rows(read_landing(spark, tmp_path, "incidents")), "t")
    runner.wait()
    state_df = spark.read.format("statestore").load(f"{warehouse.root}/_checkpoints/t")
    assert [len(key) for (key,) in to_sorted_tuples(state_df.select("key.*"))] == [
        32,
        32,
        32,
    ]


def test_row_hash_distinguishes_delimiters_nulls_and_empty_strings(spark):
    rows = [("a,1:b", None), ("a", "b,"), ("a", "b"), (None, ""), ("", None), ("", "")]
    df = literal_table(spark, rows, "one string, other string")
    assert df.select(row_hash(df.columns)).distinct().count() == len(rows)


@pytest.mark.parametrize(
    "name, results", [("incident_bursts", 1), ("regional_alerts", 4)]
)
def test_late_incident_writes_only_new_and_changed_rows(feed, warehouse, name, results):
    def make_incident(location, day, asset):
        keys = {"poste_nom_site": location, "nom_abrege_d": location, "nom_expl": asset}
        return keys | {
            "date_heure_debut": datetime(2025, 1, day, 12),
            "puissance_coupee": 2000,
        }

    def count_rows_on_disk():
        files = Path(urlparse(warehouse.root).path).rglob("*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    stream = feed(name)
    history = [
        make_incident(*args) for args in product("pqrstuvw", range(1, 29), "abc")
    ]
    assert stream.deliver(incidents=history).count() == 8 * 28 * results
    initial_row_count = count_rows_on_disk()
    stored_df = stream.deliver(incidents=[make_incident("p", 3, "late")])
    assert count_rows_on_disk() - initial_row_count == 1 + results
    assert stored_df.filter("incident_count = 4").count() == results


def test_open_outages(feed):
    expected = [
        (
            *key,
            len(rows),
            max(values(rows, "puissance_coupee"), default=None),
            min(values(rows, "date_saisie"), default=None),
        )
        for key, rows in group_by_columns(
            "incidents", "nom_expl", "date_heure_debut"
        ).items()
        if not values(rows, "date_heure_fin")
    ]
    assert_rows_equal(to_sorted_tuples(feed("open_outages").replay(INPUTS)), expected)


def test_closed_outage_is_not_reopened_by_duplicate_event(feed):
    stream = feed("open_outages")
    open_event = {"nom_expl": "a", "date_heure_debut": "2025-01-01"}
    assert stream.deliver(incidents=[open_event]).count() == 1
    assert (
        stream.deliver(
            incidents=[open_event | {"date_heure_fin": "2025-01-02"}]
        ).count()
        == 0
    )
    stream.crash()
    assert stream.deliver(incidents=[open_event]).count() == 0


def test_faults_after_work(feed):
    expected = [
        (asset, start, work_start, (start - work_start) / MINUTE)
        for asset, start in group_by_columns(
            "incidents", "nom_expl", "date_heure_debut"
        )
        for work_asset, work_start in group_by_columns(
            "manoeuvres", "nom_expl", "date_heure_debut"
        )
        if asset == work_asset
        and work_start <= start <= work_start + timedelta(hours=24)
    ]
    assert_rows_equal(
        to_sorted_tuples(feed("faults_after_work").replay(INPUTS)), expected
    )


def test_incident_bursts(feed, scattered):
    incidents = group_by_columns(
        "incidents", "poste_nom_site", "date_heure_debut", "nom_expl"
    )
    sessions = []
    for incident in sorted(incidents):
        previous = sessions[-1][-1] if sessions else None
        if (
            not previous
            or previous[0] != incident[0]
            or incident[1] - previous[1] > 30 * MINUTE
        ):
            sessions.append([])
        sessions[-1].append(incident)
    expected = [
        (
            *session[0][:2],
            session[-1][1],
            len(session),
            len({asset for *_, asset in session}),
        )
        for session in sessions
        if len(session) >= 3
    ]
    assert_rows_equal(
        to_sorted_tuples(feed("incident_bursts").replay(INPUTS)), expected
    )


def test_late_incidents_complete_and_merge_bursts_across_year_boundary(feed):
    stream = feed("incident_bursts")
    midnight = datetime(2025, 1, 1)

    def fail_after_partial_partition_update(
        table, action, original_alter=PartitionedTable._alter
    ):
        if table.name.endswith("_changes"):
            original_alter(table, "ADD PARTITION" + action.rpartition("PARTITION")[2])
            raise OSError("catalog is gone")
        original_alter(table, action)

    def ingest_incidents(*minute_offsets):
        rows = [
            {
                "poste_nom_site": "s",
                "nom_expl": "a",
                "date_heure_debut": midnight + offset * MINUTE,
            }
            for offset in minute_offsets
        ]
        bursts = to_sorted_tuples(
            stream.deliver(incidents=rows), "first_start", "incident_count"
        )
        return [
            ((first_start - midnight) / MINUTE, count) for first_start, count in bursts
        ]

    assert ingest_incidents(-150, -120, -90, -60, -30, 30, 40, 50, 200, 230) == [
        (-150, 5),
        (30, 3),
    ]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartitionedTable, "_alter", fail_after_partial_partition_update)
        ingest_incidents(0)
    assert ingest_incidents() == [(-150, 9)]
    stream.crash()
    assert ingest_incidents(260) == [(-150, 9), (200, 3)]


def test_regional_alerts(feed):
    windows = defaultdict(list)
    incidents = group_by_columns(
        "incidents", "nom_abrege_d", "nom_expl", "date_heure_debut"
    )
    for (directorate, _, start), rows in incidents.items():
        latest_window_start = start.replace(
            minute=start.minute // 15 * 15, second=0, microsecond=0
        )
        for offset in range(4):
            power = max(values(rows, "puissance_coupee"), default=0.0)
            windows[directorate, latest_window_start - 15 * offset * MINUTE].append(
                power
            )
    expected = [
        (*key, len(kw), sum(kw)) for key, kw in windows.items() if sum(kw) >= 5000
    ]
    assert_rows_equal(
        to_sorted_tuples(feed("regional_alerts").replay(INPUTS)), expected
    )


def test_correction_retracts_alert_spanning_month_boundary(feed):
    def make_incident(asset, start, power):
        keys = {"nom_abrege_d": "d", "nom_expl": asset, "date_heure_debut": start}
        return keys | {"puissance_coupee": power}

    stream = feed("regional_alerts")
    first_batch = [
        make_incident("a", "2025-01-31 23:50", 5000),
        make_incident("b", "2025-02-01 00:20", None),
    ]
    assert stream.deliver(incidents=first_batch).count() == 4
    remaining_df = stream.deliver(
        incidents=[make_incident("b", "2025-02-01 00:20", -1)]
    )
    assert [
        start.minute for (start,) in to_sorted_tuples(remaining_df, "window_start")
    ] == [0, 15]


def test_workbook_intake(feed):
    content = make_workbook(
        [HISTORY_HEADERS, ["2024-01-01", 1], ["2024-01-20", 2], [None, None, "a"]]
    )
    files = [
        *(workbook_row(path, "history", content) for path in "abc"),
        workbook_row("other kind", "structures", content),
        # Deliberately truncated to simulate a corrupt file.
        workbook_row("damaged", "history", content[:100]),
    ]
    totals_df = feed("workbook_intake").replay({"workbooks": files})
    assert to_sorted_tuples(totals_df) == [(None, 3, 3, 0), (date(2024, 1, 1), 3, 6, 9)]


def test_workbook_intake_accepts_raw_xlsx_files(feed, tmp_path):
    stream = feed("workbook_intake")
    landing_dir = tmp_path / "workbooks" / "history"
    landing_dir.mkdir(parents=True)
    for file_count in (1, 2):
        (landing_dir / f"envoi {file_count}.xlsx").write_bytes(
            make_workbook([HISTORY_HEADERS, ["2024-01-01", 5]])
        )
        assert to_sorted_tuples(stream.deliver()) == [
            (date(2024, 1, 1), file_count, file_count, 5 * file_count)
        ]


READING = {
    "libelle_ouvrage": "PS A",
    "date_releve": "2025-03-01T06:00",
    "energie_livree": 10.0,
}


@pytest.mark.parametrize("column", READING)
def test_missing_column_fails_stream_until_file_is_fixed(feed, warehouse, column):
    stream = feed("monthly_energy")
    stream.deliver(meter_readings=[READING])
    expected_error = rf"meter_readings\.{column} is missing from \S+/1\.parquet"
    with pytest.raises(StreamingQueryException, match=expected_error):
        stream.deliver(without=[column], meter_readings=[READING])
    assert to_sorted_tuples(stream.job.read(warehouse), "readings", "energie") == [
        (1, 10.0)
    ]
    # Reuse the file name so the corrected file overwrites the invalid one.
    stream.delivered -= 1
    assert to_sorted_tuples(
        stream.deliver(meter_readings=[READING]), "readings", "energie"
    ) == [(2, 20.0)]


def test_stream_accepts_file_missing_unused_columns(feed):
    unused_columns = ["libelle_direction", "date_saisie"]
    totals_df = feed("monthly_energy").deliver(
        without=unused_columns, meter_readings=[READING]
    )
    assert to_sorted_tuples(totals_df, "poste_source", "energie") == [("PS A", 10.0)]


@pytest.mark.parametrize(
    "name, column", [("clean_incidents", "cause"), ("incident_bursts", "nom_expl")]
)
def test_join_or_filter_does_not_mask_missing_column(feed, name, column):
    with pytest.raises(
        StreamingQueryException, match=rf"incidents\.{column} is missing from file"
    ):
        feed(name).deliver(without=[column], incidents=INPUTS["incidents"])


def test_query_failure_propagates_and_restores_session_state(
    spark, tmp_path, warehouse
):
    def fail_write(*_):
        raise OSError("storage is gone")

    pq.write_table(arrow_table("incidents", [{}]), tmp_path / "0.parquet")
    original_conf = spark.conf.getAll
    runner = StreamRunner(warehouse, trigger_seconds=1, state_partitions=3)
    incidents_df = read_landing(spark, tmp_path, "incidents")
    runner.append(incidents_df, "healthy")
    runner.for_each_batch(incidents_df, "failing", fail_write)
    with pytest.raises(StreamingQueryException, match="storage is gone"):
        runner.wait()
    assert spark.streams.active == []
    assert spark.conf.getAll == original_conf
