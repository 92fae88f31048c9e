"""Tests for replacing whole tables and individual partitions."""

from contextlib import suppress
from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from gridledger.scratch import (
    materialize,
    shared_folder,
    short_lived_files,
    unique_name,
)
from gridledger.sinks import change_log
from gridledger.sinks.destination import PublishResult
from gridledger.sinks.partitioned import PartitionedTable
from gridledger.sinks.warehouse import Warehouse, drop_trials
from tests.support import physical_plan, to_sorted_tuples

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def test_table_replacement_is_atomic_for_readers(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    snapshot_df = warehouse.read("t")
    draft = warehouse.draft("t", spark.range(10, 15))
    assert warehouse.read("t").count() == 3
    warehouse.commit(draft)
    assert snapshot_df.count() == 3
    assert spark.newSession().table(warehouse.identifier("t")).count() == 5


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "IF(id = 99, raise_error('lost'), id) AS id"
    )
    with pytest.raises(PySparkException, match="lost"):
        warehouse.replace("t", failing_df)
    assert to_sorted_tuples(warehouse.read("t")) == [(0,), (1,), (2,)]
    assert list(warehouse.versions("t")) == [1]


def test_versions_can_be_read_and_restored_after_schema_change(spark, warehouse):
    warehouse.replace("t", spark.range(1))
    assert warehouse.replace("t", spark.sql("SELECT 'x' AS `end (mwh)`")).columns == [
        "end (mwh)"
    ]
    warehouse.restore("t", 1)
    assert to_sorted_tuples(warehouse.read("t")) == [(0,)]
    assert warehouse.kept_versions("t") == [1, 2, 3]
    assert to_sorted_tuples(warehouse.read_version("t", 2)) == [("x",)]


class CatalogFaultInjector(Warehouse):
    """Warehouse that raises OSError just before or after its nth catalog statement."""

    def __init__(self, warehouse, fail_at, after):
        super().__init__(warehouse.spark, warehouse.namespace, warehouse.root)
        self.to_go, self.after = fail_at, after

    def execute(self, statement):
        self.to_go -= 1
        result = super().execute(statement) if self.to_go or self.after else None
        if not self.to_go:
            raise OSError("stopped")
        return result


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize("columns_change", [False, True])
def test_commit_is_atomic_when_interrupted_at_any_statement(
    spark, warehouse, columns_change, after
):
    def make_df(value):
        return spark.sql(f"SELECT {value} AS `column {value * columns_change}`")

    warehouse.replace("t", make_df(0))
    published = [0]
    for attempt in count(1):
        injector = CatalogFaultInjector(warehouse, attempt, after)
        with suppress(OSError):
            injector.replace("t", make_df(attempt))
        (row,) = spark.newSession().table(warehouse.identifier("t")).collect()
        assert row[0] in (published[-1], attempt)
        assert row.asDict() == {f"column {row[0] * columns_change}": row[0]}
        published += {row[0]} - {published[-1]}
        version_dfs = [
            warehouse.read_version("t", version) for version in warehouse.versions("t")
        ]
        assert [df.first()[0] for df in version_dfs] == published
        if injector.to_go:
            break
    assert attempt > 4 and published[-1] == attempt


def test_partitioned_table_preserves_column_order_and_prunes_partitions(
    spark, tmp_path
):
    warehouse = Warehouse(spark, unique_name("test"), tmp_path, {"t": ["annee"]})
    df = spark.range(6).selectExpr("int(2020 + id % 3) AS annee", "id AS `end (mwh)`")
    assert to_sorted_tuples(warehouse.replace("t", df)) == to_sorted_tuples(df)
    assert warehouse.replace("t", df.limit(0)).count() == 0
    warehouse.restore("t", 1)
    filtered_df = warehouse.read("t").filter("annee = 2021")
    assert to_sorted_tuples(filtered_df) == [(2021, 1), (2021, 4)]
    assert "PartitionFilters: [isnotnull(annee" in physical_plan(filtered_df)


def test_replacing_external_table_preserves_its_files(spark, warehouse, tmp_path):
    spark.range(2).write.saveAsTable(
        warehouse.identifier("t"), path=str(tmp_path / "theirs")
    )
    assert warehouse.replace("t", spark.range(5)).count() == 5
    assert spark.read.parquet(str(tmp_path / "theirs")).count() == 2


def test_batch_log_compacts_small_files_and_appends_idempotently(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(change_log, "PIECES_PER_PERIOD", 4)
    log = change_log.BatchLog(warehouse, "t", "2025")
    log.create_like(spark.range(0))
    log.append(spark.range(-50, 0), 0)
    large_files = set(log.read().inputFiles())
    for batch_id in (1, 2, 3, 4, 4, 5):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert to_sorted_tuples(log.read([2025]).filter("id > 0")) == [
        (n, n) for n in range(1, 6)
    ]
    files = set(log.read().inputFiles())
    assert large_files < files and len(files) <= 4
    assert log.read([2024]).count() == 0


def test_replace_refuses_to_drop_managed_table(spark, warehouse):
    spark.range(2).write.saveAsTable(warehouse.identifier("theirs"))
    with pytest.raises(RuntimeError, match="managed"):
        warehouse.replace("theirs", spark.range(5))
    assert warehouse.read("theirs").count() == 2


def test_read_back_failure_is_logged_without_raising(spark, warehouse, caplog):
    warehouse.replace("t", spark.range(9))
    assert warehouse.read_back("t") == PublishResult("t", 9, 1, 5)
    assert warehouse.read_back("absent") == PublishResult("absent")
    assert "could not be read back" in caplog.text


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, unique_name("test"), tmp_path / "l'entrepôt à 100%")
    table = PartitionedTable(warehouse, "t", "month")

    def upsert(*rows):
        changes_df = spark.createDataFrame(rows, "key string, value int, month date")
        table.upsert(changes_df, ["key", "month"], keep="value > 0")

    upsert(("a", 1, JANUARY), ("a", 1, FEBRUARY), (None, 1, FEBRUARY), ("a", 1, MARCH))
    original_files = set(table.read().inputFiles())
    upsert((None, 2, FEBRUARY), ("b", 3, FEBRUARY), ("a", 0, MARCH))
    upsert()

    assert to_sorted_tuples(table.read()) == [
        (None, 2, FEBRUARY),
        ("a", 1, JANUARY),
        ("a", 1, FEBRUARY),
        ("b", 3, FEBRUARY),
    ]
    (unchanged_file,) = original_files & set(table.read().inputFiles())
    assert str(JANUARY) in unchanged_file


def test_superseded_folders_lists_only_replaced_versions_and_partitions(
    spark, warehouse
):
    for size in (1, 2, 3):
        warehouse.replace("whole", spark.range(size))
    warehouse.draft("whole", spark.range(4))
    assert (
        warehouse.superseded_folders("whole")
        == list(warehouse.versions("whole").values())[:2]
    )

    table = PartitionedTable(warehouse, "parts", "part")
    for partitions in ("1, 2", "2", "2"):
        table.replace_partitions(
            spark.sql(f"SELECT 'a' AS a, explode(array({partitions})) AS part")
        )
    partition_folder, write_folder = warehouse.superseded_folders("parts")
    assert partition_folder.endswith("/part=2") and "part=" not in write_folder


def test_short_lived_files_deletes_only_files_created_in_scope(spark):
    def files_exist(df):
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    outer_df = materialize(spark.range(1))
    with short_lived_files(spark):
        scoped_df = materialize(spark.range(1))
        assert files_exist(scoped_df)
    assert (
        files_exist(outer_df)
        and not files_exist(scoped_df)
        and files_exist(materialize(outer_df))
    )


def test_replace_partitions_raises_when_catalog_entry_is_lost(spark, warehouse):
    table = PartitionedTable(warehouse, "t", "part")
    df = spark.sql("SELECT 'a' AS a, 1 AS part")
    table.replace_partitions(df)
    spark.sql(f"DROP TABLE {warehouse.identifier('t')}")
    with pytest.raises(RuntimeError, match="catalog does not know"):
        table.replace_partitions(df)


def test_drop_trials_removes_only_trial_namespaces_from_persistent_catalog(
    spark, warehouse
):
    def fake_conf_get(key, *default, get=spark.conf.get):
        return "hive" if key.endswith("catalogImplementation") else get(key, *default)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(spark.conf, "get", fake_conf_get)
        trial = Warehouse.trial(spark)
    trial.replace("t", spark.range(1))
    drop_trials()
    assert not spark.catalog.databaseExists(trial.namespace)
    assert spark.catalog.databaseExists(warehouse.namespace)


def test_materialize_writes_to_shared_folder(spark):
    shared_path = shared_folder(spark).removeprefix("file:")
    assert all(shared_path in path for path in materialize(spark.range(5)).inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
