"""Test JDBC reads and staging against an embedded Derby database."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id
from gridledger.plans.extracts import recent_readings
from gridledger.sources.database import Database, DatabaseInput
from gridledger.sources.tables import read_table
from tests.derby import embedded_database, lakehouse_in, machine_time_zone
from tests.support import assert_tables_equal, to_sorted_tuples


@pytest.fixture
def database(spark):
    with embedded_database(spark) as database:
        yield database


def test_rejects_time_zone_that_would_shift_timestamps(spark):
    with machine_time_zone(spark, "Europe/Paris"), pytest.raises(
        RuntimeError, match="=UTC"
    ):
        Database("jdbc:absent:x").read(spark, "t")


def test_partitioned_read_is_balanced_and_returns_each_row_once(spark, database):
    source_df = spark.range(400).selectExpr(
        "id",
        "CASE WHEN id < 5 THEN NULL WHEN id < 9 THEN TIMESTAMP_NTZ '1950-01-01' "
        "ELSE CAST(DATE '2025-01-01' + int(id / 4) AS TIMESTAMP_NTZ) END AS MOMENT",
    )
    database.replace_table(source_df, "t")
    result_df = database.read_by_time(spark, "t", "moment")
    assert_tables_equal(result_df, source_df)
    partition_sizes = [
        size
        for _, size in to_sorted_tuples(result_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        len(partition_sizes) == database.connections
        and max(partition_sizes) < 1.2 * 400 / database.connections
    )
    assert (
        database.read_by_time(spark, "t", "moment", since=date(2025, 1, 4)).count()
        == 388
    )
    assert (
        database.read_by_time(spark, "t", "moment", since=date(2030, 1, 1)).count() == 0
    )


def test_partition_bounds_cover_only_requested_years(spark, database):
    ten_years_df = spark.range(3653).selectExpr(
        *(f"'a' AS libelle_{name}" for name in ("direction", "ouvrage", "depart")),
        "CAST(DATE '2016-01-01' + int(id) AS TIMESTAMP_NTZ) AS DATE_RELEVE",
        "1D AS energie_livree",
    )
    database.replace_table(ten_years_df, "t")
    source = {"meter_readings": DatabaseInput(database, "t", "date_releve")}
    partition_sizes_df = (
        recent_readings(spark, source).groupBy(spark_partition_id()).count()
    )
    assert sorted(size for _, size in to_sorted_tuples(partition_sizes_df)) == [
        91,
        91,
        91,
        92,
    ]
    assert read_table(spark, source, "meter_readings").count() == 3653


def test_high_volume_day_is_split_evenly_across_partitions(spark, database):
    timestamp_expr = "TIMESTAMP_NTZ '2025-01-01' + id * INTERVAL 1 MINUTE AS MOMENT"
    database.replace_table(spark.range(1440).selectExpr(timestamp_expr), "t")
    partition_sizes_df = (
        database.read_by_time(spark, "t", "moment")
        .groupBy(spark_partition_id())
        .count()
    )
    assert [size for _, size in to_sorted_tuples(partition_sizes_df)] == [360] * 4


def test_read_supports_date_partition_column(spark, database):
    source_df = spark.range(50).selectExpr("DATE '2025-01-01' + int(id) AS BOOKED")
    database.replace_table(source_df, "t")
    assert_tables_equal(database.read_by_time(spark, "t", "booked"), source_df)


def test_catalog_replaces_table_only_on_commit(spark, database):
    with lakehouse_in(spark, database) as lakehouse:
        lakehouse.replace("t", spark.range(3))
        draft = lakehouse.draft("t", spark.sql("SELECT 1.5D AS `end (mwh)`"))
        assert lakehouse.read_back("t").row_count == 3
        lakehouse.commit(draft)
        assert lakehouse.read("t").first().asDict() == {"end (mwh)": 1.5}
