"""Read from and write to relational databases using Spark's JDBC data source."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

INSERT_BATCH_ROWS = 5000
FETCH_ROWS = 10_000


@dataclass(frozen=True)
class Database:
    """Connection settings and read/write helpers for a JDBC database.

    Attributes:
        url: JDBC URL.
        options: Additional JDBC options, such as ``user`` and ``password``.
        connections: Maximum number of concurrent connections per read or write.
        timestamp_literal: The dialect's timestamp literal template, with ``{}`` for the value.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    timestamp_literal: str = "CAST('{}' AS TIMESTAMP)"

    def read(
        self,
        spark: SparkSession,
        relation: str,
        predicates: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a table, view or aliased subquery as one partition per predicate (default: one).

        Timestamps are read as TIMESTAMP_NTZ, and Spark pushes simple filters down to the database.
        """
        _require_utc(spark)
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": str(FETCH_ROWS),
            **self.options,
        }
        return spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Return the result of a query executed by the database."""
        return self.read(spark, subquery(sql))

    def read_by_time(
        self, spark: SparkSession, relation: str, column: str, since: date | None = None
    ) -> DataFrame:
        """Read in parallel, using balanced range partitions on the date or timestamp ``column``.

        The database computes daily row counts and filters out rows before ``since``. The ranges
        are contiguous and the first and last are unbounded, so every row is read exactly once even
        if the counts are stale.
        """
        ((_, dtype),) = self.query(spark, f"SELECT {column} FROM {relation}").dtypes

        def to_literal(value: date) -> str:
            if dtype == "date":
                return f"CAST('{value:%Y-%m-%d}' AS DATE)"
            return self.timestamp_literal.format(f"{value:%Y-%m-%d %H:%M:%S}")

        base_filter = (
            f"{column} >= {to_literal(since)}" if since else f"{column} IS NOT NULL"
        )
        days_sql = f"SELECT CAST({column} AS DATE) AS on_day FROM {relation} WHERE {base_filter}"
        counts_sql = f"SELECT on_day, COUNT(*) AS day_rows FROM {subquery(days_sql)} GROUP BY on_day"
        bounds = _compute_partition_bounds(
            sorted(self.query(spark, counts_sql).collect()), self.connections
        )
        ranges = range_conditions(column, list(map(to_literal, bounds)))
        predicates = [f"{base_filter} AND {condition}" for condition in ranges]
        if since is None:
            predicates[0] = f"({predicates[0]}) OR {column} IS NULL"
        return self.read(spark, relation, predicates)

    def replace_table(self, df: DataFrame, table: str) -> None:
        """Drop ``table`` if it exists, recreate it and batch-insert the rows of ``df``."""
        _require_utc(df.sparkSession)
        properties = {
            "batchsize": str(INSERT_BATCH_ROWS),
            "numPartitions": str(self.connections),
            **self.options,
        }
        df.write.jdbc(self.url, table, mode="overwrite", properties=properties)


@dataclass(frozen=True)
class DatabaseInput:
    """A database-backed input, read in parallel if ``time_column`` is set.

    ``relation`` and ``time_column`` must use the spelling and quoting the database expects.
    """

    database: Database
    relation: str
    time_column: str | None = None

    def open(self, spark: SparkSession, since: date | None = None) -> DataFrame:
        """Read the input. Partitioned reads neither fetch nor count rows before ``since``."""
        if self.time_column is None:
            return self.database.read(spark, self.relation)
        return self.database.read_by_time(spark, self.relation, self.time_column, since)


def subquery(sql: str) -> str:
    """Wrap ``sql`` as an aliased subquery for use in place of a table name."""
    return f"({sql}) source_rows"


def range_conditions(column: str, bounds: Sequence[object]) -> list[str]:
    """Build SQL predicates that partition non-null ``column`` values at ascending ``bounds``."""
    if not bounds:
        return [f"{column} IS NOT NULL"]
    inner_ranges = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    return [f"{column} < {bounds[0]}", *inner_ranges, f"{column} >= {bounds[-1]}"]


def _require_utc(spark: SparkSession) -> None:
    """Raise unless the JVM time zone is UTC, as any other zone can shift JDBC timestamps."""
    zone = spark._jvm.java.util.TimeZone.getDefault()
    if zone.getRawOffset() or zone.observesDaylightTime():
        raise RuntimeError(
            f"Time zone {zone.getID()} would shift timestamps on their way through JDBC; "
            "start all of Spark's JVMs with -Duser.timezone=UTC"
        )


def _compute_partition_bounds(
    day_counts: Sequence[tuple[date, int]], num_partitions: int
) -> list[datetime]:
    """Return timestamps that split the rows into equal partitions, interpolating within a day."""
    total_rows = sum(int(count) for _, count in day_counts)
    bounds, rows_seen = [], 0
    for day, count in day_counts:
        while (
            offset := total_rows * (len(bounds) + 1) // num_partitions - rows_seen
        ) < count:
            bounds.append(
                datetime.combine(day, time()) + timedelta(days=offset / int(count))
            )
        rows_seen += int(count)
    return bounds
