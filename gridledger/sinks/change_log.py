"""Log-structured tables for streaming updates, where each micro-batch appends only its own rows."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from gridledger.operators.frames import append
from gridledger.scratch import materialize
from gridledger.sinks.partitioned import PartitionedTable
from gridledger.sinks.warehouse import Warehouse

PIECES_PER_PERIOD = 16

_BATCH_ID_LIMIT = 10**10


@dataclass(frozen=True)
class BatchLog:
    """A log of rows, each tagged with its micro-batch ID in the ``batch`` column.

    A batch adds one partition (``piece``) per period in its data. Once a period has too many
    partitions, the smaller half are compacted into the new one, so large partitions are rarely
    rewritten. An interrupted write can leave a row in two partitions, so readers must tolerate
    duplicates. Files are sorted by the first column to enable data skipping on it.

    Attributes:
        period: SQL expression for the integer period, such as a year, that readers filter by.
    """

    warehouse: Warehouse
    name: str
    period: str

    def create_like(self, df: DataFrame) -> None:
        """Create the log table from the schema of ``df`` if it does not exist."""
        self._table.create_like(self._in_pieces(_with_batch_id(df, 0), 0))

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the log, optionally filtered to ``periods``."""
        if periods is None:
            return self._table.read().drop("piece")
        partitions = self._pieces()
        return self._table.read(
            p for period in periods for p in partitions[period]
        ).drop("piece")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df``, replacing rows already written by ``batch_id``. Evaluates ``df`` twice."""
        partitions, to_compact = self._pieces(), set()
        for new_partition in self._table.partitions_of(self._in_pieces(df, batch_id)):
            existing = partitions[new_partition // _BATCH_ID_LIMIT]
            to_compact |= {new_partition} & set(existing)
            if len(existing) >= PIECES_PER_PERIOD:
                row_counts = dict(
                    self._table.read(existing).groupBy("piece").count().collect()
                )
                to_compact.update(
                    sorted(existing, key=row_counts.get)[: len(existing) // 2]
                )
        prior_df = (
            self._table.read(to_compact).filter(col("batch") != batch_id).drop("piece")
        )
        merged_df = append(_with_batch_id(df, batch_id), prior_df)
        self._table.replace_partitions(
            self._in_pieces(merged_df, batch_id), to_compact, df.columns[:1]
        )

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(self.warehouse, self.name, "piece")

    def _pieces(self) -> dict[int, list[int]]:
        partitions_by_period = defaultdict(list)
        for partition in map(int, self._table.partitions()):
            partitions_by_period[partition // _BATCH_ID_LIMIT].append(partition)
        return partitions_by_period

    def _in_pieces(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn(
            "piece", expr(self.period).cast("long") * _BATCH_ID_LIMIT + batch_id
        )


@dataclass(frozen=True)
class ChangeLog:
    """A keyed table, exposed as a view ``name`` of the latest row per key in ``<name>_changes``.

    A row's ``period`` must be determined by its ``keys``.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    period: str

    def create_like(self, df: DataFrame) -> None:
        """Create the log and the view from the schema of ``df`` if they do not exist."""
        self._log.create_like(df.withColumn("removed", lit(False)))
        columns = ", ".join(df.columns)
        identifier = self.warehouse.identifier
        self.warehouse.execute(
            f"CREATE VIEW IF NOT EXISTS {identifier(self.name)} AS SELECT {columns} "
            f"FROM (SELECT *, {self._age} AS age FROM {identifier(self._log.name)}) "
            "WHERE age = 1 AND NOT removed"
        )

    def history(self, batch_id: int) -> DataFrame:
        """Return all row versions written by batches before ``batch_id``."""
        return self._log.read().filter(col("batch") < batch_id)

    def latest(self, history: DataFrame) -> DataFrame:
        """Return the latest row per key, excluding deleted keys.

        ``history`` may be a subset of the log, but must include the last version of each key in it.
        """
        current_df = history.withColumn("age", expr(self._age)).filter(
            "age = 1 AND NOT removed"
        )
        return current_df.drop("age", "removed", "batch")

    def update(self, before: DataFrame, after: DataFrame, batch_id: int) -> None:
        """Diff ``after`` against ``before`` and log the resulting upserts and tombstones."""
        after = materialize(after)
        upserts = after.join(before, after.columns, "left_anti")
        deletes = before.join(after, list(self.keys), "left_anti")
        changes = append(
            upserts.withColumn("removed", lit(False)),
            deletes.withColumn("removed", lit(True)),
        )
        self._log.append(materialize(changes), batch_id)

    @property
    def _log(self) -> BatchLog:
        return BatchLog(self.warehouse, f"{self.name}_changes", self.period)

    @property
    def _age(self) -> str:
        return f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY batch DESC)"


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch", lit(batch_id).cast("long"))
