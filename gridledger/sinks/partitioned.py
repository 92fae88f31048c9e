"""Warehouse tables that are updated incrementally by rewriting only the affected partitions.

New files are written alongside the old ones, then each partition's location is updated. The swap is
atomic per partition, so an interrupted update can be completed by reapplying the same change.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from gridledger.operators.frames import join_null_safe
from gridledger.scratch import list_folder, make_folder
from gridledger.sinks.warehouse import Warehouse, sql_literal

Partition = date | int

_METADATA_PROPERTY_PREFIX = "gridledger.note."


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by ``column``, which holds a non-null month, year or load number.

    Concurrent writers are not supported.
    """

    warehouse: Warehouse
    name: str
    column: str

    def create_like(self, df: DataFrame) -> None:
        """Create an empty table with the schema of ``df`` if it does not exist."""
        if self.warehouse.exists(self.name):
            return
        folder = self.warehouse.table_folder(self.name)
        if list_folder(self.warehouse.spark, folder):
            raise RuntimeError(
                f"{folder} holds files of a table that the catalog does not know. "
                "Tables that are updated across runs need a catalog that lasts, such as Hive's."
            )
        make_folder(self.warehouse.spark, folder)
        self.warehouse.execute(
            f"CREATE TABLE {self._identifier} ({df.schema.toNullable().toDDL()}) USING parquet "
            f"PARTITIONED BY ({self.column}) LOCATION {sql_literal(folder)}"
        )

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``partitions``."""
        df = self.warehouse.read(self.name)
        if partitions is None:
            return df
        values = ", ".join(map(_partition_literal, partitions))
        return df.filter(f"{self.column} IN ({values})" if values else "false")

    def partitions(self) -> list[str]:
        """List the catalog's partition values as strings; empty if the table does not exist."""
        if not self.warehouse.exists(self.name):
            return []
        partition_rows = self.warehouse.execute(
            f"SHOW PARTITIONS {self._identifier}"
        ).collect()
        return [spec.partition("=")[2] for (spec,) in partition_rows]

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``.

        These are safe to collect because their number is bounded by the calendar periods covered.
        """
        return sorted(row[0] for row in df.select(self.column).distinct().collect())

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``partitions``.

        Files are sorted by the ``sort_by`` columns to enable data skipping on them.
        """
        self.create_like(df)
        spark = self.warehouse.spark
        folder = self.warehouse.unused_folder(self.name)
        # Rebalancing gives a small partition one file and spreads a large one over many tasks.
        output_df = df.hint("rebalance", self.column).sortWithinPartitions(
            self.column, *sort_by
        )
        output_df.write.partitionBy(self.column).parquet(folder)

        written = {entry for entry in list_folder(spark, folder) if "=" in entry}
        existing = {f"{self.column}={value}" for value in self.partitions()}
        emptied = {f"{self.column}={value}" for value in partitions} - written
        locations = {
            spec: f"LOCATION {sql_literal(f'{folder}/{spec}')}" for spec in written
        }
        if to_add := sorted(written - existing):
            self._alter(
                "ADD "
                + " ".join(
                    f"{_partition_clause(spec)} {locations[spec]}" for spec in to_add
                )
            )
        for spec in sorted(written & existing):
            self._alter(f"{_partition_clause(spec)} SET {locations[spec]}")
        if to_drop := sorted(emptied & existing):
            self._alter("DROP " + ", ".join(map(_partition_clause, to_drop)))

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``.

        ``changes`` must have the table's columns and is evaluated more than once. ``merge_fn`` must
        be idempotent so that an interrupted merge can be safely retried.
        """
        self.create_like(changes)
        if affected := self.partitions_of(changes):
            self.replace_partitions(merge_fn(self.read(affected), changes), affected)

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], keep: str = "true"
    ) -> None:
        """Upsert ``changes`` into the table, matching on ``keys``.

        A change that does not satisfy the ``keep`` predicate is treated as a delete.
        """

        def apply_changes(target: DataFrame, source: DataFrame) -> DataFrame:
            return join_null_safe(target, source, keys, "left_anti").unionByName(
                source.filter(keep)
            )

        self.merge(changes, apply_changes)

    def notes(self) -> defaultdict[str, dict[str, str]]:
        """Read the writing job's progress metadata, grouped by job-defined topic and key."""
        metadata = defaultdict(dict)
        for name, value in self.warehouse.properties(self.name).items():
            if name.startswith(_METADATA_PROPERTY_PREFIX) and value:
                topic, key = name.removeprefix(_METADATA_PROPERTY_PREFIX).split(".", 1)
                metadata[topic][key] = value
        return metadata

    def set_notes(self, metadata: Mapping[str, Mapping[str, str]]) -> None:
        """Atomically replace all progress metadata. Call after writing the data it describes."""
        old = _as_properties(self.notes())
        new = _as_properties(metadata)
        if old != new:
            self.warehouse.set_properties(self.name, dict.fromkeys(old, "") | new)

    @property
    def _identifier(self) -> str:
        return self.warehouse.identifier(self.name)

    def _alter(self, action: str) -> None:
        self.warehouse.execute(f"ALTER TABLE {self._identifier} {action}")


def _as_properties(metadata: Mapping[str, Mapping[str, str]]) -> dict[str, str]:
    return {
        f"{_METADATA_PROPERTY_PREFIX}{topic}.{key}": value
        for topic, entries in metadata.items()
        for key, value in entries.items()
    }


def _partition_literal(value: Partition) -> str:
    return f"DATE '{value}'" if isinstance(value, date) else str(value)


def _partition_clause(folder_name: str) -> str:
    column, _, value = folder_name.partition("=")
    return f"PARTITION ({column} = {sql_literal(value)})"
