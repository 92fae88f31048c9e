"""The common interface for destinations that tables are published to."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from gridledger.functions.columns import quoted
from gridledger.scratch import materialize

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

# Maps table names to their partition columns, which let readers prune partitions.
Partitioning = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class StagedTable:
    """The next version of a table: fully written and readable, but not yet published."""

    name: str
    rows: DataFrame
    folder: str | None = None
    partition_by: Sequence[str] = ()


class PublishResult(NamedTuple):
    """Counts from reading back a published table. They are None if the read failed."""

    table_name: str
    row_count: int | None = None
    column_count: int | None = None
    preview_count: int | None = None


class Destination(ABC):
    """A catalog namespace whose tables are fully replaced in two steps: stage, then commit."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        partition_by: Partitioning | None = None,
    ):
        self.spark = spark
        self.namespace = namespace
        self.partition_by = partition_by or {}

    @abstractmethod
    def draft(self, name: str, df: DataFrame) -> StagedTable:
        """Write ``df`` to a staging location without modifying the published table."""

    @abstractmethod
    def commit(self, staged: StagedTable) -> None:
        """Publish a staged table, replacing any existing data and schema."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table and return it as stored."""
        self.commit(self.draft(name, df))
        return self.read(name)

    def identifier(self, *name: str) -> str:
        """Return the fully qualified SQL identifier of a table, or of the namespace itself."""
        return ".".join(map(quoted, [*self.namespace.split("."), *name]))

    def exists(self, name: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.identifier(name))

    def read(self, name: str) -> DataFrame:
        """Read the table, refreshing it first to pick up changes from other sessions."""
        self.spark.catalog.refreshTable(self.identifier(name))
        return self.spark.table(self.identifier(name))

    def read_back(self, name: str) -> PublishResult:
        """Count a published table's rows and fetch a preview. Failures are logged, not raised."""
        try:
            df = self.read(name)
            preview = df.take(PREVIEW_ROWS)
            result = PublishResult(name, df.count(), len(df.columns), len(preview))
        except (PySparkException, Py4JJavaError):
            log.warning(
                "Table %s was published but could not be read back", name, exc_info=True
            )
            return PublishResult(name)
        log.info("Table %s holds %d rows", name, result.row_count)
        log.debug("First rows of %s: %s", name, preview)
        return result


class Lakehouse(Destination):
    """A namespace in a catalog with native table replacement and versioning, such as Iceberg."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        table_format: str | None = None,
        partition_by: Partitioning | None = None,
    ):
        super().__init__(spark, namespace, partition_by)
        self.table_format = table_format

    def draft(self, name: str, df: DataFrame) -> StagedTable:
        return StagedTable(name, materialize(df))

    def commit(self, staged: StagedTable) -> None:
        writer = staged.rows.writeTo(self.identifier(staged.name))
        if columns := self.partition_by.get(staged.name):
            writer = writer.partitionedBy(*map(quoted, columns))
        (
            writer.using(self.table_format) if self.table_format else writer
        ).createOrReplace()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        self.commit(StagedTable(name, df))
        return self.read(name)
