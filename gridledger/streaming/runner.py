"""Read landing folders as streams and write their output with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from gridledger.scratch import make_folder, materialize, short_lived_files
from gridledger.sinks.partitioned import PartitionedTable
from gridledger.sinks.warehouse import Warehouse
from gridledger.sources.drift import read_validated_stream
from gridledger.sources.workbooks import read_workbook_files

BATCH_BYTES = 64 * 2**30

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder`` for input ``name``.

    If a file is missing a column that the job uses, the stream fails instead of reading nulls.
    Workbooks may also arrive as plain .xlsx files, in a folder named after their kind.
    """

    def create_reader() -> DataStreamReader:
        # By default Spark ignores files a week older than the newest, which can skip copied files.
        return spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
        )

    if name != "workbooks":
        return read_validated_stream(create_reader(), str(folder), name)
    parquet_df = read_validated_stream(
        create_reader().option("pathGlobFilter", "*.parquet"), str(folder), name
    )
    return parquet_df.unionByName(read_workbook_files(create_reader(), str(folder)))


@dataclass
class StreamRunner:
    """Runs streaming queries that write to ``warehouse`` and checkpoint alongside its tables.

    Attributes:
        warehouse: Warehouse that holds the output tables.
        trigger_seconds: Trigger interval. If None, process the available files and stop.
        state_partitions: Number of state store partitions, which cannot change after a query first
            starts. If None, use the session's number of shuffle partitions.
    """

    warehouse: Warehouse
    trigger_seconds: int | None = None
    state_partitions: int | None = None
    queries: list[StreamingQuery] = field(default_factory=list, init=False)

    def append(self, df: DataFrame, name: str) -> None:
        """Append ``df`` to a table. Spark's file sink commits batches atomically, exactly once."""
        folder = self.warehouse.table_folder(name)
        make_folder(self.warehouse.spark, folder)
        with self._writer(df, name) as writer:
            table = self.warehouse.identifier(name)
            self.queries.append(writer.toTable(table, "parquet", "append", path=folder))

    def upsert(
        self,
        df: DataFrame,
        name: str,
        partition_col: str,
        keys: Sequence[str],
        keep: str = "true",
    ) -> None:
        """Upsert the aggregation ``df`` into a table, retaining only rows that satisfy ``keep``."""
        table = PartitionedTable(self.warehouse, name, partition_col)
        table.create_like(df)
        self.for_each_batch(
            df, name, lambda batch_df, _: table.upsert(batch_df, keys, keep)
        )

    def for_each_batch(
        self, df: DataFrame, name: str, write_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``write_batch`` with each micro-batch of new or changed rows and its batch ID.

        An interrupted batch is replayed. Each batch is first materialized to a scratch table, so
        ``write_batch`` can read it repeatedly without touching the state store, and with adaptive
        query execution, which is disabled for streaming queries.
        """
        spark = self.warehouse.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_files(spark):
                write_batch(materialize(batch_df, spark), batch_id)

        with self._writer(df, name) as writer:
            self.queries.append(
                writer.outputMode("update").foreachBatch(process_batch).start()
            )

    def wait(self) -> None:
        """Block until all started queries terminate. If one fails, stop the rest and raise."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            for query in self.queries:
                query.stop()
            self.queries.clear()

    @contextmanager
    def _writer(self, df: DataFrame, name: str) -> Iterator[DataStreamWriter]:
        spark = df.sparkSession
        session_conf = spark.conf.getAll
        settings = {
            key: value
            for key, value in _ROCKSDB_STATE_CONFIG.items()
            if key not in session_conf
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        checkpoint = f"{self.warehouse.root}/_checkpoints/{name}"
        writer = df.writeStream.option("checkpointLocation", checkpoint)
        # A query copies the session config when it starts, so it can be restored right after.
        with session_settings(spark, settings):
            if self.trigger_seconds is None:
                yield writer.trigger(availableNow=True)
            else:
                yield writer.trigger(processingTime=f"{self.trigger_seconds} seconds")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the previous values on exit."""
    original_conf = spark.conf.getAll
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)
