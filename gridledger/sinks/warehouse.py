"""Versioned Parquet tables in Spark's session catalog, with atomic replacement.

Overwriting a Parquet table deletes it before the new data is written. Instead, each version is a
separate table, ``<name>__v<number>``, and readers query a view ``<name>`` that is swapped with one
``ALTER VIEW``, even if the schema changes. All versions up to the view's target count as published,
so an interrupted commit leaves either the old or the new table, with a consistent history. Running
queries keep access to their files, and earlier versions can be restored. Files are never deleted;
``superseded_folders`` lists the folders that an operator can clean up.
"""

import atexit
import json
import re
from datetime import UTC, datetime
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession

from gridledger.functions.columns import quoted
from gridledger.scratch import absolute_path, list_folder, new_folder, unique_name
from gridledger.sinks.destination import Destination, StagedTable, Partitioning

_FOLDER_PROPERTY = "gridledger.folder"
_PARTITION_LOCATIONS_PROPERTY = "gridledger.partition_places"
_VIEW_TARGET = re.compile(r"__v(\d+)`$")
_WRITE_FOLDER = r"\d{8}T\d{12}_\w+"
_TABLE_FILE = re.compile(
    rf"/(?P<write>{_WRITE_FOLDER})/((?P<partition>[^/=]+=[^/]+)/)?([^/=]+=[^/]+/)*[^/]+$"
)

_trial_warehouses: list["Warehouse"] = []


class Warehouse(Destination):
    """A namespace of external Parquet tables stored under ``root``.

    Concurrent writers to the same table are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        root: str,
        partition_by: Partitioning | None = None,
    ):
        super().__init__(spark, namespace, partition_by)
        self.root = absolute_path(spark, str(root))
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.identifier()} LOCATION {sql_literal(self.root)}"
        )

    @classmethod
    def trial(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse in scratch storage, for runs with no destination."""
        warehouse = cls(spark, unique_name("trial"), new_folder(spark, "warehouse"))
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            _trial_warehouses.append(warehouse)
        return warehouse

    def execute(self, statement: str) -> DataFrame:
        """Execute a SQL statement against the catalog."""
        return self.spark.sql(statement)

    def table_folder(self, name: str) -> str:
        """Return the root folder of a table."""
        return f"{self.root}/{name}"

    def unused_folder(self, name: str) -> str:
        """Return a unique output path for a table. Paths sort chronologically."""
        now = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.table_folder(name)}/{unique_name(now)}"

    def draft(self, name: str, df: DataFrame) -> StagedTable:
        folder = self.unused_folder(name)
        partition_by = list(self.partition_by.get(name, ()))
        # Rebalancing gives a small partition one file and spreads a large one over many tasks.
        output_df = (
            df.hint("rebalance", *map(quoted, partition_by)) if partition_by else df
        )
        output_df.write.parquet(folder, partitionBy=partition_by or None)
        staged_df = self.spark.read.schema(df.schema).parquet(folder)
        return StagedTable(
            name, staged_df.selectExpr(*map(quoted, df.columns)), folder, partition_by
        )

    def commit(self, staged: StagedTable) -> None:
        view = self.identifier(staged.name)
        table_info = self._describe(staged.name)
        if table_info.get("type") == "MANAGED":
            raise RuntimeError(
                f"{view} is a managed table; replacing it would move its files"
            )
        table = self.identifier(
            _version_table(staged.name, _published_version(table_info) + 1)
        )
        self._register(table, staged)
        if table_info.get("type") == "EXTERNAL":
            # A pre-existing table cannot be converted to a view, so it needs a one-time rename.
            backup_table = self.identifier(unique_name(f"{staged.name}__before"))
            self.execute(f"ALTER TABLE {view} RENAME TO {backup_table}")
        command = "ALTER" if table_info.get("type") == "VIEW" else "CREATE"
        columns = ", ".join(map(quoted, staged.rows.columns))
        self.execute(f"{command} VIEW {view} AS SELECT {columns} FROM {table}")

    def versions(self, name: str) -> dict[int, str]:
        """Map each published version of a table, numbered from 1, to its folder."""
        versions = range(1, _published_version(self._describe(name)) + 1)
        folders = (
            self.properties(_version_table(name, v))[_FOLDER_PROPERTY] for v in versions
        )
        return {
            v: f"{self.table_folder(name)}/{folder}"
            for v, folder in zip(versions, folders)
        }

    def kept_versions(self, name: str) -> list[int]:
        """List the versions whose files still exist, oldest first."""
        versions = sorted(self.versions(name).items())
        return [
            version for version, folder in versions if list_folder(self.spark, folder)
        ]

    def read_version(self, name: str, version: int) -> DataFrame:
        """Read a table as of ``version``."""
        return self._draft_of(name, version).rows

    def restore(self, name: str, version: int) -> None:
        """Republish an earlier version as the latest one, without copying data."""
        self.commit(self._draft_of(name, version))

    def superseded_folders(self, name: str) -> list[str]:
        """List the folders of a table's earlier versions, replaced partitions and failed writes.

        Folders newer than the table's latest active files are excluded, as they may belong to a
        write in progress.
        """
        active = {
            (match["write"], match["partition"])
            for match in map(_TABLE_FILE.search, self.read(name).inputFiles())
            if match
        }
        active_writes = {write for write, _ in active}
        superseded = []
        for write in list_folder(self.spark, self.table_folder(name)):
            folder = f"{self.table_folder(name)}/{write}"
            if write in active_writes:
                entries = list_folder(self.spark, folder)
                replaced = (
                    spec
                    for spec in entries
                    if "=" in spec and (write, spec) not in active
                )
                superseded += [f"{folder}/{spec}" for spec in replaced]
            elif re.fullmatch(_WRITE_FOLDER, write) and write < max(
                active_writes, default=""
            ):
                superseded.append(folder)
        return superseded

    def properties(self, name: str) -> dict[str, str]:
        """Return the table properties, or an empty dict if the table does not exist."""
        return self._describe(name).get("table_properties", {})

    def set_properties(self, name: str, properties: dict[str, str]) -> None:
        """Set table properties in the catalog."""
        self.execute(
            f"ALTER TABLE {self.identifier(name)} SET TBLPROPERTIES ({_format_properties(properties)})"
        )

    def _describe(self, name: str) -> dict:
        if not self.exists(name):
            return {}
        ((raw_json,),) = self.execute(
            f"DESCRIBE EXTENDED {self.identifier(name)} AS JSON"
        ).collect()
        return json.loads(raw_json)

    def _draft_of(self, name: str, version: int) -> StagedTable:
        """Load a version as a staged table with its original column order.

        The catalog lists partition columns last, so they are moved back to their saved positions.
        """
        table = _version_table(name, version)
        df = self.read(table)
        properties = self.properties(table)
        partition_indices = json.loads(properties[_PARTITION_LOCATIONS_PROPERTY])
        order = [
            i for i in range(len(df.columns)) if i not in partition_indices
        ] + partition_indices
        columns = [column for _, column in sorted(zip(order, df.columns))]
        folder = f"{self.table_folder(name)}/{properties[_FOLDER_PROPERTY]}"
        partition_by = [columns[i] for i in partition_indices]
        return StagedTable(
            name, df.selectExpr(*map(quoted, columns)), folder, partition_by
        )

    def _register(self, table: str, staged: StagedTable) -> None:
        """Register staged files as ``table``, replacing any entry left by an interrupted commit."""
        partition_indices = [
            staged.rows.columns.index(column) for column in staged.partition_by
        ]
        properties = {
            _FOLDER_PROPERTY: basename(staged.folder),
            _PARTITION_LOCATIONS_PROPERTY: str(partition_indices),
        }
        partition_by = ", ".join(map(quoted, staged.partition_by))
        self.execute(f"DROP TABLE IF EXISTS {table}")
        self.execute(
            f"CREATE TABLE {table} ({staged.rows.schema.toDDL()}) USING parquet "
            + (f"PARTITIONED BY ({partition_by}) " if partition_by else "")
            + f"LOCATION {sql_literal(staged.folder)} TBLPROPERTIES ({_format_properties(properties)})"
        )
        if partition_by:
            self.execute(f"ALTER TABLE {table} RECOVER PARTITIONS")


@atexit.register
def drop_trials() -> None:
    """Drop this process's trial warehouses from persistent catalogs, which outlive their files.

    Runs automatically at interpreter exit. Call it first if you stop the session yourself.
    """
    while _trial_warehouses:
        warehouse = _trial_warehouses.pop()
        if warehouse.spark.sparkContext._jsc is not None:
            warehouse.execute(f"DROP SCHEMA IF EXISTS {warehouse.identifier()} CASCADE")


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _version_table(name: str, version: int) -> str:
    return f"{name}__v{version}"


def _published_version(table_info: dict) -> int:
    """Return the version that a view points to, or 0 if it is not a versioned view."""
    match = _VIEW_TARGET.search(table_info.get("view_text", ""))
    return int(match[1]) if match else 0


def _format_properties(properties: dict[str, str]) -> str:
    return ", ".join(
        f"{sql_literal(key)} = {sql_literal(value)}"
        for key, value in properties.items()
    )
