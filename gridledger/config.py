"""Site configuration: settings, database connections, input locations and output destination.

See ``site.example.toml`` for the format. Credentials are never hardcoded; in database settings,
``${NAME}`` expands to the value of that environment variable.
"""

import os
import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number, year

from gridledger.scratch import materialize
from gridledger.sinks.destination import Destination, Lakehouse, Partitioning
from gridledger.sinks.staging import Staged
from gridledger.sinks.warehouse import Warehouse
from gridledger.sources import workbooks
from gridledger.sources.database import Database, DatabaseInput, subquery
from gridledger.sources.schemas import SCHEMAS, TIME_COLUMNS
from gridledger.sources.tables import Input, InputError, Source, override_inputs

_WORKBOOK_KINDS = {
    "energy_history": "history",
    "tmc_objectives": "objectives",
    "unit_structures": "structures",
}


class ConfigError(ValueError):
    """Raised when the configuration is invalid."""


@dataclass(frozen=True)
class InputConfig:
    """Location of an input: ``parquet`` files, ``workbooks``, a ``table`` or a ``query``.

    A table or query is resolved against ``database`` if set, otherwise against the Spark catalog.
    """

    parquet: str | None = None
    workbooks: str | None = None
    table: str | None = None
    query: str | None = None
    database: str | None = None
    time_column: str | None = None
    extra_headers: Sequence[str] = ()

    def __post_init__(self) -> None:
        if sum(map(bool, (self.parquet, self.workbooks, self.table, self.query))) != 1:
            raise ConfigError(
                "An input needs exactly one of parquet, workbooks, table and query"
            )


@dataclass(frozen=True)
class DestinationConfig:
    """Output location: a Parquet warehouse under ``root`` if set, else catalog-managed tables."""

    namespace: str
    root: str | None = None
    table_format: str | None = None
    staging_database: str | None = None
    partition_by: Partitioning | None = None


@dataclass(frozen=True)
class Site:
    """Deployment-specific configuration. Unlisted inputs are read from ``input_folder``."""

    input_folder: str | None = None
    settings: Mapping[str, object] = field(default_factory=dict)
    databases: Mapping[str, Database] = field(default_factory=dict)
    inputs: Mapping[str, InputConfig] = field(default_factory=dict)
    destination: DestinationConfig | None = None

    def __post_init__(self) -> None:
        if unknown := set(self.inputs) - set(SCHEMAS):
            raise ConfigError(f"Unknown inputs: {', '.join(sorted(unknown))}")
        referenced_databases = {config.database for config in self.inputs.values()}
        referenced_databases.add(self.destination and self.destination.staging_database)
        if unknown := referenced_databases - {None, *self.databases}:
            raise ConfigError(f"Unknown databases: {', '.join(sorted(unknown))}")

    @classmethod
    def load(cls, path: str | Path) -> "Site":
        """Load the site configuration from a TOML file."""
        data = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        try:
            databases = _expand_env_vars(data.get("databases", {}))
            data["databases"] = {
                name: Database(**options) for name, options in databases.items()
            }
            inputs = data.get("inputs", {})
            data["inputs"] = {
                name: InputConfig(**options) for name, options in inputs.items()
            }
            if "destination" in data:
                data["destination"] = DestinationConfig(**data["destination"])
            return cls(**data)
        except TypeError as error:
            raise ConfigError(f"{path}: {error}") from error

    def open_source(self, spark: SparkSession) -> Source:
        """Return the inputs. Each is read lazily, and only for the years a job requests."""
        overrides = {name: self._input(spark, name) for name in self.inputs}
        return override_inputs(self.input_folder or {}, overrides)

    def open_destination(self, spark: SparkSession) -> Destination | None:
        """Return the destination for published tables, or ``None`` if not configured."""
        if (config := self.destination) is None:
            return None
        if config.root:
            target = Warehouse(
                spark, config.namespace, config.root, config.partition_by
            )
        else:
            target = Lakehouse(
                spark, config.namespace, config.table_format, config.partition_by
            )
        if config.staging_database:
            return Staged(self.databases[config.staging_database], target)
        return target

    def _input(self, spark: SparkSession, name: str) -> Input:
        config = self.inputs[name]
        if config.database is None:
            return config.parquet or cache(
                partial(_read_spark_input, spark, name, config)
            )
        return DatabaseInput(
            self.databases[config.database],
            config.table or subquery(config.query),
            config.time_column or TIME_COLUMNS.get(name),
        )


def _read_spark_input(spark: SparkSession, name: str, config: InputConfig) -> DataFrame:
    if config.workbooks and name == "workbooks":
        return workbooks.read_workbook_files(spark.read, config.workbooks)
    if config.workbooks:
        return _read_workbook_input(spark, name, config)
    return spark.table(config.table) if config.table else spark.sql(config.query)


def _read_workbook_input(
    spark: SparkSession, name: str, config: InputConfig
) -> DataFrame:
    """Read an input from workbooks, failing on any unusable file to prevent a partial refresh."""
    if name not in _WORKBOOK_KINDS:
        raise ConfigError(f"Input {name} cannot be read from workbooks")
    kind = _WORKBOOK_KINDS[name]
    layout = workbooks.LAYOUTS[kind]
    optional_headers = [
        header for header in layout.optional if header in SCHEMAS[name].names
    ]
    extra_headers = [header.lower() for header in config.extra_headers]
    layout = replace(layout, optional=optional_headers, extra=extra_headers)
    files_df = workbooks.read_workbook_files(spark.read, config.workbooks, kind)
    parsed_df = materialize(workbooks.parse_workbooks(files_df, {kind: layout}))

    statuses_df = workbooks.file_statuses(parsed_df).drop("file_bytes")
    worst_file = statuses_df.orderBy(
        ~col("status").isin(*workbooks.UNUSABLE_STATUSES)
    ).first()
    if worst_file is None:
        raise InputError(f"No workbook for input {name} at {config.workbooks}")
    if worst_file.status in workbooks.UNUSABLE_STATUSES:
        reason = worst_file.error or f"no header {worst_file.missing_headers}"
        raise InputError(
            f"Cannot use {worst_file.file_path} for input {name}: {reason}"
        )

    df = workbooks.sheet_rows(parsed_df, layout)
    if "ligne" in SCHEMAS[name].names:
        # Targets are cumulative per year, so row order only matters within a year.
        year_window = Window.partitionBy(year("debut_mois")).orderBy(
            "file_path", "sheet_row"
        )
        df = df.withColumn("ligne", row_number().over(year_window))
    return df.drop("file_path", "modified_at", "sheet_row")


def _expand_env_vars(value):
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    if not isinstance(value, str):
        return value
    try:
        return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], value)
    except KeyError as error:
        raise ConfigError(f"Environment variable {error} is not set") from None
