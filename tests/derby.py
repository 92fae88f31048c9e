"""An embedded Derby database for tests."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from gridledger.scratch import unique_name
from gridledger.sinks.destination import Lakehouse
from gridledger.sources.database import Database
from gridledger.streaming.runner import session_settings

JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


@contextmanager
def machine_time_zone(spark: SparkSession, name: str) -> Iterator[None]:
    """Temporarily set the JVM's default time zone to ``name``."""
    time_zone_cls = spark._jvm.java.util.TimeZone
    original_zone = time_zone_cls.getDefault()
    time_zone_cls.setDefault(time_zone_cls.getTimeZone(name))
    try:
        yield
    finally:
        time_zone_cls.setDefault(original_zone)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database (no open port), with the JVM in UTC for JDBC."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    with machine_time_zone(spark, "UTC"):
        yield Database(
            f"jdbc:derby:memory:{unique_name('test')};create=true", connections=4
        )


@contextmanager
def lakehouse_in(spark: SparkSession, database: Database) -> Iterator[Lakehouse]:
    """Yield a lakehouse backed by ``database``, whose catalog handles table replacement itself."""
    catalog_key = f"spark.sql.catalog.{(name := unique_name('lake'))}"
    with session_settings(
        spark, {catalog_key: JDBC_CATALOG, f"{catalog_key}.url": database.url}
    ):
        yield Lakehouse(spark, f"{name}.APP")
