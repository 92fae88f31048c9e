"""Extract raw data from the three operational source systems, before any cleaning."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, year

from gridledger.functions.clock import whole_minutes
from gridledger.functions.measures import kilo_to_mega
from gridledger.functions.periods import month_start
from gridledger.functions.text import rstrip_whitespace
from gridledger.operators.frames import sort_with_salt
from gridledger.settings import DEFAULTS, Settings
from gridledger.sources.schemas import (
    ASSET,
    DIRECTORATE,
    END,
    ENTERED_AT,
    POWER,
    START,
    SUBSTATION,
)
from gridledger.sources.tables import Source, read_table


class CodeTable(NamedTuple):
    """A lookup table that maps an incident code to its label."""

    name: str
    key: str
    incident_column: str
    label: str


CODE_TABLES = (
    CodeTable("signal_codes", "code_signal", "signalisation", "signalisation"),
    CodeTable("cause_codes", "code_cause", "cause", "cause"),
    CodeTable("origin_codes", "code_origine_bcc", "code_origine_bcc", "origine"),
)
INCIDENT_INPUTS = ("incidents", *(table.name for table in CODE_TABLES))


def recent_readings(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the raw meter readings that count as delivered energy, from ``first_live_year`` on."""
    return read_table(spark, source, "meter_readings", settings.first_live_year)


def readings_newest_first(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all columns of the recent readings, sorted by reading date descending."""
    return sort_with_salt(recent_readings(spark, source, settings), desc("date_releve"))


def reading_extract(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract daily meter readings with their directorate, newest first."""
    return readings_newest_first(spark, source, settings).selectExpr(
        "libelle_direction AS dr",
        "libelle_ouvrage AS poste_source",
        "libelle_depart AS depart_el",
        "date(date_releve) AS date",
        "energie_livree",
    )


def readings_by_month(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Map each recent reading to the history schema, plus the source columns in ``keep``."""
    return recent_readings(spark, source, settings).select(
        month_start("date_releve").alias("date_mois"),
        col("energie_livree").alias("energie"),
        col("libelle_depart").alias("depart"),
        col("libelle_ouvrage").alias("poste_source"),
        year("date_releve").alias("annee"),
        *keep,
    )


def decode_incident_codes(
    spark: SparkSession, source: Source, first_year: int | None = None
) -> DataFrame:
    """Read incidents and replace their signal, cause and origin codes with labels.

    The inner joins drop incidents with unknown codes and fan out on duplicate lookup keys; see
    ``rejected_events`` and ``lookup_key_audit``. Spark auto-broadcasts small code tables.
    """
    incidents = read_table(spark, source, "incidents", first_year)
    for table in CODE_TABLES:
        labels = read_table(spark, source, table.name).toDF(
            table.incident_column, "_label"
        )
        incidents = (
            incidents.join(labels, table.incident_column)
            .drop(table.incident_column)
            .withColumnRenamed("_label", table.label)
        )
    return incidents


def extract_incidents(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Extract decoded incidents for the reporting years, plus the source columns in ``keep``."""
    return decode_incident_codes(spark, source, settings.first_year).select(
        col(DIRECTORATE).alias("dr"),
        col(SUBSTATION).alias("poste_source"),
        START,
        END,
        col(ASSET).alias("ouvrage"),
        "imputation",
        POWER,
        whole_minutes(START, END).alias("duree_incident"),
        kilo_to_mega("energie_non_dist").alias("end_mwh"),
        "signalisation",
        "lieu_defaut_hta",
        "reen_mode",
        rstrip_whitespace("resp_incident").alias("respo"),
        "origine",
        "cause",
        *keep,
    )


def extract_manoeuvres(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Extract switching operations and planned work for the reporting years.

    The entry timestamp is dropped unless it is listed in ``keep``.
    """
    manoeuvres = read_table(spark, source, "manoeuvres", settings.first_year)
    return manoeuvres if ENTERED_AT in keep else manoeuvres.drop(ENTERED_AT)
