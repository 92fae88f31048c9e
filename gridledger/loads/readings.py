"""Incremental load of meter readings that overwrites only the changed month partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridledger.functions.periods import in_months
from gridledger.loads.progress import find_changed_months, digest, find_changes
from gridledger.operators.frames import literal_table
from gridledger.plans.extracts import readings_by_month
from gridledger.settings import DEFAULTS, Settings
from gridledger.sinks.partitioned import PartitionedTable
from gridledger.sinks.warehouse import Warehouse
from gridledger.sources.schemas import ENTERED_AT
from gridledger.sources.tables import Source, validate_inputs

READINGS_TABLE = "readings_by_month"


def load_new_readings(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
    reconcile: bool = False,
) -> DataFrame:
    """Load the readings entered since the last load and return the months that were rewritten.

    Affected months are re-read in full and overwritten, so a repeated or interrupted load creates
    no duplicates. With ``reconcile``, every source month is also compared with the stored table.
    This requires a full scan, but detects deleted and backdated readings.
    """
    validate_inputs(spark, source, ["meter_readings"])
    table = PartitionedTable(
        warehouse or Warehouse.trial(spark), READINGS_TABLE, "date_mois"
    )
    readings = readings_by_month(
        spark, source, settings, keep=[ENTERED_AT, "date_releve"]
    )
    output = readings.drop(ENTERED_AT, "date_releve")
    table.create_like(output)

    state = table.notes()["readings"]
    affected_months, state = find_changes(
        readings, col("date_mois"), state, settings.run_date
    )
    if reconcile:
        affected_months |= find_changed_months(
            _compute_month_digests(table.read()), _compute_month_digests(output)
        )
    if affected_months:
        affected_readings = readings.filter(in_months("date_releve", affected_months))
        table.replace_partitions(
            affected_readings.select(output.columns), affected_months
        )
    table.set_notes({"readings": state})
    return literal_table(
        spark, [(month,) for month in sorted(affected_months)], "date_mois date"
    )


def _compute_month_digests(readings: DataFrame) -> dict[str, str]:
    digests = readings.groupBy("date_mois").agg(digest(*sorted(readings.columns)))
    return {str(month): str(value) for month, value in digests.collect()}
