"""Registry of the streaming jobs that run over landing folders."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridledger.settings import DEFAULTS, Settings
from gridledger.sinks.warehouse import Warehouse
from gridledger.sources.schemas import EVENT_INPUTS
from gridledger.sources.tables import Source, override_inputs
from gridledger.streaming import alerts, outages, readings, workbooks
from gridledger.streaming.runner import StreamRunner, read_landing


@dataclass(frozen=True)
class StreamJob:
    """A job's streaming inputs, and the functions that start it and read its output."""

    streamed: tuple[str, ...]
    start: Callable[[SparkSession, Source, Settings, StreamRunner], None]
    read: Callable[[Warehouse], DataFrame]

    def run(
        self,
        source: Source,
        landing_root: str,
        runner: StreamRunner,
        settings: Settings = DEFAULTS,
    ) -> None:
        """Ingest unprocessed files under ``landing_root/<input>``, blocking until the queries end.

        Static inputs are read from ``source``.
        """
        spark = runner.warehouse.spark
        streams = {
            name: read_landing(spark, f"{landing_root}/{name}", name)
            for name in self.streamed
        }
        self.start(spark, override_inputs(source, streams), settings, runner)
        runner.wait()


_READINGS = ("meter_readings",)
_INCIDENTS = ("incidents",)

STREAM_JOBS = {
    "monthly_energy": StreamJob(
        _READINGS, readings.start_monthly_energy, readings.read_monthly_energy
    ),
    "month_close": StreamJob(
        _READINGS, readings.start_month_close, readings.read_month_close
    ),
    "clean_incidents": StreamJob(
        _INCIDENTS, outages.start_clean_incidents, outages.read_clean_incidents
    ),
    "segment_tmc": StreamJob(
        EVENT_INPUTS, outages.start_segment_tmc, outages.read_segment_tmc
    ),
    "open_outages": StreamJob(
        _INCIDENTS, outages.start_open_outages, outages.read_open_outages
    ),
    "faults_after_work": StreamJob(
        EVENT_INPUTS, outages.start_faults_after_work, outages.read_faults_after_work
    ),
    "incident_bursts": StreamJob(
        _INCIDENTS, alerts.start_incident_bursts, alerts.read_incident_bursts
    ),
    "regional_alerts": StreamJob(
        _INCIDENTS, alerts.start_regional_alerts, alerts.read_regional_alerts
    ),
    "workbook_intake": StreamJob(
        ("workbooks",), workbooks.start_workbook_intake, workbooks.read_workbook_intake
    ),
}
