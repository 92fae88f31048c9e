"""Incident stream alerts: incident bursts per substation, high interrupted power per directorate.

A late row can merge two bursts, and a correction can increase the power of an incident that was
already counted. Spark does not support update mode for such chained aggregations. Instead, each
micro-batch is appended to an incident log, results are recomputed for the affected keys and days,
and changed results are appended to a change log. Nothing else is written.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, sequence, to_date

from gridledger.functions.clock import interval, slot_number, slot_start
from gridledger.functions.columns import ColumnOrName, total
from gridledger.functions.periods import day_literal
from gridledger.operators.frames import append, select_not_null, filter_not_null
from gridledger.operators.intervals import with_chain_start
from gridledger.operators.skew import apply_with_skew_split
from gridledger.scratch import materialize
from gridledger.settings import Settings
from gridledger.sinks.change_log import BatchLog, ChangeLog
from gridledger.sinks.warehouse import Warehouse
from gridledger.sources.schemas import ASSET, DIRECTORATE, POWER, START, SUBSTATION
from gridledger.sources.tables import Source, read_table
from gridledger.streaming.runner import StreamRunner

BURST_TABLE = "incident_bursts"
BURST_MEMBER_TABLE = "substation_incidents"
BURST_GAP = timedelta(minutes=30)
BURST_INCIDENTS = 3

ALERT_TABLE = "regional_alerts"
ALERT_MEMBER_TABLE = "directorate_incidents"
ALERT_WINDOW = timedelta(hours=1)
ALERT_SLIDE = timedelta(minutes=15)
ALERT_KW = 5000

_MONTH_PARTITION_EXPR = "year(day) * 100 + month(day)"


def start_incident_bursts(
    spark: SparkSession, source: Source, settings: Settings, runner: StreamRunner
) -> None:
    """Detect bursts of three or more incidents at one substation, at most 30 minutes apart."""
    incidents = select_not_null(
        read_table(spark, source, "incidents"), SUBSTATION, ASSET, START
    )
    incidents = incidents.select(to_date(START).alias("day"), "*")
    incident_log = BatchLog(runner.warehouse, BURST_MEMBER_TABLE, _MONTH_PARTITION_EXPR)
    incident_log.create_like(incidents)
    keys = [SUBSTATION, "first_start"]
    burst_log = ChangeLog(runner.warehouse, BURST_TABLE, keys, "year(first_start)")
    burst_log.create_like(_find_bursts(incident_log.read(), hot=False))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        incident_log.append(batch_df, batch_id)
        _update_bursts(batch_df, batch_id, incident_log, burst_log)

    runner.for_each_batch(incidents, BURST_TABLE, write_batch)


def read_incident_bursts(warehouse: Warehouse) -> DataFrame:
    """Return the bursts detected so far, including ongoing ones."""
    return warehouse.read(BURST_TABLE).drop("last_day")


def start_regional_alerts(
    spark: SparkSession, source: Source, settings: Settings, runner: StreamRunner
) -> None:
    """Alert on each one-hour sliding window where a directorate's incidents total at least 5 MW."""
    incidents = filter_not_null(
        read_table(spark, source, "incidents"), DIRECTORATE, ASSET, START
    ).select(to_date(START).alias("day"), DIRECTORATE, ASSET, START, POWER)
    incident_log = BatchLog(runner.warehouse, ALERT_MEMBER_TABLE, _MONTH_PARTITION_EXPR)
    incident_log.create_like(incidents)
    keys = [DIRECTORATE, "window_start"]
    alert_log = ChangeLog(runner.warehouse, ALERT_TABLE, keys, "year(window_start)")
    alert_log.create_like(_find_alerts(incident_log.read()))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        incident_log.append(batch_df, batch_id)
        _update_alerts(batch_df, batch_id, incident_log, alert_log)

    runner.for_each_batch(incidents, ALERT_TABLE, write_batch)


def read_regional_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the alerts raised so far."""
    return warehouse.read(ALERT_TABLE).drop("day")


def _find_bursts(incidents: DataFrame, hot: bool) -> DataFrame:
    incidents = incidents.select(SUBSTATION, ASSET, START).distinct()
    return (
        with_chain_start(incidents, [SUBSTATION], START, START, hot=hot, gap=BURST_GAP)
        .groupBy(SUBSTATION, col("chain_start").alias("first_start"))
        .agg(
            F.max(START).alias("last_start"),
            count("*").alias("incident_count"),
            count_distinct(ASSET).alias("assets"),
        )
        .filter(col("incident_count") >= BURST_INCIDENTS)
        .select(to_date("last_start").alias("last_day"), "*")
    )


def _update_bursts(
    batch_df: DataFrame, batch_id: int, incident_log: BatchLog, burst_log: ChangeLog
) -> None:
    """Recompute the bursts that overlap the days around the batch's incidents.

    A new incident can merge stored bursts, as well as sequences too short to have been stored,
    which lie within ``BURST_INCIDENTS - 1`` gaps of it. Reading the days covered by both ensures
    that every affected burst is recomputed in full.
    """
    nearby_days = _days_around(batch_df, SUBSTATION, BURST_GAP * (BURST_INCIDENTS - 1))
    if not (days := _collect_days(nearby_days)):
        return

    def explode_by_day(bursts: DataFrame) -> DataFrame:
        return bursts.withColumn("day", _explode_days("first_start", "last_start"))

    def filter_overlapping(bursts: DataFrame) -> DataFrame:
        return (
            explode_by_day(bursts)
            .join(nearby_days, nearby_days.columns, "left_semi")
            .select(bursts.columns)
        )

    recent_changes = burst_log.history(batch_id).filter(
        col("last_day") >= day_literal(min(days))
    )
    existing = materialize(burst_log.latest(filter_overlapping(recent_changes)))
    affected_days = append(
        nearby_days, explode_by_day(existing).select(nearby_days.columns)
    )
    incidents = _read_logged_incidents(
        incident_log, affected_days, _collect_days(affected_days)
    )
    recomputed = apply_with_skew_split(incidents, [SUBSTATION], _find_bursts)
    burst_log.update(existing, filter_overlapping(recomputed).distinct(), batch_id)


def _find_alerts(df: DataFrame) -> DataFrame:
    incidents = df.groupBy(DIRECTORATE, ASSET, START).agg(F.max(POWER).alias(POWER))
    return (
        _with_sliding_windows(incidents)
        .groupBy(DIRECTORATE, "window_start")
        .agg(count("*").alias("incident_count"), total(POWER).alias("interrupted_kw"))
        .filter(col("interrupted_kw") >= ALERT_KW)
        .select(to_date("window_start").alias("day"), "*")
    )


def _update_alerts(
    batch_df: DataFrame, batch_id: int, incident_log: BatchLog, alert_log: ChangeLog
) -> None:
    """Recompute the totals of the windows that contain an incident from the batch."""
    nearby_days = _days_around(batch_df, DIRECTORATE, ALERT_WINDOW)
    if not (days := _collect_days(nearby_days)):
        return
    affected_keys = _with_sliding_windows(batch_df).select(*alert_log.keys)

    def filter_affected(windows: DataFrame) -> DataFrame:
        return windows.join(affected_keys, affected_keys.columns, "left_semi").select(
            windows.columns
        )

    existing = alert_log.latest(
        filter_affected(alert_log.history(batch_id).filter(_day_filter_sql(days)))
    )
    alert_log.update(
        existing,
        filter_affected(
            _find_alerts(_read_logged_incidents(incident_log, nearby_days, days))
        ),
        batch_id,
    )


def _with_sliding_windows(incidents: DataFrame) -> DataFrame:
    last_slot = slot_number(START, ALERT_SLIDE)
    slots = sequence(last_slot - (ALERT_WINDOW // ALERT_SLIDE - 1), last_slot)
    windows = incidents.withColumn("window_start", explode(slots))
    return windows.withColumn("window_start", slot_start("window_start", ALERT_SLIDE))


def _explode_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    return explode(sequence(to_date(start), to_date(end)))


def _days_around(incidents: DataFrame, key_col: str, margin: timedelta) -> DataFrame:
    """Return the distinct (``key_col``, ``day``) pairs within ``margin`` of an incident's start."""
    day = _explode_days(col(START) - interval(margin), col(START) + interval(margin))
    return materialize(incidents.select(key_col, day.alias("day")).distinct())


def _collect_days(df: DataFrame) -> list[date]:
    """Collect the distinct days to the driver. The result size is bounded by the date range."""
    return [row.day for row in df.select("day").distinct().collect()]


def _day_filter_sql(days: Collection[date]) -> str:
    return f"day IN ({', '.join(f"DATE '{day}'" for day in days)})"


def _read_logged_incidents(
    incident_log: BatchLog, keys_df: DataFrame, days: Collection[date]
) -> DataFrame:
    """Read the logged incidents for the given keys and days, skipping files for other days."""
    logged = incident_log.read({day.year * 100 + day.month for day in days}).filter(
        _day_filter_sql(days)
    )
    return logged.join(keys_df, keys_df.columns, "left_semi")
