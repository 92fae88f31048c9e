"""Connected-component analyses: incident cascades and supply zones."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    lag,
    lit,
    posexplode,
    struct,
    when,
)

from gridledger.functions.clock import interval, slot_number
from gridledger.functions.columns import total
from gridledger.functions.text import has_text
from gridledger.operators.components import connected_components
from gridledger.operators.frames import append, filter_not_null
from gridledger.operators.skew import join_group_summary
from gridledger.scratch import materialize
from gridledger.sources.schemas import ASSET, START, SUBSTATION
from gridledger.sources.tables import Source, read_table


def outage_cascades(
    spark: SparkSession, source: Source, link_minutes: int = 10
) -> DataFrame:
    """Return each incident with the earliest incident and the size of its cascade.

    Incidents are linked if they start within ``link_minutes`` of each other at the same substation
    or fault location. A cascade is a connected component of the resulting graph.
    """
    incidents = filter_not_null(read_table(spark, source, "incidents"), ASSET, START)
    incidents = incidents.withColumn(
        "node", concat_ws("|", col(START).cast("string"), ASSET)
    )
    components = connected_components(
        _cascade_links(incidents, timedelta(minutes=link_minutes))
    )
    members = materialize(
        incidents.select(ASSET, START, "node")
        .distinct()
        .join(components, "node", "left")
        .drop("node")
    )
    cascades = (
        filter_not_null(members, "component")
        .groupBy("component")
        .agg(F.min(struct(START, ASSET)).alias("root"), count("*").alias("size"))
    )
    linked = join_group_summary(
        filter_not_null(members, "component"), cascades, ["component"]
    )
    isolated = members.filter("component IS NULL").withColumns(
        {"root": struct(START, ASSET), "size": lit(1)}
    )
    return append(linked, isolated).selectExpr(
        ASSET,
        START,
        f"root.{START} AS root_start",
        f"root.{ASSET} AS root_asset",
        "size AS cascade_size",
    )


def supply_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each substation to a zone: a set of substations connected by shared feeders.

    Reassigning a feeder changes a substation's energy but not its zone's, so zones are comparable
    over time. Substations are linked to their feeder's first substation by name, not pairwise.
    """
    feeder_totals = materialize(
        filter_not_null(read_table(spark, source, "meter_readings"), "libelle_ouvrage")
        .groupBy(
            col("libelle_ouvrage").alias("node"), col("libelle_depart").alias("feeder")
        )
        .agg(F.sum("energie_livree").alias("kwh"))
    )
    known_feeders = filter_not_null(feeder_totals, "feeder")
    shared_feeders = (
        known_feeders.groupBy("feeder")
        .agg(F.min("node").alias("first"), count("*").alias("substations"))
        .filter("substations > 1")
    )
    components = connected_components(
        join_group_summary(known_feeders, shared_feeders, ["feeder"]).select(
            "node", "first"
        )
    )
    substations = (
        feeder_totals.groupBy("node")
        .agg(F.sum("kwh").alias("kwh"))
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    zones = substations.groupBy("component").agg(
        F.min("node").alias("zone_name"),
        count("*").alias("zone_size"),
        total("kwh").alias("zone_kwh"),
    )
    return join_group_summary(substations, zones, ["component"]).select(
        col("node").alias("poste_source"), "zone_name", "zone_size", "zone_kwh"
    )


def _cascade_links(incidents: DataFrame, max_gap: timedelta) -> DataFrame:
    """Build O(n) edges that give the same components as linking all pairs within ``max_gap``.

    Start times are bucketed into slots of length ``max_gap``. Incidents in the same slot and
    location are all connected, so each gets an edge to the slot's first. Other edges can only join
    adjacent slots, based on their closest incidents. Each location's window partition has at most
    one row per time slot.
    """
    fault_location = when(has_text("lieu_defaut_hta"), col("lieu_defaut_hta"))
    keys = ["kind", "place", "slot"]
    incident_locations = incidents.select(
        "node",
        START,
        slot_number(START, max_gap).alias("slot"),
        posexplode(array(SUBSTATION, fault_location)).alias("kind", "place"),
    ).filter("place IS NOT NULL")

    window = Window.partitionBy("kind", "place").orderBy("slot")
    is_within_gap = col("earliest") - lag("latest").over(window) <= interval(max_gap)
    slots = materialize(
        incident_locations.groupBy(*keys)
        .agg(
            F.min("node").alias("first"),
            (F.min("node") != F.max("node")).alias("crowded"),
            F.min(START).alias("earliest"),
            F.max(START).alias("latest"),
        )
        .withColumn("previous", when(is_within_gap, lag("first").over(window)))
        .filter("crowded OR previous IS NOT NULL")
    )
    intra_slot_edges = incident_locations.join(slots.filter("crowded"), keys).select(
        "node", "first"
    )
    cross_slot_edges = filter_not_null(slots, "previous").select("previous", "first")
    return intra_slot_edges.union(cross_slot_edges)
