"""Reports on grid outage time against target and its breakdown by responsible unit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide, year

from gridledger.plans.outages import reported_outages
from gridledger.reports.totals import outage_totals
from gridledger.settings import DEFAULTS, Settings
from gridledger.sources.tables import Source


def tmc_vs_target(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly equivalent outage minutes and the share of the year-to-date target used."""
    ytd_window = Window.partitionBy(year("debut_mois")).orderBy("debut_mois")
    return (
        reported_outages(spark, source, settings)
        .groupBy("debut_mois")
        .agg(*outage_totals(), F.max("cumul_obj_tmc").alias("target_ytd"))
        .withColumn("tmc_ytd", F.sum("tmc_minutes").over(ytd_window))
        .selectExpr(
            "debut_mois",
            "events",
            "tmc_minutes",
            "tmc_ytd",
            "target_ytd",
            "try_divide(tmc_ytd, target_ytd) AS target_used",
            "tmc_ytd > target_ytd AS over_target",
        )
    )


def tmc_accountability_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up yearly unserved energy and outage time by segment, group and unit, with subtotals.

    The outage table only contains units listed in the hierarchy sheet, so the sheet's size bounds
    each year's window partition.
    """
    levels = ["annee", "segment", "groupement", "imputation"]
    metrics = ["events", "counted_mwh", "tmc_minutes"]
    tier = expr(
        """CASE WHEN grouping(segment) = 1 THEN 'year' WHEN grouping(groupement) = 1 THEN 'segment'
                WHEN grouping(imputation) = 1 THEN 'group' ELSE 'unit' END AS tier"""
    )
    year_mwh = expr("max(IF(tier = 'year', counted_mwh, NULL))").over(
        Window.partitionBy("annee")
    )
    unit_totals = (
        reported_outages(spark, source, settings).groupBy(*levels).agg(*outage_totals())
    )
    return (
        unit_totals.groupingSets(
            [levels[:depth] for depth in range(1, len(levels) + 1)], *levels
        )
        .agg(tier, *(F.sum(name).alias(name) for name in metrics))
        .select("annee", "tier", *levels[1:], *metrics)
        .withColumn("share_of_year", try_divide("counted_mwh", year_mwh))
    )
