"""Monthly reliability reports per substation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from gridledger.functions.columns import coalesce_zero, total
from gridledger.functions.measures import WEEKLY_BASIS_HOURS
from gridledger.functions.periods import month_number, month_start
from gridledger.operators.frames import append, filter_not_null
from gridledger.plans.energy import delivered_energy
from gridledger.plans.events import all_events
from gridledger.reports.totals import event_totals
from gridledger.settings import DEFAULTS, Settings
from gridledger.sources.tables import Source


def substation_year_over_year(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each substation's monthly event count and unserved energy year over year."""
    prior_year_window = (
        Window.partitionBy("poste").orderBy("_month").rangeBetween(-12, -12)
    )
    prior_year_metrics = {
        f"{name}_last_year": coalesce_zero(F.sum(name).over(prior_year_window))
        for name in ("events", "counted_mwh")
    }
    return (
        filter_not_null(all_events(spark, source, settings), "poste")
        .groupBy("poste", month_start("date").alias("debut_mois"))
        .agg(*event_totals())
        .withColumn("_month", month_number("debut_mois"))
        .withColumns(prior_year_metrics)
        .withColumn("growth", try_divide("counted_mwh", "counted_mwh_last_year"))
        .drop("_month")
    )


def substation_outage_time(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly equivalent outage minutes using each substation's own delivered energy."""
    energy = delivered_energy(spark, source, settings).selectExpr(
        "poste_source AS poste", "date_mois AS date", "energie"
    )
    events = all_events(spark, source, settings).select(
        "poste", "date", "typologie", "end_kwh_2"
    )
    mean_kw = col("energie") / WEEKLY_BASIS_HOURS
    return (
        filter_not_null(append(energy, events), "poste")
        .groupBy("poste", month_start("date").alias("debut_mois"))
        .agg(
            F.sum("energie").alias("energie"),
            count("typologie").alias("events"),
            total("end_kwh_2").alias("counted_kwh"),
        )
        .withColumn("tmc_minutes", try_divide(col("counted_kwh") * 60, mean_kw))
    )
