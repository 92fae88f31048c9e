"""Clustering of feeders by seasonal load profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr, lit, month

from gridledger.estimates.energy import observed_months
from gridledger.functions.periods import in_or_after_year
from gridledger.scratch import materialize
from gridledger.settings import DEFAULTS, Settings
from gridledger.sources.tables import Source

# k-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3


def compute_seasonal_profiles(monthly_df: DataFrame) -> DataFrame:
    """Return each feeder's mean energy for January through December, normalized to a mean of 1."""
    return (
        monthly_df.groupBy("depart", month("debut_mois").alias("season"))
        .agg(avg("energie").alias("kwh"))
        .groupBy("depart")
        .agg(
            expr("sort_array(collect_list(struct(season, kwh))).kwh AS seasons"),
            avg("kwh").alias("level"),
        )
        .filter("size(seasons) = 12")
        .selectExpr("depart", "transform(seasons, kwh -> kwh / level) AS profile")
    )


def feeder_load_clusters(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, classes: int = 4
) -> DataFrame:
    """Return each feeder's seasonal profile and k-means cluster, using ``classes`` clusters."""
    monthly_df = observed_months(spark, source).filter(
        in_or_after_year("debut_mois", settings.first_year)
    )
    profiles_df = materialize(compute_seasonal_profiles(monthly_df))
    if not profiles_df.selectExpr("min(profile) < max(profile)").first()[0]:
        # k-means fails with fewer than two distinct profiles.
        return profiles_df.withColumn("cluster_id", lit(0))
    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    models = [
        KMeans(k=classes, seed=seed, predictionCol="cluster_id").fit(features_df)
        for seed in range(NUM_INITIALIZATIONS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
