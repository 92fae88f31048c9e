"""Two models for categorical features, with weights stored as tables to support any cardinality.

Both train on one row per combination of feature values and predict per combination. Null is treated
as its own category, and values unseen in training do not affect the prediction.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    lit,
    product,
)

from gridledger.functions.columns import coalesce_zero
from gridledger.operators.frames import join_null_safe, scalar_aggregate
from gridledger.scratch import materialize

# Pseudo-count that smooths each feature value's class counts toward the class priors.
SMOOTHING = 0.5
# Ridge penalty: the zero-effect pseudo-count added to each feature value.
SHRINKAGE = 0.05
BACKFIT_ITERATIONS = 3


def predict_naive_bayes(
    train_df: DataFrame, test_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Predict the most likely ``label`` and its ``confidence`` per distinct row of ``test_df``.

    ``train_df`` is a materialized table of the features, a ``label`` and its count in ``cases``. A
    label's weight is its prior times a lift for each feature value. The lift is 1 if the label and
    value never co-occur, so only observed pairs are stored and joined. Empty training data yields
    no predictions.
    """
    feature_exprs = (
        concat_ws("=", lit(name), col(name).cast("string")) for name in features
    )
    feature_values = array(*feature_exprs)
    prior = F.sum("cases") / scalar_aggregate(train_df, F.sum("cases"))
    priors_df = materialize(train_df.groupBy("label").agg(prior.alias("share")))
    lifts_df = (
        train_df.withColumn("clue", explode(feature_values))
        .groupBy("clue", "label")
        .agg(F.sum("cases").alias("cases"))
        .join(priors_df, "label")
        .selectExpr(
            "clue", "label", "share", f"1 + cases / ({SMOOTHING}D * share) AS lift"
        )
    )
    # Add an empty sentinel feature to each combination so the majority class is always a candidate.
    majority_df = priors_df.orderBy(desc("share"), "label").limit(1)
    lifts_df = materialize(
        lifts_df.union(majority_df.selectExpr("''", "label", "share", "1D"))
    )

    weights_df = (
        test_df.withColumn("clue", explode(array_append(feature_values, "")))
        .join(lifts_df, "clue")
        .groupBy(*features, "label", "share")
        .agg((col("share") * product("lift")).alias("weight"))
    )
    return weights_df.groupBy(*features).agg(
        expr("min((-weight, label)).label AS label"),
        expr("least(max(weight) / (1 + sum(weight - share)), 1) AS confidence"),
    )


def predict_additive_model(
    train_df: DataFrame, test_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add an ``estimate`` to ``test_df``: the global mean plus an effect for each feature value.

    ``train_df`` is a materialized table of the features, a mean ``outcome`` and its count in
    ``cases``. Each feature is fitted in turn to the residuals of the others (backfitting), which
    converges to the ridge regression solution. The estimate is null if the training data is empty.
    """
    intercept = train_df.agg(expr("sum(outcome * cases) / sum(cases)")).first()[0]
    effects: dict[str, DataFrame] = {}
    for feature in [*features] * BACKFIT_ITERATIONS:
        effects.pop(feature, None)
        effect_sql = (
            f"sum((outcome - estimate) * cases) / (sum(cases) + {SHRINKAGE}D) AS effect"
        )
        effects[feature] = materialize(
            _with_estimate(train_df, intercept, effects)
            .groupBy(feature)
            .agg(expr(effect_sql))
        )
    return _with_estimate(test_df, intercept, effects)


def _with_estimate(
    df: DataFrame, intercept: float | None, effects: Mapping[str, DataFrame]
) -> DataFrame:
    df = df.withColumn("estimate", lit(intercept).cast("double"))
    for feature, effect_df in effects.items():
        df = join_null_safe(df, effect_df, [feature], "left")
        df = df.withColumn("estimate", col("estimate") + coalesce_zero("effect")).drop(
            "effect"
        )
    return df
