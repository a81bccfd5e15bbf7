"""Predict a run's failure probability from the features available when it starts.

The probability is the base failure rate multiplied by one factor per feature. Each factor is the ratio of observed to
expected failures, shrunk toward 1 when data is sparse (a gamma-Poisson credibility estimate). The shrinkage strength
is estimated from the variance between that feature's values. Fitting takes two aggregations, and the model is stored
as a table, so the per-item factors scale to any number of items.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.times import DAY
from signalyard.runs.records import get_completed_or_failed_runs
from signalyard.session import as_work_table, truncate_lineage
from signalyard.settings import DEFAULT_AS_OF
from signalyard.sources.raw import RawTables
from signalyard.storage.store import Store
from signalyard.storage.tables import Table

log = logging.getLogger(__name__)

FAILURE_FACTORS = Table(
    "run_failure_factors",
    "feature string, value string, factor double",
    time_column=None,
)
EVALUATIONS = "run_failure_evaluations"

# Context features are fitted first; the per-item factor then explains the residual.
CONTEXT_FEATURES = ("item_type", "invoke_type", "start_hour")
ITEM_FEATURES = ("item_id",)

# The prior is used when there is no training data. Predictions are capped so that failure is never certain.
PRIOR_FAILURE_RATE = 0.5
MAX_PROBABILITY = 0.99


def with_features(runs_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Add the model's features as string columns to runs with ``item_id``, ``invoke_type`` and ``start_time``."""
    enriched_df = runs_df.join(
        items_df.select("item_id", "item_type"), "item_id", "left"
    )
    return enriched_df.withColumn(
        "start_hour", F.hour("start_time").cast("string")
    ).fillna("", list(CONTEXT_FEATURES))


def train(store: Store, runs_df: DataFrame) -> None:
    """Fit the model to runs with features and a ``did_fail`` label, and overwrite the saved model."""
    observed_rate = runs_df.agg(F.avg(F.col("did_fail").cast("double"))).first()[0]
    base_rate = PRIOR_FAILURE_RATE if observed_rate is None else observed_rate
    baseline_df = runs_df.withColumn("chance", F.lit(base_rate))
    context_factors_df = as_work_table(_fit_factors(baseline_df, CONTEXT_FEATURES))
    item_factors_df = _fit_factors(
        _apply_factors(baseline_df, context_factors_df, CONTEXT_FEATURES), ITEM_FEATURES
    )
    store.replace(
        FAILURE_FACTORS,
        context_factors_df.unionByName(item_factors_df),
        note={"base_rate": base_rate},
    )


def score(store: Store, runs_df: DataFrame) -> DataFrame:
    """Score runs that have features with the saved model, adding ``failure_probability`` and ``base_rate``."""
    base_rate = F.lit(store.last_revision(FAILURE_FACTORS)["base_rate"])
    baseline_df = runs_df.withColumns({"base_rate": base_rate, "chance": base_rate})
    factors_df = store.read(FAILURE_FACTORS)
    # Materialize the context factors without the item factors, so Spark can tell they are small enough to broadcast.
    context_factors_df = as_work_table(
        factors_df.where(F.col("feature").isin(*CONTEXT_FEATURES))
    )
    scored_df = _apply_factors(
        _apply_factors(baseline_df, context_factors_df, CONTEXT_FEATURES),
        factors_df,
        ITEM_FEATURES,
    )
    return scored_df.withColumnRenamed("chance", "failure_probability")


def _fit_factors(runs_df: DataFrame, features: Sequence[str]) -> DataFrame:
    value_stats_df = (
        runs_df.unpivot(["did_fail", "chance"], list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            F.count_if("did_fail").alias("observed"),
            F.sum("chance").alias("expected"),
            F.expr("sum(chance * (1 - chance)) AS noise"),
        )
        .where("expected > 0")
    )
    # Estimate the variance of the true factors as the dispersion of observed / expected, minus sampling noise.
    # The weight saturates so that a single high-volume value cannot dominate the estimate.
    dispersion_df = value_stats_df.groupBy("feature").agg(
        F.expr(
            "sum((pow(observed - expected, 2) - noise) / pow(expected + 1, 2)) AS excess"
        ),
        F.expr("sum(pow(expected / (expected + 1), 2)) AS weight"),
    )
    variances_df = dispersion_df.selectExpr(
        "feature", "greatest(excess / weight, 0) AS variance"
    )
    # Small enough to broadcast: one row per feature.
    return value_stats_df.join(F.broadcast(variances_df), "feature").selectExpr(
        "feature",
        "value",
        "(1 + observed * variance) / (1 + expected * variance) AS factor",
    )


def _apply_factors(
    runs_df: DataFrame, factors_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    for feature in features:
        feature_factors_df = factors_df.where(F.col("feature") == feature).select(
            F.col("value").alias(feature), "factor"
        )
        probability = F.expr(f"least(chance * coalesce(factor, 1), {MAX_PROBABILITY})")
        runs_df = (
            runs_df.join(feature_factors_df, feature, "left")
            .withColumn("chance", probability)
            .drop("factor")
        )
    return runs_df


def run_failure_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    held_out_days: int = 7,
) -> DataFrame:
    """Train the failure model on older runs, save it, and score the runs from the last ``held_out_days`` days.

    The holdout mean squared error is logged and saved alongside that of a baseline that always predicts the base rate.
    """
    raw = RawTables(spark, data_dir)
    store = Store(spark, store_dir)
    features_df = with_features(
        get_completed_or_failed_runs(raw["job_runs"]), raw["workspace_items"]
    )
    runs_df = truncate_lineage(
        features_df.select(
            "run_id", "start_time", "did_fail", *CONTEXT_FEATURES, *ITEM_FEATURES
        )
    )
    is_training = F.col("start_time") < as_of - held_out_days * DAY
    train(store, runs_df.where(is_training))
    scored_df = truncate_lineage(score(store, runs_df.where(~is_training)))

    evaluation = scored_df.selectExpr(
        "count(*) AS scored_runs",
        "avg(pow(int(did_fail) - failure_probability, 2)) AS model_error",
        "avg(pow(int(did_fail) - base_rate, 2)) AS baseline_error",
    ).first()
    log.info("run failure model: %s", evaluation)
    store.ledger.add_note(EVALUATIONS, "evaluation", evaluation.asDict())
    return scored_df.select("run_id", "item_id", "did_fail", "failure_probability")
