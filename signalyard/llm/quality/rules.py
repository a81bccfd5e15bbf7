"""Filter documents by quality, using two heuristic rules followed by boosted trees over full-text statistics."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.quality.statistics import STATISTICS, compute_text_statistics
from signalyard.llm.quality.trees import Boosting, Forest
from signalyard.llm.support.workers import prepare_workers

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_LABELS = 20_000

# Ratio features as (numerator, denominator, monotonic constraint), where -1 is non-increasing and 0 is unconstrained.
FEATURES = (
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_symbols", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_echo_words", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
)
_QUALITY_RESULT_FIELDS = dict.fromkeys(STATISTICS, "long") | {
    "quality_score": "double",
    "base_failed": "boolean",
    "kept": "boolean",
}


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    boosting: Boosting = Boosting(),
) -> Forest:
    """Train a model to predict ``quality`` (1 for good, 0 for bad) from documents joined to labels on ``doc_id``.

    At most ``max_labels`` examples are sampled by a hash of the ID, so the model does not depend on partitioning. Only
    their statistics are collected to the driver, not their text. Null labels are ignored and rows are deduplicated.
    With no labelled documents, the model scores everything 0.5, which leaves the decision to the heuristic rules.
    """
    prepare_workers(docs.sparkSession)
    valid_labels = (
        labels.select("doc_id", F.col("quality").cast("int"))
        .where("quality IN (0, 1)")
        .distinct()
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = F.broadcast(
        matched_labels.orderBy(F.xxhash64("doc_id"), "quality").limit(max_labels)
    )

    @F.arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def compute_counts(texts: pa.Array) -> pa.Array:
        return pa.record_batch(compute_text_statistics(texts)).to_struct_array()

    examples = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .withColumn("counts", compute_counts("text"))
    )
    deduplicated = examples.select("doc_id", "quality", "counts.*").distinct()
    table = deduplicated.orderBy(*deduplicated.columns).limit(max_labels).toArrow()
    counts = {name: table[name].to_numpy() for name in table.column_names}
    return boosting.fit(
        _build_feature_matrix(counts),
        counts["quality"],
        [constraint for *_, constraint in FEATURES],
    )


def score_documents(
    docs: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Add the ``STATISTICS`` of ``text``, plus ``quality_score``, ``base_failed`` and ``kept``, to every row.

    A text fails the base rules if it has fewer than 20 words, or over 30 percent of its words are in repeated 8-grams.
    It is marked ``kept`` if it passes both rules and its predicted probability of good quality is greater than or
    equal to ``min_score``.

    Null and empty texts have zero counts and fail. Each row is scored independently, without a shuffle, so duplicates
    are preserved and empty input returns an empty DataFrame. Existing columns with the output names are overwritten.
    """
    prepare_workers(docs.sparkSession)
    result = _evaluate_quality(model, min_score)
    return docs.withColumns({name: result[name] for name in _QUALITY_RESULT_FIELDS})


def keep_good_documents(
    docs: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``score_documents`` marks as ``kept``, leaving the schema unchanged."""
    prepare_workers(docs.sparkSession)
    return docs.where(_evaluate_quality(model, min_score)["kept"])


def _evaluate_quality(model: Forest, min_score: float) -> Column:
    @F.arrow_udf(
        ", ".join(
            f"{name} {data_type}" for name, data_type in _QUALITY_RESULT_FIELDS.items()
        )
    )
    def score_batch(texts: pa.Array) -> pa.Array:
        counts = compute_text_statistics(texts)
        score = model.probability(_build_feature_matrix(counts))
        n_words = counts["n_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        result = {
            "quality_score": score,
            "base_failed": failed,
            "kept": ~failed & (score >= min_score),
        }
        return pa.record_batch(counts | result).to_struct_array()

    return score_batch("text")


def _build_feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator, _ in FEATURES
        ]
    )
