"""Train the paragraph classifier: a sparse multinomial logistic regression over unigrams and bigrams."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.once import with_pushdown_barrier
from signalyard.llm.licences.notices import UNKNOWN, generate_labelled_paragraphs
from signalyard.session import as_work_table, configure_session

MAX_EXAMPLES = 20_000
_FOLDS = 5
_TEMPERATURES = np.geomspace(0.25, 4, 17)
_UNKNOWN_SHIFTS = np.linspace(-3, 3, 13)


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated linear model: a paragraph's logits are the intercepts plus the weights of its n-grams.

    Attributes:
        families: Class labels, with the unknown class first.
        intercepts: One intercept per class.
        weights: Per-class weights for each unigram or bigram with at least one non-zero coefficient.
    """

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, normalizing "licence" to "license"."""
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]++"), 0)


def build_bigrams(words: Column) -> Column:
    """Return the space-separated bigrams of an array of words."""
    return F.array_compact(
        F.transform(
            words,
            lambda word, index: F.concat(word, F.lit(" "), F.get(words, index + 1)),
        )
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], **columns: str
) -> DataFrame:
    """Create a DataFrame from rows embedded as a query plan literal, so reading it needs no Python worker."""
    rows_json = F.lit(json.dumps([dict(zip(columns, row)) for row in rows]))
    fields = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(rows_json, f"array<struct<{fields}>>"))
    )


def generate_builtin_examples(spark: SparkSession) -> DataFrame:
    """Generate synthetic training examples (``family``, ``text``) from the known licence names and wordings."""
    return create_literal_df(
        spark, generate_labelled_paragraphs(), family="string", text="string"
    )


def fit_licence_model(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES, reg_param: float = 0.0005
) -> LicenceModel:
    """Train a model to predict ``family`` from ``text``. The examples should include some labelled "unknown".

    Rows with nulls are dropped, and at most ``max_examples`` distinct rows are sampled by hash. ``reg_param`` sets the
    strength of the mostly L1 regularization, which keeps the weights sparse. A fifth of the examples is held out to
    calibrate the probabilities by fitting a temperature and a logit shift for the unknown class.
    """
    configure_session(examples.sparkSession)
    sample = (
        examples.select("family", "text")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("text"))
        .limit(max_examples)
    )
    sample = as_work_table(
        sample.withColumn(
            "words", with_pushdown_barrier(tokenize_words("text"))
        ).select(
            "family",
            F.concat("words", build_bigrams(F.col("words"))).alias("grams"),
            (F.pmod(F.hash("text"), F.lit(_FOLDS)) == 0).alias("held_out"),
        )
    )
    families = [
        UNKNOWN,
        *sorted(
            {family for (family,) in sample.select("family").collect()} - {UNKNOWN}
        ),
    ]
    if len(families) == 1:
        return LicenceModel(families, [0.0], {})
    vectorizer = CountVectorizer(
        inputCol="grams", outputCol="features", binary=True
    ).fit(sample)
    labelled = vectorizer.transform(sample).withColumn(
        "label", F.array_position(F.lit(families), F.col("family")) - 1
    )
    # Set the number of classes explicitly, since the last class may appear only in the held-out split.
    labelled = labelled.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": len(families)}}
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=reg_param,
        elasticNetParam=0.8,
        standardization=False,
        maxIter=60,
        tol=1e-4,
    )
    lr_model = estimator.fit(labelled.where("NOT held_out"))

    held_out = (
        lr_model.transform(labelled.where("held_out"))
        .select("label", "rawPrediction")
        .collect()
    )
    logits = np.array([row.rawPrediction.toArray() for row in held_out]).reshape(
        -1, len(families)
    )
    temperature, shift = _fit_calibration(
        logits, np.array([row.label for row in held_out], int)
    )
    weights = zip(
        vectorizer.vocabulary, lr_model.coefficientMatrix.toArray().T / temperature
    )
    intercepts = lr_model.interceptVector.toArray() / temperature + shift
    return LicenceModel(
        families,
        intercepts.tolist(),
        {ngram: coefs.tolist() for ngram, coefs in weights if coefs.any()},
    )


def _fit_calibration(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Grid-search the temperature and logit shifts that minimize log loss, weakly regularized towards no adjustment."""
    is_unknown = np.arange(logits.shape[1]) == 0

    def loss(params: tuple[float, float]) -> float:
        adjusted = logits / params[0] + params[1] * is_unknown
        log_loss = (
            np.logaddexp.reduce(adjusted, axis=1)
            - adjusted[np.arange(len(labels)), labels]
        )
        return log_loss.sum() + np.log(params[0]) ** 2 + params[1] ** 2 / 4

    temperature, shift = min(product(_TEMPERATURES, _UNKNOWN_SHIFTS), key=loss)
    return temperature, shift * is_unknown
