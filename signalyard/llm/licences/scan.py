"""Classify every paragraph of a corpus by licence family, using only joins and aggregations.

The model is sparse, so a paragraph is scored by joining its n-grams to the weights and summing them. Each task emits
one compact row of n-gram IDs per paragraph; the text itself is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.once import with_pushdown_barrier
from signalyard.llm.licences import notices
from signalyard.llm.licences.model import (
    LicenceModel,
    create_literal_df,
    build_bigrams,
    tokenize_words,
)
from signalyard.session import configure_session

MIN_SIMILARITY = 0.8

# Split on a newline only after a sentence ends or before a blank line, so line-wrapped notices stay in one paragraph.
_PARAGRAPH_END = r"\n(?:(?<=[.!?]\r?\n)|(?=[ \t\r]*+\n))\s*+"
_PARAGRAPH_KEYS = ("doc_id", "paragraph", "checksum")


def find_notices(
    docs: DataFrame,
    model: LicenceModel,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row for each paragraph of ``text`` whose predicted class is a known licence family.

    The output has ``doc_id``, ``paragraph`` (zero-based), ``family``, ``probability`` and ``unknown_probability``.
    Each prediction is checked against its family's ``templates``, which are (family, text) pairs that default to the
    known names and wordings. ``template`` is the best match, and ``similarity`` is the fraction of its bigrams found in
    the paragraph. The prediction is ``confirmed`` if ``similarity`` is at least ``min_similarity``.

    A paragraph is unknown if it has no n-gram in the model's vocabulary or ties with the unknown class; other ties are
    broken by family name. Null and empty texts produce no rows, and long texts are never truncated. Notices from
    duplicate rows are deduplicated, and rows with a null ID are treated as one document. Other columns are ignored.
    """
    spark = configure_session(docs.sparkSession)
    templates_df = create_literal_df(
        spark, templates or notices.templates(), family="string", text="string"
    )
    template_rows = templates_df.select(
        "family", "text", build_bigrams(tokenize_words("text"))
    ).collect()
    vocabulary = sorted(
        {
            *model.weights,
            *(bigram for *_, bigrams in template_rows for bigram in bigrams),
        }
    )
    ngram_ids = {ngram: index for index, ngram in enumerate(vocabulary)}

    paragraph_ngrams = _extract_paragraph_ngrams(docs, ngram_ids)
    predictions = _predict_family(paragraph_ngrams, model, ngram_ids).where(
        F.col("family") != notices.UNKNOWN
    )

    encoded_rows = (
        (family, text, sorted({ngram_ids[bigram] for bigram in bigrams}))
        for family, text, bigrams in template_rows
        if bigrams
    )
    encoded_templates = create_literal_df(
        spark, encoded_rows, family="string", template="string", pairs="array<int>"
    )
    templates_by_family = encoded_templates.groupBy("family").agg(
        F.collect_list(F.struct("template", "pairs")).alias("templates")
    )
    best_match = F.array_max(
        F.transform(
            "templates",
            lambda candidate: F.struct(
                (
                    F.size(F.array_intersect(candidate.pairs, "grams"))
                    / F.size(candidate.pairs)
                ).alias("similarity"),
                F.size(candidate.pairs),
                candidate.template.alias("template"),
            ),
        )
    )
    matches = predictions.join(
        F.broadcast(templates_by_family), "family", "left"
    ).withColumn("closest", best_match)
    similarity = F.zeroifnull("closest.similarity")
    return matches.select(
        "doc_id",
        "paragraph",
        "family",
        "probability",
        "unknown_probability",
        "closest.template",
        similarity.alias("similarity"),
        (similarity >= min_similarity).alias("confirmed"),
    )


def licences_by_document(docs: DataFrame, notices_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``find_notices`` to one row per ``doc_id``.

    ``licences`` lists the confirmed families. ``licence`` and ``probability`` describe the most probable one, and
    ``licence`` is "unknown" if none is confirmed. ``n_confirmed`` and ``n_unconfirmed`` are paragraph counts.
    """
    confirmed = F.col("confirmed")
    combined = docs.select("doc_id").unionByName(notices_df, allowMissingColumns=True)
    top_prediction = F.max(F.when(confirmed, F.struct("probability", "family")))
    return combined.groupBy("doc_id").agg(
        F.coalesce(top_prediction["family"], F.lit(notices.UNKNOWN)).alias("licence"),
        top_prediction["probability"].alias("probability"),
        F.sort_array(F.collect_set(F.when(confirmed, F.col("family")))).alias(
            "licences"
        ),
        F.count_if(confirmed).alias("n_confirmed"),
        F.count_if(~confirmed).alias("n_unconfirmed"),
    )


def _extract_paragraph_ngrams(docs: DataFrame, ngram_ids: dict[str, int]) -> DataFrame:
    """Collect the IDs of each paragraph's in-vocabulary n-grams into a ``grams`` column."""
    paragraphs = docs.select(
        "doc_id",
        F.posexplode(F.split("text", _PARAGRAPH_END)).alias("paragraph", "text"),
    )
    tokenized = paragraphs.withColumn("checksum", F.hash("text")).withColumn(
        "words", with_pushdown_barrier(tokenize_words("text"))
    )
    words = tokenized.select("*", F.posexplode("words").alias("place", "word"))
    ngram_starts = words.where(
        F.col("word").isin(sorted({ngram.split()[0] for ngram in ngram_ids}))
    )
    bigram = F.concat("word", F.lit(" "), F.get("words", F.col("place") + 1))
    ngrams = ngram_starts.select(
        *_PARAGRAPH_KEYS, F.explode(F.array("word", bigram)).alias("gram")
    )
    # Safe to broadcast: the vocabulary comes from a bounded number of examples and templates.
    vocabulary = F.broadcast(
        create_literal_df(
            docs.sparkSession, ngram_ids.items(), gram="string", number="int"
        )
    )
    return (
        ngrams.join(vocabulary, "gram")
        .groupBy(*_PARAGRAPH_KEYS)
        .agg(F.collect_set("number").alias("grams"))
    )


def _predict_family(
    paragraph_ngrams: DataFrame, model: LicenceModel, ngram_ids: dict[str, int]
) -> DataFrame:
    rows = ((ngram_ids[ngram], weights) for ngram, weights in model.weights.items())
    weights = F.broadcast(
        create_literal_df(
            paragraph_ngrams.sparkSession, rows, number="int", weights="array<double>"
        )
    )
    terms = paragraph_ngrams.withColumn("grams", F.sort_array("grams")).withColumn(
        "number", F.explode("grams")
    )
    logits = (
        F.sum(F.col("weights")[index]) + intercept
        for index, intercept in enumerate(model.intercepts)
    )
    scored = (
        terms.join(weights, "number")
        .groupBy(*_PARAGRAPH_KEYS, "grams")
        .agg(F.array(*logits).alias("scores"))
    )
    max_logit = F.array_max("scores")
    sum_exp = F.aggregate(
        "scores", F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
    )
    return scored.withColumns(
        {
            "family": F.element_at(
                F.lit(model.families), F.array_position("scores", max_logit).cast("int")
            ),
            "probability": 1 / sum_exp,
            "unknown_probability": F.exp(F.col("scores")[0] - max_logit) / sum_exp,
        }
    )
