import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from signalyard.llm.quality.rules import (
    fit_quality_model,
    score_documents,
    keep_good_documents,
)
from signalyard.llm.quality.statistics import compute_text_statistics
from signalyard.llm.quality.trees import Boosting
from signalyard.llm.queries import document_quality, read_table
from tests.llm.support import DOCS_SCHEMA, generate_text
from tests.support import make_df, get_physical_plan, collect_rows

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    covered = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(covered),
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_quality_model(
        make_df(spark, DOCS_SCHEMA, []),
        make_df(spark, "doc_id long, quality int", [(1, 0), (2, None)]),
    )


def test_text_statistics_match_reference():
    rng, fragments = random.Random(0), [
        "a ",
        "a b c d ",
        "a\n",
        "b",
        "\n",
        "\r\n",
        "\t\x0b",
        "é😀",
        "\xa0",
        "#|",
        "",
    ]
    texts = [None, "", " ", "a " * 8, "a " * 9, generate_text(1, 50_000) * 2]
    texts += [
        "".join(rng.choices(fragments, [9, 9] + [1] * 9, k=rng.randrange(30)))
        for _ in range(3000)
    ]
    for batch in (texts, texts[:3], texts[3:4], []):
        counts = compute_text_statistics(pa.array(batch, pa.string()))
        assert list(zip(*(counts[name].tolist() for name in BASE_METRICS))) == list(
            map(plain_statistics, batch)
        )


def test_boosted_trees_learn_interaction_and_respect_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 3))
    targets = (np.sin(9 * features[:, 0]) + 3 * features[:, 0] > 3 * features[:, 1]) & (
        features[:, 2] > 0.2
    )
    unconstrained, constrained = (
        Boosting().fit(features[:4000], targets[:4000], signs)
        for signs in ([0, 0, 0], [1, -1, 0])
    )
    assert (
        np.mean((unconstrained.probability(features[4000:]) > 0.5) == targets[4000:])
        > 0.96
    )
    assert (
        np.mean((constrained.probability(features[4000:]) > 0.5) == targets[4000:])
        > 0.85
    )

    def log_odds_deltas(model, feature):
        sweep = (
            np.where(np.arange(3) == feature, value, features[:200])
            for value in np.linspace(0, 1, 60)
        )
        return np.diff([model.log_odds(batch) for batch in sweep], axis=0)

    assert log_odds_deltas(unconstrained, 0).min() < -0.1
    assert (
        log_odds_deltas(constrained, 0).min() > -1e-12
        and log_odds_deltas(constrained, 1).max() < 1e-12
    )


def test_model_is_accurate_on_held_out_documents(spark, sample_data):
    docs, labels = (
        read_table(spark, str(sample_data / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.where("doc_id % 2 = 0"), max_labels=1000)
    scored_df = score_documents(
        docs.join(labels.where("doc_id % 2 = 1"), "doc_id"), model
    )
    confusion = Counter(
        (quality, score >= 0.5)
        for quality, score in collect_rows(scored_df, "quality", "quality_score")
    )
    assert (
        confusion[1, True] > 99 * confusion[1, False]
        and confusion[0, False] > 19 * confusion[0, True]
    )


def test_query_computes_statistics_in_one_pass_without_shuffle(spark, corpus_dir):
    texts = collect_rows(read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    scored_df = document_quality(spark, corpus_dir)
    assert collect_rows(scored_df, "doc_id", *BASE_METRICS) == [
        (doc_id, *plain_statistics(text)) for doc_id, text in texts
    ]
    assert set(collect_rows(scored_df, "base_failed", "kept")) == {
        (True, False),
        (False, False),
        (False, True),
    }
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and get_physical_plan(scored_df).count("judged(") == 1
    )


def test_base_rules_at_boundary_values(spark, untrained):
    def make_words(count: int, start: int = 0) -> str:
        return "".join(f"w{number} " for number in range(start, start + count))

    texts = [
        make_words(19),
        make_words(20),
        make_words(15) * 2 + make_words(70, 100),
        make_words(15) * 2 + make_words(69, 100),
        None,
        "",
    ]
    docs = make_df(
        spark,
        f"{DOCS_SCHEMA}, kept string",
        [(doc_id, text, "clash") for doc_id, text in enumerate(texts)] * 2,
    )
    expected = [
        (doc_id, doc_id not in (1, 2), doc_id in (1, 2)) for doc_id in range(len(texts))
    ]
    assert collect_rows(
        score_documents(docs, untrained), "doc_id", "base_failed", "kept"
    ) == sorted(expected * 2)
    assert (
        collect_rows(keep_good_documents(docs, untrained), "doc_id", "kept")
        == [(1, "clash")] * 2 + [(2, "clash")] * 2
    )
    assert collect_rows(score_documents(docs.limit(0), untrained)) == []
