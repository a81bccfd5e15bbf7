from collections import Counter

import pytest

import corpus_pipeline
from signalyard.llm.queries import read_table
from signalyard.session import as_work_table
from tests.llm.support import generate_text
from tests.support import make_df, collect_rows, collect_values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_filter_deduplicate_pseudonymise_and_pack(
    spark, corpus_dir, library_tokenizer
):
    # Add synthetic documents to the sample: junk, near-duplicates, an email address, nulls and a duplicate row.
    text = generate_text(1, 30_000)
    texts = {
        -1: text.replace(" ", "### "),
        -2: text + "more",
        -3: text,
        -4: generate_text(2, 99) + "jo@corp.com",
    }
    texts |= {-5: None, -6: ""}
    synthetic_docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, None, None, None)
            for doc_id, text in [*texts.items(), (-3, text)]
        ],
    )
    docs = (
        read_table(spark, corpus_dir, "documents")
        .union(synthetic_docs)
        .selectExpr("*", "'clash' AS kept", "1 AS row")
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        results[name] = docs = as_work_table(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes or name == "best_fit_packing"

    filtered, deduplicated, pseudonymised, packed = results.values()
    assert collect_values(filtered.where("doc_id < 0"), "doc_id") == [-4, -3, -3, -2]
    assert collect_values(deduplicated.where("doc_id < 0"), "doc_id") == [-4, -3]
    final_texts = dict(
        collect_rows(pseudonymised.where("n_chars = length(text)"), "doc_id", "text")
    )
    assert sorted(final_texts) == collect_values(deduplicated, "doc_id")
    assert final_texts[-3] == text and "jo@corp.com" not in final_texts[-4]
    token_counts = Counter()
    for doc_id, length in collect_rows(packed, "doc_id", "length"):
        token_counts[doc_id] += length
    assert token_counts == {
        doc_id: len(library_tokenizer.encode(text).ids) + 1
        for doc_id, text in final_texts.items()
    }


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, "doc_id long, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert result.isEmpty()


def test_quality_stage_filters_unlabelled_documents(spark, corpus_dir):
    # Synthetic text, and a copy with junk appended to each word.
    texts = {-1: generate_text(1, 300), -2: generate_text(1, 300).replace(" ", "### ")}
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, None, None) for doc_id, text in texts.items()],
    )
    assert collect_values(
        corpus_pipeline.filter_by_quality(spark, docs, corpus_dir), "doc_id"
    ) == [-1]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    make_df(spark, DOCUMENTS_SCHEMA, [(1, "a", None, None, 1)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    calls = []

    def increment_ids(spark, docs, sf_dir):
        calls.append(collect_values(docs, "doc_id"))
        return docs.selectExpr(
            "int(raise_error('stopped by the test')) x"
            if len(calls) == 2
            else "doc_id + 1 doc_id"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", increment_ids), ("second", increment_ids)]
    )
    with pytest.raises(Exception, match="stopped by the test"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_values(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")), "doc_id"
    ) == [3]
    assert calls == [[1], [2], [2]]


def test_main_prints_row_count_per_stage(spark, tmp_path, monkeypatch, capsys):
    spark.range(5).toDF("doc_id").write.parquet(str(tmp_path / "documents.parquet"))

    def drop_first_row(spark, docs, sf_dir):
        return docs.orderBy("doc_id").offset(1)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", drop_first_row), ("second", drop_first_row)],
    )
    corpus_pipeline.main(["--data", str(tmp_path), "--out", str(tmp_path / "out")])
    assert capsys.readouterr().out == "first 4\nsecond 3\n"
