"""Turn raw documents into a training sequence layout: filter, deduplicate, pseudonymise and pack.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve the input columns, including extra columns of any name. Every stage handles texts of any length without
truncation, reads only ``doc_id`` and ``text``, and returns an empty result for empty input.

Usage: ``spark-submit corpus_pipeline.py --data CORPUS --out RESULTS``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.dedup.simhash import drop_near_duplicates
from signalyard.llm.pii.surrogates import replace_personal_data
from signalyard.llm.quality.rules import fit_quality_model, keep_good_documents
from signalyard.llm.queries import packing_layout, read_table, get_surrogate_key
from signalyard.session import build_session, new_work_folder, temporary_work
from signalyard.storage.files import Folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and a tree model trained on the labelled documents in ``sf_dir``.

    Null and empty texts are dropped. A score of exactly 0.5 passes. Duplicates and null ids get no special handling.
    """
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return keep_good_documents(docs, model)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each SimHash near-duplicate cluster (4-word shingles, Hamming distance up to 4).

    Null and empty texts are duplicates of each other. Ties on id keep the minimum text; rows with a null id are kept.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and set ``n_chars`` to the length of the resulting text.

    All rows are kept, including duplicates. Null, empty and PII-free texts are unchanged.
    """
    pseudonymised = replace_personal_data(docs, get_surrogate_key(spark), count=None)
    return pseudonymised.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack the chunks into sequences of up to 1024 tokens.

    Each row is one document. Null or empty text yields only the EOS token. Equal-length chunks pack in input order.
    """
    return packing_layout(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", remove_near_copies),
    ("pii_surrogates", pseudonymise),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet under the stage name and reading it back.

    Outputs go to ``out_dir``, or by default to a new directory under ``spark.checkpoint.dir``. Each is published
    atomically and completed stages are skipped, so rerunning with the same ``out_dir`` resumes an interrupted run.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_folder = Folder(spark, out_dir or new_work_folder(spark))
    for name, stage in STAGES:
        if not output_folder.exists(name):
            with temporary_work(), output_folder.publishing(name) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(
                    output_folder.url(staging_path)
                )
        docs = spark.read.parquet(output_folder.url(name))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run any stages that have not yet completed and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="the folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--out", required=True, help="the folder in which each stage keeps its result"
    )
    options = parser.parse_args(arguments)
    spark = build_session()
    run(spark, options.data, options.out)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{options.out}/{name}").count())


if __name__ == "__main__":
    main()
