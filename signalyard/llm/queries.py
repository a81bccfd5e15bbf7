"""Queries that run the corpus operators with default parameters on the tables in a data directory.

The directory holds ``documents``, ``labels``, ``embeddings``, ``pages`` and ``conversations``, each as a Parquet file
or directory named ``<table>.parquet``. Where possible, a query is followed by equivalent DuckDB SQL for validation.
"""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.dedup.embeddings import group_close_vectors
from signalyard.llm.dedup.simhash import group_near_duplicates
from signalyard.llm.licences.model import generate_builtin_examples, fit_licence_model
from signalyard.llm.licences.scan import find_notices, licences_by_document
from signalyard.llm.pii.surrogates import replace_personal_data
from signalyard.llm.quality.rules import fit_quality_model, score_documents
from signalyard.llm.tokens.bpe import encode_and_decode
from signalyard.llm.tokens.packing import tokenize_and_chunk, assign_chunks_to_sequences
from signalyard.llm.web.archives import index_pages, read_archives, write_archives
from signalyard.session import new_work_folder, configure_session
from signalyard.settings import DEFAULT_AS_OF

END_OF_DOCUMENT = 2
SURROGATE_KEY_CONF = "spark.signalyard.surrogates.secret"

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return configure_session(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def default_tokenizer_file() -> str:
    """Return the path of the byte-level tokenizer under ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "name a tokenizer file, or set TOKENIZER_DIR to the folder of byte_bpe_50k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the secret key from the session config, or warn and use a publicly known one meant only for testing."""
    if not (key := spark.conf.get(SURROGATE_KEY_CONF, None)):
        _log.warning(
            "%s is not set, so anybody can check a guess against the surrogates",
            SURROGATE_KEY_CONF,
        )
    return (key or "trial").encode()


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates, along with the replacement count."""
    pseudonymised_df = replace_personal_data(
        read_table(spark, data_dir, "documents"), get_surrogate_key(spark)
    )
    return pseudonymised_df.select("doc_id", "text", "n_replaced")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at a cosine similarity of at least 0.95."""
    return group_close_vectors(read_table(spark, data_dir, "embeddings"))


EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
),
links AS MATERIALIZED (
    SELECT one.vec_id AS source, other.vec_id AS target
    FROM usable one JOIN usable other ON len(one.vector) = len(other.vector) AND one.vec_id != other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.95
),
reached(vec_id, other_id) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, target FROM reached JOIN links ON other_id = source
)
SELECT vec_id, (SELECT count(*) FROM links WHERE source = vec_id) AS n_links, min(other_id) AS component_id,
    vec_id = min(other_id) AS kept
FROM reached GROUP BY vec_id
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups_df = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to a new directory, then read them back and return their index."""
    output_dir = output_dir or new_work_folder(spark)
    write_archives(read_table(spark, data_dir, "pages"), output_dir, DEFAULT_AS_OF)
    return index_pages(read_archives(spark, output_dir)).drop("url")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
compared AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN max(page_id) OVER (PARTITION BY payload) END AS holder
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN holder > page_id THEN 'revisit' ELSE 'response' END AS record_type,
    nullif(holder, page_id) AS refers_to, NULL::VARCHAR AS error
FROM compared
"""


def packing_layout(docs_df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return each document chunk's position in the packed 1024-token sequences, with a checksum in place of its ids."""
    chunks_df = tokenize_and_chunk(
        docs_df, tokenizer_file or default_tokenizer_file(), END_OF_DOCUMENT
    )
    return assign_chunks_to_sequences(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the ``packing_layout`` of the documents table."""
    return packing_layout(read_table(spark, data_dir, "documents"), tokenizer_file)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, score and filter decision, using trees trained on a sample of the labels."""
    docs_df = read_table(spark, data_dir, "documents")
    scored_df = score_documents(
        docs_df, fit_quality_model(docs_df, read_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_score"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the digests of its ids and decoded text."""
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer_file
    ).select(
        "doc_id",
        F.expr("length(ids) DIV 4 AS n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the licence families predicted and confirmed for its paragraphs."""
    docs_df = read_table(spark, data_dir, "documents")
    return licences_by_document(
        docs_df,
        find_notices(docs_df, fit_licence_model(generate_builtin_examples(spark))),
    )
