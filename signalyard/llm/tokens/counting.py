"""Count tokens per document in flat token files that have no index.

Each file holds the concatenated ids of its documents, with a separator id after each document. Files are split into
blocks that are scanned independently, so one large file parallelises as well as many small ones. A prefix scan over
per-block summaries then gives each block the number of documents that ended before it and the last end offset.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.llm.support.buffers import build_list_array
from signalyard.llm.support.files import list_files, open_file
from signalyard.llm.support.workers import prepare_workers
from signalyard.session import as_work_table

BLOCK_TOKENS = 2**22
_BLOCKS_PER_TASK = 32


def count_document_tokens(
    spark: SparkSession,
    folder: str,
    separator: int,
    dtype: str = "<u2",
    pattern: str = "*.bin",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the matching files under ``folder``, reading ids as the NumPy type ``dtype``.

    The columns are ``path``, ``document`` (zero-based index within the file), ``start`` (token offset), ``n_tokens``
    (excluding the separator) and ``terminated``, which is false for trailing ids after a file's last separator.

    Consecutive separators produce an empty document. A document can span multiple blocks, but not multiple files.
    Trailing bytes that do not form a complete id are ignored. Empty files and folders produce no rows.
    """
    id_dtype = np.dtype(dtype)
    if (
        not np.iinfo(id_dtype).min <= separator <= np.iinfo(id_dtype).max
        or block_tokens < 1
    ):
        raise ValueError(
            "the separator must be a value of the type, and a block must hold a token"
        )
    files_df = list_files(prepare_workers(spark), folder, pattern)
    sizes_df = files_df.selectExpr(
        "path", f"length DIV {id_dtype.itemsize} AS size"
    ).where("size > 0")
    blocks_df = sizes_df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_tokens)))
    )

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block in enumerate(batch.to_pylist()):
                with open_file(block["path"]) as file:
                    file.seek(block["first"] * id_dtype.itemsize)
                    length = min(block_tokens, block["size"] - block["first"])
                    ids = np.frombuffer(
                        file.read(length * id_dtype.itemsize), id_dtype, length
                    )
                ends = block["first"] + np.flatnonzero(ids == separator)
                if block["first"] + length == block["size"] and ids[-1] != separator:
                    ends = np.append(ends, block["size"])
                summary = {"n_ends": [len(ends)], "last_end": [ends.max(initial=-1)]}
                yield pa.record_batch(
                    batch.slice(row_idx, 1).to_pydict() | summary
                ).append_column(
                    "ends", build_list_array(ends, np.array([0, len(ends)]))
                )

    n_partitions = max(
        blocks_df.count() // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    schema = "path string, size long, first long, n_ends long, last_end long, ends array<long>"
    return _merge_block_counts(
        as_work_table(
            blocks_df.repartition(n_partitions).mapInArrow(find_document_ends, schema)
        )
    )


def _merge_block_counts(blocks_df: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_df = blocks_df.select(
        "path",
        "first",
        F.zeroifnull(F.sum("n_ends").over(preceding_window)).alias("ended_before"),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    ends_df = blocks_df.join(cumulative_df, ["path", "first"]).select(
        "*", F.posexplode("ends").alias("place", "end")
    )
    start = F.coalesce(F.get("ends", F.col("place") - 1), "end_before") + 1
    return ends_df.select(
        "path",
        (F.col("ended_before") + F.col("place")).alias("document"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (F.col("end") < F.col("size")).alias("terminated"),
    )
