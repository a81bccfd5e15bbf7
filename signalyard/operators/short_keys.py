"""Compact surrogate keys that replace long IDs to reduce shuffle size.

Parquet stores a repeated ID once per row group, but a shuffle writes it in every row, and GUIDs compress poorly.
When many rows share each ID and go through several shuffles, it is cheaper to extract the IDs into a lookup table
and join them back to the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.session import truncate_lineage


def with_surrogate_key(
    df: DataFrame, id_col: str, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with a surrogate ``key_col`` for ``id_col``, and a table to restore the IDs with ``join_lookup``.

    Every distinct ID, including null, gets a unique key: a 64-bit hash, or the ID itself if any hashes collide.
    """
    distinct_ids_df = truncate_lineage(df.select(id_col).distinct())
    collisions_df = (
        distinct_ids_df.groupBy(F.xxhash64(id_col)).count().where("count > 1")
    )
    surrogate_key = F.xxhash64(id_col) if collisions_df.isEmpty() else F.col(id_col)
    return df.withColumn(key_col, surrogate_key), distinct_ids_df.withColumn(
        key_col, surrogate_key
    )
