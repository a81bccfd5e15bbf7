"""Deduplicate hot keys before a repartition to reduce skew.

An aggregation combines duplicates map-side before the shuffle. A repartition does not, and sends them all to one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys are counted per hash bucket so that hot key detection shuffles and collects little data.
NUM_BUCKETS = 4096
# Fewer duplicates than this do not justify an extra scan.
MIN_HOT_BUCKET_ROWS = 1000


def deduplicate_hot_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key in hash buckets dominated by duplicates. Duplicates in other buckets are retained.

    Detecting hot buckets reads only the key columns, and only rows in those buckets are shuffled.
    """
    key_hash = F.xxhash64(*keys)
    bucket = F.pmod(key_hash, F.lit(NUM_BUCKETS))
    mostly_duplicates = (
        F.count("*")
        > 2 * F.approx_count_distinct(key_hash, rsd=0.1) + MIN_HOT_BUCKET_ROWS
    )
    hot_buckets = [
        bucket_id
        for bucket_id, is_hot in df.groupBy(bucket).agg(mostly_duplicates).collect()
        if is_hot
    ]
    if not hot_buckets:
        return df
    in_hot_bucket = bucket.isin(hot_buckets)
    return df.where(~in_hot_bucket).unionByName(
        df.where(in_hot_bucket).dropDuplicates(list(keys))
    )
