"""Split similarity search buckets into cells that fit in a task's memory."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from signalyard.session import as_work_table

CELL_KEYS = ("bucket", "low", "high")


def group_into_cells(
    df: DataFrame, block_size: int, crowd: str | None = None
) -> GroupedData:
    """Group rows with ``bucket`` and ``node`` columns so that every pair in a bucket shares at least one cell.

    A bucket of up to ``block_size`` rows is a single cell. Larger buckets are salted into blocks of about that size,
    with one cell per block pair ``low`` <= ``high``; the ``block`` column holds the row's own block. No rows are
    dropped, and cells hold at most roughly twice ``block_size`` rows. ``df`` is evaluated twice.

    ``crowd`` optionally names a cluster id column; rows in the same cluster need not be compared. A bucket's largest
    cluster gets dedicated blocks that are paired only with the remaining blocks, so its cell count grows linearly with
    its size rather than quadratically.
    """
    cluster_id = F.col(crowd) if crowd else F.lit(None).cast("int")
    joined_df = df.join(
        _plan_bucket_splits(df.select("bucket", cluster_id.alias("crowd")), block_size),
        "bucket",
        "left",
    )
    joined_df = joined_df.fillna({"open_blocks": 1, "crowd_blocks": 0})
    in_largest = cluster_id == F.col("largest_crowd")
    n_open_blocks = F.col("open_blocks")
    salt = F.hash("node")
    block = F.when(in_largest, n_open_blocks + F.pmod(salt, "crowd_blocks")).otherwise(
        F.pmod(salt, n_open_blocks)
    )
    n_replicas = F.when(in_largest, n_open_blocks).otherwise(
        n_open_blocks + F.col("crowd_blocks")
    )
    exploded_df = joined_df.select(
        *df.columns,
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )
    cells_df = exploded_df.withColumns(
        {"low": F.least("block", "col"), "high": F.greatest("block", "col")}
    )
    return cells_df.drop("col").groupBy(*CELL_KEYS)


def _plan_bucket_splits(df: DataFrame, block_size: int) -> DataFrame:
    """Return each oversized bucket's largest cluster, and the block counts for that cluster and the remaining rows."""
    largest = F.max(F.when(F.isnotnull("crowd"), F.struct("count", "crowd"))).alias(
        "largest"
    )
    buckets_df = (
        df.groupBy("bucket", "crowd")
        .count()
        .groupBy("bucket")
        .agg(F.sum("count").alias("size"), largest)
    )
    cluster_size = F.zeroifnull("largest.count")
    splits_df = buckets_df.where(F.col("size") > block_size).select(
        "bucket",
        F.col("largest.crowd").alias("largest_crowd"),
        F.ceil(cluster_size / block_size).cast("int").alias("crowd_blocks"),
        F.greatest(
            F.ceil((F.col("size") - cluster_size) / block_size).cast("int"), F.lit(1)
        ).alias("open_blocks"),
    )
    return as_work_table(splits_df)
