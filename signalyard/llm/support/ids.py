"""Deduplicate rows by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.operators.latest import earliest_by
from signalyard.session import as_work_table


def deduplicate_by_key(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Keep the row with the smallest ``order_col`` for each key. All rows with a null key are kept.

    The check for duplicates shuffles only the keys.
    """
    counts_df = (
        df.where(F.isnotnull(key_col)).groupBy(F.col(key_col).alias("key")).count()
    )
    dup_keys_df = as_work_table(counts_df.where("count > 1").select("key"))
    if dup_keys_df.isEmpty():
        return df
    keyed_df = df.select(F.col(key_col).alias("key"), F.struct("*").alias("row"))
    duplicates_df = keyed_df.join(dup_keys_df, "key", "left_semi").withColumn(
        "content", F.col("row")[order_col]
    )
    deduped_df = earliest_by(duplicates_df, ["key"], ["content"]).drop("content")
    return (
        keyed_df.join(dup_keys_df, "key", "left_anti")
        .unionByName(deduped_df)
        .select("row.*")
    )
