"""Joins that tolerate skewed join keys.

None of them forces a broadcast. Spark broadcasts a side if its measured size is small; otherwise it shuffles both,
and adaptive query execution (AQE) splits the partition of a hot key, including the null key, across many tasks.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.times import interval


def join_lookup(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one or a few rows per key.

    AQE splits a skewed partition only if both sides come directly from a shuffle, which Spark skips for a table just
    grouped by the join keys. ``greatest(key, key)`` is a no-op that hides that partitioning from the planner.
    """
    return df.join(
        lookup.withColumns({key: F.greatest(key, key) for key in keys}), list(keys), how
    )


def semi_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return rows with a matching key in ``other``. Either side may contain any number of duplicate keys."""
    return join_lookup(df, other.select(*keys).distinct(), *keys, how="left_semi")


def anti_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return rows with no matching key in ``other``. Either side may contain any number of duplicate keys."""
    return join_lookup(df, other.select(*keys).distinct(), *keys, how="left_anti")


def flag_matching(df: DataFrame, other: DataFrame, *keys: str, flag: str) -> DataFrame:
    """Add a boolean column ``flag`` indicating whether each row has a matching key in ``other``."""
    flagged_keys = other.select(*keys).distinct().withColumn(flag, F.lit(True))
    return join_lookup(df, flagged_keys, *keys).fillna({flag: False})


def join_observations_between(
    df: DataFrame,
    events: DataFrame,
    key: str,
    start: Column,
    end: Column,
    how: str = "inner",
) -> DataFrame:
    """Join each row to observations of its key strictly between ``start`` and ``end``, which must be over a day apart.

    ``events`` contains the key, ``seen_at`` and any observed attributes. If such a range includes any observation from
    a day, it includes that day's first or last, so only those two are joined, however often a key is polled. An inner
    join may therefore duplicate a row a few times per day.
    """
    cols = events.drop("seen_at").columns
    daily = events.groupBy(*cols, F.to_date("seen_at")).agg(
        F.array(F.min("seen_at"), F.max("seen_at")).alias("ends")
    )
    bounds = daily.select(
        *cols, F.explode(F.array_distinct("ends")).alias("seen_at")
    ).withColumnRenamed(key, "_seen_key")
    is_between = (
        (F.col(key) == F.col("_seen_key"))
        & (F.col("seen_at") > start)
        & (F.col("seen_at") < end)
    )
    return df.join(bounds, is_between, how).drop("_seen_key", "seen_at")


def join_followed_by(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    within: timedelta,
    lanes: int = 8,
) -> DataFrame:
    """Join rows on ``key`` where ``right_time`` is strictly between ``left_time`` and ``left_time + within``.

    Timestamps are binned by ``within``, so each row is compared only with its own bin and the next rather than with
    all rows for its key. Each key and bin is also salted into ``lanes`` buckets, because AQE detects skew from input
    size, whereas here it is the join output that is large.
    """
    if lanes < 1:
        raise ValueError("lanes must be at least 1")
    bin_micros = within // timedelta(microseconds=1)
    left_bin = F.floor(F.unix_micros(left_time) / bin_micros)
    salted_left = left.select(
        "*",
        F.pmod(F.hash(*left.columns), F.lit(lanes)).alias("_lane"),
        F.explode(F.array(left_bin, left_bin + 1)).alias("_period"),
    )
    salted_right = right.select(
        "*",
        F.explode(F.lit(list(range(lanes)))).alias("_lane"),
        F.floor(F.unix_micros(right_time) / bin_micros).alias("_period"),
    )
    in_range = (F.col(right_time) > F.col(left_time)) & (
        F.col(right_time) < F.col(left_time) + interval(within)
    )
    return (
        salted_left.join(salted_right, [key, "_period", "_lane"])
        .where(in_range)
        .drop("_period", "_lane")
    )
