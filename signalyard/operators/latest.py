"""Select the earliest, latest or top N rows per key.

These use ranking windows with a limit, which Spark applies in each task before the shuffle (``WindowGroupLimit`` in
the plan). As with partial aggregation, each task shuffles only its top rows for a hot key. Unlike ``max_by`` over a
struct, this also allows unused columns to be pruned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The largest limit Spark applies before the shuffle (``spark.sql.optimizer.windowGroupLimitThreshold``).
MAX_PER_KEY = 1000
_RANK_COLUMN = "_rank"


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based rank in ``rank_col``."""
    if not 1 <= limit <= MAX_PER_KEY:
        raise ValueError(f"the limit must lie between 1 and {MAX_PER_KEY}, not {limit}")
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= limit)


def latest_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key according to ``order_by``, preserving all its values, including nulls."""
    return top_per_key(
        df, keys, [F.desc(column) for column in order_by], 1, _RANK_COLUMN
    ).drop(_RANK_COLUMN)


def earliest_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return top_per_key(df, keys, order_by, 1, _RANK_COLUMN).drop(_RANK_COLUMN)


def latest_if_matching(
    df: DataFrame, keys: Sequence[str], time_col: str, condition: Column
) -> DataFrame:
    """Return the latest row per key, but only if that row satisfies ``condition``.

    Rows older than the oldest match can neither match nor supersede a matching row, so they are filtered out first.
    When only recent rows match, this extra scan avoids shuffling almost all of the history.
    """
    min_match_time = df.where(condition).select(F.min(time_col)).scalar()
    return latest_by(
        df.where(F.col(time_col) >= min_match_time), keys, [time_col]
    ).where(condition)
