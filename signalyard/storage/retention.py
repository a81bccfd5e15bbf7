"""Retention enforcement for stored tables."""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.times import DAY
from signalyard.session import truncate_lineage
from signalyard.storage.store import Store
from signalyard.storage.tables import EVENT_DATE, Table


def expire(store: Store, table: Table, as_of: datetime) -> None:
    """Remove rows older than the table's retention period. This operation is idempotent.

    Date partitions before the cutoff date are retired without being scanned. Only the cutoff date is rewritten, and
    only if it contains expired rows.
    """
    cutoff = as_of.astimezone(UTC) - table.retention_days * DAY
    expired_days = {day for day in store.days(table) if day < cutoff.date().isoformat()}
    retained_df = None
    if cutoff.time() != time.min:
        cutoff_day_df = store.read(table, with_date=True).where(
            F.col(EVENT_DATE) == cutoff.date()
        )
        is_retained = F.col(table.time_column) >= cutoff
        if not cutoff_day_df.where(~is_retained).isEmpty():
            expired_days.add(cutoff.date().isoformat())
            retained_df = cutoff_day_df.where(is_retained)
    if expired_days:
        store.revise(
            table, expired_days, retained_df, {"kept_from": cutoff.isoformat()}
        )


def expire_and_count(store: Store, table: Table, as_of: datetime) -> DataFrame:
    """Apply retention to a table and return the number of retained and removed rows per day."""

    def count_rows_by_day(count_column: str) -> DataFrame:
        return (
            store.read(table, with_date=True)
            .groupBy(EVENT_DATE)
            .agg(F.count("*").alias(count_column))
        )

    before_df = truncate_lineage(count_rows_by_day("rows_before"))
    expire(store, table, as_of)
    daily_counts_df = before_df.join(
        count_rows_by_day("rows_kept"), EVENT_DATE, "left"
    ).fillna({"rows_kept": 0})
    return daily_counts_df.select(
        F.lit(table.name).alias("store_name"),
        EVENT_DATE,
        F.lit(table.retention_days).alias("retention_days"),
        "rows_kept",
        (F.col("rows_before") - F.col("rows_kept")).alias("rows_removed"),
    )
