"""Streaming aggregations of user activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.activity.records import FEED_WINDOW_HOURS
from signalyard.functions.once import with_pushdown_barrier
from signalyard.functions.times import in_lookback, read_time
from signalyard.storage.tables import Table
from signalyard.streaming.runner import CATCH_UP, Stream, StreamOptions

HOUR_KEYS = ("workspace_id", "hour_start")
COUNTERS = ("event_count", "failed_events", "late_rows", "unreadable_rows")

# Hourly counter increments per micro-batch. Late and unparseable rows are counted in the hour they were polled.
HOURLY_INCREMENTS = Table(
    "hourly_activity",
    "workspace_id string, hour_start timestamp, "
    + ", ".join(f"{counter} bigint" for counter in COUNTERS),
    time_column="hour_start",
)
COUNTED_EVENTS = Table(
    "hourly_activity_events",
    "workspace_id string, hour_start timestamp, counter string, event_id string",
    "hour_start",
)


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain hourly counts of distinct and failed events per workspace, ignoring events polled over a day late.

    Each row emits an increment for ``event_count`` and, if it failed, one for ``failed_events``. Increments are
    deduplicated per event and counter, so an event still counts as failed when only a later poll reports the failure.
    """
    stream = Stream(spark, data_dir, store_dir, "hourly_activity", options)
    raw_df = stream.read(
        "audit_events",
        "event_id",
        "workspace_id",
        "creation_time",
        "is_success",
        "fetched_at",
    )
    events_df = raw_df.fillna({"workspace_id": ""}).withColumn(
        "created", with_pushdown_barrier(read_time("creation_time"))
    )
    is_on_time = in_lookback("created", FEED_WINDOW_HOURS)
    increments_df = events_df.where(is_on_time).selectExpr(
        "workspace_id",
        "date_trunc('hour', created) AS hour_start",
        "explode(IF(NOT is_success, array('event_count', 'failed_events'), array('event_count'))) AS counter",
        "event_id",
    )
    ignored_df = events_df.where(~is_on_time).selectExpr(
        "workspace_id",
        "date_trunc('hour', fetched_at) AS hour_start",
        "IF(created IS NULL, 'unreadable_rows', 'late_rows') AS counter",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = stream.append_unseen(
            COUNTED_EVENTS, batch_df.where("event_id IS NOT NULL"), batch_id
        ).new
        new_increments_df = deduplicated_df.unionByName(
            batch_df.where("event_id IS NULL")
        )
        counts = (
            F.count_if(F.col("counter") == counter).alias(counter)
            for counter in COUNTERS
        )
        stream.append(
            HOURLY_INCREMENTS,
            new_increments_df.groupBy(*HOUR_KEYS).agg(*counts),
            batch_id,
        )

    stream.run(
        increments_df.unionByName(ignored_df, allowMissingColumns=True), process_batch
    )
    sums = (
        F.sum(counter).alias(counter) for counter in ("event_count", "failed_events")
    )
    return (
        stream.store.read(HOURLY_INCREMENTS)
        .groupBy(*HOUR_KEYS)
        .agg(*sums)
        .where("event_count > 0")
    )
