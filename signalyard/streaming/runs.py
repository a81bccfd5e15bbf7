"""Streaming ingestion and deduplication of job runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.inventory.records import select_item_labels
from signalyard.operators.joins import anti_join
from signalyard.operators.latest import earliest_by
from signalyard.quality.flatten import build_quarantine_table, find_unparseable_elements
from signalyard.runs.records import paged_runs, filter_recently_started
from signalyard.session import gather_results
from signalyard.sources.pages import (
    deduplicate_pages,
    filter_by_feed,
    explode_page_elements,
    extract_page_records,
)
from signalyard.sources.raw import read_raw
from signalyard.storage.tables import Table
from signalyard.streaming.runner import CATCH_UP, Stream, StreamOptions

STREAMED_RUNS = Table(
    "streamed_runs",
    """page_id bigint, element_number int, time_generated timestamp, workspace_id string, item_id string,
    item_type string, item_name string, run_id string, status string, start_time timestamp, end_time timestamp,
    duration_ms bigint, fetched_at timestamp""",
    time_column="fetched_at",
)
QUARANTINED_RUN_PAGES = build_quarantine_table("quarantined_run_pages")
RUN_STATUSES = Table(
    "run_statuses",
    "run_id string, status string, item_id string, start_time timestamp, end_time timestamp, fetched_at timestamp",
    time_column="fetched_at",
)


def landed_runs(pages: DataFrame, items: DataFrame) -> DataFrame:
    """Extract job runs from pages, enriched with item labels where available."""
    runs = paged_runs(
        extract_page_records(pages.join(select_item_labels(items), "item_id", "left"))
    )
    return runs.withColumn("time_generated", F.coalesce("time_generated", "fetched_at"))


def stream_landed_runs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Ingest job runs from each incoming page exactly once and quarantine unparseable records.

    A redelivered page keeps its original poll time, so it is detected as a duplicate of the stored page.
    """
    stream = Stream(spark, data_dir, store_dir, "landed_runs", options)

    def extract_runs(pages: DataFrame) -> DataFrame:
        # Reload the inventory for each micro-batch so that a long-running stream picks up new items.
        return landed_runs(pages, read_raw(spark, data_dir, "workspace_items"))

    transforms = {
        STREAMED_RUNS: extract_runs,
        QUARANTINED_RUN_PAGES: lambda pages: find_unparseable_elements(
            explode_page_elements(pages)
        ),
    }

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        def append_to_table(table: Table) -> None:
            new_pages = deduplicate_pages(
                stream.store.unseen(table, pages, ["page_id"])
            )
            stream.append(table, transforms[table](new_pages), batch_id)

        gather_results(spark, [partial(append_to_table, table) for table in transforms])

    stream.run(
        filter_by_feed(stream.read("landed_pages"), "job_instances"), process_batch
    )
    return stream.store.read(STREAMED_RUNS).drop("fetched_at")


def stream_dedup_runs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
    lookback_hours: int = 24,
) -> DataFrame:
    """Deduplicate runs across overlapping polls, appending one row per run and status.

    Duplicates can arrive at any time, so each micro-batch is checked against the two key columns of the entire table.
    If the micro-batch is small enough to broadcast, the stored keys are not shuffled.
    """
    stream = Stream(spark, data_dir, store_dir, "dedup_runs", options)
    polls = stream.read(
        "job_runs",
        "run_id",
        "status",
        "item_id",
        "start_time_utc",
        "end_time_utc",
        "fetched_at",
    )
    runs = (
        filter_recently_started(polls, lookback_hours)
        .fillna({"status": ""})
        .select(*RUN_STATUSES.columns)
    )
    dedup_keys = ["run_id", "status"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        existing_runs = stream.store.read(RUN_STATUSES).join(
            batch.select(*dedup_keys), dedup_keys, "left_semi"
        )
        deduplicated_runs = earliest_by(
            stream.store.unexpired(RUN_STATUSES, batch), dedup_keys, ["fetched_at"]
        )
        stream.append(
            RUN_STATUSES,
            anti_join(deduplicated_runs, existing_runs, *dedup_keys),
            batch_id,
        )

    stream.run(runs, process_batch)
    return stream.store.read(RUN_STATUSES)
