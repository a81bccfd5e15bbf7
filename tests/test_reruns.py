"""Idempotency tests: rerunning a job against the same store adds no rows to any table."""

import inspect
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from signalyard import jobs
from signalyard.jobs import JOBS
from signalyard.settings import Settings
from signalyard.storage.store import Store
from tests.rows import make_event
from tests.support import make_guid, collect_values

WRITER_JOBS = [
    name
    for name, job in JOBS.items()
    if "store_dir" in inspect.signature(job).parameters
]


def count_rows_per_table(store: Store) -> dict[str, int]:
    """Count each table's rows from Parquet metadata, independently of the store's reader."""
    root, counts = Path(store.folder.root), {}
    retired_dirs = {
        root / folder for table in store.tables() for folder in store.retired(table)
    }
    for table_dir in root.glob("[!_]*"):
        files = (
            file
            for file in table_dir.rglob("*.parquet")
            if retired_dirs.isdisjoint(file.parents)
        )
        counts[table_dir.name] = sum(
            pq.read_metadata(file).num_rows
            for file in files
            if "_parts" not in file.parts
        )
    return counts


@pytest.fixture(scope="module")
def after_each_of_two_runs(request, spark, sample_data, tmp_path_factory, for_each_job):
    stores_dir = tmp_path_factory.mktemp("stores")

    def run_and_count(name: str) -> dict[str, int]:
        JOBS[name](spark, str(sample_data / "sf0.001"), str(stores_dir / name))
        return count_rows_per_table(Store(spark, str(stores_dir / name)))

    return for_each_job(
        request, lambda name: (run_and_count(name), run_and_count(name))
    )


@pytest.mark.parametrize("name", WRITER_JOBS)
def test_rerun_does_not_change_row_counts(after_each_of_two_runs, name):
    first_counts, second_counts = after_each_of_two_runs[name].result()
    assert first_counts and second_counts == first_counts


def test_rerun_handles_partitioned_filtered_and_purged_input(spark, raw, store_dir):
    def ingest_activity_ids() -> list[str]:
        activity_df = jobs.ingest_user_activity(
            spark, raw.dir, store_dir, Settings(workspace_ids=(make_guid(1),))
        )
        return collect_values(activity_df, "activity_id")

    partition_dir = raw.path("audit_events") / "event_date=2025-05-31"
    partition_dir.mkdir()
    for name, expected in (("a", ["a"]), ("b", ["a", "b"])):
        raw.land(
            "audit_events",
            make_event(name, workspace_id=make_guid(1)),
            make_event("elsewhere"),
        ).rename(partition_dir / name)
        assert ingest_activity_ids() == expected
    for name in "ab":
        (partition_dir / name).unlink()
        assert ingest_activity_ids() == ["a", "b"]
