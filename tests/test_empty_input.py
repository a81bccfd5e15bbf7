"""Tests that jobs succeed when a collector has not landed any data yet."""

import inspect

import pytest

from signalyard import jobs
from signalyard.plans.cycling import CYCLE_SUMMARIES
from signalyard.sources.schemas import RAW_SCHEMAS
from signalyard.storage.store import Store
from tests.support import LandingFolder, collect_rows


@pytest.fixture(scope="module")
def on_empty_files(request, spark, tmp_path_factory, for_each_job):
    raw = LandingFolder(tmp_path_factory.mktemp("empty"))
    for table in RAW_SCHEMAS:
        raw.land(table)

    def collect_rows_and_errors(job_name: str) -> tuple[list, list[str]]:
        job, store = jobs.JOBS[job_name], Store(spark)
        store_kwargs = (
            {"store_dir": store.folder.root}
            if "store_dir" in inspect.signature(job).parameters
            else {}
        )
        return job(spark, raw.dir, **store_kwargs).collect(), store.ledger.last_note(
            CYCLE_SUMMARIES
        ).get("errors", [])

    return for_each_job(request, collect_rows_and_errors)


@pytest.mark.parametrize("name", sorted(set(jobs.__all__) - {"audit_arrivals"}))
def test_empty_files_produce_no_rows_or_source_errors(on_empty_files, name):
    assert on_empty_files[name].result() == ([], [])


@pytest.mark.parametrize(
    "name",
    [
        "apply_retention",
        "cycle_full",
        "export_json_payloads",
        "stream_dedup_runs",
        "upsert_run_state",
    ],
)
def test_empty_directories_produce_no_rows(spark, raw, name):
    assert getattr(jobs, name)(spark, raw.dir).collect() == []


def test_arrival_audit_lists_empty_tables(spark, raw):
    audit_df = jobs.audit_arrivals(spark, raw.dir)
    assert collect_rows(audit_df, "table_name", "total_rows", "last_fetched") == sorted(
        (name, 0, None) for name in RAW_SCHEMAS
    )
