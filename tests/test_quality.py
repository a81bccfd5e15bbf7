"""Tests for flattening, validation and audits. The malformed response bodies and IDs are synthetic."""

import json

from signalyard import jobs
from signalyard.quality.audits import MALFORMED_EVENTS, UNPARSEABLE_TIMESTAMPS
from signalyard.quality.custom_records import (
    MISSING_KEYS,
    SANITIZED_RECORDS,
    get_required_keys,
)
from signalyard.quality.flatten import FEED_LOADERS, QUARANTINE
from signalyard.settings import Settings
from tests.rows import make_event, make_page, run
from tests.support import make_guid, collect_rows, collect_values


def test_page_files_are_flattened_into_tables_and_quarantine_exactly_once(
    spark, tmp_path, store, store_dir
):
    folder = tmp_path / "pages" / "feed=job_instances" / "workspace_id=w"
    folder.mkdir(parents=True)
    bodies = [
        '{"value": [\n{"id": "a", "status": null, "unknown": 1},\n7]}',
        '[{"id": "b"}',
        "{}",
        '[{"id": "c"}]',
    ]

    def land_and_flatten(*page_ids: int):
        for page_id in page_ids:
            (folder / f"{page_id}.json").write_text(bodies[page_id])
        return jobs.flatten_landed_pages(
            spark, "unused", store_dir, Settings(page_folder=str(tmp_path / "pages"))
        )

    land_and_flatten(0, 1, 2)
    assert collect_rows(
        land_and_flatten(3), "page_id", "element_number", "outcome", "field_count"
    ) == [
        (0, 1, "record", 3),
        (0, 2, "not_object", None),
        (1, 0, "broken", None),
        (2, 0, "empty", None),
        (3, 1, "record", 1),
    ]
    runs_df = store.read(FEED_LOADERS["job_instances"].table)
    assert collect_rows(runs_df, "run_id", "workspace_id", "job_type") == [
        ("a", "w", None),
        ("c", "w", None),
    ]
    assert collect_rows(store.read(QUARANTINE.table), "reason", "raw_text") == [
        ("broken", bodies[1]),
        ("not_object", "7"),
    ]


def test_unknown_feed_records_are_quarantined(spark, raw, store, store_dir):
    raw.land("landed_pages", make_page(1, "new feed", [{"a": 1}, None]))
    jobs.flatten_landed_pages(spark, raw.dir, store_dir)
    quarantined = collect_rows(store.read(QUARANTINE.table), "reason", "raw_text")
    assert quarantined == [("not_object", "null"), ("unknown_feed", '{"a":1}')]


def test_required_keys_allow_null_values_and_duplicate_pages_are_counted_once(
    spark, raw, store, store_dir
):
    complete = dict.fromkeys(get_required_keys("User"))
    wrong_case = {key.lower() if key == "Role" else key: 1 for key in complete}
    pages = [
        make_page(1, "custom", [complete, wrong_case], record_kind="User"),
        make_page(2, "custom", [{}]),
    ]
    for _ in range(2):
        raw.land("landed_pages", *pages)
        validation_df = jobs.validate_required_keys(spark, raw.dir, store_dir)
        assert collect_rows(validation_df) == [
            (1, 1, "User", True, []),
            (1, 2, "User", False, ["Role"]),
            (2, 1, None, False, ["TimeGenerated"]),
        ]
    assert collect_rows(store.read(MISSING_KEYS)) == [
        (None, "TimeGenerated", 1),
        ("User", "Role", 1),
    ]


def test_colliding_field_names_are_disambiguated_without_losing_values(
    spark, raw, store, store_dir
):
    record = {"a_b": "kept", "a b": "renamed", "a.b": 3, "": "x" * 1001, "A_B": None}
    raw.land("landed_pages", make_page(1, "custom", [record, {}]))
    fields_df = jobs.sink_safe_fields(spark, raw.dir, store_dir)
    assert collect_rows(
        fields_df, "field_name", "clean_name", "collides", "was_cut"
    ) == [
        ("", "Unknown", False, True),
        ("a b", "a_b", True, False),
        ("a_b", "a_b", True, False),
    ]
    sanitized, empty = map(
        json.loads, collect_values(store.read(SANITIZED_RECORDS.table), "record_json")
    )
    assert (sanitized["a_b"], empty) == ("kept", {})
    assert set(sanitized.values()) == {"kept", "renamed", 3, "x" * 997 + "...", None}


def test_events_with_malformed_ids_are_quarantined_with_invalid_column_names(
    spark, raw, store, store_dir
):
    valid_ids = {
        "workspace_id": make_guid(10).upper(),
        "caller_workspace_id": make_guid(2),
    }
    malformed = make_event(
        make_guid(1) + "\n",
        **valid_ids,
        object_id="{" + make_guid(3) + "}",
        capacity_id="",
    )
    raw.land("audit_events", make_event(make_guid(1), **valid_ids), malformed)
    audit_rows = collect_rows(jobs.audit_guid_ids(spark, raw.dir, store_dir))
    for expected in (
        ("capacity_id", "missing", 2, 1),
        ("event_id", "invalid", 1, 1),
        ("workspace_id", "valid", 2, 1),
    ):
        assert expected in audit_rows
    assert collect_values(store.read(MALFORMED_EVENTS.table), "invalid_columns") == [
        ["event_id", "object_id"]
    ]


def test_unparseable_timestamps_are_reported_with_counts(spark, raw, store, store_dir):
    start_times = [None, "  ", "\t", "2025", "2025", "2025-05-01"]
    raw.land(
        "job_runs",
        *(
            run(str(i), start_time_utc=start_time)
            for i, start_time in enumerate(start_times)
        ),
    )
    audit_df = jobs.audit_timestamps(spark, raw.dir, store_dir).where(
        "field_name = 'job_runs.start_time_utc'"
    )
    assert collect_rows(
        audit_df, "missing_values", "readable_values", "unreadable_values"
    ) == [(2, 1, 3)]
    assert collect_rows(store.read(UNPARSEABLE_TIMESTAMPS), "text", "occurrences") == [
        ("\t", 1),
        ("2025", 2),
    ]
