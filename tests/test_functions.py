"""Tests for timestamp, string and JSON parsing. The malformed values are synthetic."""

import base64
import sys
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from signalyard.functions import json_values as js
from signalyard.functions import text
from signalyard.functions.times import duration_ms, in_lookback, read_time
from tests.support import ago, make_df

TEN_AM = datetime(2025, 1, 15, 10, tzinfo=UTC)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, set_conf, request):
    """Check a string column function against ``{input: expected}`` cases, with and without ANSI mode."""
    set_conf({"spark.sql.ansi.enabled": request.param})

    def assert_results(column_fn, expected: dict) -> None:
        input_df = js.with_parsed_json(
            make_df(spark, "text string", [(value,) for value in expected]),
            "text",
            "json",
        )
        results = (
            input_df.select("text", column_fn(F.col("text")).alias("result"))
            .toArrow()
            .to_pydict()
        )
        assert dict(zip(results["text"], results["result"])) == expected

    return assert_results


def test_read_time_parses_iso_timestamps_in_any_time_zone(check):
    expected = {
        "2025-01-15T10:00:00Z": TEN_AM,
        "2025-01-15T10:00:00": TEN_AM,
        " 2025-01-15 10:00:00 ": TEN_AM,
        "2025-01-15T06:30:00-03:30": TEN_AM,
        "2025-01-15T10:00:00.1234569Z": TEN_AM + timedelta(microseconds=123456),
        "2025-01-15": TEN_AM.replace(hour=0),
        "0001-01-01T00:00:00": datetime.min.replace(tzinfo=UTC),
    }
    check(read_time, expected)


def test_read_time_returns_null_for_invalid_timestamps(check):
    partial = ["2025", "10:00", "20250115", "2025-01-15T10:00", "2025-01-15Z"]
    out_of_range = [
        "2025-02-30",
        "2025-01-15T24:00:00",
        "2025-01-15T10:00:60",
        "0000-01-01",
    ]
    check(
        read_time,
        dict.fromkeys(
            [
                None,
                "",
                "pending",
                "2025-01-15\n",
                "\t2025-01-15",
                *partial,
                *out_of_range,
            ]
        ),
    )


def test_durations_are_truncated_toward_zero(spark):
    end_times = [
        TEN_AM + timedelta(microseconds=micros) for micros in (300_000_000, 1999, -1999)
    ]
    intervals_df = make_df(
        spark,
        "start timestamp, end timestamp",
        [(TEN_AM, end) for end in (*end_times, None)],
    )
    assert [
        row[0] for row in intervals_df.select(duration_ms("start", "end")).collect()
    ] == [300_000, 1, -1, None]


def test_lookback_includes_window_start(spark):
    times = [ago(hours=24), ago(hours=24, microseconds=1), ago(hours=-1), None]
    polls_df = make_df(
        spark, "time timestamp, fetched_at timestamp", [(time, ago()) for time in times]
    )
    results = polls_df.select(
        in_lookback("time", 24), in_lookback("time", 24, keep_missing=True)
    ).collect()
    assert results == [(True, True), (False, False), (True, True), (False, True)]


def test_first_non_empty_skips_blanks_and_falls_back_to_last_column(spark):
    counters_df = make_df(spark, "a int, b int", [(1, 2), (0, 2), (None, 0), (0, None)])
    assert [
        row[0]
        for row in counters_df.select(text.first_non_empty("a", "b", blank=0)).collect()
    ] == [1, 2, 0, None]


def test_report_fields_are_parsed_strictly(check):
    check(
        text.read_int,
        {
            " 7 ": 7,
            "-2147483648": -(2**31),
            "2147483648": None,
            "1.0": None,
            "\t1": None,
            "": None,
        },
    )
    check(
        text.read_decimal,
        {
            " 1.50": 1.5,
            "-3": -3.0,
            "1e3": None,
            "NaN": None,
            "Infinity": None,
            "1d": None,
        },
    )
    check(
        text.read_flag,
        {
            " TRUE": True,
            "0": False,
            "1": True,
            "False": False,
            "yes": None,
            "t": None,
            "": None,
        },
    )


def test_decode_base64_requires_valid_base64_and_utf8(check):
    encoded, not_utf8 = (
        base64.b64encode(content).decode()
        for content in ("año 売上".encode(), b"\xff\xfe")
    )
    malformed = dict.fromkeys(
        [not_utf8, "YQ", "YQ==YQ==", "Y Q=", "====", "Y===", "a-_b", None]
    )
    check(text.decode_base64, {encoded: "año 売上", "": "", **malformed})


def test_trims_all_unicode_whitespace(check):
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.WHITESPACE)
        == set(filter(str.isspace, map(chr, range(sys.maxunicode)))) - separators
    )
    check(
        text.trim_white_space,
        {"\xa0\ta\xa0b \r": "a\xa0b", text.WHITESPACE: "", None: None},
    )


def test_names_are_sanitized_idempotently_and_long_text_is_truncated(check):
    names = {
        "ok_1": "ok_1",
        "a b": "a_b",
        "1st": "Col_1st",
        "_x": "Col__x",
        "é😀": "Col___",
        "": "Unknown",
    }
    check(text.safe_name, names | {name: name for name in names.values()})
    check(
        lambda value: text.truncate_text(value, 5),
        {"😀" * 5: "😀" * 5, "😀" * 6: "😀😀...", "": "", None: None},
    )


def test_keyword_matching_is_case_insensitive_and_escapes_dots(check):
    check(
        lambda line: text.mentions(line, ["out", "a.b"]),
        {"an OUTage": True, "A.B": True, "aXb": False},
    )
    check(
        lambda word: text.is_any_of(word, ["on", "true"]),
        {"ON": True, "on ": False, "untrue": False, "on\n": False},
    )


def test_only_well_formed_json_is_parsed(check):
    malformed = [
        None,
        "",
        " ",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]',
        "1, 2",
        "{'a': 1}",
        "[1,]",
        "<html>",
    ]
    valid = ["null", "1", '"a"', " [] ", '{"a": 1}\n']
    check(
        lambda _: F.isnotnull("json"),
        dict.fromkeys(malformed, False) | dict.fromkeys(valid, True),
    )


@pytest.mark.parametrize(
    ("data_type", "readable"),
    [
        ("string", {'"5"': "5", '""': "", '"true"': "true"}),
        ("bigint", {"5": 5, "4294967296": 2**32}),
        ("int", {"5": 5}),
        ("double", {"5": 5.0, "5.5": 5.5, "4294967296": 2.0**32, "1" + "0" * 20: 1e20}),
        ("boolean", {"true": True}),
    ],
)
def test_json_type_mismatch_returns_null(check, data_type, readable):
    values = [
        '"5"',
        '""',
        '"true"',
        "5",
        "5.5",
        "4294967296",
        "1" + "0" * 20,
        "true",
        "null",
        "[5]",
        '{"a": 5}',
    ]
    check(
        lambda _: js.get_typed("json", "a", data_type),
        {f'{{"a": {value}}}': readable.get(value) for value in values},
    )


def test_json_key_lookup_is_case_sensitive_and_distinguishes_missing_from_null(check):
    expected = {
        "{}": "absent",
        '{"A": "x"}': "absent",
        '{"a": null}': None,
        '{"a": "x", "a": "y"}': "y",
    }
    check(lambda _: js.get_or_default("json", "a", "absent"), expected)
    check(
        lambda _: js.is_object("json"),
        {"{}": True, "[]": False, '"{}"': False, "null": False, "{": False},
    )
    check(
        lambda _: js.array_length("json", "a"),
        {'{"a": [1, null]}': 2, '{"a": {"b": 1}}': 0, '{"a": "[1]"}': 0},
    )
