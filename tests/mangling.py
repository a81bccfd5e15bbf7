"""Fuzz the sample tables while preserving their key constraints. All edge-case values are synthetic test data."""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import ago, iso_ago

# Key columns of each table; rows that share a key are exact duplicates.
KEYS = {
    "workspace_items": ("item_id",),
    "job_runs": ("run_id", "fetched_at"),
    "audit_events": ("event_id", "fetched_at"),
    "role_assignments": (),
    "workspace_snapshots": ("workspace_id", "endpoint", "fetched_at"),
    "capacity_polls": ("poll_id",),
    "livy_sessions": ("session_id", "fetched_at"),
    "resource_samples": (),
    "session_logs": ("log_id",),
    "diagnostic_logs": ("log_id",),
    "gateway_lines": (),
    "landed_pages": ("page_id",),
    "detail_responses": ("response_id",),
}
WINDOW_EDGES = [
    timedelta(hours=hours, microseconds=offset)
    for hours in (0, 1, 6, 24, 168, 720)
    for offset in (-1, 0, 1)
]
EDGE_CASE_TIMESTAMPS = [
    *(iso_ago(seconds=edge.total_seconds()) for edge in WINDOW_EDGES),
    *(
        "2025-05-31",
        "1969-12-31T23:59:59.9999999Z",
        "2999-01-01 00:00:00+14:00",
        "2025-02-30",
        "2025-05-31T10:00",
    ),
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "N/A",
    "0",
    "-1",
    "2147483648",
    "1e3",
    "null",
    "İß😀",
    "a\nb",
    "a,b",
    '"\\',
    "\x01",
    *EDGE_CASE_TIMESTAMPS,
]
EDGE_CASE_JSON = [
    None,
    "",
    "7",
    0,
    -1,
    2**40,
    1.5,
    True,
    [],
    [None],
    {},
    {"a": 1},
    *EDGE_CASE_TIMESTAMPS[:3],
]


class DataFuzzer:
    """Randomly replaces values with nulls, edge cases or values from other rows."""

    def __init__(self, seed: int, mutation_rate: float = 0.1):
        self._random = random.Random(seed)
        self._share = mutation_rate

    def copy_tables(self, source: Path, target: Path) -> None:
        for name, key_columns in KEYS.items():
            table = pq.read_table(source / f"{name}.parquet")
            columns = {
                column: self._column(column, table[column])
                for column in table.column_names
            }
            rows = pa.table(columns, table.schema).to_pylist()
            if key_columns:
                rows = list(
                    {
                        tuple(row[column] for column in key_columns): row
                        for row in rows
                    }.values()
                )
            if name != "workspace_items":
                rows += self._random.choices(rows, k=len(rows) // 5)
            self._random.shuffle(rows)
            pq.write_table(
                pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
            )

    def _happens(self) -> bool:
        return self._random.random() < self._share

    def _column(self, name: str, column: pa.ChunkedArray) -> list:
        values = column.to_pylist()
        resampled = [
            self._random.choice(values) if self._happens() else value
            for value in values
        ]
        if name == "fetched_at":
            return [
                ago() - self._random.choice(WINDOW_EDGES) if self._happens() else value
                for value in resampled
            ]
        if column.null_count == 0 and name.endswith(
            ("_id", "_type", "endpoint", "http_status", "computer", "feed")
        ):
            return resampled
        mutate = {"body": self._body, "raw_data": self._line}.get(name, self._value)
        return [mutate(value) for value in resampled]

    def _value(self, value):
        if self._happens():
            edge_cases = {
                float: [math.nan, math.inf, -1.0, 80.0],
                int: [0, -1, 50, 2**31 - 1],
                list: [[], [None]],
            }
            if isinstance(value, str):
                edge_cases[str] = [
                    value.upper(),
                    value.lower(),
                    f" {value}\t",
                    *self._random.choices(EDGE_CASE_STRINGS, k=4),
                ]
            return self._random.choice([None, *edge_cases.get(type(value), [])])
        return self._inside(value, self._value)

    def _line(self, line: str | None) -> str | None:
        return line and ",".join(self._value(field) or "" for field in line.split(","))

    def _body(self, body: str | None) -> str | None:
        try:
            text = json.dumps(
                self._json(json.loads(body)), ensure_ascii=self._happens()
            )
        except (TypeError, ValueError):
            return body
        return (
            self._random.choice([None, text[:-1], f"{text} x", f" {text}\n"])
            if self._happens()
            else text
        )

    def _json(self, value):
        if self._happens():
            return self._random.choice(EDGE_CASE_JSON)
        if isinstance(value, dict):
            value = {
                key.swapcase() if self._happens() else key: member
                for key, member in value.items()
            }
        return self._inside(value, self._json)

    @staticmethod
    def _inside(value, mutate):
        if isinstance(value, dict):
            return {key: mutate(member) for key, member in value.items()}
        return (
            [mutate(element) for element in value] if isinstance(value, list) else value
        )
