"""Test helpers for building small raw tables and comparing results."""

import io
import json
import math
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalyard.settings import DEFAULT_AS_OF
from signalyard.sources.schemas import RAW_SCHEMAS

# JSON columns that are compared ignoring whitespace and key order.
JSON_COLUMNS = ("record_json", "execution_statistics")


def ago(**length: float) -> datetime:
    """Return the jobs' default as-of time minus the given duration."""
    return DEFAULT_AS_OF - timedelta(**length)


def iso_ago(**length: float) -> str:
    """Return the result of ``ago`` as an ISO 8601 string."""
    return ago(**length).isoformat().replace("+00:00", "Z")


def make_guid(number: int) -> str:
    return f"00000000-0000-4000-8000-{number:012x}"


@cache
def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


class LandingFolder:
    """A landing zone that receives raw files incrementally. Columns omitted from a row are null."""

    def __init__(self, path: Path):
        self.dir = str(path)
        self._landed = Counter()
        for table in RAW_SCHEMAS:
            self.path(table).mkdir(parents=True)

    def path(self, table: str) -> Path:
        return Path(self.dir, f"{table}.parquet")

    def land(self, table: str, *rows: dict) -> Path:
        """Append one Parquet file to a raw table. ``fetched_at`` defaults to ten minutes before the as-of time."""
        schema = _arrow_schema(RAW_SCHEMAS[table])
        assert all(set(row) <= set(schema.names) for row in rows)
        self._landed[table] += 1
        file = self.path(table) / f"part {self._landed[table]:04d}.parquet"
        pq.write_table(
            pa.Table.from_pylist(
                [{"fetched_at": ago(minutes=10), **row} for row in rows], schema
            ),
            file,
        )
        return file


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if files := [
                str(file)
                for file in ([path] if path.is_file() else path.glob("*.parquet"))
            ]:
                connection.read_parquet(files).create_view(path.stem)
        return pa.table(connection.sql(sql))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def collect_values(df: DataFrame, column: str) -> list:
    """Collect the values of one column, sorted with nulls first."""
    return [value for (value,) in collect_rows(df, column)]


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    schema = _arrow_schema(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        ddl,
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the final executed plan if ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _sort_key(row: tuple) -> list:
    return [(0,) if value is None else (1, _to_comparable(value)) for value in row]


def _to_comparable(value):
    if isinstance(value, float):
        return (math.isnan(value), 0 if math.isnan(value) else round(value, 6))
    return _sort_key(value) if isinstance(value, list) else value


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def normalize(name: str, value):
        if isinstance(value, datetime):
            return value.replace(tzinfo=UTC) if value.tzinfo is None else value
        return (
            json.dumps(json.loads(value), sort_keys=True)
            if name in JSON_COLUMNS and value
            else value
        )

    columns = (
        [normalize(name, value) for value in table[name].to_pylist()]
        for name in table.column_names
    )
    return sorted(zip(*columns), key=_sort_key)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other and type(one) is type(other)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns match in name and order, and that rows match in any order, including duplicates."""
    assert actual.column_names == expected.column_names
    actual_rows = _to_sorted_rows(actual)
    expected_rows = _to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {str(actual_row)[:600]}, expected {str(expected_row)[:600]}"
    assert len(actual_rows) == len(expected_rows)
