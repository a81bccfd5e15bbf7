"""Strict JSON parsing and field extraction using Spark's VARIANT type.

VARIANT is used rather than ``from_json`` because it preserves three things that the loaders depend on: key case,
the JSON type of each value, and the difference between a missing key and an explicit null. A value that does not
match the requested type is returned as null.

The accessors take the name of a VARIANT column and a dotted key path; an empty path refers to the root value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.once import with_pushdown_barrier
from signalyard.functions.times import read_time

_END_SENTINEL = "signalyard: end of text"

# For each non-string Spark type, a predicate on ``schema_of_variant`` that matches the compatible JSON types.
_JSON_TYPE_TEST = {
    "boolean": "= 'BOOLEAN'",
    "int": "= 'BIGINT'",
    "bigint": "= 'BIGINT'",
    "double": "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'",
}


def with_parsed_json(
    df: DataFrame, json_col: Column | str, output_col: str
) -> DataFrame:
    """Parse JSON into the VARIANT column ``output_col``; null if the input is null, empty, truncated or malformed.

    Spark's parser ignores trailing content after the first value. To detect it, the input is parsed as the first
    element of an array that ends with a sentinel.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(f',"{_END_SENTINEL}"]'))
    )
    is_fully_parsed = F.try_variant_get("_marked", "$[1]", "string") == _END_SENTINEL
    parsed = F.when(is_fully_parsed, F.variant_get("_marked", "$[0]", "variant"))
    return (
        df.withColumn("_marked", with_pushdown_barrier(wrapped))
        .withColumn(output_col, parsed)
        .drop("_marked")
    )


def _json_path_literal(path: str) -> str:
    return f"'$.{path}'" if path else "'$'"


def _variant_get_sql(column: str, path: str) -> str:
    return f"variant_get({column}, {_json_path_literal(path)})" if path else column


def _typed_value_sql(column: str, path: str, data_type: str) -> str:
    if data_type == "string":
        # Every JSON value can be cast to a string, but only a string can be cast to binary.
        return (
            f"string(try_variant_get({column}, {_json_path_literal(path)}, 'binary'))"
        )
    type_check = f"schema_of_variant({_variant_get_sql(column, path)}) {_JSON_TYPE_TEST[data_type]}"
    return f"IF({type_check}, try_variant_get({column}, {_json_path_literal(path)}, '{data_type}'), NULL)"


def get_typed(column: str, path: str, data_type: str) -> Column:
    """Extract a string, boolean, int, bigint, double or ISO 8601 timestamp; null on a type mismatch."""
    return (
        read_time(text(column, path))
        if data_type == "timestamp"
        else F.expr(_typed_value_sql(column, path, data_type))
    )


def text(column: str, path: str = "") -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return get_typed(column, path, "string")


def get_integer(column: str, path: str) -> Column:
    """Return the value if it is an integer that fits in 64 bits, otherwise null."""
    return get_typed(column, path, "bigint")


def get_or_default(column: str, path: str, default: str | bool) -> Column:
    """Return the value, or ``default`` if the key is missing. An explicit null stays null."""
    value = get_typed(
        column, path, "boolean" if isinstance(default, bool) else "string"
    )
    return F.when(
        F.expr(f"{_variant_get_sql(column, path)} IS NULL"), F.lit(default)
    ).otherwise(value)


def is_object(column: str, path: str = "") -> Column:
    """Return whether the value is a JSON object; never null."""
    return F.expr(
        f"try_variant_get({column}, {_json_path_literal(path)}, 'struct<>') IS NOT NULL"
    )


def elements(column: str, path: str = "") -> Column:
    """Return a JSON array as ``array<variant>``, or null for any other value."""
    return F.expr(
        f"try_variant_get({column}, {_json_path_literal(path)}, 'array<variant>')"
    )


def as_map(column: str, path: str = "") -> Column:
    """Return a JSON object as ``map<string, variant>``, or null for any other value."""
    return F.expr(
        f"try_variant_get({column}, {_json_path_literal(path)}, 'map<string, variant>')"
    )


def extract_array_strings(column: str, path: str, key: str) -> Column:
    """Extract the string at ``key`` from each element of a JSON array; null for elements without one."""
    array_sql = (
        f"try_variant_get({column}, {_json_path_literal(path)}, 'array<variant>')"
    )
    return F.expr(
        f"transform({array_sql}, element -> {_typed_value_sql('element', key, 'string')})"
    )


def array_length(column: str, path: str) -> Column:
    """Return the length of a JSON array, or 0 for any other value."""
    return F.coalesce(F.array_size(elements(column, path)), F.lit(0))


def as_json(column: str, path: str = "") -> Column:
    """Serialize the value as compact JSON; null if it is missing or an explicit null."""
    value_sql = _variant_get_sql(column, path)
    return F.expr(f"IF(is_variant_null({value_sql}), NULL, to_json({value_sql}))")
