"""Compare the skew-safe operators with brute-force results on data dominated by one hot key."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from signalyard.operators.heaps import deduplicate_hot_keys
from signalyard.operators.joins import (
    flag_matching,
    join_followed_by,
    join_lookup,
    semi_join,
    anti_join,
)
from signalyard.operators.latest import (
    earliest_by,
    latest_by,
    latest_if_matching,
    top_per_key,
)
from signalyard.operators.ordered import (
    SLICE_ID,
    OrderedRows,
    sort_into_slices,
    with_row_numbers,
)
from signalyard.operators.packing import pack_in_order, pack_into_bins
from tests.support import ago, make_df, get_physical_plan, collect_rows, collect_values

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def generate_skewed_rows(
    values: list[int], count: int = 600, seed: int = 0
) -> list[tuple[str, int, int]]:
    """Return (key, position, value) tuples ordered by position, with most rows sharing one hot key."""
    choice = random.Random(seed).choice
    return [
        (choice("abcxyz" + "h" * 20), position, choice(values))
        for position in range(count)
    ]


def make_shuffled_df(spark, rows):
    return make_df(spark, "key string, place int, value bigint", rows).repartition(5)


def test_latest_by_preserves_nulls_and_limits_rows_before_shuffle(spark):
    df = make_shuffled_df(
        spark, [("a", 1, 5), ("a", 2, None), ("a", 2, None), (None, 1, 7)]
    )
    latest_df = latest_by(df, ["key"], ["place"])
    assert collect_rows(latest_df) == [(None, 1, 7), ("a", 2, None)]
    assert collect_rows(earliest_by(df, ["key"], ["place"])) == [
        (None, 1, 7),
        ("a", 1, 5),
    ]
    assert "row_number(), 1, Partial" in get_physical_plan(latest_df)


def test_hot_keys_are_deduplicated_without_losing_keys(spark):
    unique_rows = [("a", position, 1) for position in range(9000)]
    hot_rows = [(None, None, None), ("hot", 1, 5)]
    deduplicated_df = deduplicate_hot_keys(
        make_shuffled_df(spark, unique_rows + hot_rows * 2000), "key", "place"
    )
    assert Counter(collect_rows(deduplicated_df)) == Counter(unique_rows + hot_rows)
    assert "Union" not in get_physical_plan(
        deduplicate_hot_keys(make_shuffled_df(spark, unique_rows * 2), "key", "place")
    )


def test_latest_if_matching_drops_key_when_latest_row_fails_condition(spark):
    df = make_shuffled_df(
        spark,
        [
            ("old", 0, 0),
            ("hidden", 2, 1),
            ("hidden", 3, None),
            ("met", 1, 0),
            ("met", 2, 1),
        ],
    )
    assert collect_rows(
        latest_if_matching(df, ["key"], "place", F.col("value") == 1)
    ) == [("met", 2, 1)]
    assert (
        collect_rows(latest_if_matching(df, ["key"], "place", F.col("value") == 2))
        == []
    )


def test_top_per_key_rejects_limit_too_large_to_push_down(spark):
    with pytest.raises(ValueError, match="between 1 and 1000"):
        top_per_key(spark.range(1), ["id"], ["id"], 1001, "rank")


def test_hot_key_and_tied_rows_are_distributed_across_slices(spark):
    sliced_df = sort_into_slices(
        make_shuffled_df(spark, [("h", 0, 0)] * 1000 + generate_skewed_rows([1])),
        ["key", "place"],
    )
    assert max(Counter(collect_values(sliced_df, SLICE_ID)).values()) < 1600 / 3


def test_row_numbers_follow_global_sort_order_across_slices(spark):
    rows = generate_skewed_rows([1])
    numbered_df = with_row_numbers(
        make_shuffled_df(spark, rows), ["key", "place"], "number"
    )
    assert collect_rows(numbered_df) == [
        (*row, row_number) for row_number, row in enumerate(sorted(rows), start=1)
    ]


def test_sliced_windows_match_per_key_windows(spark):
    rows = generate_skewed_rows([0, 1, 5, -3])
    key_counts = Counter(key for key, _, _ in rows)
    seen_values = defaultdict(list)
    expected = []
    for key, position, value in rows:
        previous = seen_values[key][-1] if seen_values[key] else None
        seen_values[key].append(value)
        expected.append(
            (
                key,
                position,
                sum(seen_values[key]),
                len(seen_values[key]),
                key_counts[key],
                previous,
            )
        )

    ordered = OrderedRows.of(
        make_shuffled_df(spark, rows), ["key"], ["place"]
    ).with_running_total("total", "value")
    result_df = (
        ordered.with_position("position", "size")
        .with_previous("previous", "value")
        .rows
    )
    assert collect_rows(
        result_df, "key", "place", "total", "position", "size", "previous.value"
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("sizes", "limit"),
    [
        ([0, 1, 3, 5, 10, 11, 40], 10),
        ([1, 2], 400),
        ([0] * 30 + [9], 10),
        ([5], 10),
        ([0], 1),
        ([7], 1),
    ],
)
def test_pack_in_order_matches_sequential_batching(spark, set_conf, sizes, limit):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = generate_skewed_rows(sizes)
    batch_sizes = {}
    batch_counts = Counter()
    expected = []
    for key, position, size in rows:
        if key not in batch_sizes or batch_sizes[key] + size > limit:
            batch_sizes[key], batch_counts[key] = 0, batch_counts[key] + 1
        batch_sizes[key] += size
        expected.append((key, position, size, batch_counts[key]))
    assert collect_rows(
        pack_in_order(make_shuffled_df(spark, rows), "key", ["place"], "value", limit)
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("sizes", "count"), [([1, 2], 12), ([1, 7, 49, 51, 100, 250], 600), ([1, 100], 600)]
)
def test_bins_contain_each_record_once_respect_capacity_and_are_at_least_half_full(
    spark, set_conf, sizes, count
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = generate_skewed_rows(sizes, count)
    bins = pack_into_bins(make_shuffled_df(spark, rows), "value", 100).collect()
    assert sorted(record for bin_row in bins for record in bin_row.records) == sorted(
        rows
    )
    assert len({bin_row.bin_id for bin_row in bins}) == len(bins)
    assert all(
        bin_row.bin_size == sum(record.value for record in bin_row.records)
        for bin_row in bins
    )
    assert all(bin_row.bin_size <= 100 or len(bin_row.records) == 1 for bin_row in bins)
    assert sum(bin_row.bin_size < 50 for bin_row in bins) <= 1


def test_existence_joins_ignore_right_side_duplicates_and_never_match_nulls(spark):
    left_df = make_df(spark, "key string", [("a",), ("a",), ("b",), (None,)])
    right_df = make_df(spark, "key string", [("a",), ("a",), (None,)])
    assert collect_values(semi_join(left_df, right_df, "key"), "key") == ["a", "a"]
    assert collect_values(anti_join(left_df, right_df, "key"), "key") == [None, "b"]
    flagged_df = flag_matching(left_df, right_df, "key", flag="found")
    assert collect_rows(flagged_df) == [
        (None, False),
        ("a", True),
        ("a", True),
        ("b", False),
    ]


def test_join_lookup_uses_skew_join_when_lookup_is_grouped_by_join_key(spark, set_conf):
    size_confs = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    set_conf({f"spark.sql.adaptive.{name}": "1k" for name in size_confs})
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "IF(id % 4 = 0, id, 0) AS key", "sha1(string(id)) AS load"
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_interval_join_returns_pairs_within_exclusive_bounds(spark):
    events = [
        (key, ago(hours=hours))
        for key, _, hours in generate_skewed_rows(list(range(30)), count=80)
    ]
    interval = timedelta(hours=4)
    expected = [
        (key, a, b)
        for key, a in events
        for other_key, b in events
        if key == other_key and a < b < a + interval
    ]
    left_df, right_df = (
        make_df(spark, f"key string, {name} timestamp", [*events, (None, ago())])
        for name in "ab"
    )
    assert collect_rows(
        join_followed_by(left_df, right_df, "key", "a", "b", interval)
    ) == sorted(expected)
