from itertools import combinations

import pyarrow as pa
import pytest

from signalyard.llm.support.cells import group_into_cells
from signalyard.llm.support.files import create_folder, list_files, publishing_file
from signalyard.llm.support.ids import deduplicate_by_key
from tests.support import make_df, collect_rows, collect_values


def nodes_by_cell(cells) -> list[list[int]]:
    node_ids_df = cells.applyInArrow(
        lambda cell: pa.table({"ids": [sorted(cell["node"].to_pylist())]}),
        "ids array<long>",
    )
    return collect_values(node_ids_df, "ids")


def test_skewed_bucket_splits_into_bounded_cells_covering_all_pairs(spark):
    entries = make_df(
        spark,
        "bucket long, node long",
        [(min(node // 200, 1), node) for node in range(205)],
    )
    cells = nodes_by_cell(group_into_cells(entries, 25))
    assert max(map(len, cells)) < 75
    covered_pairs = {pair for cell in cells for pair in combinations(cell, 2)}
    assert covered_pairs == {
        *combinations(range(200), 2),
        *combinations(range(200, 205), 2),
    }


def test_dominant_group_rows_pair_with_all_outside_rows_without_being_replicated(spark):
    rows = [(0, node, 7) for node in range(1000)] + [
        (0, -1, None),
        (0, -2, 8),
        (0, -3, None),
    ]
    cells = nodes_by_cell(
        group_into_cells(
            make_df(spark, "bucket long, node long, crowd int", rows), 25, "crowd"
        )
    )
    assert all(cell[:3] == [-3, -2, -1] and len(cell) < 50 for cell in cells)
    assert sorted(node for cell in cells for node in cell[3:]) == list(range(1000))


def test_deduplicate_by_key_keeps_one_row_per_non_null_id(spark):
    rows = [
        (1, "b", "x"),
        (1, "a", "y"),
        (1, "a", "y"),
        (2, None, "z"),
        (None, "c", "z"),
        (None, "c", "z"),
    ]
    deduplicated_df = deduplicate_by_key(
        make_df(spark, "id long, text string, key string", rows), "id", "text"
    )
    assert collect_rows(deduplicated_df) == [
        (None, "c", "z"),
        (None, "c", "z"),
        (1, "a", "y"),
        (2, None, "z"),
    ]


def test_file_publishing_is_atomic_and_idempotent(spark, tmp_path):
    folder = create_folder(spark, str(tmp_path / "new földer"))
    with pytest.raises(OSError), publishing_file(folder, "lost.bin") as file:
        file.write(b"half")
        raise OSError("stopped by the test")
    for _ in range(2):
        with publishing_file(folder, "twice.bin") as file:
            file.write(b"whole")
    ((path, length),) = collect_rows(list_files(spark, str(tmp_path), "*"))
    assert path.endswith("/twice.bin") and length == 5
    with pytest.raises(FileExistsError):
        create_folder(spark, str(tmp_path))
