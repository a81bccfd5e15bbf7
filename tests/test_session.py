"""Tests for Spark session configuration and the shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from signalyard.session import (
    as_work_table,
    leaves_one_table,
    configure_session,
    get_shared_folder,
    temporary_work,
)
from signalyard.sources.raw import path_of


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_configure_session_forces_utc_and_preserves_tuning(spark, set_conf):
    set_conf(
        {
            "spark.sql.session.timeZone": "Asia/Tokyo",
            "spark.sql.codegen.hugeMethodLimit": "9000",
        }
    )
    configure_session(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == "9000"


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session("hdfs:///scratch")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session(None))


def test_work_tables_are_written_to_shared_folder(spark):
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in file for file in as_work_table(spark.range(3)).inputFiles()
    )


def test_work_tables_are_deleted_on_scope_exit(spark):
    def is_on_disk(df) -> bool:
        return all(Path(path_of(file)).exists() for file in df.inputFiles())

    outer_df = as_work_table(spark.range(3))
    intermediate_dfs = []

    @leaves_one_table
    def duplicate_rows(df):
        intermediate_dfs.append(as_work_table(df))
        return intermediate_dfs[0].union(df)

    with pytest.raises(OSError), temporary_work():
        result_df = duplicate_rows(outer_df)
        assert result_df.count() == 6 and not is_on_disk(intermediate_dfs[0])
        raise OSError("stopped by the test")
    assert (
        not is_on_disk(result_df)
        and is_on_disk(outer_df)
        and is_on_disk(as_work_table(outer_df))
    )
