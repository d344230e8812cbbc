"""Test storage and cleanup of intermediate data, including differences between local and cluster mode."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from obsflow import workspace
from obsflow.errors import ConfigurationError
from tests.support import assert_rows


def test_materialized_rows_are_read_from_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert_rows(materialized_df, [(0,), (1,), (2,)])
    assert all(
        spark.conf.get(workspace.CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_folder_deletes_only_its_own_files(spark):
    existing_df = workspace.materialize(spark.range(3), "numbers")
    with pytest.raises(InterruptedError), workspace.temporary_folder(
        spark, "scratch"
    ) as folder:
        Path(folder, "file").write_text("text")
        raise InterruptedError
    assert not Path(folder).exists()
    assert existing_df.count() == 3


def test_disposable_context_deletes_only_its_own_tables(spark):
    existing_df = workspace.materialize(spark.range(3), "numbers")
    with pytest.raises(InterruptedError), workspace.disposable(spark):
        spark.range(3).write.parquet(
            scoped_path := workspace.make_temp_path(spark, "numbers")
        )
        raise InterruptedError
    assert not Path(scoped_path).parent.exists()
    assert existing_df.count() == 3
    assert (
        Path(workspace.make_temp_path(spark, "numbers")).parent
        == Path(scoped_path).parents[1]
    )


def test_job_without_intermediate_tables_does_not_require_checkpoint_dir():
    session = Mock()
    with workspace.disposable(session):
        pass
    assert not session.mock_calls


def test_cluster_requires_checkpoint_dir():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(ConfigurationError, match=workspace.CHECKPOINT_SETTING):
        workspace.make_temp_path(session, "anything")
