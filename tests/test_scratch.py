"""Test that intermediate results are written only to the cluster's shared scratch folder."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from statmirror.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    releasing_scratch,
    scratch_folder,
)
from statmirror.sources import folders
from statmirror.sources.versioned import write_table
from statmirror.tasks import run_concurrently


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_folders_are_unique_and_under_shared_folder():
    session = make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    first = scratch_folder(session, "plan")
    second = scratch_folder(session, "plan")
    assert first != second and first.startswith("hdfs:///shared/statmirror-app/plan-")


def test_missing_shared_folder_on_cluster_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(make_fake_cluster_session({}), "plan")


def test_local_folder_on_cluster_warns():
    with pytest.warns(UserWarning, match="every machine"):
        scratch_folder(
            make_fake_cluster_session({CHECKPOINT_SETTING: "file:///scratch"}), "plan"
        )


def test_releasing_scratch_deletes_only_intermediate_tables_in_its_scope(spark):
    outer_df = materialize(spark.range(1), "earlier")
    with releasing_scratch(spark):
        [inner_df] = run_concurrently(spark, lambda: materialize(outer_df, "inside"))
        result_df = write_table(inner_df, scratch_folder(spark, "result"))
    files_exist = [
        folders.exists(spark, df.inputFiles()[0])
        for df in (outer_df, inner_df, result_df)
    ]
    assert files_exist == [True, False, True]
