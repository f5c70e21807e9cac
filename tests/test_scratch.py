"""Tests for scratch storage of intermediate results."""

from types import SimpleNamespace

import pytest

from footfall.errors import FootfallError
from footfall.sources import filesystem, scratch


def test_stage_writes_to_configured_shared_folder(spark):
    shared_folder = scratch.get_shared_folder(spark).removeprefix("file:")

    staged_df = scratch.stage(spark.range(3))

    assert staged_df.count() == 3
    assert all(shared_folder in file for file in staged_df.inputFiles())


def test_only_staged_tables_are_deleted(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/own")
    source_df = spark.read.parquet(f"{tmp_path}/own")
    dfs = [scratch.stage(source_df), source_df]
    files = [df.inputFiles()[0] for df in dfs]

    for df in dfs:
        scratch.delete_staged(df)

    assert [filesystem.exists(spark, file) for file in files] == [False, True]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)

    with pytest.raises(FootfallError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
