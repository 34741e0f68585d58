"""Test staging of intermediate tables and error handling for concurrent actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from overstrata.session import (
    CHECKPOINT_DIR,
    run_concurrently,
    scratch_folder,
    stage,
    temporary_stages,
)


def make_fake_cluster_session(conf):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    session = make_fake_cluster_session({CHECKPOINT_DIR: "hdfs:///shared/"})
    first_path, second_path = (scratch_folder(session, "sums") for _ in range(2))
    assert first_path != second_path and first_path.startswith("hdfs:///shared/sums-")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_folder(make_fake_cluster_session({}), "sums")


def test_staged_table_is_computed_once(spark):
    nondeterministic_df = spark.range(3).selectExpr(
        "reflect('java.lang.System', 'nanoTime') AS seen"
    )
    staged_df = stage(nondeterministic_df, "readings")
    assert sorted(staged_df.collect()) == sorted(staged_df.select("seen").collect())


def test_temporary_stages_deletes_only_its_own_temporary_tables(spark):
    staged_dfs = [stage(spark.range(1), "before")]
    with temporary_stages(spark):
        staged_dfs.append(stage(spark.range(1), "kept", keep=True))
        run_concurrently(
            spark, [lambda: staged_dfs.append(stage(spark.range(1), "temporary"))]
        )
    paths = [Path(df.inputFiles()[0].removeprefix("file:")) for df in staged_dfs]
    assert [path.exists() for path in paths] == [True, True, False]


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
