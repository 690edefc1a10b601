"""Tests for atomic multi-table commits and scratch directory resolution."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from shelfline import workspace
from shelfline.session import temporary_settings
from shelfline.sources import snapshots
from shelfline.sources.snapshots import Append, Replace, Snapshot, Upsert
from tests.support import assert_same_rows


def test_append_evolves_schema_and_keeps_old_versions_readable(spark, output):
    first = output.commit({"t": Replace(spark.range(2))})
    first.commit(
        {"t": Append(spark.range(2, 3).withColumn("note", lit("new")))}, {"step": 2}
    )
    latest = Snapshot.latest(spark, output.root)
    assert (latest.version, latest.progress) == (2, {"step": 2})
    assert_same_rows(latest.read("t"), [(0, None), (1, None), (2, "new")])
    assert_same_rows(first.read("t"), [(0,), (1,)])


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_FOLDERS", 3)
    expected = {}
    for step in range(7):
        rows = {None: step, step % 3: step, 10 + step: step}
        output = output.commit(
            {
                "t": Upsert(
                    spark.createDataFrame(rows.items(), "key int, step int"), ("key",)
                )
            }
        )
        expected |= rows
        assert_same_rows(
            Snapshot.latest(spark, output.root).read("t"), expected.items()
        )
        assert len(output.folders("t")) <= 4


def test_compaction_merges_small_commits_without_rewriting_large_table(
    spark, output, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_FOLDERS", 3)
    initial_load = Replace(spark.range(50_000).withColumn("step", lit(-1)))
    output = first = output.commit({"updated": initial_load, "appended": initial_load})
    for step in range(8):
        batch_df = spark.range(step, step + 2, numPartitions=1).withColumn(
            "step", lit(step)
        )
        output = output.commit(
            {"updated": Upsert(batch_df, ("id",)), "appended": Append(batch_df)}
        )
        for name in first.tables:
            assert (
                output.folders(name)[0] == first.folder(name)
                and len(output.folders(name)) <= 4
            )
    assert_same_rows(
        output.read("updated").filter("step >= 0"),
        [(key, min(key, 7)) for key in range(9)],
    )
    assert (output.read("updated").count(), output.read("appended").count()) == (
        50_000,
        50_016,
    )


def test_append_to_date_partitioned_table(spark, output):
    dates_df = spark.createDataFrame([(date(2024, 1, 5),), (None,)], "day date")
    assert (
        output.commit({"t": Replace(dates_df, "day")})
        .commit({"t": Append(dates_df)})
        .read("t")
        .count()
        == 4
    )


def test_failed_write_commits_no_tables(spark, output):
    before = output.commit({"a": Replace(spark.range(1)), "b": Replace(spark.range(1))})
    failing_df = spark.range(1).select(
        raise_error("staged failure").cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="staged failure"):
        before.commit({"a": Append(spark.range(5)), "b": Append(failing_df)})
    assert Snapshot.latest(spark, output.root) == before
    assert before.read("a").count() == 1


def test_commit_on_stale_snapshot_is_rejected(spark, output):
    output.commit({"t": Replace(spark.range(1))})
    with pytest.raises(FileExistsError):
        output.commit({"t": Replace(spark.range(9))})
    assert Snapshot.latest(spark, output.root).read("t").count() == 1


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with temporary_settings(spark, {workspace.CHECKPOINT_SETTING: str(tmp_path)}):
            first, second = (
                workspace.make_scratch_path(spark, "job") for _ in range(2)
            )
    assert first != second and tmp_path in Path(first).parents


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_directory(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.ensure_shared_root(cluster_session)
