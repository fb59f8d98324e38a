"""Tests for work folders and persisted tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from riskframe.frames import broadcast_if_small, collect_small, run_concurrently
from riskframe.sources import folders
from riskframe.sources.stored import BatchTable, DailyTable, KeyedTable
from riskframe.streaming import days


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_folder_is_under_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert folders.new_work_folder(session, "job").startswith(
        "hdfs:///shared/riskframe/job-"
    )


def test_work_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.new_work_folder(make_stub_session("yarn", {}), "job")


def test_scratch_folder_is_removed_on_failure(spark):
    with pytest.raises(InterruptedError), folders.scratch_folder(
        spark, "test"
    ) as folder:
        folders.write_text_file(spark, f"{folder}/note", "text")
        assert folders.read_text_file(spark, f"{folder}/note") == "text"
        raise InterruptedError
    assert not folders.glob_paths(spark, folder)


def test_collect_small_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_small(spark.range(4), 3)


def test_run_concurrently_propagates_error_after_all_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_broadcast_hint_applies_only_to_small_tables(spark):
    keys = spark.range(4)
    assert (
        broadcast_if_small(keys, 3) is keys and broadcast_if_small(keys, 4) is not keys
    )


def test_batch_replay_is_idempotent_and_uncommitted_batches_are_ignored(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_no in (0, 1, 2, 3, 4, 4):
        table.write(spark.range(batch_no, batch_no + 1), batch_no)
        assert table.n_batches() == batch_no + 1
    Path(tmp_path, "batch_no=5").mkdir()
    Path(tmp_path, "batch_no=5", "part-00000.parquet").write_bytes(b"cut short")

    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3, 4]
    assert table.read_latest().collect() == [(4,)]
    table.write(spark.range(1))
    assert table.n_batches() == table.read().count() == 6
    for out_of_order_batch_no in (0, 7):
        with pytest.raises(ValueError, match="cannot take batch"):
            table.write(spark.range(1), out_of_order_batch_no)


def test_compaction_preserves_upsert_results(spark, tmp_path):
    def get_max_per_key(df):
        return df.groupBy("key").agg(F.max("value").alias("value"))

    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", get_max_per_key, compact_after=2
    )
    expected = {}
    for key, value in [(1, 5), (2, 1), (1, 3), (2, 7), (3, 0)]:
        table.upsert(spark.sql(f"SELECT {key} AS key, {value} AS value"))
        expected[key] = max(value, expected.get(key, value))
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert len(list((tmp_path / "snapshots").iterdir())) == 2


def test_compaction_bounds_files_read_per_daily_partition(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), "id bigint")
    n_files = []
    for batch_no in [*range(8), 7, *range(8, 18)]:
        ids = spark.range(batch_no + 1, numPartitions=1)
        batch_df = days.with_time_columns(
            ids.selectExpr("id", "make_timestamp_ntz(2025, 3, 9, 2, id, 0) at"), "at"
        )
        days.store_first_seen(
            table, batch_df, ["id"], days.get_time_span(batch_df), batch_no
        )
        n_files.append(len(table.read().inputFiles()))

    assert n_files[6:9] == [7, 1, 1] and n_files[-4:] == [8, 2, 3, 4]
    assert sorted(table.read().select("id", "batch_no").collect()) == [
        (n, n) for n in range(18)
    ]
    assert sorted(row.id for row in table.read(since=6, before=10).collect()) == [
        6,
        7,
        8,
        9,
    ]
