"""Tests that incremental loads are idempotent and independent of batching and load order."""

import pytest

from riskframe.operators.features import filter_complete_rows, fit_scaler
from riskframe.plans.incremental import LabelTable, IncrementalScaler, ScoreTable
from riskframe.queries import all_queries
from riskframe.sources.tables import DataFolder
from tests import datasets
from tests.helpers import assert_same_rows, frame, run_sql, sql_for


@pytest.fixture
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def loads(data):
    return [
        data.payments().filter(f"received_at {op} '2025-03-11'") for op in ("<", ">=")
    ]


def test_scaler_ignores_duplicate_load(spark, data, loads, tmp_path):
    early, late = loads
    for load in (early, early, late):
        IncrementalScaler(spark, str(tmp_path)).add_load(load)
    scaler = IncrementalScaler(spark, str(tmp_path))

    assert_same_rows(
        scaler.history(), run_sql(sql_for("incremental_scaler"), data.path)
    )
    actual = scaler.current()
    expected = fit_scaler(filter_complete_rows(data.payments()))
    assert actual.n_rows == expected.n_rows
    assert actual.deviations == pytest.approx(expected.deviations)


def test_out_of_order_load_does_not_overwrite_newer_records(
    spark, data, loads, tmp_path
):
    early, late = loads
    scores = ScoreTable(spark, str(tmp_path), data.svm())
    for load in (late, early):
        scores.add_load(load)
        scores.table.compact()
    scores.add_load(early)
    assert_same_rows(
        scores.table.read(), run_sql(sql_for("incremental_scoring"), data.path)
    )


def test_label_updates_apply_to_late_payments_and_are_idempotent(
    spark, data, loads, tmp_path
):
    early, late = loads
    updates = data.label_updates()
    expected = run_sql(sql_for("label_merge"), data.path)
    labels = LabelTable(spark, str(tmp_path))
    labels.add_payments(early)
    labels.apply_updates(updates.filter("update_id >= 70"))
    labels.add_payments(late)
    labels.apply_updates(updates.filter("update_id < 70"))
    assert_same_rows(labels.labels(), expected)

    labels.apply_updates(updates)
    assert_same_rows(labels.labels(), expected)
    assert sorted(row.update_id for row in labels.unmatched_updates().collect()) == [
        300,
        301,
    ]


def test_late_arriving_row_updates_daily_statistics(spark, tmp_path):
    rows = [datasets.make_payment(i, v1=float(i)) for i in range(51)]
    scaler = IncrementalScaler(spark, str(tmp_path))
    for load in (rows[:50], rows[50:], rows[50:]):
        scaler.add_load(frame(spark, "card_txns", load))
    (daily_stats,) = scaler.history().filter("feature = 'v1'").collect()
    assert daily_stats[2:] == pytest.approx((51, 25, 221**0.5))


@pytest.mark.parametrize(
    "name", ["incremental_scaler", "incremental_scoring", "label_merge"]
)
def test_incremental_run_reads_only_new_files(spark, awkward_dir, tmp_path, name):
    tables = datasets.make_edge_case_tables()
    data_dir = tmp_path / "new data"
    for table in ("svm_models", "label_updates"):
        datasets.write_table(data_dir / f"{table}.parquet", table, tables[table])
    for load_index in range(2):
        file = data_dir / "card_txns.parquet" / f"load [{load_index}].parquet"
        datasets.write_table(file, "card_txns", tables["card_txns"][load_index::2])
        all_queries()[name](spark, str(data_dir), f"{tmp_path}/state")
        for processed_file in (file, data_dir / "label_updates.parquet"):
            processed_file.write_bytes(b"unreadable from now on")

    result = all_queries()[name](spark, str(data_dir), f"{tmp_path}/state")
    assert_same_rows(result, run_sql(sql_for(name), awkward_dir))


def test_interrupted_load_is_counted_once_after_new_files_arrive(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def add_load_then_fail(*args):
        original_add_load(*args)
        raise InterruptedError

    def write_load_and_run(index):
        rows = datasets.make_edge_case_tables()["card_txns"][index::2]
        datasets.write_table(
            tmp_path / f"card_txns.parquet/{index}.parquet", "card_txns", rows
        )
        return all_queries()["incremental_scaler"](
            spark, str(tmp_path), f"{tmp_path}/state"
        )

    original_add_load = IncrementalScaler.add_load
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(IncrementalScaler, "add_load", add_load_then_fail)
        write_load_and_run(0)
    assert_same_rows(
        write_load_and_run(1), run_sql(sql_for("incremental_scaler"), awkward_dir)
    )
