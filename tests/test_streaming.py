"""Tests that streaming jobs match batch results across micro-batches, restarts and replays."""

import datetime
from contextlib import contextmanager
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from riskframe import schema
from riskframe.queries import streams
from riskframe.sources.exports import stream_exports
from riskframe.sources.stored import BatchTable, DailyTable
from riskframe.sources.streams import stream_parquet
from riskframe.sources.tables import DataFolder
from riskframe.streaming import alerts, monitors
from riskframe.streaming.centres import CentreTracker
from riskframe.streaming.ingest import ExportIngest
from riskframe.streaming.retraining import RetrainingSettings, SvmRetraining
from tests import brute_force, datasets
from tests.helpers import (
    assert_same_rows,
    centres_and_sizes,
    load_payments,
    feature_matrix,
    run_sql,
    sql_for,
)

TABLES = datasets.make_edge_case_tables()
SCHEMAS = {
    "card_txns": schema.PAYMENTS_SCHEMA,
    "label_updates": schema.LABEL_UPDATES_SCHEMA,
}


class Inbox:
    """Input directory for a single table's streaming file source."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder / table
        self.table = table
        self.folder.mkdir()

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        datasets.write_table(self.folder / f"{file_index}.parquet", self.table, rows)

    def stream(self):
        return stream_parquet(
            self.spark, str(self.folder), SCHEMAS[self.table], files_per_batch=1
        )


@pytest.fixture
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def payments(spark, tmp_path):
    return Inbox(spark, tmp_path, "card_txns")


@pytest.fixture
def updates(spark, tmp_path):
    return Inbox(spark, tmp_path, "label_updates")


@contextmanager
def stop_after_writes(count):
    """Fail the job mid-batch, after ``count`` table writes but before Spark commits."""
    original_writes = {cls: cls.write for cls in (BatchTable, DailyTable)}
    write_results = []

    def write_then_fail(table, *args):
        write_results.append(original_writes[type(table)](table, *args))
        if len(write_results) == count:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        for cls in original_writes:
            patch.setattr(cls, "write", write_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            yield


def feed_with_restarts(make_job, inbox, rows, writes=1):
    """Stream rows as three files, restarting after the first and failing during the second."""
    chunk_size = len(rows) // 3
    inbox.deliver(rows[:chunk_size])
    make_job().catch_up(inbox.stream())
    inbox.deliver(rows[chunk_size:-chunk_size])
    with stop_after_writes(writes):
        make_job().catch_up(inbox.stream())
    inbox.deliver(rows[-chunk_size:])
    make_job().catch_up(inbox.stream())
    return make_job()


@pytest.mark.parametrize(
    ("name", "monitor", "models"),
    [
        ("stream_cluster_risk", monitors.ClusterRiskMonitor, [DataFolder.clustering]),
        ("stream_hourly_confusion", monitors.HourlyConfusionMonitor, [DataFolder.svm]),
        ("stream_feature_profile", monitors.FeatureProfileMonitor, []),
    ],
)
def test_monitors(spark, data, payments, tmp_path, name, monitor, models):
    def make_job():
        return monitor(
            spark, f"{tmp_path}/job", *(load_model(data) for load_model in models)
        )

    job = feed_with_restarts(make_job, payments, TABLES["card_txns"])
    assert_same_rows(job.read(), run_sql(sql_for(name), data.path))


def test_late_duplicates_do_not_raise_duplicate_alerts(spark, data, payments, tmp_path):
    def make_job():
        return alerts.SvmAlerts(spark, f"{tmp_path}/job", data.svm())

    job = feed_with_restarts(make_job, payments, TABLES["card_txns"] * 2, writes=2)
    assert_same_rows(job.alerts(), run_sql(sql_for("stream_svm_alerts"), data.path))
    invalid = [(3, "v7"), (300, "v1"), (301, "time_s"), (302, "time_s")]
    assert sorted(job.quarantine().select("txn_id", "first_bad").collect()) == sorted(
        invalid * 2
    )


def test_alerts_join_label_updates_in_any_arrival_order(
    spark, data, payments, updates, tmp_path
):
    job = alerts.AlertOutcomes(spark, f"{tmp_path}/job", data.svm())
    updates.deliver(TABLES["label_updates"][::2])
    job.catch_up(payments.stream(), updates.stream())
    payments.deliver(TABLES["card_txns"][::2])
    with stop_after_writes(3):
        job.catch_up(payments.stream(), updates.stream())
    payments.deliver(TABLES["card_txns"])
    updates.deliver(TABLES["label_updates"])
    job.catch_up(payments.stream(), updates.stream())

    assert_same_rows(
        job.matches(), run_sql(sql_for("stream_alert_outcomes"), data.path)
    )


@pytest.mark.parametrize("verdict_first", [False, True])
def test_joins_events_two_weeks_apart(
    spark, data, payments, updates, tmp_path, verdict_first
):
    job = alerts.AlertOutcomes(spark, f"{tmp_path}/job", data.svm())
    events = [
        (payments, datasets.make_payment(1, days=6.5, v1=9.0)),
        (updates, datasets.verdict(7, 1, 20.5, 1)),
    ]
    for inbox, row in reversed(events) if verdict_first else events:
        inbox.deliver([row])
        job.catch_up(payments.stream(), updates.stream())
    assert [row[2:] for row in job.matches().collect()] == [(7, True, 14 * 86400)]


def test_cluster_flag_rule_persists_across_restart(spark, data, payments, tmp_path):
    history_df = data.payments().filter("time_s < 1296000")
    for offset, train_df in enumerate([history_df, history_df.filter("is_fraud = 0")]):
        payments.deliver(TABLES["card_txns"][offset::2])
        job = alerts.ClusterFlags(spark, f"{tmp_path}/job", data.clustering())
        job.learn(train_df)
        job.catch_up(payments.stream().filter("time_s >= 1296000"))
    assert_same_rows(job.flags(), run_sql(sql_for("stream_cluster_flags"), data.path))


def test_csv_files_are_ingested_exactly_once(spark, awkward_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    job = ExportIngest(spark, f"{tmp_path}/job")
    input_dir.mkdir()

    def write_and_ingest(*file_names):
        for name in file_names:
            lines = sorted(row[2:] for row in TABLES["txn_csv"] if row[1] == name)
            (input_dir / name).write_bytes(
                "".join(f"{text}\n" for _, text in lines).encode()
            )
        job.catch_up(stream_exports(spark, str(input_dir)))

    write_and_ingest("plain.csv", "header_only.csv")
    with stop_after_writes(1):
        write_and_ingest("dirty.csv")
    write_and_ingest("whole.csv", "huge.csv")

    assert_same_rows(
        job.file_summary(), run_sql(sql_for("stream_csv_ingest"), awkward_dir)
    )


def test_streaming_kmeans_updates_centres_weekly(spark, data, payments, tmp_path):
    model = data.clustering()
    rows = load_payments(data.path, labelled=False)
    points = feature_matrix(rows) / model.deviations
    weeks = (rows.received_at - datasets.FIRST_MONDAY).dt.days // 7
    expected = model.centres
    cluster_ids = np.full(len(rows), -1)
    for week in sorted(set(weeks)):
        mask = weeks == week
        cluster_ids[mask] = brute_force.squared_distances(
            points[mask], expected
        ).argmin(axis=1)
        expected = brute_force.update_centres(points, cluster_ids, expected)

    sorted_rows = sorted(TABLES["card_txns"], key=lambda row: row["received_at"])
    make_job = partial(CentreTracker, spark, f"{tmp_path}/job", model)
    job = feed_with_restarts(make_job, payments, sorted_rows)

    for centres_df in (job.centres(), streams.stream_kmeans_update(spark, data.path)):
        centres, sizes = centres_and_sizes(centres_df)
        np.testing.assert_allclose(centres, expected, atol=1e-10)
        assert sizes == np.bincount(cluster_ids, minlength=len(expected)).tolist()


def week_of_payments(week):
    """Build 300 payments, every fifth with a fraud pattern that the live model cannot detect.

    Week 0 is labelled as non-fraud; later weeks are unlabelled.
    """
    label = 0 if week == 0 else None
    return [
        datasets.make_payment(n, 7 * week + 1, label, v6=n % 3 + 9.0 * (n % 5 == 0))
        for n in range(300 * week, 300 * (week + 1))
    ]


def retrain_file_by_file(spark, folder, update_day, batches, **options):
    """Run the retraining query after each file of payments, and return its last weekly log."""
    label_updates = [datasets.verdict(n, n, update_day, 1) for n in range(0, 300, 5)]
    for table, rows in {
        **datasets.make_model_tables(),
        "label_updates": label_updates,
    }.items():
        datasets.write_table(folder / f"{table}.parquet", table, rows)
    for file_index, rows in enumerate(batches):
        datasets.write_table(
            folder / f"card_txns.parquet/{file_index}.parquet", "card_txns", rows
        )
        log_df = streams.stream_svm_retraining(
            spark, str(folder), f"{folder}/state", **options
        )
    return log_df.collect()


@pytest.mark.parametrize("n_early", [1, 4])
def test_early_payments_preserve_model_switch_and_duplicates_alert_once(
    spark, tmp_path, n_early
):
    week0, week1, week2, week3 = map(week_of_payments, range(4))
    batches = [
        week0 + week1 + week3[1 : 1 + n_early],
        week2 + week3 + week2[:10],
        week3[:10],
    ]
    log = retrain_file_by_file(spark, tmp_path, 8, batches)

    assert [week.model_name for week in log] == ["live"] * 2 + ["refit_2025-03-17"] * 2
    assert [(week.n_scored, week.n_alerts) for week in log] == [(300, 0)] * 2 + [
        (300, 60)
    ] * 2


def test_retraining_uses_null_timestamp_label_updates_and_limits_sample_size(
    spark, tmp_path
):
    batches = [week_of_payments(0) + week_of_payments(1)]
    settings = RetrainingSettings(4, 150, 1)
    _, week1 = retrain_file_by_file(spark, tmp_path, None, batches, settings=settings)
    assert (week1.switched, week1.n_scored, week1.n_alerts) == (True, 300, 60)
    assert week1.n_train + week1.n_holdout == pytest.approx(150, abs=20)


def test_model_switches_after_fraud_label_updates(
    spark, data, payments, updates, tmp_path
):
    job = SvmRetraining(spark, f"{tmp_path}/job", data.svm())
    updates.deliver([datasets.verdict(n, n, 8, 1) for n in range(0, 300, 5)])
    payments.deliver(week_of_payments(0) + week_of_payments(1))
    job.catch_up(payments.stream(), updates.stream())
    payments.deliver(week_of_payments(2) + week_of_payments(3))
    with stop_after_writes(3):
        job.catch_up(payments.stream(), updates.stream())
    job.catch_up(payments.stream(), updates.stream())

    log = job.weekly_log().orderBy("week").collect()
    refit_name = f"refit_{datasets.FIRST_MONDAY.date() + datetime.timedelta(weeks=2)}"
    assert [week.model_name for week in log] == ["live", "live", refit_name, refit_name]
    assert [week.switched for week in log] == [False, False, True, False]
    assert [(week.n_scored, week.n_alerts) for week in log] == [(300, 0)] * 2 + [
        (300, 60)
    ] * 2
    assert (log[2].current_f1, log[2].refit_f1) == (0, 1)


def test_query_with_state_dir_reads_only_new_files(spark, tmp_path):
    input_dir = tmp_path / "card_txns.parquet"
    state_dir = f"{tmp_path}/state"
    for n in (1, 2):
        datasets.write_table(
            input_dir / f"{n}.parquet", "card_txns", [datasets.make_payment(n)]
        )
        profile_df = streams.stream_feature_profile(spark, str(tmp_path), state_dir)
        assert {row.n_rows for row in profile_df.collect()} == {n}
        (input_dir / f"{n}.parquet").write_bytes(b"unreadable from now on")


def test_job_runs_in_background(spark, data, payments, tmp_path):
    job = alerts.SvmAlerts(spark, f"{tmp_path}/job", data.svm())
    payments.deliver([datasets.make_payment(1, v1=9.0), datasets.make_payment(2)])
    query = job.start(payments.stream(), every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [alert.txn_id for alert in job.alerts().collect()] == [1]
