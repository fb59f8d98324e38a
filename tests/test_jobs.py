"""End-to-end job tests, from CSV exports to saved results."""

import logging

import numpy as np
import pandas as pd
import pytest

from riskframe import cli
from riskframe.plans import svm_detection
from riskframe.plans.kmeans_detection import ClusterSettings, run_kmeans_detector
from riskframe.plans.report import CHARTS, read_report, run_report, load_metrics
from riskframe.plans.study import run_study
from riskframe.plans.svm_detection import run_svm_detector, svm_detector
from riskframe.queries import detectors
from riskframe.sources.model_store import load_cluster_models, load_linear_models
from riskframe.training.svm import SvmSettings
from tests import brute_force
from tests.helpers import feature_matrix, md5_buckets, run_sql, scale_points, sql_for

SMALL_K_SETTINGS = ClusterSettings(ks=(2, 3))


def load_valid_lines(data_dir):
    return (
        run_sql(sql_for("csv_scan"), data_dir).to_pandas().dropna().set_index("line_id")
    )


def read_saved_result(results_dir, name):
    (file,) = (results_dir / name).glob("*.csv")
    return pd.read_csv(file)


def file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_kmeans_job_saved_results_match_predictions(spark, small_dir, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "riskframe"):
        detection = run_kmeans_detector(
            spark, f"{small_dir}/txn_csv.parquet", str(tmp_path)
        )
    lines = load_valid_lines(small_dir)
    rows = detection.flagged.toPandas().set_index("line_id")
    assert sorted(rows.index) == sorted(lines.index)
    assert (
        brute_force.fraction_nearest_own_centroid(
            scale_points(feature_matrix(rows)), rows.cluster_id.values
        )
        >= 0.99
    )
    assert (
        rows.predicted == (rows.groupby("cluster_id").is_fraud.transform("mean") > 0.4)
    ).all()

    sweep = read_saved_result(tmp_path, "kmeans_sweep").set_index("k")
    assert list(sweep.index) == list(range(2, 16))
    assert detection.model.k == sweep.rate_variance.idxmax() == sweep.chosen.idxmax()
    assert f"{len(lines)} rows" in caplog.text

    analysis = read_saved_result(tmp_path, "fraud_cluster_analysis")
    assert list(analysis) == [
        "prediction",
        "normal",
        "fraud",
        "total",
        "fraud_rate_pct",
    ]
    assert analysis.fraud_rate_pct.is_monotonic_decreasing
    assert dict(zip(analysis.prediction, analysis.total)) == dict(
        rows.cluster_id.value_counts()
    )
    confusion = read_saved_result(tmp_path, "kmeans_confusion_matrix").set_index(
        ["Class", "predicted_fraud"]
    )
    assert (
        confusion["count"].to_dict()
        == rows.value_counts(["is_fraud", "predicted"]).to_dict()
    )
    metrics = read_saved_result(tmp_path, "kmeans_metrics")
    assert tuple(metrics.value[:4]) == brute_force.confusion_counts(
        rows.is_fraud, rows.predicted
    )
    (reloaded,) = load_cluster_models(spark, f"{tmp_path}/kmeans_model")
    assert np.array_equal(reloaded.centres, detection.model.centres)
    assert np.array_equal(reloaded.deviations, detection.model.deviations)


def test_svm_job_saved_results_match_predictions(spark, sample_dir, tmp_path):
    detection = run_svm_detector(spark, f"{sample_dir}/txn_csv.parquet", str(tmp_path))
    lines = load_valid_lines(sample_dir)
    is_test = md5_buckets(lines.index, 100) >= 80
    rows = detection.scored.toPandas()
    assert sorted(rows.line_id) == sorted(lines.index[is_test])

    (model,) = load_linear_models(spark, f"{tmp_path}/svm_model")
    margins = (
        scale_points(feature_matrix(rows), feature_matrix(lines)) @ model.weights
        + model.intercept
    )
    np.testing.assert_allclose(rows.margin, margins, atol=1e-9)
    train = (
        scale_points(feature_matrix(lines))[~is_test],
        lines.is_fraud.values[~is_test],
    )
    objective = brute_force.svm_objective(*train, model.weights, model.intercept)
    assert objective == pytest.approx(
        brute_force.reference_svm_objective(*train), rel=0.003
    )

    confusion = read_saved_result(tmp_path, "svm_confusion_matrix").set_index(
        ["Class", "prediction"]
    )
    assert (
        confusion["count"].to_dict()
        == rows.value_counts(["is_fraud", "predicted"]).to_dict()
    )
    metrics = read_saved_result(tmp_path, "svm_metrics").set_index("metric").value
    assert tuple(metrics[:4]) == brute_force.confusion_counts(
        rows.is_fraud, margins > 0.5
    )
    assert metrics["AUC_ROC"] == pytest.approx(
        brute_force.pairwise_roc_auc(margins, rows.is_fraud.values)
    )
    assert metrics["AUC_PR"] == pytest.approx(
        brute_force.pr_auc(margins, rows.is_fraud.values)
    )
    split = read_saved_result(tmp_path, "svm_split").set_index("side")
    for split_name, subset in (
        ("all", lines),
        ("train", lines[~is_test]),
        ("test", lines[is_test]),
    ):
        assert list(split.loc[split_name]) == [
            (subset.is_fraud == label).sum() for label in (0, 1)
        ]
    assert list(metrics.index[-3:]) == ["F1_Score", "AUC_ROC", "AUC_PR"]


def test_study_metrics_match_detector_queries(spark, small_dir):
    lines = load_valid_lines(small_dir)
    clustered, scored = (
        query(spark, small_dir).toPandas().set_index("line_id")
        for query in (detectors.kmeans_detector, detectors.svm_detector)
    )
    ids = clustered.cluster_id[lines.index]
    assert (
        brute_force.fraction_nearest_own_centroid(
            scale_points(feature_matrix(lines)), ids.values
        )
        >= 0.99
    )
    flagged = lines.is_fraud.groupby(ids).transform("mean") > 0.4
    assert (
        clustered.predicted[lines.index] == flagged
    ).all() and ids.max() < clustered.k.min()
    test = lines[md5_buckets(lines.index, 100) >= 80]
    margins = scored.margin[test.index].values
    brute_force.recover_linear_model(feature_matrix(test), margins)

    metrics = detectors.full_study(spark, small_dir).toPandas()
    reported = metrics.set_index(["detector", "metric"]).metric_value
    outcomes = ["TP", "FP", "TN", "FN"]
    assert tuple(reported["KMeans"][outcomes]) == brute_force.confusion_counts(
        lines.is_fraud, flagged
    )
    assert tuple(reported["SVM"][outcomes]) == brute_force.confusion_counts(
        test.is_fraud, margins > 0.5
    )


def test_cli_applies_split_and_threshold_options(spark, small_dir, tmp_path):
    options = "--test-pct", "50", "--split-seed", "2", "--threshold", "-1000"
    cli.main(["svm", f"{small_dir}/txn_csv.parquet", str(tmp_path), *options])
    lines = load_valid_lines(small_dir)
    labels = lines.is_fraud[md5_buckets(lines.index, 100, seed=2) >= 50]
    assert list(read_saved_result(tmp_path, "svm_metrics").value[:4]) == [
        sum(labels),
        sum(1 - labels),
        0,
        0,
    ]


def test_holdout_labels_do_not_leak_into_training(spark, small_dir):
    lines = load_valid_lines(small_dir).astype({"is_fraud": int}).reset_index()
    is_test = md5_buckets(lines.line_id, 100) >= 80
    flipped = lines.assign(
        is_fraud=np.where(is_test, 1 - lines.is_fraud, lines.is_fraud)
    )
    original_model, flipped_model = (
        svm_detector(spark.createDataFrame(rows), "line_id").fit.model
        for rows in (lines, flipped)
    )
    np.testing.assert_allclose(
        original_model.weights, flipped_model.weights, atol=1e-10
    )


def test_study_resumes_from_first_incomplete_stage(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run_job(**options):
        source = f"{awkward_dir}/txn_csv.parquet"
        return run_study(
            spark, source, str(tmp_path), cluster_settings=SMALL_K_SETTINGS, **options
        )

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(svm_detection, "save_linear_models", raise_interrupted)
        run_job()
    assert not (tmp_path / "charts").exists()
    completed_outputs = ("lines", "profile", "kmeans_metrics", "fraud_cluster_analysis")
    mtimes_before = [file_mtimes(tmp_path / name) for name in completed_outputs]

    assert run_job() == ["svm", "report"]
    assert [file_mtimes(tmp_path / name) for name in completed_outputs] == mtimes_before
    assert run_job() == []
    assert run_job(svm_settings=SvmSettings(penalty=1.0)) == ["svm", "report"]
    assert run_job(resume=False) == ["ingest", "profile", "kmeans", "svm", "report"]
    assert load_metrics(spark, str(tmp_path)).count() == 18
    marks = read_report(spark, f"{tmp_path}/charts").collect()
    assert {mark.chart for mark in marks} == set(CHARTS)


def test_report_reads_single_file_csv_results(spark, tmp_path):
    files = {
        "fraud_cluster_analysis": "prediction,normal,fraud,total,fraud_rate_pct\n5,399,1,400,0.25",
        "kmeans_confusion_matrix": "Class,predicted_fraud,count\n0,0,284275",
        "kmeans_metrics": "metric,value\nTP,203.0\nRecall,0.4126",
        "svm_confusion_matrix": "Class,prediction,count\n1,0.0,32",
        "svm_metrics": "metric,value\nRecall,0.5949",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text)
    marks = run_report(spark, str(tmp_path), str(tmp_path / "charts")).collect()
    assert {mark.caption for mark in marks} == {
        "0.3%",
        "1",
        "284,275",
        "32",
        "0.413",
        "0.595",
    }


def test_report_raises_on_missing_results(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_report(spark, str(tmp_path), str(tmp_path / "charts"))


def test_study_reports_zeros_for_empty_input(spark, empty_dir):
    metrics = detectors.full_study(spark, empty_dir).collect()
    assert [row.metric_value for row in metrics] == [0] * 18


def test_cli_runs_study_on_labelled_csv_with_custom_schema(spark, tmp_path, capsys):
    rows = [
        f"{int(n % 10 == 0)},{n % 7},{n % 3 + 50 * (n % 10 == 0)}" for n in range(300)
    ]
    (tmp_path / "claims.csv").write_text(
        "\n".join(["is.bad,days,unit price", *rows, "oops"])
    )

    paths = f"{tmp_path}/claims.csv", f"{tmp_path}/out"
    cli.main(["study", *paths, "--label", "is.bad", "--k", "3", "--init-steps", "4"])

    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|KMeans|F1_Score|1.0|" in stdout and "|SVM|F1_Score|1.0|" in stdout


def test_cli_writes_query_result_to_parquet(spark, small_dir, tmp_path):
    cli.main(["query", "table_shape", small_dir, "--output", f"{tmp_path}/shape"])
    assert spark.read.parquet(f"{tmp_path}/shape").first().n_columns == 34
