"""Report job: build the data for five charts from the detectors' five saved result sets."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskframe.frames import run_concurrently
from riskframe.operators import charts
from riskframe.sources.csv_files import csv_sink, read_csv_table, read_result_set

CHARTS = (
    "fraud_rate",
    "fraud_cases",
    "kmeans_confusion",
    "svm_confusion",
    "comparison",
)


def run_report(
    spark: SparkSession, results: str, report_dir: str, per_run: bool = False
) -> DataFrame:
    """Write one CSV table per chart to ``report_dir`` and return the combined chart data.

    With ``per_run``, the result sets hold multiple runs, identified by a leading ``run_id`` column.
    Previous output is overwritten. Nothing is written unless all five result sets are complete.
    """
    group_cols = ["run_id"] if per_run else []

    def read_confusion_matrix(name: str) -> DataFrame:
        return read_result_set(spark, results, name, per_run).toDF(
            *group_cols, "actual", "predicted", "n_rows"
        )

    analysis = read_result_set(spark, results, "fraud_cluster_analysis", per_run)
    risk_df = analysis.withColumnRenamed("prediction", "cluster_id")
    tables = {
        "fraud_rate": charts.fraud_rate_bars(risk_df, group_cols),
        "fraud_cases": charts.fraud_case_bars(risk_df, group_cols),
        "kmeans_confusion": charts.label_confusion(
            read_confusion_matrix("kmeans_confusion_matrix"), group_cols
        ),
        "svm_confusion": charts.label_confusion(
            read_confusion_matrix("svm_confusion_matrix"), group_cols
        ),
        "comparison": charts.comparison_long(
            load_metrics(spark, results, per_run), group_cols
        ),
    }
    run_concurrently(
        spark,
        *(partial(csv_sink, tables[name], f"{report_dir}/{name}") for name in CHARTS),
    )
    return read_report(spark, report_dir, per_run)


def load_metrics(spark: SparkSession, results: str, per_run: bool = False) -> DataFrame:
    """Load both detectors' saved metrics as ``detector``, ``metric`` and ``metric_value``."""
    kmeans_df, svm_df = (
        read_result_set(spark, results, name, per_run).select(
            lit(detector).alias("detector"), "*"
        )
        for detector, name in (
            (charts.KMEANS, "kmeans_metrics"),
            (charts.SVM, "svm_metrics"),
        )
    )
    return kmeans_df.union(svm_df).withColumnRenamed("value", "metric_value")


def read_report(
    spark: SparkSession, report_dir: str, per_run: bool = False
) -> DataFrame:
    """Read and union all five chart tables, adding a ``chart`` column with the chart name."""
    schema = ("run_id bigint, " if per_run else "") + charts.MARKS_SCHEMA

    def read_chart(chart: str) -> DataFrame:
        df = read_csv_table(spark, f"{report_dir}/{chart}", schema)
        idx = df.columns.index("category")
        return df.select(
            *df.columns[:idx], lit(chart).alias("chart"), *df.columns[idx:]
        )

    return reduce(DataFrame.union, map(read_chart, CHARTS))
