"""Command-line interface for the jobs and queries: ``python -m riskframe --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskframe import defaults
from riskframe.operators.parsing import PAYMENT_EXPORT, ExportLayout
from riskframe.plans.exploration import run_exploration
from riskframe.plans.ingest import layout_from_header
from riskframe.plans.kmeans_detection import ClusterSettings, run_kmeans_detector
from riskframe.plans.report import run_report, load_metrics
from riskframe.plans.study import run_study
from riskframe.plans.svm_detection import HoldoutSettings, run_svm_detector
from riskframe.queries import all_queries
from riskframe.sources.csv_files import read_result_set
from riskframe.training.svm import SvmSettings

MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"riskframe {args.command}").getOrCreate()
    args.run(spark, args).show(MAX_DISPLAY_ROWS, truncate=False)


def _run_explore_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_exploration(spark, args.source, args.results, _layout(spark, args))


def _run_kmeans_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    layout = _layout(spark, args)
    run_kmeans_detector(
        spark, args.source, args.results, layout, _build_cluster_settings(args)
    )
    return read_result_set(spark, args.results, "kmeans_metrics")


def _run_svm_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    run_svm_detector(
        spark,
        args.source,
        args.results,
        _layout(spark, args),
        *_build_svm_settings(args),
    )
    return read_result_set(spark, args.results, "svm_metrics")


def _run_study_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    settings = _build_cluster_settings(args), *_build_svm_settings(args)
    run_study(
        spark,
        args.source,
        args.results,
        _layout(spark, args),
        *settings,
        not args.restart,
    )
    return load_metrics(spark, args.results)


def _run_report_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_report(spark, args.results, args.report, args.per_run)


def _run_query_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = all_queries()[args.name]
    if args.state:
        if "state" not in inspect.signature(query).parameters:
            raise SystemExit(f"{args.name} keeps no state")
        query = partial(query, state=args.state)
    result = query(spark, args.data_dir)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _layout(spark: SparkSession, args: argparse.Namespace) -> ExportLayout:
    return (
        layout_from_header(spark, args.source, args.label)
        if args.label
        else PAYMENT_EXPORT
    )


def _build_cluster_settings(args: argparse.Namespace) -> ClusterSettings:
    return ClusterSettings(
        ks=tuple(args.k),
        seed=args.seed,
        init_steps=args.init_steps,
        sweep_max_iter=args.sweep_max_iter,
        max_iter=args.kmeans_max_iter,
        threshold_pct=args.risk_pct,
    )


def _build_svm_settings(
    args: argparse.Namespace,
) -> tuple[SvmSettings, HoldoutSettings]:
    return (
        SvmSettings(args.penalty, args.balanced, args.svm_max_iter),
        HoldoutSettings(args.test_pct, args.split_seed, args.threshold),
    )


def _build_parser() -> argparse.ArgumentParser:
    exports = argparse.ArgumentParser(add_help=False)
    exports.add_argument("source", help="CSV files, or a .parquet table of their lines")
    exports.add_argument("results", help="the folder for the results")
    exports.add_argument(
        "--label", help="take the columns from the header, with this as the label"
    )

    kmeans = argparse.ArgumentParser(add_help=False)
    kmeans.add_argument(
        "--k", type=int, nargs="+", default=defaults.CANDIDATE_KS, help="ks to try"
    )
    kmeans.add_argument("--seed", type=int, default=defaults.SEED)
    kmeans.add_argument("--risk-pct", type=float, default=defaults.RISK_THRESHOLD_PCT)
    kmeans.add_argument("--init-steps", type=int, default=defaults.INIT_STEPS)
    kmeans.add_argument("--sweep-max-iter", type=int, default=defaults.SWEEP_MAX_ITER)
    kmeans.add_argument("--kmeans-max-iter", type=int, default=defaults.KMEANS_MAX_ITER)

    svm = argparse.ArgumentParser(add_help=False)
    svm.add_argument("--penalty", type=float, default=defaults.SVM_PENALTY)
    svm.add_argument(
        "--balanced", action="store_true", help="weigh both classes equally"
    )
    svm.add_argument("--svm-max-iter", type=int, default=defaults.SVM_MAX_ITER)
    svm.add_argument("--test-pct", type=int, default=defaults.TEST_PCT)
    svm.add_argument("--split-seed", type=int, default=defaults.SEED)
    svm.add_argument("--threshold", type=float, default=defaults.MARGIN_THRESHOLD)

    parser = argparse.ArgumentParser(
        prog="riskframe", description="Find fraud in payments."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, help_text: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("explore", _run_explore_command, "profile CSV exports", exports)
    add_command(
        "kmeans", _run_kmeans_command, "run the cluster detector", exports, kmeans
    )
    add_command("svm", _run_svm_command, "run the SVM detector", exports, svm)

    study = add_command(
        "study",
        _run_study_command,
        "run all stages, resuming after a stop",
        exports,
        kmeans,
        svm,
    )
    study.add_argument(
        "--restart", action="store_true", help="redo the finished stages too"
    )

    report = add_command(
        "report", _run_report_command, "make the chart tables from saved results"
    )
    report.add_argument("results", help="the folder with the five result sets")
    report.add_argument("report", help="the folder for the chart tables")
    report.add_argument(
        "--per-run", action="store_true", help="the results start with a run_id"
    )

    query = add_command(
        "query", _run_query_command, "run a ready-made query on a data folder"
    )
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir", help="the folder with the Parquet tables")
    query.add_argument("--output", help="a new Parquet folder for the whole result")
    query.add_argument(
        "--state", help="where a query for loads or streams keeps its tables"
    )
    return parser
