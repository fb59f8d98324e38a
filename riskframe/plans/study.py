"""End-to-end study pipeline: validate, profile, run both detectors and build the report."""

from __future__ import annotations

import itertools
import json
import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from riskframe.operators.parsing import PAYMENT_EXPORT, ExportLayout
from riskframe.plans import exploration, kmeans_detection, svm_detection
from riskframe.plans.ingest import IngestedExports, ingest_exports, open_ingested
from riskframe.plans.kmeans_detection import ClusterSettings
from riskframe.plans.report import run_report
from riskframe.plans.svm_detection import HoldoutSettings
from riskframe.sources import folders
from riskframe.training.svm import SvmSettings

logger = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A pipeline stage and the arguments that its output depends on."""

    name: str
    depends_on: tuple
    run: Callable[[], object]


def run_study(
    spark: SparkSession,
    source: str,
    results: str,
    layout: ExportLayout = PAYMENT_EXPORT,
    cluster_settings: ClusterSettings = ClusterSettings(),
    svm_settings: SvmSettings = SvmSettings(),
    holdout: HoldoutSettings = HoldoutSettings(),
    resume: bool = True,
) -> list[str]:
    """Run the study on the CSV exports at ``source`` and return the names of the stages it ran.

    The exports are read and validated once for all stages. Each stage writes a completion marker
    after all its output is saved. A rerun resumes at the first stage that is not marked complete or
    whose arguments have changed. Pass ``resume=False`` if the files at ``source`` have changed.
    """
    lines_path = f"{results}/lines"

    def ingest() -> None:
        ingest_exports(spark, source, lines_path, layout, complete_only=True)

    def load_exports() -> IngestedExports:
        return open_ingested(spark, lines_path, layout)

    stages = [
        Stage("ingest", (source, layout), ingest),
        Stage("profile", (), lambda: exploration.save_profile(load_exports(), results)),
        Stage(
            "kmeans",
            (cluster_settings,),
            lambda: kmeans_detection.detect_and_save(
                load_exports(), results, cluster_settings
            ),
        ),
        Stage(
            "svm",
            (svm_settings, holdout),
            lambda: svm_detection.detect_and_save(
                load_exports(), results, svm_settings, holdout
            ),
        ),
        Stage("report", (), lambda: run_report(spark, results, f"{results}/charts")),
    ]
    return _run_stages(spark, stages, f"{results}/_stages", resume)


def _run_stages(
    spark: SparkSession, stages: list[Stage], marker_dir: str, resume: bool
) -> list[str]:
    def build_marker(stage: Stage, finished: bool) -> str:
        return json.dumps({"finished": finished, "depends_on": repr(stage.depends_on)})

    def is_finished(stage: Stage) -> bool:
        return folders.read_text_file(
            spark, f"{marker_dir}/{stage.name}"
        ) == build_marker(stage, finished=True)

    pending = list(itertools.dropwhile(is_finished, stages)) if resume else stages

    # Invalidate downstream stages first, so an interruption never leaves a stale one marked complete.
    for stage in reversed(pending):
        folders.write_text_file(
            spark, f"{marker_dir}/{stage.name}", build_marker(stage, finished=False)
        )
    for stage in pending:
        logger.info("running stage %s", stage.name)
        stage.run()
        folders.write_text_file(
            spark, f"{marker_dir}/{stage.name}", build_marker(stage, finished=True)
        )
    return [stage.name for stage in pending]
