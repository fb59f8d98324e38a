"""Cluster map job: project payments onto two principal components and count them per grid cell.

Billions of payments are too many for a scatter plot, so they are binned into a 2D grid. The job
scans the payments twice, and tasks emit only aggregated sums and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, floor

from riskframe.frames import create_small_dataframe
from riskframe.functions.metrics import class_counts, alias_columns
from riskframe.functions.validity import is_labelled
from riskframe.models import ClusterModel
from riskframe.operators.clusters import kmeans_assign
from riskframe.operators.projection import compute_principal_components
from riskframe.schema import LABEL
from riskframe.sources.csv_files import csv_sink, read_csv_table, save_result

AXES = ("x", "y")
AXES_SCHEMA = (
    "axis string, feature string, loading double, mean double, variance_share double"
)
MAP_SCHEMA = "cluster_id int, cell_x bigint, cell_y bigint, normal bigint, fraud bigint, unlabelled bigint"


def run_cluster_map(
    df: DataFrame,
    model: ClusterModel,
    results: str,
    label: str = LABEL,
    cells_per_unit: int = 4,
) -> DataFrame:
    """Save ``map_axes`` and ``cluster_map`` for complete rows, replacing earlier ones.

    The axes are the first two principal components in the model's scaled units. The map has a row
    per cluster and cell, with its normal, fraud and other rows. It is returned as read back.
    """
    spark = df.sparkSession
    axes = dict(
        zip(AXES, compute_principal_components(df, model.features, model.deviations))
    )
    loadings = [
        (name, feature, float(loading), float(mean), axis.variance_share)
        for name, axis in axes.items()
        for feature, loading, mean in zip(model.features, axis.loadings, axis.means)
    ]
    save_result(
        create_small_dataframe(spark, loadings, AXES_SCHEMA), results, "map_axes"
    )

    cell_cols = {
        f"cell_{name}": floor(cells_per_unit * axes[name].coordinate()) for name in AXES
    }
    unlabelled_count = (count("*") - count_if(is_labelled(label))).alias("unlabelled")
    by_cell = kmeans_assign(df, model).groupBy("cluster_id", *alias_columns(cell_cols))
    csv_sink(
        by_cell.agg(*alias_columns(class_counts(label)), unlabelled_count),
        f"{results}/cluster_map",
    )
    return read_csv_table(spark, f"{results}/cluster_map", MAP_SCHEMA)
