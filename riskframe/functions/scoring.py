"""Apply fitted models to the unscaled features of each row."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from riskframe.defaults import MARGIN_THRESHOLD
from riskframe.functions import sqltext
from riskframe.kernels import assign, assign_two_level_clusters
from riskframe.models import ClusterModel, LinearModel, divisors, get_shared_features


def margin(model: LinearModel) -> Column:
    """Compute the raw score; higher indicates fraud. Equal features give bit-identical margins."""
    weights = map(sqltext.number, model.weights)
    scales = map(sqltext.number, divisors(model.deviations))
    return _linear_form(
        sqltext.number(model.intercept), weights, model.features, scales
    )


def parameters_by_model(models: Sequence[LinearModel], index_col: str) -> Column:
    """Return a struct with the weights and divisors of the model selected by ``index_col``.

    A per-row lookup keeps the generated code the same size for any number of models. One expression
    per model soon exceeds the JVM's JIT compilation limit and runs many times slower. So does a
    null check per parameter, which is why an unknown index falls back to the first model.
    """

    def to_struct_sql(model: LinearModel) -> str:
        params = [*model.weights, *divisors(model.deviations)]
        return f"struct({', '.join(map(sqltext.number, params))})"

    lookup_sql = f"get(array({', '.join(map(to_struct_sql, models))}), {sqltext.name(index_col)})"
    return expr(f"coalesce({lookup_sql}, {to_struct_sql(models[0])})")


def margin_by_model(
    models: Sequence[LinearModel], index_col: str, params_col: str
) -> Column:
    """Compute the margin from a ``parameters_by_model`` column; null for an unknown model index."""
    features = get_shared_features(models)
    fields = [
        f"{sqltext.name(params_col)}.col{i + 1}" for i in range(2 * len(features))
    ]
    intercepts = sqltext.number_array(model.intercept for model in models)
    intercept = f"get({intercepts}, {sqltext.name(index_col)})"
    return _linear_form(
        intercept, fields[: len(features)], features, fields[len(features) :]
    )


def prediction(score: Column, threshold: float = MARGIN_THRESHOLD) -> Column:
    """Return 1 if the raw margin is strictly above the threshold, else 0. Nulls propagate."""
    return (score > threshold).cast("int")


def nearest_centre(model: ClusterModel) -> tuple[Column, Column]:
    """Return the id of the nearest centre and the Euclidean distance to it, in scaled units.

    Ties go to the lowest id, and both columns are null unless all features are finite. Spark has no
    vector arithmetic, so these are Arrow UDFs that compute one matrix product per batch. They are
    separate so that queries needing only the id avoid transferring distances back from Python.
    """
    scales = divisors(model.deviations)
    centres = model.centres

    @arrow_udf("int")
    def nearest_id(values: pa.Array) -> pa.Array:
        return assign(values, scales, centres)[0]

    @arrow_udf("double")
    def nearest_distance(values: pa.Array) -> pa.Array:
        return assign(values, scales, centres)[1]

    features = expr(sqltext.column_array(model.features))
    return nearest_id(features), nearest_distance(features)


def nearest_subcluster(
    parent: ClusterModel, children: Mapping[int, ClusterModel]
) -> Column:
    """Assign a complete row a ``cluster_id``, then a ``subcluster_id`` from that cluster's model.

    A cluster without a model in ``children`` has the single subcluster 0.
    """
    scales = divisors(parent.deviations)
    centres = parent.centres
    subcentres = {cluster_id: child.centres for cluster_id, child in children.items()}

    @arrow_udf("struct<cluster_id: int, subcluster_id: int>")
    def nearest_leaf(values: pa.Array) -> pa.Array:
        return assign_two_level_clusters(values, scales, centres, subcentres)

    return nearest_leaf(expr(sqltext.column_array(parent.features)))


def centre_distances(model: ClusterModel) -> Column:
    """Return an array of a complete row's Euclidean distances to all centres, in scaled units."""
    point_sql = ", ".join(
        f"{sqltext.name(feature)} / {sqltext.number(divisor)}"
        for feature, divisor in zip(model.features, divisors(model.deviations))
    )
    indices = range(len(model.features))
    sum_sq_sql = " + ".join(f"pow(point[{i}] - centre[{i}], 2D)" for i in indices)
    centres_sql = ", ".join(map(sqltext.number_array, model.centres))
    return expr(
        f"zip_with(array_repeat(array({point_sql}), {len(model.centres)}), array({centres_sql}),"
        f" (point, centre) -> sqrt({sum_sq_sql}))"
    )


def _linear_form(
    intercept: str,
    weights: Iterable[str],
    features: Sequence[str],
    scales: Iterable[str],
) -> Column:
    """Build the expression ``intercept + sum(weight * feature / scale)``.

    Multiplies before dividing so that rounding does not move a margin that is exactly at a
    threshold. Scales are never 0; ``try_divide`` avoids the checks of plain division, which would
    make the generated code too large to compile.
    """
    terms = map(
        "try_divide({} * {}, {})".format, weights, map(sqltext.name, features), scales
    )
    return expr(f"{intercept} + ({' + '.join(terms)})")
