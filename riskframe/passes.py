"""Run multiple iterative fits with shared passes over a table.

On a large table, scans dominate the cost of a fit. MLlib scans separately for each fit, so a sweep
over fourteen values of k reads the rows fourteen times as often as one fit. Here each pass is one
Spark job that computes the next aggregates for all unfinished fits.

A fit is a generator that yields a kernel, receives that kernel's totals over all its rows, and
eventually returns its result. Only these fixed-size totals leave the executors.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Generator, Sequence
from functools import partial
from typing import TypeVar

import numpy as np
from pyspark.sql import DataFrame

from riskframe import kernels
from riskframe.frames import get_target_task_count
from riskframe.functions import sqltext
from riskframe.functions.validity import require_numeric
from riskframe.kernels import Kernel, Totals
from riskframe.models import divisors

logger = logging.getLogger(__name__)

Result = TypeVar("Result")
Fit = Generator[Kernel, Totals, Result]

TOTALS_SCHEMA = "totals binary"

# Maximum number of partial aggregates merged in one place. Above this, use tree aggregation.
FAN_IN = 256


class RowBlocks:
    """The numeric columns of a table, passed to kernels as dense blocks inside Spark tasks.

    Inside a ``with`` block the rows are cached, which is worthwhile for three or more passes.
    Lineage is preserved, so partitions lost with an executor are recomputed from the source.

    ``part`` names an integer column, such as a fold or week, used to restrict a fit to a subset.
    Columns in ``keep`` are also cached, but are only exposed through ``table``.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        part: str | None = None,
        keep: Sequence[str] = (),
    ) -> None:
        self._columns = [*columns, part] if part else list(columns)
        require_numeric(df, self._columns)
        self._kept = list(map(sqltext.name, keep))
        self._rows = df.selectExpr(
            f"{sqltext.column_array(self._columns)} AS cells", *self._kept
        )
        self._divisors = np.ones(len(self._columns))

    def __enter__(self) -> RowBlocks:
        self._rows.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._rows.unpersist()

    def table(self) -> DataFrame:
        """Return the columns as unscaled doubles, so DataFrame operations can reuse the cache."""
        exprs = (
            f"cells[{i}] AS {sqltext.name(name)}"
            for i, name in enumerate(self._columns)
        )
        return self._rows.selectExpr(*exprs, *self._kept)

    def scale(self, deviations: np.ndarray) -> RowBlocks:
        """Scale the leading columns by their standard deviations in subsequent kernel passes."""
        self._divisors[: len(deviations)] = divisors(deviations)
        return self

    def total(self, kernel: Kernel) -> Totals:
        """Compute one kernel's totals over all rows."""
        return self.totals([kernel])[0]

    def totals(self, kernel_fns: Sequence[Kernel]) -> list[Totals]:
        """Compute the totals of several kernels in a single pass."""
        zeros = [kernel(np.empty((0, len(self._columns)))) for kernel in kernel_fns]
        sizes = [np.size(zero) for totals in zeros for zero in totals]
        flat_totals = sum(self._task_totals(kernel_fns), np.zeros(sum(sizes)))
        chunks = iter(np.split(flat_totals, np.cumsum(sizes)))
        return [
            tuple(next(chunks).reshape(np.shape(zero)) for zero in totals)
            for totals in zeros
        ]

    def run(
        self,
        fits: Sequence[Fit[Result]],
        parts: Sequence[Collection[int]] | None = None,
    ) -> list[Result]:
        """Run fits to completion and return their results. ``parts`` selects each fit's rows."""
        results: dict[int, Result] = {}
        totals_by_fit: dict[int, Totals | None] = dict.fromkeys(range(len(fits)))
        while True:
            pending_kernels = {}
            for fit_idx, totals in totals_by_fit.items():
                try:
                    pending_kernels[fit_idx] = fits[fit_idx].send(totals)
                except StopIteration as stop:
                    results[fit_idx] = stop.value
            if not pending_kernels:
                return [results[fit_idx] for fit_idx in range(len(fits))]
            if parts is not None:
                pending_kernels = {
                    fit_idx: partial(
                        kernels.on_parts, kernel=kernel, parts=list(parts[fit_idx])
                    )
                    for fit_idx, kernel in pending_kernels.items()
                }
            logger.debug("one pass for %d of %d fits", len(pending_kernels), len(fits))
            totals_by_fit = dict(
                zip(pending_kernels, self.totals(list(pending_kernels.values())))
            )

    def _task_totals(self, kernel_fns: Sequence[Kernel]) -> list[np.ndarray]:
        """Collect at most FAN_IN flattened partial aggregates that sum to the table's totals."""
        sum_partition = partial(
            kernels.sum_blocks, divisors=self._divisors, kernels=kernel_fns
        )
        n_tasks = get_target_task_count(self._rows.sparkSession)
        partials = (
            self._rows.select("cells")
            .coalesce(n_tasks)
            .mapInArrow(sum_partition, TOTALS_SCHEMA)
        )
        while n_tasks > FAN_IN:
            n_tasks = math.ceil(n_tasks / FAN_IN)
            partials = partials.repartition(n_tasks).mapInArrow(
                kernels.sum_packed, TOTALS_SCHEMA
            )
        return [np.frombuffer(row.totals) for row in partials.collect()]
