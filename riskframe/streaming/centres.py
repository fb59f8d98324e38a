"""Incrementally update cluster centres from the payment stream, one week at a time."""

from __future__ import annotations

import dataclasses
import datetime
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from riskframe.frames import create_small_dataframe
from riskframe.kernels import cluster_totals
from riskframe.models import ClusterModel
from riskframe.operators.cluster_shape import centre_table
from riskframe.operators.features import filter_complete_rows
from riskframe.passes import RowBlocks
from riskframe.sources.loads import file_periods, plan_loads
from riskframe.sources.stored import BatchTable
from riskframe.streaming.job import StreamJob

STATE_SCHEMA = (
    "folded_batch bigint, folded_week date, open_week date, week_centres array<array<double>>, "
    "centres array<array<double>>, sizes array<bigint>"
)


class CentreState(NamedTuple):
    """State saved after processing each week of each batch.

    ``week_centres`` are the centres as of the start of ``open_week``, the latest week seen.
    ``centres`` and ``sizes`` are the running mean and count of the rows assigned to each cluster.
    """

    folded_batch: int
    folded_week: datetime.date
    open_week: datetime.date
    week_centres: list[list[float]]
    centres: list[list[float]]
    sizes: list[int]


class CentreTracker(StreamJob):
    """Maintains each centre as the running mean of its payments, without rereading history.

    Each payment is permanently assigned to the nearest centre as of the start of the calendar week
    of its ``received_at``. A week may span several batches and a batch several weeks. A payment
    that arrives after a later week has begun is treated as part of that later week.

    Takes an untransformed Parquet file stream, used only to find the weeks in each new file. Each
    week's files are then read directly, so even a large backlog is neither copied nor cached.
    """

    def __init__(self, spark: SparkSession, folder: str, model: ClusterModel) -> None:
        super().__init__(spark, folder)
        self._model = model
        self._states = BatchTable(spark, f"{folder}/centres", STATE_SCHEMA)

    def writer(self, payments: DataFrame) -> DataStreamWriter:
        process_batch = partial(self._fold_batch, payments.schema)
        return file_periods(payments, days=7).writeStream.foreachBatch(process_batch)

    def model(self) -> ClusterModel:
        """Return the cluster model with its current centres."""
        return dataclasses.replace(self._model, centres=np.array(self._state().centres))

    def centres(self) -> DataFrame:
        """Return one row per cluster and feature, with the current centre and cluster size."""
        return centre_table(self.spark, self.model(), self._state().sizes)

    def _state(self) -> CentreState:
        state_row = self._states.read_latest().first()
        if state_row:
            return CentreState(*state_row)
        centres = self._model.centres.tolist()
        min_date = datetime.date.min
        return CentreState(-1, min_date, min_date, centres, centres, [0] * len(centres))

    def _fold_batch(
        self, schema: StructType, file_weeks: DataFrame, batch_no: int
    ) -> None:
        state = self._state()
        for week in plan_loads(file_weeks):
            if (batch_no, week.start) > (state.folded_batch, state.folded_week):
                payments = filter_complete_rows(
                    week.read(self.spark, schema), self._model.features
                )
                state = self._fold_week(state, payments, batch_no, week.start)
                self._states.write(
                    create_small_dataframe(self.spark, [state], STATE_SCHEMA)
                )

    def _fold_week(
        self,
        state: CentreState,
        payments: DataFrame,
        batch_no: int,
        week: datetime.date,
    ) -> CentreState:
        week_centres = np.array(
            state.centres if week > state.open_week else state.week_centres
        )
        blocks = RowBlocks(payments, self._model.features).scale(self._model.deviations)
        counts, offset_sums, _ = blocks.total(
            partial(cluster_totals, centres=week_centres)
        )

        sizes = state.sizes + counts.astype(np.int64)
        residual_sums = offset_sums + counts[:, None] * (week_centres - state.centres)
        centres = state.centres + residual_sums / sizes.clip(min=1)[:, None]
        return CentreState(
            folded_batch=batch_no,
            folded_week=week,
            open_week=max(week, state.open_week),
            week_centres=week_centres.tolist(),
            centres=centres.tolist(),
            sizes=sizes.tolist(),
        )
