"""Score the payment stream with an SVM that is replaced whenever a refit outperforms it."""

from __future__ import annotations

import datetime
import math
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    collect_set,
    count,
    lit,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from riskframe.frames import cached, collect_small, create_small_dataframe
from riskframe.functions.buckets import period_start
from riskframe.models import LinearModel
from riskframe.operators.evaluation import confusion_counts, add_detection_rates
from riskframe.operators.features import (
    filter_complete_rows,
    filter_labelled_rows,
    train_test_split,
)
from riskframe.operators.labels import deduplicate_payments, apply_label_updates
from riskframe.operators.svm import svm_score_all
from riskframe.schema import DELIVERY_KEY, LABEL, PAYMENTS_SCHEMA
from riskframe.sources import model_store
from riskframe.sources.stored import BatchTable, DailyTable
from riskframe.streaming import days
from riskframe.streaming.job import StreamJob
from riskframe.training.svm import FittedSvm, SvmSettings, svm_fit

# A week counts as reached once its payment count exceeds this fraction of the busiest week in its
# training window. Model selection reruns when the window's payment or label update count has grown
# by this factor.
WEEK_REACHED_FRACTION = 0.01
REFIT_GROWTH_FACTOR = 1.25

ARRIVALS_SCHEMA = f"{PAYMENTS_SCHEMA}, update_id bigint, reported_at timestamp_ntz"
SCORES_SCHEMA = "txn_id bigint, received_at timestamp_ntz, model_name string, margin double, predicted int"
WEEKS_SCHEMA = (
    "week date, n_payments bigint, n_verdicts bigint, "
    "incumbent string, window_payments bigint, window_verdicts bigint, "
    "switched boolean, n_train bigint, n_holdout bigint, holdout_fraud bigint, "
    f"current_f1 double, refit_f1 double, {model_store.LINEAR_MODELS_SCHEMA}"
)


@dataclass(frozen=True)
class RetrainingSettings:
    """Training settings for a refit, and the minimum holdout fraud count required to promote it.

    A window with more than ``max_fit_rows`` deliveries is downsampled to that limit by a hash of
    ``txn_id``, which bounds the data a refit shuffles and caches. Sampling does not affect scoring.
    """

    window_weeks: int = 4
    max_fit_rows: int = 20_000_000
    min_fraud: int = 5
    svm: SvmSettings = SvmSettings()


class DecisionInputs(NamedTuple):
    """Inputs to model selection: the incumbent model and the training window's event counts."""

    incumbent: str | None = None
    window_payments: int = 0
    window_verdicts: int = 0

    def outdates(self, previous: DecisionInputs) -> bool:
        """Return whether the decision for the ``previous`` inputs is stale or was never made."""
        return (
            self.incumbent != previous.incumbent
            or self.window_payments > REFIT_GROWTH_FACTOR * previous.window_payments
            or self.window_verdicts > REFIT_GROWTH_FACTOR * previous.window_verdicts
        )


class RefitEvaluation(NamedTuple):
    """Comparison of a refit with the current model. F1 scores are null if there was no refit."""

    switched: bool = False
    n_train: int = 0
    n_holdout: int = 0
    holdout_fraud: int = 0
    current_f1: float | None = None
    refit_f1: float | None = None


@dataclass(frozen=True)
class WeekState:
    """A calendar week's scoring model, event counts, and model selection inputs and result."""

    model: LinearModel
    n_payments: int = 0
    n_verdicts: int = 0
    grounds: DecisionInputs = DecisionInputs()
    trial: RefitEvaluation = RefitEvaluation()

    @classmethod
    def from_row(cls, row: Row) -> WeekState:
        """Deserialise the state from a row of WEEKS_SCHEMA."""
        inputs, evaluation = (
            tuple_cls(*(row[name] for name in tuple_cls._fields))
            for tuple_cls in (DecisionInputs, RefitEvaluation)
        )
        model = model_store.linear_model_from_row(row)
        return cls(model, row.n_payments, row.n_verdicts, inputs, evaluation)

    def to_row(self, week_start: datetime.date) -> tuple:
        """Serialise the state to a row of WEEKS_SCHEMA."""
        model_row = model_store.linear_model_row(self.model)
        return (
            week_start,
            self.n_payments,
            self.n_verdicts,
            *self.grounds,
            *self.trial,
            *model_row,
        )


WeekStates = dict[datetime.date, WeekState]


class SvmRetraining(StreamJob):
    """Streaming job that scores payments and selects the scoring model for each calendar week.

    Consumes a payment stream and a label update stream. Once the stream reaches a week, the SVM is
    refitted on the preceding weeks, using the label updates reported by then; updates without a
    timestamp count as the oldest. A fifth of the payments, selected by id, is held out of training.
    The refit is promoted if its holdout F1 is higher than the current model's.

    A few early payments for a later week are scored with the current model and trigger no refit.
    Late data in a week's training window reruns its model selection. Duplicate deliveries are
    scored once, and decisions are persisted before their scores, so replays give the same scores.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial_model: LinearModel,
        settings: RetrainingSettings = RetrainingSettings(),
    ) -> None:
        super().__init__(spark, folder)
        self._first_model = initial_model
        self._settings = settings
        self._window = range(-7 * settings.window_weeks, 0)
        self._arrivals = DailyTable(spark, f"{folder}/arrivals", ARRIVALS_SCHEMA)
        self._scores = DailyTable(spark, f"{folder}/scores", SCORES_SCHEMA)
        self._weeks = BatchTable(spark, f"{folder}/weeks", WEEKS_SCHEMA)

    def writer(self, payments: DataFrame, updates: DataFrame) -> DataStreamWriter:
        deliveries = days.with_time_columns(payments, "received_at")
        label_events = days.prepare_label_events(updates)
        events = deliveries.unionByName(label_events, allowMissingColumns=True)
        return events.writeStream.foreachBatch(self._process)

    def scores(self) -> DataFrame:
        """Return the score, ``week`` and model name for every complete delivery."""
        scores = self._scores.read().withColumn("week", period_start("day"))
        return scores.drop("day", "second", "batch_no")

    def weekly_log(self) -> DataFrame:
        """Return each week's active model, refit evaluation, and score and alert counts."""
        by_week = self.scores().groupBy("week")
        volumes = by_week.agg(
            count("*").alias("n_scored"), F.sum("predicted").alias("n_alerts")
        )
        weeks = self._weeks.read_latest().filter("n_payments > 0")
        log = weeks.select("week", "model_name", *RefitEvaluation._fields).join(
            volumes, "week", "left"
        )
        return log.fillna(0, ["n_scored", "n_alerts"]).orderBy("week")

    def _process(self, events: DataFrame, batch_no: int) -> None:
        """Persist the micro-batch in one scan. Later steps read back only the columns they need."""
        observation = Observation()
        self._arrivals.write(
            events.observe(observation, collect_set("day").alias("days")), batch_no
        )
        batch = self._arrivals.read(observation.get.get("days", ()), since=batch_no)

        states = {
            row.week: WeekState.from_row(row)
            for row in collect_small(self._weeks.read_latest())
        }
        if self._weeks.n_batches() == batch_no:
            states = self._revised(self._counted(states, batch), batch_no)
            rows = [state.to_row(week_start) for week_start, state in states.items()]
            self._weeks.write(
                create_small_dataframe(self.spark, rows, WEEKS_SCHEMA).coalesce(1),
                batch_no,
            )
        self._score(batch.filter("update_id IS NULL"), states, batch_no)

    def _counted(self, states: WeekStates, batch: DataFrame) -> WeekStates:
        """Return the states in week order, with the batch's payment and update counts added."""
        updated_states = dict(states)
        weekly_counts = batch.groupBy(period_start("day")).agg(
            count("*"), count("update_id")
        )
        for week_start, n_rows, n_updates in collect_small(weekly_counts):
            state = states.get(week_start, WeekState(self._first_model))
            updated_states[week_start] = replace(
                state,
                n_payments=state.n_payments + n_rows - n_updates,
                n_verdicts=state.n_verdicts + n_updates,
            )
        return dict(sorted(updated_states.items()))

    def _revised(self, states: WeekStates, batch_no: int) -> WeekStates:
        """Carry the active model forward by week, rerunning model selection where needed."""
        updated_states = {}
        active_model = self._first_model
        for week_start, state in states.items():
            window_states = [
                states[day]
                for day in days.shift_days([week_start], self._window)
                if day in states
            ]
            payment_counts = [prior.n_payments for prior in window_states]
            inputs = DecisionInputs(
                active_model.name,
                sum(payment_counts),
                sum(prior.n_verdicts for prior in window_states),
            )
            if state.n_payments <= WEEK_REACHED_FRACTION * max(
                payment_counts, default=0
            ):
                state = WeekState(active_model, state.n_payments, state.n_verdicts)
            elif inputs.outdates(state.grounds):
                refit_name = f"refit_{week_start}" + (
                    f"_{batch_no}" if state.trial.switched else ""
                )
                model, evaluation = self._decide(
                    week_start, active_model, inputs, refit_name
                )
                state = replace(state, model=model, grounds=inputs, trial=evaluation)
            updated_states[week_start], active_model = state, state.model
        return updated_states

    def _score(self, payments: DataFrame, states: WeekStates, batch_no: int) -> None:
        span = days.get_time_span(payments)
        week_starts = sorted(
            {day - datetime.timedelta(day.weekday()) for day in span.days}
        )
        if not week_starts:
            return
        models = [states[week_start].model for week_start in week_starts]
        model_index = (
            array_position(lit(week_starts), period_start("day")).cast("int") - 1
        )
        complete = filter_complete_rows(payments, self._first_model.features)
        scored = svm_score_all(complete, models, model_nos=array(model_index))
        days.store_first_seen(self._scores, scored, DELIVERY_KEY, span, batch_no)

    def _decide(
        self,
        week_start: datetime.date,
        current_model: LinearModel,
        inputs: DecisionInputs,
        refit_name: str,
    ) -> tuple[LinearModel, RefitEvaluation]:
        if not inputs.window_payments:
            return current_model, RefitEvaluation()
        with cached(
            self._recent_labels(week_start, inputs.window_payments)
        ) as labelled:
            train, holdout = train_test_split(labelled, "txn_id")
            if train.select(LABEL).distinct().count() < 2:
                return current_model, RefitEvaluation()
            refit = svm_fit(
                train,
                current_model.features,
                settings=self._settings.svm,
                name=refit_name,
            )
            evaluation = self._compare(holdout, current_model, refit)
        return refit.model if evaluation.switched else current_model, evaluation

    def _recent_labels(self, week_start: datetime.date, n_payments: int) -> DataFrame:
        """Return the latest delivery of each sampled payment, labelled as of the window's end."""
        sample_modulus = math.ceil(n_payments / self._settings.max_fit_rows)
        window_events = self._arrivals.read(
            {days.NULL_DATE_SENTINEL, *days.shift_days([week_start], self._window)}
        )
        sampled = window_events.filter(xxhash64("txn_id") % sample_modulus == 0)
        features = self._first_model.features
        payments = deduplicate_payments(
            sampled.filter("update_id IS NULL"), [*features, LABEL]
        )
        return filter_labelled_rows(
            apply_label_updates(payments, sampled.filter("update_id IS NOT NULL")),
            features,
        )

    def _compare(
        self, holdout: DataFrame, current_model: LinearModel, refit: FittedSvm
    ) -> RefitEvaluation:
        confusion = confusion_counts(
            svm_score_all(holdout, [current_model, refit.model]), by=["model_no"]
        )
        metrics = sorted(collect_small(add_detection_rates(confusion)))
        if not metrics:
            return RefitEvaluation(n_train=refit.n_rows)
        current_metrics, refit_metrics = metrics
        n_fraud = current_metrics.tp + current_metrics.fn
        return RefitEvaluation(
            switched=n_fraud >= self._settings.min_fraud
            and refit_metrics.f1 > current_metrics.f1,
            n_train=refit.n_rows,
            n_holdout=n_fraud + current_metrics.fp + current_metrics.tn,
            holdout_fraud=n_fraud,
            current_f1=current_metrics.f1,
            refit_f1=refit_metrics.f1,
        )
