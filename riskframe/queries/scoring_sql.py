"""DuckDB reference SQL for the queries in ``scoring``."""

from riskframe.queries.shared_sql import (
    COMPLETE,
    F1,
    FEATURE_TABLE,
    LABELLED,
    confusion_counts_sql,
    scored,
    unpivoted,
)
from riskframe.schema import FEATURES

SVM_SCORE = f"SELECT txn_id, is_fraud, margin, predicted FROM {scored('card_txns')}"

SVM_ALERT_REASONS = f"""
WITH means AS (
    SELECT feature, if(min(x) < max(x), avg(x), min(x)) AS mean
    FROM {unpivoted(COMPLETE)} GROUP BY feature),
alerts AS (SELECT DISTINCT * FROM {scored(COMPLETE)} WHERE predicted = 1),
contributions AS (
    SELECT *, weights[feature_no + 1] * (x - mean) / deviations[feature_no + 1] AS contribution
    FROM {unpivoted("alerts")} JOIN means USING (feature) JOIN svm_models USING (model_name))
SELECT txn_id, received_at, row_number() OVER (
           PARTITION BY txn_id, received_at ORDER BY contribution DESC, feature_no)::int AS place,
       feature, x AS feature_value, contribution, margin
FROM contributions QUALIFY place <= 3
"""

_ABLATED_FEATURES = ", ".join(
    f"if(feature = '{name}', mean, {name}) AS {name}" for name in FEATURES
)

SVM_FEATURE_ABLATION = f"""
WITH means AS (SELECT feature, avg(x) AS mean FROM {unpivoted(LABELLED)} GROUP BY feature),
altered AS (
    SELECT feature, is_fraud, predicted AS original, {_ABLATED_FEATURES} FROM {scored(LABELLED)}, means)
SELECT feature, {confusion_counts_sql()}, count(*) FILTER (predicted <> original) AS n_flipped, {F1} AS f1,
       avg(greatest(0, 1 - (2 * is_fraud - 1) * margin)) FILTER (margin IS NOT NULL) AS hinge_loss
FROM {FEATURE_TABLE} LEFT JOIN {scored("altered")} USING (feature) GROUP BY feature
"""

DAILY_REVIEW_QUEUE = f"""
WITH once_a_day AS (
    SELECT *, received_at::date AS queue_date FROM {scored(COMPLETE)}
    QUALIFY row_number() OVER (PARTITION BY queue_date, txn_id ORDER BY received_at DESC) = 1)
SELECT queue_date,
       row_number() OVER (PARTITION BY queue_date ORDER BY margin DESC, txn_id)::int AS place,
       txn_id, merchant_id, amount, margin
FROM once_a_day QUALIFY place <= 20
"""

_IMPUTED_FEATURES = ", ".join(
    f"max(filled) FILTER (feature = '{name}') AS {name}" for name in FEATURES
)

IMPUTE_AND_SCORE = f"""
WITH cells AS (
    SELECT txn_id, received_at, feature, NOT coalesce(isfinite(x), false) AS is_gap,
           coalesce(median(if(isfinite(x), x, NULL)) OVER (PARTITION BY feature), 0) AS fill_value,
           if(is_gap, fill_value, x) AS filled
    FROM {unpivoted("(SELECT DISTINCT * FROM card_txns)")}),
repaired AS (
    SELECT txn_id, received_at, count(*) FILTER (is_gap)::int AS n_filled, {_IMPUTED_FEATURES}
    FROM cells GROUP BY txn_id, received_at)
SELECT txn_id, received_at, feature, fill_value, n_filled, margin, predicted
FROM cells JOIN {scored("repaired")} USING (txn_id, received_at) WHERE is_gap
"""
