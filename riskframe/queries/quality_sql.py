"""DuckDB reference SQL for the queries in ``quality``."""

from riskframe.queries.shared_sql import (
    CLASS_COUNTS,
    F1,
    LABELLED,
    LATEST_DELIVERIES,
    RATES,
    SPLIT_EXPR,
    assigned,
    confusion_counts_sql,
    ratio,
    risk_table,
    scored,
)

_LIVE_MODEL_SCORES = scored(LABELLED)
_ALL_MODEL_SCORES = scored(LABELLED, models="true")
_ACCURACY = ratio("tp + tn", "tp + fp + tn + fn")


def _curve_sql(relation: str) -> str:
    """Build SQL for each model's ROC and PR points, using each distinct margin as a threshold."""
    return f"""(
        SELECT *, {ratio("tp", "tp + fn")} AS recall, {ratio("fp", "fp + tn")} AS fpr,
               tp / (tp + fp) AS precision
        FROM (
            SELECT model_name, margin AS cut, row_number() OVER from_top AS place,
                   sum(fraud) OVER from_top::bigint AS tp, sum(normal) OVER from_top::bigint AS fp,
                   sum(normal) OVER whole - fp AS tn, sum(fraud) OVER whole - tp AS fn
            FROM (SELECT model_name, margin, {CLASS_COUNTS} FROM {relation} GROUP BY model_name, margin)
            WINDOW from_top AS (PARTITION BY model_name ORDER BY margin DESC),
                   whole AS (PARTITION BY model_name)))"""


def _auc_sql(relation: str) -> str:
    """Build SQL for each model's ROC AUC and PR AUC, using the trapezoidal rule."""
    return f"""(
        SELECT model_name, max(tp + fp) AS n_rows, max(tp) AS n_fraud,
               if(max(fp) = 0, 1, sum((fpr - last_fpr) * (recall + last_recall) / 2)) AS auc_roc,
               sum((recall - last_recall) * (precision + last_precision) / 2) AS auc_pr
        FROM (
            SELECT *, lag(recall, 1, 0) OVER from_top AS last_recall,
                   lag(fpr, 1, 0) OVER from_top AS last_fpr,
                   coalesce(lag(precision) OVER from_top, precision) AS last_precision
            FROM {_curve_sql(relation)} WINDOW from_top AS (PARTITION BY model_name ORDER BY place))
        GROUP BY model_name)"""


CONFUSION_MATRIX = f"""
SELECT model_name, is_fraud AS actual, predicted, count(*) AS n_rows, sum(amount) AS total_amount
FROM {_ALL_MODEL_SCORES} GROUP BY ALL
"""

CONFUSION_COUNTS = f"SELECT model_name, {confusion_counts_sql()} FROM {_ALL_MODEL_SCORES} GROUP BY model_name"

BINARY_METRICS = f"SELECT *, {_ACCURACY} AS accuracy, {RATES} FROM ({CONFUSION_COUNTS})"

METRICS_TABLE = f"""
WITH flagged AS (
    SELECT model_name, is_fraud, fraud_rate_pct
    FROM {assigned(LABELLED, models="true")}
    JOIN {risk_table(LABELLED, models="true")} USING (model_name, cluster_id)),
counts AS (
    SELECT 'KMeans' AS detector, model_name, {confusion_counts_sql("fraud_rate_pct > 40")}
    FROM kmeans_models LEFT JOIN flagged USING (model_name) GROUP BY model_name
    UNION ALL
    SELECT 'SVM', model_name, {confusion_counts_sql()}
    FROM svm_models LEFT JOIN {_ALL_MODEL_SCORES} USING (model_name) GROUP BY model_name)
SELECT detector, model_name,
       unnest(['TP', 'FP', 'TN', 'FN', 'Accuracy', 'Precision', 'Recall', 'F1_Score']) AS metric,
       unnest([tp, fp, tn, fn, accuracy, precision, recall, f1]) AS metric_value
FROM (SELECT *, {_ACCURACY} AS accuracy, {RATES} FROM counts)
"""

DAILY_METRICS = f"""
WITH daily AS (
    SELECT model_name, floor(time_s / 86400)::bigint AS day_no, {confusion_counts_sql()},
           coalesce(sum(amount) FILTER (is_fraud = 1 AND predicted = 0), 0) AS missed_amount
    FROM {_ALL_MODEL_SCORES} GROUP BY ALL)
SELECT *, {ratio("sum(tp) OVER days", "sum(tp + fp) OVER days")} AS precision_7d,
       {ratio("sum(tp) OVER days", "sum(tp + fn) OVER days")} AS recall_7d
FROM daily WINDOW days AS (PARTITION BY model_name ORDER BY day_no RANGE 6 PRECEDING)
"""

AUC_ROC_PR = f"SELECT * FROM {_auc_sql(_ALL_MODEL_SCORES)}"

_LIVE_AUC = f"""(
    SELECT coalesce(max(n_rows), 0) AS n_rows, coalesce(max(n_fraud), 0) AS n_fraud,
           coalesce(max(auc_roc), 0) AS auc_roc, coalesce(max(auc_pr), 0) AS auc_pr
    FROM ({AUC_ROC_PR}) WHERE model_name = 'live')"""

AUC_ROC = f"SELECT n_rows, n_fraud, auc_roc FROM {_LIVE_AUC}"

AUC_PR = f"SELECT n_rows, n_fraud, auc_pr FROM {_LIVE_AUC}"

ROC_PR_CURVE = f"SELECT place, cut, tp, fp, recall, fpr, precision FROM {_curve_sql(_LIVE_MODEL_SCORES)}"

GAINS_TABLE = f"""
WITH banded AS (
    SELECT *, 1 + 100 * (rank() OVER (ORDER BY margin DESC) - 1) // count(*) OVER () AS band
    FROM {_LIVE_MODEL_SCORES}),
bands AS (
    SELECT band::int AS band, count(*) AS n_rows, count(*) FILTER (is_fraud = 1) AS fraud,
           coalesce(sum(amount) FILTER (is_fraud = 1), 0) AS fraud_amount
    FROM banded GROUP BY band)
SELECT *, {ratio("sum(fraud) OVER so_far", "sum(fraud) OVER ()")} AS cum_recall,
       {ratio("sum(fraud_amount) OVER so_far", "sum(fraud_amount) OVER ()")} AS cum_amount_share,
       cum_recall / (sum(n_rows) OVER so_far / sum(n_rows) OVER ()) AS lift
FROM bands WINDOW so_far AS (ORDER BY band)
"""

SVM_BEST_THRESHOLD = f"""
WITH sided AS (SELECT model_name, margin, is_fraud, {SPLIT_EXPR} AS side FROM {_ALL_MODEL_SCORES}),
train AS (SELECT * FROM sided WHERE side = 'train'),
test AS (SELECT * FROM sided WHERE side = 'test'),
best AS (
    SELECT model_name, cut AS best_cut, {F1} AS train_f1 FROM {_curve_sql("train")}
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY train_f1 DESC, cut DESC) = 1)
SELECT model_name, best_cut, train_f1, {confusion_counts_sql("margin >= best_cut")}, {F1} AS test_f1
FROM best LEFT JOIN test USING (model_name) GROUP BY model_name, best_cut, train_f1
"""

SVM_MOST_PROFITABLE_CUT = f"""
WITH cuts AS (
    SELECT model_name, margin AS best_cut, count(*) OVER from_top AS n_alerts,
           sum(is_fraud) OVER from_top::bigint AS fraud_caught,
           sum(is_fraud * amount) OVER from_top AS amount_caught
    FROM {_ALL_MODEL_SCORES} WINDOW from_top AS (PARTITION BY model_name ORDER BY margin DESC))
SELECT model_name, amount_caught - 5 * n_alerts AS saving, * EXCLUDE (model_name) FROM cuts
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY saving DESC, best_cut DESC) = 1
"""

KMEANS_AUC = f"""
WITH train AS (SELECT * FROM {LABELLED} WHERE {SPLIT_EXPR} = 'train'),
test AS (SELECT * FROM {LABELLED} WHERE {SPLIT_EXPR} = 'test'),
rated AS (
    SELECT model_name, is_fraud, coalesce(fraud_rate_pct, 0) AS margin
    FROM {assigned("test", models="true")}
    LEFT JOIN {risk_table("train", models="true")} USING (model_name, cluster_id))
SELECT * FROM {_auc_sql("rated")}
"""

MERCHANT_METRICS = f"""
WITH used AS (
    SELECT merchant_id, margin, predicted, is_fraud FROM {_LIVE_MODEL_SCORES} WHERE merchant_id IS NOT NULL),
pairs AS (
    SELECT merchant_id, avg((sign(fraud.margin - normal.margin) + 1) / 2) AS auc_roc
    FROM used fraud JOIN used normal USING (merchant_id)
    WHERE fraud.is_fraud = 1 AND normal.is_fraud = 0 GROUP BY merchant_id)
SELECT * FROM (SELECT merchant_id, {confusion_counts_sql()}, {RATES} FROM used GROUP BY merchant_id)
LEFT JOIN pairs USING (merchant_id)
"""

DETECTOR_AGREEMENT = f"""
WITH train AS (SELECT * FROM {LABELLED} WHERE {SPLIT_EXPR} = 'train'),
test AS (SELECT * EXCLUDE (model_name) FROM {assigned(LABELLED)} WHERE {SPLIT_EXPR} = 'test'),
risky AS (SELECT cluster_id FROM {risk_table("train")} WHERE fraud_rate_pct > 40),
flags AS (
    SELECT is_fraud, cluster_id IN (SELECT * FROM risky) AS by_cluster, predicted = 1 AS by_svm
    FROM {scored("test")}),
judged AS (
    SELECT *, CASE flag_rule WHEN 'KMeans' THEN by_cluster WHEN 'SVM' THEN by_svm
                   WHEN 'both' THEN by_cluster AND by_svm ELSE by_cluster OR by_svm END AS flagged
    FROM (SELECT unnest(['KMeans', 'SVM', 'both', 'either']) AS flag_rule) LEFT JOIN flags ON true)
SELECT flag_rule, {confusion_counts_sql("flagged")}, {RATES} FROM judged GROUP BY flag_rule
"""

RESTATED_METRICS = f"""
WITH kept AS (
    SELECT txn_id, is_fraud AS own_label, predicted FROM {scored(LATEST_DELIVERIES)}
    WHERE margin IS NOT NULL),
valid AS (
    SELECT * FROM label_updates
    WHERE is_fraud IN (0, 1) AND reported_at IS NOT NULL AND txn_id IN (SELECT txn_id FROM kept)),
dates AS (SELECT DISTINCT reported_at::date AS as_of_date FROM valid),
verdicts AS (
    SELECT as_of_date, txn_id, is_fraud AS verdict
    FROM dates JOIN valid ON reported_at::date <= as_of_date
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, txn_id ORDER BY reported_at DESC, update_id DESC) = 1),
restated AS (
    SELECT as_of_date, predicted, coalesce(verdict, own_label) AS is_fraud
    FROM (SELECT * FROM dates, kept) LEFT JOIN verdicts USING (as_of_date, txn_id))
SELECT as_of_date, {confusion_counts_sql()}, {RATES} FROM restated GROUP BY as_of_date
"""
