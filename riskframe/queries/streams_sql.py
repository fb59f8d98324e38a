"""DuckDB reference SQL for the queries in ``streams``, after all available input is processed."""

from riskframe.queries.shared_sql import (
    CLASS_COUNTS,
    COMPLETE,
    VALIDATED_LINES,
    LABELLED,
    RATES,
    assigned,
    confusion_counts_sql,
    ratio,
    risk_table,
    scored,
    unpivoted,
)

STREAM_CSV_INGEST = f"""
SELECT file_name, count(*) FILTER (accepted) AS n_accepted,
       count(*) FILTER (NOT accepted) AS n_rejected,
       count(*) FILTER (accepted AND fields[31] = '1') AS n_fraud,
       count(*) FILTER (accepted AND fields[31] = '') AS n_unlabelled,
       coalesce(sum(try_cast(fields[30] AS double)) FILTER (accepted), 0) AS total_amount
FROM (SELECT *, verdict IN ('ok', 'incomplete') AS accepted FROM {VALIDATED_LINES}) GROUP BY file_name
"""

STREAM_SVM_ALERTS = f"""
SELECT DISTINCT txn_id, received_at, merchant_id, amount, margin
FROM {scored(COMPLETE)} WHERE predicted = 1
"""

STREAM_ALERT_OUTCOMES = f"""
SELECT DISTINCT txn_id, received_at, update_id, is_fraud = 1 AS confirmed,
       (epoch_us(reported_at) - epoch_us(received_at)) // 1000000 AS delay_s
FROM ({STREAM_SVM_ALERTS}) JOIN label_updates USING (txn_id)
WHERE is_fraud IN (0, 1) AND reported_at BETWEEN received_at AND received_at + INTERVAL 14 DAYS
"""

STREAM_CLUSTER_FLAGS = f"""
WITH history AS (SELECT * FROM {LABELLED} WHERE time_s < 1296000)
SELECT txn_id, cluster_id, fraud_rate_pct AS history_rate_pct
FROM {assigned(COMPLETE)} JOIN {risk_table("history")} USING (cluster_id)
WHERE time_s >= 1296000 AND fraud_rate_pct > 40
"""

STREAM_CLUSTER_RISK = f"""
SELECT cluster_id, {CLASS_COUNTS}, count(*) - normal - fraud AS unlabelled,
       {ratio("100 * fraud", "normal + fraud")} AS fraud_rate_pct, fraud_rate_pct > 40 AS high_risk
FROM {assigned(COMPLETE)} GROUP BY cluster_id
"""

STREAM_HOURLY_CONFUSION = f"""
SELECT floor(time_s / 3600)::bigint AS hour_no, {confusion_counts_sql()}, {RATES}
FROM {scored(LABELLED)} GROUP BY hour_no
"""

STREAM_FEATURE_PROFILE = f"""
SELECT received_at::date AS load_date, feature, count(*) AS n_rows, count(*) - count(x) AS n_null,
       count(x) - count(finite) AS n_not_finite, avg(finite) AS mean, stddev_samp(finite) AS stddev,
       min(finite) AS min_value, max(finite) AS max_value
FROM (SELECT *, if(isfinite(x), x, NULL) AS finite FROM {unpivoted("card_txns")})
GROUP BY load_date, feature
"""
