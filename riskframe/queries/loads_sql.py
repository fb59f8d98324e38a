"""DuckDB SQL equivalents of the queries in ``loads``."""

from riskframe.queries.shared_sql import COMPLETE, LATEST_DELIVERIES, scored, unpivoted

INCREMENTAL_SCALER = f"""
SELECT load_date, feature, count(*) AS n_rows, avg(x) AS mean,
       if(min(x) < max(x), stddev_samp(x), 0) AS deviation
FROM (SELECT DISTINCT received_at::date AS load_date FROM {COMPLETE})
JOIN {unpivoted(COMPLETE)} ON received_at::date <= load_date
GROUP BY load_date, feature
"""

INCREMENTAL_SCORING = f"""
SELECT txn_id, first_received_at, received_at AS last_received_at, margin, predicted
FROM {scored(LATEST_DELIVERIES)}
JOIN (SELECT txn_id, min(received_at) AS first_received_at FROM card_txns GROUP BY txn_id)
USING (txn_id)
"""

LABEL_MERGE = f"""
WITH winners AS (
    SELECT * FROM label_updates WHERE is_fraud IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY txn_id ORDER BY reported_at DESC NULLS LAST, update_id DESC) = 1)
SELECT txn_id, own.is_fraud AS original_label, coalesce(winners.is_fraud, own.is_fraud) AS is_fraud,
       update_id,
       coalesce(winners.is_fraud, own.is_fraud) IS DISTINCT FROM own.is_fraud AS changed
FROM {LATEST_DELIVERIES} own LEFT JOIN winners USING (txn_id)
"""
