"""DuckDB SQL equivalents of the queries in ``clustering``."""

from riskframe.queries.shared_sql import (
    COMPLETE,
    LABELLED,
    RATES,
    assigned,
    ratio,
    risk_table,
    unpivoted,
)

_RISK_TABLE = risk_table(LABELLED)
_RISK_PER_MODEL = risk_table(LABELLED, models="true")

KMEANS_ASSIGN = f"SELECT txn_id, cluster_id, distance FROM {assigned('card_txns')}"

CLUSTER_CLASS_COUNTS = f"""
SELECT cluster_id, is_fraud, count(*) AS n_rows FROM {assigned(COMPLETE)} GROUP BY ALL
"""

CLUSTER_CLASS_PIVOT = f"SELECT cluster_id, normal, fraud FROM {_RISK_TABLE}"

CLUSTER_RISK_TABLE = f"""
SELECT * EXCLUDE (model_name), fraud_rate_pct > 40 AS high_risk,
       row_number() OVER (ORDER BY fraud_rate_pct DESC, cluster_id)::int AS rate_place,
       row_number() OVER (ORDER BY fraud DESC, cluster_id)::int AS cases_place
FROM {_RISK_TABLE}
"""

HIGH_RISK_CLUSTERS = f"SELECT * FROM {_RISK_PER_MODEL} WHERE fraud_rate_pct > 40"

CLUSTER_FRAUD_RATE = f"""
SELECT * EXCLUDE (fraud_rate_pct), fraud / total AS fraud_rate FROM {_RISK_PER_MODEL}
"""

FRAUD_RATE_VARIANCE = f"""
SELECT count(*)::int AS n_clusters, var_samp(fraud / total) AS rate_variance FROM {_RISK_TABLE}
"""

SELECT_K = f"""
WITH scores AS (
    SELECT model_name, k, count(cluster_id)::int AS n_clusters,
           list_var_samp(list_sort(list(fraud / total))) AS rate_variance
    FROM kmeans_models LEFT JOIN {_RISK_PER_MODEL} USING (model_name) GROUP BY model_name, k)
SELECT *, row_number() OVER (ORDER BY rate_variance DESC NULLS LAST, k, model_name) = 1 AS chosen
FROM scores
"""

RISK_THRESHOLD_SWEEP = f"""
WITH judged AS (
    SELECT *, 100 * fraud > threshold_pct * total AS risky
    FROM (SELECT model_name, unnest(range(0, 100, 5))::int AS threshold_pct FROM kmeans_models)
    LEFT JOIN {_RISK_PER_MODEL} USING (model_name))
SELECT model_name, threshold_pct, count(*) FILTER (risky)::int AS n_risky,
       coalesce(sum(fraud) FILTER (risky), 0)::bigint AS tp,
       coalesce(sum(normal) FILTER (risky), 0)::bigint AS fp,
       coalesce(sum(normal) FILTER (NOT risky), 0)::bigint AS tn,
       coalesce(sum(fraud) FILTER (NOT risky), 0)::bigint AS fn, {RATES}
FROM judged GROUP BY model_name, threshold_pct
"""

FLAG_BY_CLUSTER = f"""
SELECT txn_id, is_fraud, cluster_id,
       (cluster_id IN (SELECT cluster_id FROM {_RISK_TABLE} WHERE fraud_rate_pct > 40))::int AS predicted
FROM {assigned(COMPLETE)}
"""

CLUSTER_PROFILES = f"""
WITH cells AS (SELECT cluster_id, feature, x FROM {unpivoted(assigned(COMPLETE))}),
overall AS (
    SELECT feature, avg(x) AS overall_mean,
           if(min(x) < max(x) AND min(cluster_id) < max(cluster_id), stddev_samp(x), 0) AS spread
    FROM cells GROUP BY feature)
SELECT cluster_id, feature, count(*) AS n_rows, avg(x) AS mean, stddev_samp(x) AS stddev,
       {ratio("avg(x) - overall_mean", "spread")} AS shift
FROM cells JOIN overall USING (feature) GROUP BY cluster_id, feature, overall_mean, spread
"""

CLUSTER_OUTLIERS = f"""
SELECT txn_id, is_fraud, cluster_id, distance,
       rank() OVER (PARTITION BY cluster_id ORDER BY distance DESC) AS place
FROM {assigned(COMPLETE)}
QUALIFY place <= ceil(count(*) OVER (PARTITION BY cluster_id) / 100)
"""
