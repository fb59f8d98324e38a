"""DuckDB SQL equivalents of the queries in ``preparation``."""

from riskframe.queries.shared_sql import (
    BUCKET_NO,
    CLASS_COUNTS,
    COMPLETE,
    FEATURE_LIST,
    FEATURE_NAMES,
    FEATURE_TABLE,
    LABELLED,
    SPLIT_EXPR,
    ratio,
    unpivoted,
)
from riskframe.schema import FEATURES

SELECT_FEATURES = (
    "SELECT * EXCLUDE (txn_id, merchant_id, received_at, is_fraud) FROM card_txns"
)

ASSEMBLE_VECTOR = f"""
WITH packed AS (SELECT txn_id, is_fraud, [{FEATURE_LIST}] AS vector FROM card_txns),
checked AS (
    SELECT *, list_transform(vector, lambda x: (NOT coalesce(isfinite(x), false))::int) AS bad
    FROM packed)
SELECT txn_id, is_fraud, list_sum(bad)::int AS n_bad,
       {FEATURE_NAMES}[list_position(bad, 1)] AS first_bad, if(n_bad = 0, vector, NULL) AS features
FROM checked
"""

SCALER_FIT = f"""
SELECT feature, feature_no, count(x) AS n_rows, avg(x) AS mean,
       if(min(x) < max(x), stddev_samp(x), 0) AS deviation
FROM {FEATURE_TABLE} LEFT JOIN {unpivoted(COMPLETE)} USING (feature, feature_no)
GROUP BY feature, feature_no
"""

_SCALED = ", ".join(
    f"{ratio(name, f'deviations[{index}]')} AS {name}"
    for index, name in enumerate(FEATURES, start=1)
)

SCALER_APPLY = f"""
SELECT txn_id, {_SCALED}, is_fraud
FROM {COMPLETE}, (SELECT list(deviation ORDER BY feature_no) AS deviations FROM ({SCALER_FIT}))
"""

TRAIN_TEST_SPLIT = f"""
SELECT txn_id, is_fraud, {BUCKET_NO} AS bucket_no, {SPLIT_EXPR} AS side FROM card_txns
"""

SPLIT_DISTRIBUTION = f"""
WITH counts AS (
    SELECT side, is_fraud, count(txn_id) AS n_rows
    FROM (VALUES ('train', 0), ('train', 1), ('test', 0), ('test', 1)) cells(side, is_fraud)
    LEFT JOIN (SELECT txn_id, is_fraud, {SPLIT_EXPR} AS side FROM {LABELLED}) USING (side, is_fraud)
    GROUP BY ALL),
totals AS (
    SELECT *, sum(n_rows) OVER (PARTITION BY side)::bigint AS side_rows,
           sum(n_rows) OVER (PARTITION BY is_fraud) AS class_rows
    FROM counts)
SELECT side, is_fraud, n_rows, side_rows, {ratio("100 * n_rows", "side_rows")} AS pct_of_side,
       {ratio("100 * n_rows", "class_rows")} AS pct_of_class
FROM totals
"""

FEATURE_TWINS = f"""
SELECT min(txn_id) AS first_txn_id, max(txn_id) AS last_txn_id, {CLASS_COUNTS},
       normal > 0 AND fraud > 0 AS conflicting, count(DISTINCT {SPLIT_EXPR}) = 2 AS leaking
FROM {LABELLED} GROUP BY {FEATURE_LIST} HAVING count(DISTINCT txn_id) > 1
"""
