"""DuckDB SQL equivalents of the queries in ``profiling``."""

from riskframe.queries.shared_sql import (
    CLASS_COUNTS,
    COMPLETE,
    FEATURE_LIST,
    FEATURE_TABLE,
    LABELLED,
    unpivoted,
)
from riskframe.schema import FEATURES, IDENTIFIERS, LABEL

_LABELLED_VALUES = f"""(
    SELECT feature, x, is_fraud FROM {unpivoted("card_txns")}
    WHERE is_fraud IN (0, 1) AND isfinite(x))"""

TABLE_SHAPE = "SELECT count(*) AS n_rows, 34 AS n_columns FROM card_txns"

CLASS_DISTRIBUTION = (
    "SELECT is_fraud, count(*) AS n_rows FROM card_txns GROUP BY is_fraud"
)

CLASS_FILTER = "SELECT * FROM card_txns WHERE is_fraud = 1"

CLASS_BALANCE = """
SELECT CASE is_fraud WHEN 0 THEN 'Normal' WHEN 1 THEN 'Fraud'
            ELSE coalesce(is_fraud::varchar, 'Unlabelled') END AS class_name,
       count(*) AS n_rows, 100 * n_rows / total_rows AS share_pct, total_rows, fraud_pct,
       100 - fraud_pct AS normal_pct
FROM card_txns, (
    SELECT count(*) AS total_rows, 100 * count(*) FILTER (is_fraud = 1) / count(*) AS fraud_pct
    FROM card_txns)
GROUP BY is_fraud, total_rows, fraud_pct
"""

DESCRIBE_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS stddev,
           min(x) AS min_value, max(x) AS max_value
    FROM (SELECT {name}::double AS x FROM card_txns) WHERE isfinite(x)"""
    for name in (*FEATURES, LABEL)
)

NULL_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, 34 AS n_columns,
           count(*) - count({name}) AS n_null,
           count(*) FILTER ({name}::varchar LIKE '%nan') AS n_nan,
           count(*) FILTER ({name}::varchar LIKE '%inf') AS n_infinite
    FROM card_txns""" for name in (*IDENTIFIERS, *FEATURES, LABEL))

CLASS_SEPARATION = f"""
WITH at_value AS (SELECT feature, x, {CLASS_COUNTS} FROM {_LABELLED_VALUES} GROUP BY feature, x),
running AS (
    SELECT *, sum(normal) OVER up_to AS normal_up_to, sum(fraud) OVER up_to AS fraud_up_to,
           sum(normal) OVER whole AS all_normal, sum(fraud) OVER whole AS all_fraud
    FROM at_value
    WINDOW up_to AS (PARTITION BY feature ORDER BY x), whole AS (PARTITION BY feature)),
scores AS (
    SELECT feature, feature_no,
           coalesce(sum(normal), 0)::bigint AS n_normal, coalesce(sum(fraud), 0)::bigint AS n_fraud,
           sum(x * normal) / nullif(n_normal, 0) AS mean_normal,
           sum(x * fraud) / nullif(n_fraud, 0) AS mean_fraud,
           sum(fraud * (normal_up_to - normal / 2)) / nullif(n_normal * n_fraud, 0) AS auc,
           max(abs(fraud_up_to * all_normal - normal_up_to * all_fraud))
               / nullif(n_normal * n_fraud, 0) AS ks
    FROM {FEATURE_TABLE} LEFT JOIN running USING (feature) GROUP BY feature, feature_no)
SELECT * EXCLUDE (feature_no),
       row_number() OVER (ORDER BY ks DESC NULLS LAST, feature_no)::int AS place
FROM scores
"""

FEATURE_CORRELATIONS = f"""
WITH names AS (SELECT unnest({[*FEATURES, LABEL]}) AS name, unnest(range(1, 32)) AS place),
used AS (SELECT [{FEATURE_LIST}, is_fraud] AS x FROM {LABELLED})
SELECT a.name AS column_a, b.name AS column_b, count(x) AS n_rows,
       CASE WHEN min(x[a.place]) < max(x[a.place]) AND min(x[b.place]) < max(x[b.place])
            THEN corr(x[a.place], x[b.place]) END AS correlation
FROM names a JOIN names b ON a.place < b.place LEFT JOIN used ON true GROUP BY a.name, b.name
"""

FEATURE_HISTOGRAMS = f"""
WITH ranged AS (
    SELECT *, min(x) OVER whole AS lo, max(x) OVER whole AS hi
    FROM {_LABELLED_VALUES} WINDOW whole AS (PARTITION BY feature)),
binned AS (
    SELECT *, if(hi = lo, 0, least(floor(32 * (x - lo) / (hi - lo)), 31))::int AS bin_no
    FROM ranged)
SELECT feature, bin_no, lo + bin_no * (hi - lo) / 32 AS bin_start, (hi - lo) / 32 AS bin_width,
       {CLASS_COUNTS}
FROM binned GROUP BY feature, bin_no, lo, hi
"""

FEATURE_DRIFT = f"""
WITH weekly AS (
    SELECT feature, x, floor(time_s / 604800)::bigint AS week_no
    FROM {unpivoted(COMPLETE)} WHERE feature <> 'time_s'),
baseline AS (
    SELECT feature, list(x ORDER BY x) AS sorted FROM weekly
    WHERE week_no = (SELECT min(week_no) FROM weekly) GROUP BY feature),
bounds AS (
    SELECT feature, list_distinct(
        list_transform(range(1, 10), lambda j: sorted[(j * len(sorted) + 9) // 10])) AS edges
    FROM baseline),
counts AS (
    SELECT feature, week_no, len(edges) + 1 AS n_bins,
           len(list_filter(edges, lambda edge: edge < x)) AS bin_no, count(*) AS in_bin
    FROM weekly JOIN bounds USING (feature) GROUP BY ALL),
weeks AS (SELECT feature, week_no, n_bins, sum(in_bin)::bigint AS n_rows FROM counts GROUP BY ALL),
shares AS (
    SELECT *, (coalesce(in_bin, 0) + 0.5)::double / (n_rows + 0.5 * n_bins) AS share
    FROM (SELECT *, unnest(range(n_bins)) AS bin_no FROM weeks)
    LEFT JOIN counts USING (feature, week_no, n_bins, bin_no))
SELECT feature, later.week_no, later.n_rows,
       sum((later.share - base.share) * ln(later.share / base.share)) AS psi
FROM shares later JOIN shares base USING (feature, bin_no)
WHERE base.week_no = (SELECT min(week_no) FROM weekly) AND later.week_no > base.week_no
GROUP BY ALL
"""
