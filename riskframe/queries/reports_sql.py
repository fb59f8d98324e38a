"""DuckDB reference SQL for the queries in ``reports``."""

_COMPARISON_METRICS = """(
    SELECT * FROM run_metrics WHERE metric IN ('Accuracy', 'Precision', 'Recall', 'F1_Score'))"""

RANK_CLUSTERS = """
SELECT * RENAME (prediction AS cluster_id),
       row_number() OVER (
           PARTITION BY run_id ORDER BY fraud_rate_pct DESC, prediction)::int AS rate_place,
       row_number() OVER (PARTITION BY run_id ORDER BY fraud DESC, prediction)::int AS cases_place
FROM run_clusters
"""

LABEL_CONFUSION = """
SELECT run_id, detector, if(predicted = 1, 'Fraud', 'Normal') AS category,
       if(actual = 1, 'Fraud', 'Normal') AS series, n_rows::double AS mark_value,
       format('{:,}', n_rows) AS caption
FROM run_confusions
"""

COMPARE_MODELS = f"""
SELECT run_id, metric, max(metric_value) FILTER (detector = 'KMeans') AS kmeans,
       max(metric_value) FILTER (detector = 'SVM') AS svm, svm - kmeans AS gap,
       CASE sign(gap) WHEN 1 THEN 'SVM' WHEN -1 THEN 'KMeans' WHEN 0 THEN 'tie' END AS winner
FROM {_COMPARISON_METRICS} GROUP BY run_id, metric
"""

COMPARISON_LONG = f"""
SELECT run_id, metric AS category, detector AS series, metric_value AS mark_value,
       metric_value::varchar::decimal(38, 20)::decimal(38, 3)::varchar AS caption
FROM {_COMPARISON_METRICS}
"""
