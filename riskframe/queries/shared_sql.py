"""DuckDB SQL fragments shared by the reference queries in the other ``*_sql`` modules.

The reference queries define each query's expected output and favour clarity over scalability. They
never run on Spark; the tests run them on small tables and compare the results with Spark's.
"""

from riskframe.schema import FEATURES

FEATURE_LIST = ", ".join(FEATURES)
FEATURE_NAMES = str(list(FEATURES))
ALL_FINITE = (
    "coalesce(" + " AND ".join(f"isfinite({name})" for name in FEATURES) + ", false)"
)

COMPLETE = f"(SELECT * FROM card_txns WHERE {ALL_FINITE})"
LABELLED = f"(SELECT * FROM {COMPLETE} WHERE is_fraud IN (0, 1))"
FEATURE_TABLE = f"""(
    SELECT unnest({FEATURE_NAMES}) AS feature, unnest(range({len(FEATURES)}))::int AS feature_no)"""

BUCKET_NO = "(('0x' || md5('1:' || txn_id)[:8])::bigint % 100)::int"
SPLIT_EXPR = f"if({BUCKET_NO} >= 80, 'test', 'train')"

CLASS_COUNTS = (
    "count(*) FILTER (is_fraud = 0) AS normal, count(*) FILTER (is_fraud = 1) AS fraud"
)


def ratio(numerator: str, denominator: str) -> str:
    """Build a SQL division that returns 0 when the denominator is zero."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def confusion_counts_sql(flag_condition: str = "predicted = 1") -> str:
    """Build the SQL aggregates for the confusion counts tp, fp, tn and fn."""
    return f"""
        count(*) FILTER (({flag_condition}) AND is_fraud = 1) AS tp,
        count(*) FILTER (({flag_condition}) AND is_fraud = 0) AS fp,
        count(*) FILTER (NOT ({flag_condition}) AND is_fraud = 0) AS tn,
        count(*) FILTER (NOT ({flag_condition}) AND is_fraud = 1) AS fn"""


F1 = ratio("2 * tp", "2 * tp + fp + fn")
RATES = f"""
    {ratio("tp", "tp + fp")} AS precision, {ratio("tp", "tp + fn")} AS recall, {F1} AS f1"""


def unpivoted(relation: str) -> str:
    """Build SQL that unpivots the features into rows with their name, index and value x."""
    return f"(SELECT *, [{FEATURE_LIST}][feature_no + 1] AS x FROM {relation}, {FEATURE_TABLE})"


def scored(relation: str, models: str = "model_name = 'live'") -> str:
    """Build SQL that scores each row per selected SVM, adding model_name, margin and predicted."""
    terms = " + ".join(
        f"weights[{idx}] * {name} / deviations[{idx}]"
        for idx, name in enumerate(FEATURES, start=1)
    )
    return f"""(
        SELECT payments.*, model_name,
               CASE WHEN {ALL_FINITE} THEN intercept + ({terms}) END AS margin,
               (margin > 0.5)::int AS predicted
        FROM {relation} payments, svm_models WHERE {models})"""


def assigned(relation: str, models: str = "model_name = 'k09'") -> str:
    """Build SQL that adds model_name, cluster_id and distance for each selected k-means model."""
    scaled_features = ", ".join(
        f"coalesce({name}, 0) / deviations[{idx}]"
        for idx, name in enumerate(FEATURES, start=1)
    )
    return f"""(
        SELECT * EXCLUDE (gaps), list_min(gaps) AS distance,
               (list_position(gaps, list_min(gaps)) - 1)::int AS cluster_id
        FROM (
            SELECT * EXCLUDE (point, centres), CASE WHEN {ALL_FINITE} THEN
                list_transform(centres, lambda centre: list_distance(centre, point)) END AS gaps
            FROM (
                SELECT payments.*, model_name, centres, [{scaled_features}] AS point
                FROM {relation} payments, kmeans_models WHERE {models})))"""


def risk_table(relation: str, models: str = "model_name = 'k09'") -> str:
    """Build SQL for the class counts and fraud rate per selected k-means model and cluster."""
    return f"""(
        SELECT model_name, cluster_id, {CLASS_COUNTS}, normal + fraud AS total,
               {ratio("100 * fraud", "total")} AS fraud_rate_pct
        FROM {assigned(relation, models)} GROUP BY model_name, cluster_id)"""


LATEST_DELIVERIES = """(
    SELECT * FROM card_txns
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC) = 1)"""

NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
SPLIT_LINES = """(
    SELECT *, list_transform(
        string_split(line_text, ','), lambda piece: trim(piece, ' "' || chr(13))) AS fields
    FROM txn_csv)"""
VALIDATED_LINES = f"""(
    SELECT *, CASE
        WHEN fields = [''] THEN 'blank'
        WHEN len(fields) <> 31 THEN 'field_count'
        WHEN len(list_filter(fields[:30], lambda field: field <> '' AND NOT (
            regexp_full_match(field, {NUMBER_PATTERN})
            AND coalesce(isfinite(try_cast(field AS double)), false)))) > 0 THEN 'bad_number'
        WHEN fields[31] NOT IN ('', '0', '1') THEN 'bad_label'
        WHEN list_contains(fields, '') THEN 'incomplete'
        ELSE 'ok' END AS verdict
    FROM {SPLIT_LINES} WHERE line_no > 1)"""
