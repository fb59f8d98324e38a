"""Column names and explicit schemas for the input tables.

The operators take feature and label names as arguments; the names here are their defaults.
"""

FEATURES = ("time_s", *(f"v{number}" for number in range(1, 29)), "amount")
LABEL = "is_fraud"

# Columns that identify a payment and must never be used as features.
IDENTIFIERS = ("txn_id", "merchant_id", "received_at")

# A payment can be delivered more than once. Rows that share this key are exact duplicates.
DELIVERY_KEY = ("txn_id", "received_at")

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY

PAYMENTS_SCHEMA = ", ".join(
    [
        "txn_id bigint, merchant_id bigint, received_at timestamp_ntz",
        *(f"{feature} double" for feature in FEATURES),
        f"{LABEL} int",
    ]
)
LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line_text string"
LABEL_UPDATES_SCHEMA = "update_id bigint, txn_id bigint, reported_at timestamp_ntz, is_fraud int, note string"
RUN_CLUSTERS_SCHEMA = (
    "run_id bigint, prediction int, normal bigint, fraud bigint, total bigint, "
    "fraud_rate_pct double"
)
RUN_CONFUSIONS_SCHEMA = (
    "run_id bigint, detector string, actual int, predicted double, n_rows bigint"
)
RUN_METRICS_SCHEMA = (
    "run_id bigint, detector string, metric string, metric_value double"
)
