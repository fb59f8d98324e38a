"""Small test datasets. All payments, label updates and malformed lines are synthetic."""

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.operators.parsing import PAYMENT_EXPORT
from riskframe.schema import FEATURES

FIRST_MONDAY = datetime.datetime(2025, 3, 3)
HEADER = ",".join(PAYMENT_EXPORT.headers)

LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TEXT = pa.string()
TIME = pa.timestamp("us")
VECTOR = pa.list_(DOUBLE)
COLUMNS = {
    "card_txns": {
        "txn_id": LONG,
        "merchant_id": LONG,
        "received_at": TIME,
        **dict.fromkeys(FEATURES, DOUBLE),
        "is_fraud": INT,
    },
    "txn_csv": {"line_id": LONG, "file_name": TEXT, "line_no": LONG, "line_text": TEXT},
    "label_updates": {
        "update_id": LONG,
        "txn_id": LONG,
        "reported_at": TIME,
        "is_fraud": INT,
        "note": TEXT,
    },
    "kmeans_models": {
        "model_name": TEXT,
        "k": INT,
        "deviations": VECTOR,
        "centres": pa.list_(VECTOR),
    },
    "svm_models": {
        "model_name": TEXT,
        "deviations": VECTOR,
        "weights": VECTOR,
        "intercept": DOUBLE,
    },
    "run_clusters": {
        "run_id": LONG,
        "prediction": INT,
        "normal": LONG,
        "fraud": LONG,
        "total": LONG,
        "fraud_rate_pct": DOUBLE,
    },
    "run_confusions": {
        "run_id": LONG,
        "detector": TEXT,
        "actual": INT,
        "predicted": DOUBLE,
        "n_rows": LONG,
    },
    "run_metrics": {
        "run_id": LONG,
        "detector": TEXT,
        "metric": TEXT,
        "metric_value": DOUBLE,
    },
}

# Powers of two, so that distances, margins and ties are exact in floating point.
FEATURE_STDDEVS = [2.0**22, *[1.0] * 28, 64.0]


def make_arrow_table(table_name, rows):
    """Build an Arrow table with the named table's schema from dicts or tuples in column order."""
    columns = COLUMNS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))


def write_table(path, table_name, rows):
    """Write rows to a Parquet file with the named table's schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)


def write_data_dir(folder, tables):
    """Write all tables to a data directory; those missing from ``tables`` are written empty."""
    for table_name in COLUMNS:
        write_table(
            f"{folder}/{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def make_feature_vector(**values):
    """Build a vector of all thirty features, each defaulting to 0."""
    return [float(values.get(feature, 0)) for feature in FEATURES]


def make_payment(txn_id, days=0.0, is_fraud=0, merchant_id=1, **features):
    """Build a payment received ``days`` after FIRST_MONDAY. Features default to 0."""
    return {
        "txn_id": txn_id,
        "merchant_id": merchant_id,
        "received_at": FIRST_MONDAY + datetime.timedelta(days=days),
        **dict.fromkeys(FEATURES, 0.0),
        **features,
        "is_fraud": is_fraud,
    }


def verdict(update_id, txn_id, days, is_fraud, microseconds=0):
    """Build a label update reported ``days`` after FIRST_MONDAY; None gives a null timestamp."""
    delay = (
        None
        if days is None
        else datetime.timedelta(days=days, microseconds=microseconds)
    )
    return (
        update_id,
        txn_id,
        None if delay is None else FIRST_MONDAY + delay,
        is_fraud,
        "geprüft",
    )


def line(first="1", second="2", label="0"):
    """Build a CSV export line with the given first two fields and label."""
    return ",".join([first, second, *["0.5"] * 28, label])


def make_model_tables():
    """Build k-means models with duplicate and unused centres, and SVMs with tied and constant margins."""
    left = make_feature_vector(v1=-1)
    right = make_feature_vector(v1=1)
    far = make_feature_vector(v1=8, v2=-8)
    centres_by_model = {
        "k02": [make_feature_vector(), make_feature_vector()],
        "k03": [left, right, far],
        "k04": [far, right, left, make_feature_vector(v9=500)],
        "k09": [
            left,
            right,
            right,
            far,
            make_feature_vector(v3=2),
            make_feature_vector(v9=500),
            make_feature_vector(v4=40),
        ],
    }
    weights = make_feature_vector(v1=0.25, v2=-0.125, v3=0.125)
    return {
        "kmeans_models": [
            (name, len(centres), FEATURE_STDDEVS, centres)
            for name, centres in centres_by_model.items()
        ],
        "svm_models": [
            ("live", FEATURE_STDDEVS, weights, 0.0),
            ("it's inverted", FEATURE_STDDEVS, [-weight for weight in weights], 0.25),
            ("flat", FEATURE_STDDEVS, make_feature_vector(), 0.5),
        ],
    }


def make_edge_case_tables():
    """Build all tables, covering the dirty data and ties that the jobs must handle."""
    rng = random.Random(7)
    return {
        **make_model_tables(),
        **_edge_case_runs(),
        "card_txns": _edge_case_payments(rng),
        "label_updates": _edge_case_label_updates(rng),
        "txn_csv": _edge_case_csv_lines(rng),
    }


def _random_payment(rng, txn_id):
    is_fraud = rng.random() < 0.2
    shift = 8 if rng.random() < (0.6 if is_fraud else 0.03) else 0
    day = rng.choice([-2, 0, 1, 3, 6, 7, 9, 15, 16, 17, 29])
    return make_payment(
        txn_id,
        days=day + rng.random() * 2,
        is_fraud=rng.choice([int(is_fraud)] * 15 + [None, -1]),
        merchant_id=rng.choice([1, 1, 1, 2, 3, None, 100 + txn_id]),
        time_s=day * 86400.0 + rng.choice([0, 3584, 3600, 43200]),
        v1=rng.randint(-2, 2) + float(shift),
        v2=rng.randint(-2, 2) - float(shift),
        v3=float(rng.randint(0, 2)),
        amount=rng.choice([0.0, 1.0, 1.0, 32.0]),
    )


def _edge_case_payments(rng):
    rows = [_random_payment(rng, txn_id) for txn_id in range(240)]
    redeliveries = [_random_payment(rng, txn_id) for txn_id in range(0, 60, 3)]
    incomplete_rows = [
        make_payment(3, days=40, v1=9.0, v7=math.nan),
        make_payment(300, v1=None, is_fraud=1),
        make_payment(301, days=50, time_s=math.inf, amount=-math.inf),
        make_payment(302, days=2, **dict.fromkeys(FEATURES)),
    ]
    boundary_rows = [
        make_payment(303, days=2, v4=40.0, is_fraud=None),
        make_payment(304, days=3, v1=2.0, v2=-0.0, is_fraud=1),
        make_payment(
            -(2**63), days=6.1, v1=9.0, time_s=1296000.0, merchant_id=2**63 - 1
        ),
        make_payment(305, days=7, v1=9.0, v2=-8.0, time_s=1296000.0, is_fraud=1),
    ]
    rows += redeliveries + incomplete_rows + boundary_rows * 2 + [rows[5]] * 130
    rng.shuffle(rows)
    constant_feature = {"v5": 0.125}
    return [row if row["v5"] is None else row | constant_feature for row in rows]


def _edge_case_label_updates(rng):
    rows = [
        verdict(
            update_id, rng.randrange(120), rng.choice([None, 5, 12, 12.5, 30]), label
        )
        for update_id, label in enumerate(rng.choices([0, 1, 1, None, 2], k=150))
    ]
    boundary_updates = [
        verdict(200, 305, 7, 1, microseconds=-1),
        verdict(201, 305, 7, 0),
        verdict(202, 305, 7, 1, microseconds=1_999_999),
        verdict(203, 305, 21, 1),
        verdict(204, 305, 21, 0, microseconds=1),
        verdict(205, -(2**63), 8, 1),
    ]
    unmatched_updates = [verdict(300, 9999, 60, 1), verdict(301, 9998, None, None)]
    return rows + rows[:20] + boundary_updates + unmatched_updates * 2


def _edge_case_csv_lines(rng):
    def make_valid_lines(count):
        payments = (_random_payment(rng, 0) for _ in range(count))
        return [
            ",".join(
                [
                    *(repr(row[name]) for name in FEATURES),
                    str(int(row["is_fraud"] == 1)),
                ]
            )
            for row in payments
        ]

    numeric_edge_cases = [
        "+1.",
        ".5",
        "-1E-2",
        ' "7" ',
        "",
        '""',
        "1e999",
        "NaN",
        "-Infinity",
    ]
    numeric_edge_cases += [
        "1d",
        "0x1",
        "1 2",
        '1"2',
        "−1",
        "€5",
        "٣",
        ".",
        "1e",
        "\t1",
        "1_0",
    ]
    label_edge_cases = ['"1"\r', "", " ", "2", "1.0", "-0", "yes", "1e999", "0 1"]
    dirty_lines = [
        *(line(second=field) for field in numeric_edge_cases),
        *(line(label=label) for label in label_edge_cases),
        *(
            line(first, second, "2")
            for first, second in (("", "x"), ("1e999", "1"), ("", "1"))
        ),
        *("", "\r", ' "" ', ",", "1;2;3", line() + ",", line() * 200, HEADER, "," * 30),
    ]
    quoted_header = ",".join(f'"{name}"' for name in PAYMENT_EXPORT.headers)
    files = {
        "plain.csv": [HEADER, *make_valid_lines(150), *[line()] * 3],
        "dirty.csv": [f"\ufeff{quoted_header}\r", *dirty_lines, *make_valid_lines(20)],
        "whole.csv": [HEADER, line("-2147483648", "2147483648"), line("+007", "1", "")],
        "huge.csv": [HEADER, line("9223372036854775808", "", "1")],
        "header_only.csv": [HEADER],
    }
    numbered_lines = [
        (file_name, line_no, text)
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    rng.shuffle(numbered_lines)
    return [(line_id, *row) for line_id, row in enumerate(numbered_lines)]


def _edge_case_runs():
    return {
        "run_clusters": [
            (1, 10, 399, 1, 400, 0.25),
            (1, 2, 399, 1, 400, 0.25),
            (1, 0, 5, 0, 5, 0.0),
            (2, 0, 0, 1234567, 1234567, 100.0),
            (2, 1, 1977, 23, 2000, 1.15),
        ],
        "run_confusions": [
            (1, "KMeans", 0, 0.0, 1234567890123),
            (1, "KMeans", 1, 0.0, 999),
            (3, "SVM", 1, 1.0, 1000),
        ],
        "run_metrics": [
            (1, "KMeans", "Recall", 0.0625),
            (1, "SVM", "Recall", 0.0625),
            (1, "SVM", "Accuracy", 0.9995),
            (1, "KMeans", "Accuracy", 1.0),
            (1, "KMeans", "Precision", 1e-7),
            (1, "SVM", "Precision", 0.1235),
            (1, "SVM", "TP", 12.0),
            (3, "SVM", "F1_Score", 0.5),
            *(
                (3, "SVM", name, 0.5)
                for name in ("recall", " Recall", "Recall\n", 'a,"b"', "")
            ),
        ],
    }
