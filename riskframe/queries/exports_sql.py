"""DuckDB SQL equivalents of the queries in ``exports``."""

from riskframe.operators.parsing import PAYMENT_EXPORT
from riskframe.queries.shared_sql import (
    FEATURE_LIST,
    VALIDATED_LINES,
    NUMBER_PATTERN,
    SPLIT_LINES,
    scored,
)
from riskframe.schema import FEATURES

_TYPED_FEATURES = ", ".join(
    f"try_cast(fields[{index}] AS double) AS {name}"
    for index, name in enumerate(FEATURES, start=1)
)

CSV_SCAN = f"""
SELECT line_id, {_TYPED_FEATURES}, try_cast(fields[31] AS int) AS is_fraud
FROM {VALIDATED_LINES} WHERE verdict IN ('ok', 'incomplete')
"""

CSV_REJECTS = f"""
SELECT file_name, verdict, count(*) AS n_lines, min(line_no) AS first_line_no,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share
FROM {VALIDATED_LINES} GROUP BY file_name, verdict
"""

CSV_SCHEMA_INFERENCE = f"""
WITH cells AS (
    SELECT file_name, line_no, unnest(range(1, 32))::int AS column_no, unnest(fields) AS field
    FROM {SPLIT_LINES} WHERE len(fields) = 31),
typed AS (
    SELECT file_name, column_no, count(*) AS n_values,
           count(*) FILTER (NOT regexp_full_match(field, {NUMBER_PATTERN})
                            AND field NOT IN ('NaN', 'Infinity', '-Infinity')) AS n_text,
           bool_and(regexp_full_match(field, '[+-]?[0-9]+')) AS whole,
           bool_and(try_cast(field AS int) IS NOT NULL) AS fits_int,
           bool_and(try_cast(field AS bigint) IS NOT NULL) AS fits_bigint
    FROM cells WHERE line_no > 1 AND field <> '' GROUP BY ALL)
SELECT file_name, column_no, ltrim(field, chr(65279) || '"') AS column_name,
       CASE WHEN n_text > 0 OR n_values IS NULL THEN 'string'
            WHEN whole AND fits_int THEN 'int'
            WHEN whole AND fits_bigint THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       coalesce(n_values, 0) AS n_values, coalesce(n_text, 0) AS n_text
FROM cells LEFT JOIN typed USING (file_name, column_no) WHERE line_no = 1
"""

DATA_EXPLORATION = f"""
WITH typed AS ({CSV_SCAN}),
headers AS (
    SELECT unnest({list(PAYMENT_EXPORT.headers)}) AS subject, unnest(range(31)) AS column_no),
cells AS (
    SELECT unnest(range(31)) AS column_no, unnest([{FEATURE_LIST}, is_fraud]) AS x FROM typed),
summary AS (
    SELECT subject, [count(cells.column_no) - count(x), count(x), avg(x), stddev_samp(x),
                     min(x), max(x)] AS numbers
    FROM headers LEFT JOIN cells ON headers.column_no = cells.column_no GROUP BY subject)
SELECT subject, unnest(['nulls', 'count', 'mean', 'stddev', 'min', 'max']) AS statistic,
       unnest(numbers) AS stat_value FROM summary
UNION ALL SELECT 'table', 'rows', count(*) FROM typed
UNION ALL SELECT 'table', 'columns', 31
UNION ALL SELECT 'table', 'fraud_pct', 100 * count(*) FILTER (is_fraud = 1) / nullif(count(*), 0)
          FROM typed
UNION ALL SELECT 'class=' || coalesce(is_fraud::varchar, 'null'), 'rows', count(*)
          FROM typed GROUP BY is_fraud
"""

CSV_SINK = f"""
SELECT txn_id, merchant_id, received_at, is_fraud, margin, predicted FROM {scored("card_txns")}
"""
