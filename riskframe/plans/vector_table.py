"""Store payments as feature vectors, quarantining the rows that would make a detector fail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from riskframe.operators.features import assemble_vector, select_features
from riskframe.schema import IDENTIFIERS, LABEL
from riskframe.sources.folders import replace_table


def write_vector_table(
    df: DataFrame, target: str, label: str = LABEL, id_cols: Sequence[str] = IDENTIFIERS
) -> DataFrame:
    """Assemble all columns except the label and ``id_cols`` into ``features``; return all rows.

    A single pass writes two partitions under ``target``: ``section=vectors`` for complete rows, and
    ``section=quarantine`` for the rest, with ``first_bad`` naming the first invalid column.
    """
    features = select_features(df, label, id_cols).columns
    section = when(col("n_bad") == 0, "vectors").otherwise("quarantine")
    assembled_df = (
        assemble_vector(df, features).drop(*features).withColumn("section", section)
    )
    replace_table(assembled_df, target, partition_by=["section"])
    return df.sparkSession.read.schema(assembled_df.schema).parquet(target)
