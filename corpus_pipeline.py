"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous
stage. The first four preserve the input columns. Handling of nulls, empty texts and duplicate rows
is determined by each stage's underlying operator.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from riskframe.frames import spread
from riskframe.llm import decontamination, line_chunks, quality, queries, simhash
from riskframe.llm.documents import stored
from riskframe.sources.folders import scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or rejected by a model fitted on ``labels``."""
    model = queries.fit_quality_model_from_labels(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return quality.drop_rejected(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus and recompute ``n_chars`` if present."""
    cleaned = line_chunks.remove_repeated_chunks(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a ``benchmark`` item."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a sequence."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *early_stages, (clean_stage_name, clean), (_, pack) = STAGES
    with scratch_folder(spark, "corpus") as scratch_dir:
        for name, stage in early_stages:
            docs = stored(stage(spark, spread(docs), sf_dir), name, scratch_dir)
        docs = stored(clean(spark, spread(docs), sf_dir), clean_stage_name)
    return pack(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line and write its result."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
