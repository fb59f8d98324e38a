"""Test the built-in text queries on the sample corpus against SQL and Python references."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskframe.llm import queries, queries_sql
from riskframe.llm.__main__ import main
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.brute_force import token_ids
from tests.llm.corpus import assert_rows, read_rows


def assert_matches_sql(result, sql, data_dir):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        expected = pa.table(conn.sql(sql))
    assert_same_rows(result.select(expected.column_names), expected)


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_near_duplicates(spark, small_dir):
    expected = brute_force.near_duplicates(read_rows(small_dir))
    assert_rows(queries.near_duplicates(spark, small_dir), expected)


def test_contamination(spark, small_dir):
    result = queries.contamination(spark, small_dir).toArrow()
    assert_matches_sql(result, queries_sql.CONTAMINATION, small_dir)
    assert any(result["contaminated"].to_pylist())


@pytest.mark.parametrize("broadcast_rows", [0, queries.MAX_BROADCAST_ROWS])
def test_quality_verdicts_match_labels(spark, small_dir, monkeypatch, broadcast_rows):
    monkeypatch.setattr(queries, "MAX_BROADCAST_ROWS", broadcast_rows)
    result = queries.quality_verdicts(spark, small_dir).toArrow()
    assert_matches_sql(result, queries_sql.QUALITY_COUNTS, small_dir)
    labelled = result.to_pandas().merge(
        pq.read_table(f"{small_dir}/labels.parquet").to_pandas()
    )
    assert (labelled.kept == ((labelled.quality == 1) & ~labelled.base_failed)).all()


def test_deduplicated_lines_empties_duplicates_and_preserves_distinct_lines(
    spark, small_dir
):
    texts = dict(read_rows(small_dir))
    cleaned_texts = dict(
        row[:2] for row in queries.deduplicated_lines(spark, small_dir).collect()
    )
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    duplicate_ids = [
        i
        for i, text in texts.items()
        if first_id_by_text[text] != i and "\n" in text.strip()
    ]
    assert duplicate_ids and {cleaned_texts[doc_id] for doc_id in duplicate_ids} == {""}
    lines_before, lines_after = (
        "\n".join(docs.values()).split("\n") for docs in (texts, cleaned_texts)
    )
    assert {"", *lines_before} == {"", *lines_after}


def test_language_scores_beat_unigram_baseline_on_held_out_texts(spark, sample_dir):
    result = queries.language_scores(spark, sample_dir).toArrow()
    assert_matches_sql(result, queries_sql.WORD_COUNT_SCORES, sample_dir)
    held_out = result.to_pandas().query("held_out")
    assert (held_out.score > held_out.base_score).mean() > 0.95


def test_removed_repeats(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining in brute_force.remove_repeated_spans(
            read_rows(small_dir), 400
        )
    ]
    assert_rows(queries.removed_repeats(spark, small_dir), expected)


def test_stored_tokens(spark, small_dir):
    expected, start = [], 0
    for doc_id, text in sorted(read_rows(small_dir)):
        ids = [*token_ids(queries.WORD_TOKENIZER, text), 2]
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert_rows(queries.stored_tokens(spark, small_dir), expected)


def test_packed_pieces(spark, small_dir):
    expected = [
        (doc_id, start, len(piece), checksum(piece), len(ids))
        for doc_id, text in read_rows(small_dir)
        for ids in [[*token_ids(queries.BYTE_TOKENIZER, text), 1]]
        for start in range(0, len(ids), 2048)
        for piece in [ids[start : start + 2048]]
    ]
    pieces_df = queries.packed_pieces(spark, small_dir)
    assert_rows(pieces_df.drop("sequence_id", "offset"), expected)
    sequence_lengths = pieces_df.toPandas().groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 2048 and sequence_lengths.mean() > 0.98 * 2048


def test_token_counts(spark, small_dir):
    expected = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 2048)
        for doc_id, text in read_rows(small_dir)
        for ids in [token_ids(queries.WORD_TOKENIZER, text)]
    ]
    assert_rows(queries.token_counts(spark, small_dir), expected)


def test_cli_writes_output_and_persists_cache(spark, small_dir, tmp_path):
    main(["chat_examples", small_dir, f"{tmp_path}/chats"])
    assert (
        pq.read_table(tmp_path / "chats").to_pandas().text.str.startswith("<s>").all()
    )
    main(
        [
            "token_counts",
            small_dir,
            f"{tmp_path}/counts",
            "--cache",
            f"{tmp_path}/cache",
        ]
    )
    assert pq.read_table(tmp_path / "counts").num_rows == len(read_rows(small_dir))
    assert list((tmp_path / "cache").glob("tokenizer-*/*/_SUCCESS"))
