"""Tests for shared text utilities: spans, broadcast and batch limits, and code serialization."""

import subprocess
import sys

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskframe.llm import documents, line_chunks, simhash, substrings
from riskframe.llm.texts import Texts, pieces
from tests.helpers import setting
from tests.llm import brute_force, corpus


def test_adjacent_and_nested_spans_are_merged_and_removed(spark):
    rows = [(1, 6, 8), (1, 0, 4), (1, 1, 2), (1, 4, 5), (1, 6, 8), (2, 2, 3)]
    spans_df = documents.merge_spans(
        spark.createDataFrame(rows, "key long, start long, end long")
    )
    remaining = documents.remove_spans(lit("0é345678"), col("spans"))
    corpus.assert_rows(
        spans_df.select(
            "key", F.size("spans"), documents.total_length("spans"), remaining
        ),
        [(1, 2, 7, b"58"), (2, 1, 1, b"0\xc3345678")],
    )


def test_exceeding_broadcast_limit_skips_broadcast_with_same_results(
    spark, monkeypatch, capsys
):
    docs_df = corpus.documents(
        spark, [row for row in corpus.edge_case_rows() if row[0] != 11]
    )
    for operator in (
        line_chunks.deduplicate_lines,
        simhash.drop_near_duplicates,
        substrings.remove_repeats,
    ):
        expected = operator(docs_df).collect()
        with (
            monkeypatch.context() as patch,
            setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        ):
            for module in (documents, simhash):
                patch.setattr(module, "MAX_BROADCAST_KEYS", 0)
            patch.setattr(documents, "MAX_BROADCAST_SPANS", 0)
            result_df = operator(docs_df)
            corpus.assert_rows(result_df, expected)
            result_df.explain()
        assert "Broadcast" not in capsys.readouterr().out


def test_explicit_arrow_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    config_key = documents.BATCH_BYTES_SETTING
    documents.configure_arrow_batch_size(session)
    assert session.conf.get(config_key) == str(documents.BATCH_BYTES)
    session.conf.set(config_key, "1m")
    documents.configure_arrow_batch_size(session)
    assert session.conf.get(config_key) == "1m"


def test_batch_slices_respect_byte_limit_and_isolate_oversized_text():
    batch = pa.record_batch({"text": [bytes(size) for size in (4, 6, 1, 50, 0, 0)]})
    assert [len(rows) for rows in pieces([batch, batch[:0]], max_bytes=10)] == [
        2,
        1,
        1,
        2,
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaab\x00é \n", max_size=40), min_size=1, max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Texts([text.encode() for text in texts]).tokens()
    expected = [word.encode() for text in texts for word in brute_force.words(text)]
    assert words.strings().to_pylist() == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; print(len(pickle.load(sys.stdin.buffer)([b'a b c']).tokens()))"
    command = [sys.executable, "-E", "-c", script]
    stdout = subprocess.check_output(
        command, input=cloudpickle.dumps(Texts), cwd=tmp_path
    )
    assert stdout.strip() == b"3"
