"""Tests for token ids, counts, files and packing against the reference tokenizer libraries."""

import collections
import itertools
import json
import math
import re
import struct
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from riskframe.llm import packing, tokenizer
from riskframe.llm.seekable import CorruptFileError, FrameReader
from riskframe.llm.token_counts import CountCache, count_tokens
from riskframe.llm.token_files import TokenStore
from riskframe.llm.tokenizer import TokenizerFile, tokenizer_path
from tests.helpers import setting
from tests.llm import brute_force
from tests.llm.brute_force import token_ids
from tests.llm.corpus import assert_rows, documents, edge_case_rows, random_text

CASED = "byte_bpe_50k.json"
UNCASED = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"

FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0  　﻿.,'-1ßİΣ中🙂́", "  ", " a", " Word"]
FRAGMENTS += [
    "the",
    "'s",
    "'ll",
    "é",
    " İz",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "Ġ",
    "</s>",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map(
    "".join
) | st.text(max_size=9)


@pytest.fixture(scope="module", params=[CASED, UNCASED, PIECES])
def named_file(request, spark):
    return request.param, TokenizerFile(spark, tokenizer_path(request.param))


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(EDGE_CASE_TEXTS, max_size=6))
def test_word_cache_and_normalisation_preserve_token_ids(named_file, texts):
    name, file = named_file
    raw = [text.encode() for text in texts]
    for batch in (raw, list(map(file.normalise, raw))):
        encoded = file.encoder().encode(batch)
        assert [ids.tolist() for ids in encoded] == [
            token_ids(name, text) for text in texts
        ]


def test_word_cache_eviction_preserves_token_ids(named_file, monkeypatch):
    monkeypatch.setattr(tokenizer, "MAX_REMEMBERED_BYTES", 500)
    name, file = named_file
    for text in (random_text(seed, 80) for seed in range(5)):
        assert file.encoder().encode([text.encode()])[0].tolist() == token_ids(
            name, text
        )


@pytest.mark.parametrize("name", [UNCASED, PIECES])
def test_token_counts_match_reference_tokenizer(spark, tmp_path, name):
    counts = count_tokens(
        documents(spark, edge_case_rows()), tokenizer_path(name), str(tmp_path)
    )
    assert_rows(
        counts,
        [
            (i, len((text or "").encode()), len(token_ids(name, text)))
            for i, text in edge_case_rows()
        ],
    )


def test_count_cache_serves_hits_and_deduplicates_misses(spark, tmp_path):
    path = tokenizer_path(UNCASED)
    cache_dir = str(tmp_path / "cache")
    version = TokenizerFile(spark, path).version
    cache = CountCache(spark, cache_dir, version)
    rows = [(1, "A cat"), (2, " a\nCAT "), (2, " a\nCAT "), (3, "a dog")]
    count_tokens(documents(spark, rows), path, cache_dir)
    assert cache.read().count() == 2
    count_tokens(documents(spark, [*rows, (4, "a bird")]), path, cache_dir)
    assert cache.read().count() == 3

    seeded_dir = str(tmp_path / "marked")
    CountCache(spark, seeded_dir, version).append(
        cache.read().selectExpr("digest", "99L AS n_tokens")
    )
    assert_rows(
        count_tokens(documents(spark, rows[:1]), path, seeded_dir), [(1, 5, 99)]
    )

    next_version = tmp_path / "next.json"
    next_version.write_text(json.dumps(json.loads(Path(path).read_bytes()), indent=1))
    assert_rows(
        count_tokens(documents(spark, rows[:1]), str(next_version), seeded_dir),
        [(1, 5, 2)],
    )


def test_token_store_round_trips_all_documents_in_order(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "with space"))
    store.write(
        documents(spark, edge_case_rows()),
        tokenizer_path(UNCASED),
        end_id=2,
        shard_tokens=900,
    )
    # Simulate a partial shard left by a task attempt on a lost executor.
    Path(store.folder, "shards", "00000000-00000000-lost.zst").write_bytes(b"cut short")
    actual = store.read().orderBy("start").collect()

    assert store.manifest().count() > 3
    assert collections.Counter(
        (row.doc_id, bytes(row.ids)) for row in actual
    ) == collections.Counter(
        (doc_id, pack_token_ids([*token_ids(UNCASED, text), 2]))
        for doc_id, text in edge_case_rows()
    )
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == [*sorted(doc_ids[:-3]), None, None, None]
    lengths = [len(row.ids) // 4 for row in actual]
    offsets = itertools.accumulate(lengths, initial=0)
    assert [(row.start, row.n_tokens) for row in actual] == list(zip(offsets, lengths))
    with pytest.raises(FileExistsError):
        store.write(documents(spark, []), tokenizer_path(UNCASED), end_id=2)


def test_duplicate_rows_are_spread_across_write_tasks(spark, tmp_path):
    rows = [*((n, f"text {n}") for n in range(300)), *[(150, "a copy")] * 900]
    store = TokenStore(spark, str(tmp_path))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        store.write(
            documents(spark, rows, partitions=12), tokenizer_path(CASED), end_id=2
        )
    assert (
        max(shard.n_documents for shard in store.manifest().collect()) < len(rows) / 3
    )

    actual = store.read().orderBy("start")
    assert [row.doc_id for row in actual.collect()] == sorted(
        doc_id for doc_id, _ in rows
    )
    expected = [
        (doc_id, pack_token_ids([*token_ids(CASED, text), 2])) for doc_id, text in rows
    ]
    assert_rows(actual.select("doc_id", "ids"), expected)


def test_shard_is_valid_zstandard_and_corruption_is_isolated_to_one_frame(
    spark, tmp_path
):
    rows = [(1, "first"), (2, "second"), (3, "third")]
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, rows), tokenizer_path(CASED), end_id=70_000)
    payloads = [pack_token_ids([*token_ids(CASED, text), 70_000]) for _, text in rows]
    (shard,) = (tmp_path / "shards").iterdir()
    data = shard.read_bytes()
    stream = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True)
    assert stream.read() == b"".join(payloads)
    assert struct.unpack("<IBI", data[-9:]) == (4, 0x80, 0x8F92EAB1)

    # Corrupt the second document's frame by overwriting its token ids.
    shard.write_bytes(data.replace(payloads[1], payloads[0]))
    requested_docs = documents(spark, [(3, ""), (1, ""), (1, ""), (9, "")])
    assert_rows(
        store.read(requested_docs), [(1, 0, 2, payloads[0]), (3, 4, 2, payloads[2])]
    )
    with pytest.raises(PythonException, match="wrong checksum"):
        store.read().collect()
    for truncated in (data[:-1], data[1:], b""):
        with pytest.raises(CorruptFileError):
            FrameReader(pa.BufferReader(truncated))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_decreasing_matches_brute_force(lengths):
    expected = brute_force.first_fit_decreasing(lengths, 20)
    assert packing.first_fit_decreasing(lengths, 20) == expected


def test_each_token_is_packed_once_regardless_of_partitioning(spark):
    rows = [
        *edge_case_rows(),
        *((100 + n, random_text(n, n % 90)) for n in range(400)),
        *[(0, "")] * 2000,
    ]
    config = packing.PackingSettings(
        end_id=1, pad_id=7, sequence_length=200, group_bytes=50_000
    )
    sequences, repartitioned = (
        packing.pack_sequences(
            documents(spark, rows, n_partitions), tokenizer_path(CASED), config
        )
        for n_partitions in (2, 5)
    )
    expected = [
        (doc_id, start, len(ids), pack_token_ids(ids[start : start + 200]))
        for doc_id, text in rows
        for ids in [[*token_ids(CASED, text), 1]]
        for start in range(0, len(ids), 200)
    ]
    pieces = packing.explode_sequence_pieces(sequences)
    assert_rows(pieces.select("doc_id", "start", "doc_tokens", "ids"), expected)

    collected = sorted(sequences.collect())
    assert collected == sorted(repartitioned.collect())
    assert len({row.sequence_id for row in collected}) == len(collected)
    assert sum(row.n_tokens for row in collected) > 0.98 * 200 * len(collected)
    for row in collected:
        offsets = list(
            itertools.accumulate((piece.length for piece in row.pieces), initial=0)
        )
        assert [*(piece.offset for piece in row.pieces), row.n_tokens] == offsets
        padding = 0 if row.n_tokens.bit_count() == 1 else 200 - row.n_tokens
        assert padding >= 0 and row.ids[4 * row.n_tokens :] == pack_token_ids(
            [7] * padding
        )


def test_duplicate_rows_are_spread_across_packing_groups(spark):
    rows = [
        *((n, random_text(n, 20)) for n in range(1000)),
        *[(None, random_text(0, 20))] * 1000,
    ]
    config = packing.PackingSettings(end_id=1, sequence_length=200, group_bytes=40_000)
    sequences = packing.pack_sequences(
        documents(spark, rows), tokenizer_path(CASED), config
    )
    pieces = packing.explode_sequence_pieces(sequences).collect()

    assert collections.Counter(
        (p.doc_id, bytes(p.ids)) for p in pieces
    ) == collections.Counter(
        (doc_id, pack_token_ids([*token_ids(CASED, text), 1])) for doc_id, text in rows
    )
    group_counts = collections.Counter(
        p.sequence_id >> 32 for p in pieces if p.doc_id is None
    )
    assert len(group_counts) > 5 and max(group_counts.values()) < 2 * 1000 / len(
        group_counts
    )


def test_packing_uses_one_shuffle_under_half_the_input_size(spark, capsys):
    rows = [(n, random_text(n, 600)) for n in range(100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    sequences = packing.pack_sequences(
        docs, tokenizer_path(CASED), packing.PackingSettings(1)
    )
    sequences.collect()
    sequences.explain(mode="formatted")
    (kib,) = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=([\d.]+) KiB", capsys.readouterr().out
    )
    assert 1024 * float(kib) < sum(len(text.encode()) for _, text in rows) / 2


def test_text_compression_does_not_change_sequences(spark, monkeypatch):
    rows = [
        (doc_id, text if text is None else text.encode())
        for doc_id, text in edge_case_rows()
    ]
    rows += [(n, random_text(n, 300).encode()[:n]) for n in range(690, 710)]
    rows += [(None, random_text(0, 300).encode())] * 60
    # Synthetic non-UTF-8 texts, one of which is itself a Zstandard frame.
    rows += [(20, b"\xff\xfe broken" * 200), (21, zstandard.compress(b"not the text"))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text binary")
    config = packing.PackingSettings(end_id=1, sequence_length=200, group_bytes=50_000)

    def collect_sequences():
        return sorted(
            packing.pack_sequences(docs, tokenizer_path(CASED), config).collect()
        )

    baseline = collect_sequences()
    for min_bytes in (0, math.inf):
        monkeypatch.setattr(packing, "MIN_COMPRESSED_BYTES", min_bytes)
        assert collect_sequences() == baseline


def test_highly_compressible_texts_are_decompressed_in_bounded_batches():
    texts = [b"%08d" % n * 12_500 for n in range(200)]
    rows = [
        {"group": 0, "doc_id": 1, "text": text, "n_bytes": len(text)} for text in texts
    ]
    (compressed,) = packing._compress_texts([pa.RecordBatch.from_pylist(rows)])
    encoder = Mock(encode=Mock(return_value=[]))
    list(
        packing._tokenize_and_split(
            encoder, packing.PackingSettings(end_id=1), [compressed]
        )
    )
    batches = [call.args[0] for call in encoder.encode.call_args_list]
    assert compressed.nbytes < len(texts[0]) and sum(batches, []) == texts
    assert (
        max(sum(map(len, batch)) for batch in batches) <= tokenizer.TEXT_BYTES_PER_CALL
    )


def test_empty_input_produces_no_counts_tokens_or_sequences(spark, tmp_path):
    empty_df = documents(spark, [])
    path = tokenizer_path(CASED)
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(empty_df, path, end_id=2)
    assert store.read().count() == 0
    assert count_tokens(empty_df, path, str(tmp_path / "cache")).count() == 0
    assert (
        packing.pack_sequences(
            empty_df, path, packing.PackingSettings(end_id=1)
        ).count()
        == 0
    )
