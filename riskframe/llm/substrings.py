"""Remove all long duplicate substrings from a corpus, using one suffix array per shard.

A window is a byte substring of the minimum length. Sharding is content-based, so each window only
has to be looked up in a few shards:

1. Runs of windows are assigned an anchor shared by identical windows. A run with a unique anchor
   cannot contain duplicates. The rest are partitioned by anchor into shards of bounded size.
2. Each shard builds its suffix array and longest common prefix (LCP) array. A window is a duplicate
   if its LCP with an adjacent suffix covers its full length.
3. A hot anchor, or one at a shard boundary, spans several shards. Those shards keep that part of
   their suffix arrays and are merged: a window that is unique within its shard is looked up in
   another by binary search. Lookups are routed by digest to avoid unnecessary searches.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    inline,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskframe.llm import documents, shard_routes, suffix_array
from riskframe.llm.anchors import RUNS_SCHEMA, anchor_runs
from riskframe.llm.documents import broadcast_if_few_spans, stored
from riskframe.llm.texts import (
    Texts,
    mark_run_starts,
    lengths_to_offsets,
    pieces,
    concat_ranges,
)
from riskframe.sources.folders import scratch_folder

# A shard emits three kinds of row: a duplicate span; a partial suffix array and window digests for
# the anchors it shares with other shards; and an unresolved run that needs a cross-shard check.
REPEAT, INDEX, OPEN_RUN = range(3)
FINDINGS_SCHEMA = pa.schema(
    {
        "kind": pa.int64(),
        "shard": pa.int64(),
        "run": pa.int64(),
        "key": pa.struct([("doc_id", pa.int64()), ("text_hash", pa.int64())]),
        "start": pa.int64(),
        "end": pa.int64(),
        "text": pa.binary(),
        "suffixes": pa.binary(),
        "windows": pa.binary(),
    }
)


@dataclass(frozen=True)
class RepeatSettings:
    """Minimum length of a duplicate to remove, and the number of bytes per suffix array."""

    min_bytes: int = 400
    shard_bytes: int = 1 << 18

    def __post_init__(self) -> None:
        max_shard_bytes = max(2 * self.shard_bytes, 3 * self.min_bytes)
        if self.min_bytes < 1 or max_shard_bytes > suffix_array.MAX_SYMBOLS:
            raise ValueError(
                f"{self} does not give shards that a suffix array can cover"
            )


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed byte ``spans`` and ``kept`` bytes.

    A byte is removed if it lies in a window that also occurs at another position, in the same
    document or a different one. All occurrences are removed, including the first. Windows never
    cross documents and are matched against the original input. A span boundary may split a
    multi-byte character, so ``kept`` is binary.

    Null and empty texts keep 0 bytes. Rows with null ids are preserved. So are duplicate rows,
    which match each other like any other copies.
    """
    texts = documents.select_texts_with_key(docs)
    with scratch_folder(docs.sparkSession, "substrings") as scratch:
        runs = _find_candidate_runs(texts, settings, scratch)
        partitioned = runs.repartition("anchor", "salt").sortWithinPartitions("anchor")
        sort_shards = partial(_sort_shards, settings)
        schema = from_arrow_schema(FINDINGS_SCHEMA)
        findings = stored(
            partitioned.mapInArrow(sort_shards, schema), "findings", scratch
        )
        duplicate_spans = _filter_by_kind(findings, REPEAT).union(
            _merge_shards(findings, settings, scratch)
        )
        spans_to_remove = stored(documents.merge_spans(duplicate_spans), "repeats")
    return texts.join(broadcast_if_few_spans(spans_to_remove), "key", "left").select(
        "key.doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        documents.remove_spans(col("text"), col("spans")).alias("kept"),
    )


def _find_candidate_runs(
    texts: DataFrame, settings: RepeatSettings, scratch: str
) -> DataFrame:
    """Return runs whose anchor repeats, with their bytes and a salt that splits hot anchors."""
    runs = texts.mapInArrow(partial(anchor_runs, settings.min_bytes), RUNS_SCHEMA)
    runs = stored(runs, "runs", scratch)
    n_salts = ceil(F.sum(col("end") - col("start")) / settings.shard_bytes).alias(
        "n_salts"
    )
    anchors = (
        runs.groupBy("anchor").agg(F.sum("n_places").alias("n"), n_salts).where("n > 1")
    )
    candidates = (
        runs.join(stored(anchors, "anchors", scratch), "anchor")
        .groupBy("key")
        .agg(collect_set(struct("start", "end", "anchor", "n_salts")).alias("spans"))
    )
    salt = pmod(xxhash64("key", "start", spark_partition_id()), col("n_salts"))
    return (
        texts.join(candidates, "key")
        .select("key", inline(documents.span_contents(col("text"), col("spans"))))
        .select("key", "span.start", "span.anchor", "span.n_salts", "text")
        .withColumn("salt", salt)
    )


def _merge_shards(
    findings: DataFrame, settings: RepeatSettings, scratch: str
) -> DataFrame:
    """Look up each unresolved run in the shards that may contain one of its windows."""
    shard_indexes = _filter_by_kind(findings, INDEX)
    unresolved_runs = _filter_by_kind(findings, OPEN_RUN)
    routes = stored(shard_routes.routes(shard_indexes), "routes", scratch)
    probe_runs = unresolved_runs.join(routes, ["shard", "run"]).withColumn(
        "shard", col("target")
    )
    search_input = shard_indexes.unionByName(probe_runs.drop("target")).drop("windows")
    partitioned = search_input.repartition("shard").sortWithinPartitions(
        "shard", "kind"
    )
    return partitioned.mapInArrow(
        partial(_search_shards, settings.min_bytes), findings.schema
    )


def _filter_by_kind(findings: DataFrame, kind: int) -> DataFrame:
    return findings.where(col("kind") == kind)


class _Shard:
    """A batch of runs and their windows in text order, compared using a suffix array."""

    def __init__(self, runs: pa.RecordBatch, length: int) -> None:
        self.runs = runs
        self.length = length
        self.texts = Texts.of(runs)
        self.counts = np.diff(self.texts.offsets) - length
        self.places = concat_ranges(self.texts.offsets[:-1], self.counts)
        self.owners = np.repeat(np.arange(len(runs)), self.counts)

    def sort(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's rank and whether it matches the previous and the next suffix."""
        offsets = self.texts.offsets
        n_runs = len(self.runs)
        # End each run with a unique sentinel so that matches cannot extend into the next run.
        symbols = self.texts.bytes.astype(np.int32) + n_runs
        symbols[offsets[1:] - 1] = np.arange(n_runs)
        sorted_suffixes, ranks = suffix_array.build_suffix_array(symbols)
        lcp = suffix_array.build_lcp_array(
            symbols, sorted_suffixes, ranks, offsets[:-1], self.counts
        )
        matches_previous = np.append(lcp >= self.length, False)
        ranks = ranks[self.places]
        return ranks, matches_previous[ranks], matches_previous[ranks + 1]

    def repeats(self, is_duplicate: np.ndarray) -> pa.RecordBatch:
        """Return the document spans covered by duplicate windows."""
        positions = self.places[is_duplicate]
        run_ids = self.owners[is_duplicate]
        first_indices = np.flatnonzero(
            mark_run_starts(positions - np.arange(len(positions)))
        )
        run_ids = run_ids[first_indices]
        start = (
            positions[first_indices]
            - self.texts.offsets[run_ids]
            + self.runs["start"].to_numpy()[run_ids]
        )
        end = start + np.diff(first_indices, append=len(positions)) + self.length - 1
        return _build_findings_batch(
            REPEAT, key=self.runs["key"].take(run_ids), start=start, end=end
        )

    def index(
        self,
        shard_id: int,
        is_shared_run: np.ndarray,
        window_indices: np.ndarray,
        is_duplicate: np.ndarray,
    ) -> pa.RecordBatch:
        """Build an index row from the text of the shared runs and the given sorted windows.

        The row includes the suffix array and the digests of those windows.
        """
        data = self.texts.data
        sizes = np.diff(self.texts.offsets)
        positions = self.places[window_indices]
        run_ids = self.owners[window_indices]
        windows = (data[offset : offset + self.length] for offset in positions.tolist())
        entry_run_ids = np.where(
            is_duplicate[window_indices], shard_routes.KNOWN_DUPLICATE, run_ids
        )
        return _build_findings_batch(
            INDEX,
            shard=[shard_id],
            text=[self.texts.bytes[np.repeat(is_shared_run, sizes)].tobytes()],
            suffixes=[
                (positions - lengths_to_offsets(sizes * ~is_shared_run)[run_ids])
                .astype("<i4")
                .tobytes()
            ],
            windows=[
                shard_routes.serialize_window_entries(shard_id, windows, entry_run_ids)
            ],
        )

    def open_runs(self, shard_id: int, window_indices: np.ndarray) -> pa.RecordBatch:
        """Return the runs containing the given windows, marked as unresolved."""
        run_ids = np.unique(self.owners[window_indices])
        columns = {
            name: self.runs[name].take(run_ids) for name in ("key", "start", "text")
        }
        return _build_findings_batch(
            OPEN_RUN, shard=np.full(len(run_ids), shard_id), run=run_ids, **columns
        )


def _sort_shards(
    settings: RepeatSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_ids = itertools.count(TaskContext.get().partitionId() << 32)
    for shard_id, runs in zip(shard_ids, pieces(batches, settings.shard_bytes)):
        shard = _Shard(runs, settings.min_bytes)
        ranks, matches_previous, matches_next = shard.sort()
        yield shard.repeats(matches_previous | matches_next)

        anchors = runs["anchor"].to_numpy()
        is_shared_run = (runs["n_salts"].to_numpy() > 1) | np.isin(
            anchors, anchors[[0, -1]]
        )
        distinct = np.flatnonzero(is_shared_run[shard.owners] & ~matches_previous)
        yield shard.index(
            shard_id, is_shared_run, distinct[np.argsort(ranks[distinct])], matches_next
        )
        yield shard.open_runs(shard_id, distinct[~matches_next[distinct]])


def _search_shards(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up each run's windows in the most recent preceding index row."""
    for rows in pieces(batches, max_bytes=1 << 16):
        is_index = rows["kind"].to_numpy() == INDEX
        boundaries = np.append(np.flatnonzero(mark_run_starts(is_index)), len(rows))
        for start, stop in itertools.pairwise(boundaries):
            if is_index[start]:
                indexed_windows = suffix_array.sliding_windows(
                    rows["text"][stop - 1].as_py(), length
                )
                suffixes = np.frombuffer(rows["suffixes"][stop - 1].as_py(), "<i4")
            else:
                probe = _Shard(rows[start:stop], length)
                probe_windows = suffix_array.sliding_windows(probe.texts.data, length)[
                    probe.places
                ]
                yield probe.repeats(
                    suffix_array.binary_search(indexed_windows, suffixes, probe_windows)
                )


def _build_findings_batch(kind: int, **columns) -> pa.RecordBatch:
    """Build a batch of findings of one kind, filling unused columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    null_columns = {
        field.name: pa.nulls(n_rows, field.type) for field in FINDINGS_SCHEMA
    }
    return pa.record_batch(
        {**null_columns, **columns, "kind": np.full(n_rows, kind)}, FINDINGS_SCHEMA
    )
