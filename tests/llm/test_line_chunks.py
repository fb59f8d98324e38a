"""Test that duplicate line blocks are removed at any offset and all other text is preserved."""

import numpy as np
import pytest

from riskframe.llm.hash_filter import BloomFilter
from riskframe.llm.line_chunks import (
    ChunkSettings,
    deduplicate_lines,
    remove_repeated_chunks,
)
from riskframe.llm.texts import Spans
from tests.llm import brute_force
from tests.llm.corpus import assert_rows, documents, edge_case_rows, random_text

FOOTER = random_text(30, 480)
SHIFTED_FOOTER_DOCS = [
    (100 + shift, f"{random_text(100 + shift, 12 * shift)}\n{FOOTER}")
    for shift in range(1, 9)
]


def deduplicate_line_windows(rows, settings):
    """Scan the documents in id order and remove every previously seen window of lines."""
    first_seen, cleaned_by_row = {}, {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        lines = [f"{line}\n" for line in (row[1] or "").split("\n")]
        lines[-1] = lines[-1][:-1]
        nonblank_indices = [
            i for i, line in enumerate(lines) if brute_force.words(line)
        ]
        removed_indices = set()
        for *window, end in brute_force.windows(
            [*nonblank_indices, len(lines)], settings.window_lines + 1
        ):
            content = "".join(lines[window[0] : window[-1] + 1]).removesuffix("\n")
            first_row, first_end = first_seen.setdefault(content, (row, end))
            if first_row != row or first_end <= window[0]:
                removed_indices.update(range(window[0], end))
        remaining_lines = (
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        cleaned_by_row[row] = row[1] and "".join(remaining_lines)
    return [(row[0], cleaned_by_row[row]) for row in rows]


@pytest.mark.parametrize("settings", [ChunkSettings(), ChunkSettings(window_lines=3)])
def test_matches_sequential_reference_implementation(spark, settings):
    rows = [
        *edge_case_rows(),
        *SHIFTED_FOOTER_DOCS,
        (20, f"\n{FOOTER}\n \n{FOOTER}\n"),
        (21, "same\n" * 500),
    ]
    docs_df = documents(spark, rows)
    cleaned_df = remove_repeated_chunks(docs_df, settings)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert_rows(
        cleaned_df.select("doc_id", "text"), deduplicate_line_windows(rows, settings)
    )


def test_removes_shifted_blocks_but_keeps_first_occurrence_and_single_lines(spark):
    shared_line_docs = [
        (200 + n, f"Cookie notice.\n{random_text(200 + n, 48)}") for n in range(5)
    ]
    rows = [
        *SHIFTED_FOOTER_DOCS,
        *shared_line_docs,
        (300, SHIFTED_FOOTER_DOCS[0][1]),
        (301, None),
    ]
    result = {
        row.doc_id: row for row in deduplicate_lines(documents(spark, rows)).collect()
    }

    for doc_id, text in [SHIFTED_FOOTER_DOCS[0], *shared_line_docs, (301, None)]:
        assert result[doc_id][1:] == (text, 0, 0, 0)
    for doc_id, text in SHIFTED_FOOTER_DOCS[1:]:
        row = result[doc_id]
        assert row.text == text.removesuffix(FOOTER) and row.n_removed_lines == 40
        assert row.n_removed_bytes == len(text.encode()) - len(row.text.encode())
    assert (result[300].text, result[300].n_removed_lines) == ("", 41)


def test_fully_removes_short_blocks_at_start_middle_and_end(spark):
    rows, expected = [], []
    for n_lines in range(2, 6):
        base_id = 1000 * n_lines
        block = random_text(n_lines, 12 * n_lines) + "\n"
        source = f"{random_text(base_id, 36)}\n{block}{random_text(base_id + 500, 36)}"
        # Add an exact duplicate so the lines around the block's first occurrence also repeat.
        rows += [(base_id, source), (base_id + 9, source)]
        expected += [(base_id, source, 0, 0), (base_id + 9, "", 1, n_lines + 6)]
        for doc_id, layout in enumerate(
            ["{0}{1}{2}", "{1}{0}{2}", "{1}{2}{0}", "{0}{1}{0}{2}"]
        ):
            doc_id += base_id + 1
            unique_parts = [random_text(doc_id + seed, 36) + "\n" for seed in (0, 500)]
            n_blocks = layout.count("{0}")
            rows.append((doc_id, layout.format(block, *unique_parts)))
            expected.append(
                (doc_id, layout.format("", *unique_parts), n_blocks, n_blocks * n_lines)
            )
    assert_rows(
        deduplicate_lines(documents(spark, rows)).drop("n_removed_bytes"), expected
    )


def test_hash_collisions_do_not_remove_distinct_text(spark, monkeypatch):
    monkeypatch.setattr(Spans, "hashes", lambda spans: np.zeros(len(spans), np.uint64))
    rows = [(1, "a\nb"), (2, "c\nd"), (3, "a\nb")]
    cleaned_df = deduplicate_lines(documents(spark, rows))
    assert_rows(cleaned_df.select("doc_id", "text"), [*rows[:2], (3, "")])


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(
        BloomFilter, "passing", lambda _, hashes: np.arange(len(hashes))
    )
    cleaned_df = deduplicate_lines(documents(spark, SHIFTED_FOOTER_DOCS))
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        deduplicate_line_windows(SHIFTED_FOOTER_DOCS, ChunkSettings()),
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).count() == 0
