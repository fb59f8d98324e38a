"""Render conversations as training text, validated by a round-trip parse."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from riskframe.frames import broadcast_if_small
from riskframe.llm.documents import stored, text_bytes, configure_arrow_batch_size
from riskframe.llm.texts import CHUNK_BYTES, pieces

TURNS_PER_BLOCK = 4096
PART_CHARS = 1 << 22
ROWS_PER_BATCH = 1000

SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "block": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(SPAN),
    }
)
DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class ChatTemplate:
    """A conversation grammar with a renderer, a parser and reversible escaping.

    ::

        conversation := begin turn*
        turn         := opening text closing                  for a role in ``markers``
                      | opening role separator text closing   for other roles, via ``other_role``

    A control string inside a role or text is escaped with a backslash after its first character.
    One that already looks escaped gets an extra backslash. All other content is left unchanged.
    """

    def __init__(
        self,
        begin: str,
        markers: Mapping[str, tuple[str, str]],
        other_role: tuple[str, str, str],
        loss_role: str = "assistant",
    ) -> None:
        self._begin = begin
        self._markers = dict(markers)
        self._other_role = other_role
        self._loss_role = loss_role
        self._roles = {opening: role for role, (opening, _) in markers.items()}
        controls = sorted({begin, *itertools.chain(*markers.values()), *other_role})
        if len({*self._roles, other_role[0]}) <= len(
            markers
        ) or _has_ambiguous_controls(controls):
            raise ValueError(f"the control strings {controls} cannot be told apart")
        self._control = re.compile(f"({'|'.join(map(re.escape, controls))})")
        first_char_pattern = "|".join(
            rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
            for control in controls
        )
        self._to_break = re.compile(f"({first_char_pattern})")
        self._broken = re.compile(rf"({first_char_pattern})\\")

    def format(self, turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Render the turns and return the text with its loss mask spans.

        The output is parsed and compared with the input. Turns that fail this round trip are
        escaped, and the check is repeated until all turns match.
        """
        output_turns = list(turns)
        while self.parse((rendered := self._render(output_turns))[0]) != list(turns):
            conflicts = [
                i
                for i, turn in enumerate(turns)
                if output_turns[i] is turn
                and self.parse(self._render([turn])[0]) != [turn]
            ]
            if not conflicts:
                raise ValueError("the template cannot represent this conversation")
            for i in conflicts:
                output_turns[i] = Turn(
                    *(self._to_break.sub(r"\1\\", field) for field in turns[i])
                )
        return rendered

    def parse(self, text: str) -> list[Turn] | None:
        """Parse text into turns from left to right, or return None if it violates the grammar."""
        leading_text, *tokens = self._control.split(text)
        token_pairs = zip(tokens[::2], tokens[1::2])
        if leading_text or next(token_pairs, None) != (self._begin, ""):
            return None
        turns = []
        for opening, content in token_pairs:
            if opening in self._roles:
                role = self._roles[opening]
                closing = self._markers[role][1]
            else:
                role, (separator, content) = content, next(token_pairs, ("", ""))
                *expected, closing = self._other_role
                if [opening, separator] != expected:
                    return None
            if next(token_pairs, None) != (closing, ""):
                return None
            turns.append(Turn(self.unescape(role), self.unescape(content)))
        return turns

    def unescape(self, content: str) -> str:
        """Restore the original role or text by unescaping its control strings."""
        return self._broken.sub(r"\1", content) if "\\" in content else content

    def _render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        chunks = [self._begin]
        loss_spans = []
        length = len(self._begin)
        other_opening, separator, other_closing = self._other_role
        for role, text in turns:
            fallback_markers = other_opening + role + separator, other_closing
            opening, closing = self._markers.get(role, fallback_markers)
            start = length + len(opening)
            if role == self._loss_role:
                loss_spans.append((start, start + len(text)))
            chunks += opening, text, closing
            length = start + len(text) + len(closing)
        return "".join(chunks), loss_spans


def _has_ambiguous_controls(controls: Sequence[str]) -> bool:
    """Return whether any control string cannot be escaped, or can overlap itself or another."""
    suffixes = [control[i:] for control in controls for i in range(1, len(control))]
    return any(
        len(control) < 2
        or "\\" in control
        or any(map(control.startswith, suffixes))
        or any(control in other and control != other for other in controls)
        for control in controls
    )


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    markers={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    },
    other_role=("[ROLE]", "[/ROLE]", "[/TURN]"),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` as ``text`` with ``loss_spans`` in code points.

    A typical conversation produces one row. A long one is split into self-contained conversations,
    ordered by ``block`` and ``part``. Turns are partitioned into blocks of 4096 turn numbers, and
    a part ends after 4096 turns or with the turn that reaches ``part_chars``.

    Turns are sorted by number (nulls last), then by role and text. A null role or text is treated
    as empty, duplicate rows are kept, and all rows with a null id form one conversation.
    """
    configure_arrow_batch_size(turns.sparkSession)
    normalized = turns.select(
        col("conv_id").cast("bigint"),
        _turn_block_index().alias("block"),
        "turn",
        coalesce(col("role").cast("string"), lit("")).cast("binary").alias("role"),
        text_bytes(),
    )
    sort_keys = "conv_id", "block", asc_nulls_last("turn"), "role", "text"
    sorted_turns = normalized.repartition("conv_id", "block").sortWithinPartitions(
        *sort_keys
    )
    render = partial(_format_blocks, template, part_chars)
    return sorted_turns.mapInArrow(render, from_arrow_schema(PARTS_SCHEMA))


def compute_conversation_digests(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Format each conversation and compute digests from only its rendered text and loss mask.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. Only multi-block
    conversations need a second shuffle, after which their parts are hashed incrementally.
    """
    multi_block_flags = turns.groupBy(col("conv_id").alias("long_id")).agg(
        (F.min(_turn_block_index()) != F.max(_turn_block_index())).alias("is_long")
    )
    long_ids = broadcast_if_small(
        stored(multi_block_flags.where("is_long"), "long-conversations")
    )
    projected_turns = turns.select("conv_id", "turn", "role", "text")

    def format_subset(how: str) -> DataFrame:
        subset = projected_turns.join(long_ids, expr("conv_id <=> long_id"), how)
        return format_conversations(subset, template, part_chars)

    parts = format_subset("left_anti")
    if not long_ids.isEmpty():
        long_parts = format_subset("left_semi").repartition("conv_id")
        parts = parts.union(long_parts.sortWithinPartitions("conv_id", "block", "part"))
    return parts.mapInArrow(
        partial(_digest_parts, template), from_arrow_schema(DIGESTS_SCHEMA)
    )


def _turn_block_index() -> Column:
    return expr(f"coalesce(bigint(turn), {(1 << 63) - 1}) div {TURNS_PER_BLOCK}")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return itertools.chain.from_iterable(batch.to_pylist() for batch in pieces(batches))


def _chunk_rows(
    rows: Iterable[dict], max_rows: int, max_chars: int
) -> Iterator[list[dict]]:
    """Yield chunks of rows, each ending once it reaches ``max_rows`` or ``max_chars``."""
    chunk, length = [], 0
    for row in rows:
        chunk.append(row)
        length += len(row.get("text", ""))
        if len(chunk) == max_rows or length >= max_chars:
            yield chunk
            chunk, length = [], 0
    if chunk:
        yield chunk


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_rows(rows, ROWS_PER_BATCH, CHUNK_BYTES):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _format_blocks(
    template: ChatTemplate, part_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def decode_turn(row: dict) -> dict:
        return {field: row[field].decode(errors="replace") for field in Turn._fields}

    def iter_parts() -> Iterator[dict]:
        for block_key, rows in itertools.groupby(
            _rows(batches), itemgetter("conv_id", "block")
        ):
            chunks = _chunk_rows(map(decode_turn, rows), TURNS_PER_BLOCK, part_chars)
            for part, turns in enumerate(chunks):
                rendered = template.format([Turn(**turn) for turn in turns])
                yield dict(zip(PARTS_SCHEMA.names, (*block_key, part, *rendered)))

    return _to_record_batches(iter_parts(), PARTS_SCHEMA)


def _digest_parts(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    conversations = itertools.groupby(_rows(batches), itemgetter("conv_id"))
    return _to_record_batches(
        itertools.starmap(partial(_digest_conversation, template), conversations),
        DIGESTS_SCHEMA,
    )


def _digest_conversation(
    template: ChatTemplate, conv_id: int | None, parts: Iterable[dict]
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    values = (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(DIGESTS_SCHEMA.names, (conv_id, *values)))
