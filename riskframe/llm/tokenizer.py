"""Load a trained tokenizer and encode whole texts on executors."""

from __future__ import annotations

import hashlib
import importlib.metadata
import json
import os
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from riskframe.llm.texts import (
    binary_array,
    lengths_to_offsets,
    lookup_vocabulary_indices,
)

MAX_FILE_BYTES = 64 << 20
MAX_REMEMBERED_BYTES = 32 << 20
TEXT_BYTES_PER_CALL = 2 << 20
WORDS_PER_CALL = 256
ID_TYPE = np.dtype("<u4")

# Two common BPE preprocessing configs, as they appear in tokenizer files. With both, a text's ids
# are the concatenation of its words' ids. The second also ignores case and whitespace.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
CASED_WORDS = {"normalizer": None, "pre_tokenizer": {**BYTE_LEVEL, "use_regex": True}}
UNCASED_WORDS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {**BYTE_LEVEL, "use_regex": False},
        ],
    },
}

# UTF-8 lead bytes of non-ASCII whitespace characters.
WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
STARTS_NO_SPACE = np.array(
    [byte > 32 and byte not in WIDE_SPACE_LEADS for byte in range(256)]
)
IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TokenizerFile:
    """A ``tokenizers`` JSON file or a SentencePiece ``.model`` file, broadcast to executors.

    ``version`` is a digest of the file contents and the tokenizer library's name and version.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        file = Path(path)
        if (
            file.suffix not in (".json", ".model")
            or file.stat().st_size > MAX_FILE_BYTES
        ):
            raise ValueError(
                f"{path} is no .json or .model file of at most {MAX_FILE_BYTES} bytes"
            )
        content = file.read_bytes()
        self._shipped = spark.sparkContext.broadcast({"content": content})
        self.library = "tokenizers" if file.suffix == ".json" else "sentencepiece"
        library_version = f"{self.library} {importlib.metadata.version(self.library)}\n"
        self.version = hashlib.sha256(library_version.encode() + content).hexdigest()

        config = json.loads(content) if self.library == "tokenizers" else {}
        added_tokens = config.get("added_tokens", [])
        preprocessing = {step: config.get(step) for step in CASED_WORDS}
        self.works_by_word = (
            preprocessing in (CASED_WORDS, UNCASED_WORDS)
            and config["model"].get("type") == "BPE"
            and not config["model"].get("dropout")
            and all(map(_is_within_word, added_tokens))
        )
        self.is_uncased = self.works_by_word and preprocessing == UNCASED_WORDS
        self._special_strings = [
            token["content"].encode().lower() for token in added_tokens
        ]

    def encoder(self) -> Encoder:
        """Return this worker process's cached encoder, which its tasks reuse sequentially."""
        worker_state = self._shipped.value
        if "encoder" not in worker_state:
            content = worker_state["content"]
            if self.library == "sentencepiece":
                worker_state["encoder"] = PieceEncoder(content)
            elif self.works_by_word:
                worker_state["encoder"] = WordEncoder(content, self.is_uncased)
            else:
                worker_state["encoder"] = TextEncoder(content)
        return worker_state["encoder"]

    def normalise(self, text: bytes) -> bytes:
        """Normalise case and whitespace where doing so cannot change the token ids.

        Special tokens are matched before lowercasing, so a text containing one is left unchanged.
        """
        if not self.is_uncased:
            return text
        lowercased = text.lower()
        if any(token in lowercased for token in self._special_strings):
            return text
        return b" ".join(lowercased.split())


class Encoder(Protocol):
    """Encodes like the tokenizer library, without adding special tokens, truncating or padding."""

    largest_id: int

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text."""


class PieceEncoder:
    """Encoder for a SentencePiece model."""

    def __init__(self, content: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.largest_id = self._processor.vocab_size() - 1

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        return [
            np.array(self._processor.encode(text), ID_TYPE)
            for text in _decode_texts(texts)
        ]


class TextEncoder:
    """General-purpose encoder for any ``tokenizers`` JSON file."""

    def __init__(self, content: bytes) -> None:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        return [self._ids(text) for text in _decode_texts(texts)]

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


class WordEncoder(TextEncoder):
    """A faster encoder for tokenizers that encode each word independently.

    Most words in a corpus repeat, so their ids are served from a size-bounded cache. Only cache
    misses are passed to the tokenizer library.
    """

    def __init__(self, content: bytes, is_uncased: bool) -> None:
        super().__init__(content)
        self._known = pa.record_batch(
            dict.fromkeys(("word", "ids"), pa.array([], pa.binary()))
        )
        # These vocabularies mark a word's last token with a suffix, or its first with a space.
        self._marks_word_ends = is_uncased
        self._is_marked = np.zeros(self.largest_id + 1, bool)
        for token, token_id in self._tokenizer.get_vocab().items():
            self._is_marked[token_id] = (
                token.endswith("</w>") if is_uncased else token[:1] == "Ġ"
            )

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        if not any(texts):
            return super().encode(texts)
        data = b"".join(texts)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        boundaries = _find_word_boundaries(np.frombuffer(data, np.uint8), text_offsets)
        words = binary_array(data, boundaries).dictionary_encode()
        _, offsets, ids = self._recall(words.dictionary).take(words.indices).buffers()
        ends = np.frombuffer(offsets, np.int32)[
            np.searchsorted(boundaries, text_offsets[1:])
        ]
        return np.split(
            np.frombuffer(ids[: ends[-1]], ID_TYPE), ends[:-1] // ID_TYPE.itemsize
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, encoding and caching any misses.

        When the cache exceeds its size limit, the most recently added half is evicted.
        """
        while self._known.nbytes > MAX_REMEMBERED_BYTES:
            self._known = self._known[: len(self._known) // 2]
        cache_indices = lookup_vocabulary_indices(self._known["word"], words)
        misses = np.flatnonzero(cache_indices < 0)
        decoded = np.array(
            _decode_texts(words.take(misses).to_numpy(zero_copy_only=False)), object
        )
        is_alpha = np.array(
            [word[0] == " " and word[1:].isalpha() for word in decoded], bool
        )
        misses = np.concatenate([misses[is_alpha], misses[~is_alpha]])
        ids = pa.concat_arrays(
            [*self._in_a_row(decoded[is_alpha]), self._one_by_one(decoded[~is_alpha])]
        )
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        new_entries = pa.record_batch({"word": words.take(misses), "ids": ids})
        self._known = pa.concat_batches([self._known, new_entries])
        return self._known["ids"].take(cache_indices)

    def _in_a_row(self, alpha_words: Sequence[str]) -> Iterator[pa.Array]:
        """Encode each batch of words as one text for speed, then split at word boundary markers.

        Falls back to encoding words individually if the marker and word counts differ.
        """
        for start in range(0, len(alpha_words), WORDS_PER_CALL):
            words = alpha_words[start : start + WORDS_PER_CALL]
            ids = self._ids("".join(words))
            marker_positions = np.flatnonzero(self._is_marked[ids])
            if len(marker_positions) != len(words):
                yield self._one_by_one(words)
            elif self._marks_word_ends:
                yield binary_array(
                    ids, np.append(0, marker_positions + 1) * ID_TYPE.itemsize
                )
            else:
                yield binary_array(
                    ids, np.append(marker_positions, len(ids)) * ID_TYPE.itemsize
                )

    def _one_by_one(self, words: Sequence[str]) -> pa.Array:
        return pa.array([self._ids(word).tobytes() for word in words], pa.binary())


def _decode_texts(texts: Sequence[bytes]) -> list[str]:
    return [text.decode("utf-8", "replace") for text in texts]


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token can span.

    These fall at text boundaries, before a word's leading space, and between a letter and
    '.' or ','.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = STARTS_NO_SPACE[data[spaces + 1]]
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation + 1] = IS_ASCII_LETTER[data[before_punctuation]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_within_word(added_token: dict) -> bool:
    context_options = ("single_word", "lstrip", "rstrip", "normalized")
    has_delimiter = any(
        char.isspace() or char in ".," for char in added_token["content"]
    )
    return not has_delimiter and not any(
        added_token[option] for option in context_options
    )
