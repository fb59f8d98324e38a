"""Naive reference implementations of the text operators, written independently of the library."""

import collections
import functools
import itertools
import re

import numpy as np
import sentencepiece
import tokenizers
import xxhash

from riskframe.llm.tokenizer import tokenizer_path


def lower(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(sequence, size):
    return [sequence[start : start + size] for start in range(len(sequence) - size + 1)]


def simhash(text, shingle_size=4):
    tokens = words(lower(text))
    shingles = windows(tokens, min(shingle_size, len(tokens))) if tokens else []
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def near_duplicates(rows, max_distance=4):
    fingerprints = [simhash(text) for _, text in rows]
    pairs = itertools.combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return [
        (
            rows[node][0],
            f"{fingerprints[node]:016x}",
            min({rows[i][0] for i in component} - {None}, default=None),
        )
        for node, component in components(range(len(rows)), edges).items()
    ]


def overlap(text, items, ngram_size=10):
    """Return the word count, matched word count and ids of the matching benchmark items."""
    item_ids_by_ngram = collections.defaultdict(set)
    for item_id, item_text in items:
        tokens = tuple(split_words(item_text))
        for ngram in windows(tokens, min(ngram_size, len(tokens))) if tokens else []:
            item_ids_by_ngram[ngram].add(item_id)
    tokens = tuple(split_words(text))
    matched_positions = set()
    matched_ids = set()
    for length in set(map(len, item_ids_by_ngram)):
        for start, ngram in enumerate(windows(tokens, length)):
            if ngram in item_ids_by_ngram:
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids_by_ngram[ngram]
    return len(tokens), len(matched_positions), sorted(map(str, matched_ids - {None}))


def quality_counts(text):
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = collections.Counter(windows(tokens, 8))
    repeat_starts = (
        start
        for start, ngram in enumerate(windows(tokens, 8))
        if ngram_counts[ngram] > 1
    )
    n_repeated = len(
        {pos for start in repeat_starts for pos in range(start, start + 8)}
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens),
    )


def remove_repeated_spans(rows, min_length):
    """Yield each row's id, length in bytes, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    digests = [
        [
            xxhash.xxh128_digest(text[start : start + min_length])
            for start in range(len(text) - min_length + 1)
        ]
        for text in texts
    ]
    digest_counts = collections.Counter(itertools.chain(*digests))
    for (doc_id, _), text, doc_digests in zip(rows, texts, digests):
        is_removed = np.zeros(len(text), bool)
        for start, digest in enumerate(doc_digests):
            if digest_counts[digest] > 1:
                is_removed[start : start + min_length] = True
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        remaining = np.frombuffer(text, np.uint8)[~is_removed].tobytes()
        yield doc_id, len(text), list(zip(boundaries[::2], boundaries[1::2])), remaining


@functools.cache
def _library_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@functools.cache
def token_ids(name, text):
    return _library_encoder(name)(text or "")


def first_fit_decreasing(lengths, capacity):
    bins = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        for bin_items in bins:
            if sum(lengths[other] for other in bin_items) + lengths[item] <= capacity:
                bin_items.append(item)
                break
        else:
            bins.append([item])
    return bins
