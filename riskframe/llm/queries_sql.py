"""DuckDB SQL reference implementations of the text queries, where SQL can express them.

These are not designed to scale: the tests run them on small tables and compare the results.
Columns that come from a fitted model are omitted.
"""

from string import ascii_lowercase, ascii_uppercase

LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
ALPHANUMERIC_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

CONTAMINATION = f"""
WITH
docs AS (SELECT doc_id, regexp_extract_all({LOWER_TEXT}, {ALPHANUMERIC_WORD_PATTERN}) AS words FROM documents),
items AS (SELECT item_id, regexp_extract_all({LOWER_TEXT}, {ALPHANUMERIC_WORD_PATTERN}) AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS size, unnest(list_transform(
        range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' ')
    )) AS passage
    FROM items WHERE len(words) > 0
), stretches AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start, unnest(list_transform(
        range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' ')
    )) AS passage
    FROM docs, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT doc_id, item_id::varchar AS item, unnest(range(start, start + size)) AS place
        FROM stretches JOIN windows USING (size, passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

QUALITY_COUNTS = f"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {WORD_PATTERN}) AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, {WORD_PATTERN})) AS lines
    FROM documents
), repeats AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 6)) AS start, unnest(list_transform(
            range(1, len(words) - 6), lambda i: array_to_string(words[i:i + 7], ' '))) AS passage
        FROM docs)
    QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeats) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)
"""

# Bitwise CRC-32 of the id's digits, using the standard initial value and reflected polynomial.
CRC32_OF_ID = """xor(4294967295, list_reduce(
    list_prepend(4294967295::bigint, flatten(list_transform(
        string_split(doc_id::varchar, ''), lambda digit: [ascii(digit), 0, 0, 0, 0, 0, 0, 0]))),
    lambda crc, fed: xor(xor(crc, fed) >> 1, (xor(crc, fed) & 1) * 3988292384)))"""

WORD_COUNT_SCORES = f"""
WITH docs AS (
    SELECT doc_id, list_append(regexp_extract_all({LOWER_TEXT}, {WORD_PATTERN}), '') AS words,
        {CRC32_OF_ID} % 5 = 1 AS held_out
    FROM documents
), tokens AS (SELECT doc_id, held_out, unnest(words) AS word FROM docs),
counts AS (SELECT word, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY word),
totals AS (SELECT coalesce(sum(c), 0)::bigint AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (word), totals
GROUP BY doc_id, held_out, n
"""
