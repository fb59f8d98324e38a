"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "an be ci do el fa gu hi on ré st ül".split()
WORDS = [first + second for first in SYLLABLES for second in ["", *SYLLABLES]]

# Column names the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key row spans start end hash score kept count n_words fingerprint digest group draw measures "
    "text_hash n_lines block long_id held_out n_tokens a.b"
).split()


def random_text(seed, n_words, words_per_line=12):
    """Generate lines of random words. Texts from different seeds share no long substring."""
    words = random.Random(seed).choices(WORDS, k=n_words)
    lines = (
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def edge_case_rows():
    """Return ``(doc_id, text)`` rows with nulls, empty and long texts, and duplicate texts and ids."""
    article = random_text(1, 400)
    return [
        (1, article),
        (2, article),
        (3, article.upper()),
        (4, article + " ende"),
        (5, None),
        (6, ""),
        (7, " \t\n\r\x0b\x0c\n"),
        (8, "one"),
        (9, "Two  WORDS"),
        (
            10,
            "ÄÖÜ İstanbul ΟΔΟΣ é a b   c\x1cd \x00 🙂 中文。 <|endoftext|> it's 3.14",
        ),
        (11, random_text(2, 150_000)),
        (12, "x" * 20_000),
        (13, "again and " * 900),
        (14, random_text(3, 90)),
        (14, random_text(3, 90)),
        (14, random_text(4, 90)),
        (None, random_text(5, 90)),
        (None, random_text(6, 90)),
        (15, random_text(6, 90)),
        (None, None),
        (-(2**63), random_text(7, 60).replace("\n", "\r\n\n")),
        (2**63 - 1, random_text(8, 60) + "\n" + article),
    ]


def make_documents_table(rows):
    """Build an Arrow table from ``(doc_id, text)`` rows."""
    ids, texts = zip(*rows) if rows else ((), ())
    return pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame with extra columns that collide with internal column names."""
    df = spark.createDataFrame(make_documents_table(rows))
    return with_clashing_columns(df).repartition(partitions)


def with_clashing_columns(df):
    """Add string columns and a map column whose names the operators also use internally."""
    extra_exprs = [f"'mine' AS `{name}`" for name in CLASHING_COLUMNS]
    return df.selectExpr("*", *extra_exprs, "map(1, 2) AS keeper")


def benchmark(spark, rows):
    """Create a benchmark DataFrame from ``(item_id, text)`` rows."""
    return documents(spark, rows, partitions=2).withColumnRenamed("doc_id", "item_id")


def write_data_dir(folder, rows, items=(), labels=()):
    """Write documents, benchmark items and ``(doc_id, quality, toxic)`` labels; return the path."""
    table = make_documents_table(rows)
    lengths = pa.array([text and len(text) or None for _, text in rows], pa.int64())
    pq.write_table(
        table.append_column("n_chars", lengths), folder / "documents.parquet"
    )
    table = make_documents_table(items).rename_columns(["item_id", "text"])
    pq.write_table(table, folder / "benchmark.parquet")
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(table, folder / "labels.parquet")
    return str(folder)


def read_rows(data_dir, table_name="documents", id_column="doc_id"):
    """Read ``(id, text)`` tuples from a Parquet table in ``data_dir``."""
    columns = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=[id_column, "text"]
    ).columns
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(
        map(tuple, expected), key=repr
    )
