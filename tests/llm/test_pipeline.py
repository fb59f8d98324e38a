"""Test that every stage of the corpus pipeline takes effect. The injected texts are synthetic."""

import numpy as np

import corpus_pipeline
from riskframe.llm import queries
from riskframe.llm.documents import stored
from tests.llm.brute_force import token_ids
from tests.llm.corpus import (
    edge_case_rows,
    random_text,
    with_clashing_columns,
    write_data_dir,
)

CLEAN_DOCS = [(doc_id, random_text(doc_id, 300)) for doc_id in range(100, 300)]
LABELS = [
    *((doc_id, 1, 0) for doc_id, _ in CLEAN_DOCS[:120]),
    (400, 0, 0),
    (401, None, None),
]


def test_removes_injected_defects_and_packs_clean_documents_unchanged(spark, tmp_path):
    long_line = random_text(1, 3000, words_per_line=3000)
    benchmark_text = random_text(2, 20)
    corrupted_docs = [
        (400 + n, random_text(400 + n, 300).upper().replace(" ", "!! "))
        for n in range(20)
    ]
    injected_docs = {
        500: long_line,
        501: long_line + " ende",
        502: CLEAN_DOCS[0][1],
        503: f"{random_text(3, 100)} {benchmark_text} {random_text(4, 100)}",
        504: f"{random_text(5, 120)}\n{CLEAN_DOCS[1][1]}",
    }
    data_dir = write_data_dir(
        tmp_path,
        [*CLEAN_DOCS, *corrupted_docs, *injected_docs.items()],
        [(1, benchmark_text)],
        LABELS,
    )

    tokens_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, data_dir).collect()):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )

    deduplicated_tokens = tokens_by_doc.pop(504)
    assert (
        len(deduplicated_tokens)
        < len(token_ids(queries.BYTE_TOKENIZER, injected_docs[504])) / 2
    )
    # Line dedup empties the exact duplicate, which is then kept as the canonical empty document.
    assert tokens_by_doc == {
        doc_id: [*token_ids(queries.BYTE_TOKENIZER, text), 1]
        for doc_id, text in [*CLEAN_DOCS, (500, long_line), (502, "")]
    }


def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, edge_case_rows(), [(None, "one"), (1, None)], [(1, 1, None)] * 2
    )
    docs_df = with_clashing_columns(queries.read_table(spark, data_dir, "documents"))
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        result_df = stored(stage(spark, docs_df, data_dir), name, str(tmp_path))
        assert result_df.dtypes == docs_df.dtypes and 0 < result_df.count() <= len(
            edge_case_rows()
        )
        assert result_df.filter("n_chars != length(text)").isEmpty()
    assert pack(spark, docs_df, data_dir).filter("start = 0").count() == len(
        edge_case_rows()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, [])).count() == 0
