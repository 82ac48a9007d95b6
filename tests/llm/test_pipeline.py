"""Corpus pipeline tests. The cookie banner, spam and duplicates are synthetic."""

from collections import Counter

import corpus_pipeline
from cratebook.workspace import materialize
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

COOKIE_BANNER = "Accept all cookies to go on"


def test_each_stage_processes_previous_stage_output(spark):
    article = generate_text("article", 3000)
    duplicated_text = generate_text("mirrored")
    texts = [f"{COOKIE_BANNER}\n{generate_text(n)}" for n in range(30)]
    texts += [
        "buy now " * 99,
        article,
        apply_random_edits(article, 1, 1),
        *[duplicated_text] * 6,
    ]
    docs_df = create_documents_df(
        spark, make_document_rows(texts) + make_edge_case_rows()
    )
    stage_outputs = []
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, "unused"))
        stage_outputs.append(docs_df.collect())

    filtered, cleaned, deduplicated, mixed = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs[:4]
    )
    passing_edge_cases = Counter([-12, None, 2**62, 900, 900, 900])
    assert filtered == Counter(n for n in range(39) if n != 30) + passing_edge_cases
    assert filtered - cleaned == Counter(range(34, 39))
    assert [row.doc_id for row in stage_outputs[1] if COOKIE_BANNER in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in stage_outputs[1])
    assert cleaned - deduplicated == Counter([32, 900])
    assert mixed <= deduplicated + deduplicated and mixed.total() > deduplicated.total()
    assert (
        Counter(piece.doc_id for piece in stage_outputs[4] if piece.start == 0) == mixed
    )


def test_empty_input_returns_no_sequences(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in packed_df.columns and packed_df.collect() == []
