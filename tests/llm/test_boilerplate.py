import pytest

from cratebook.llm import boilerplate, queries
from cratebook.llm.boilerplate import remove_boilerplate
from tests.helpers import assert_same_rows, create_df, collect_rows, shuffled_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_DDL,
    assert_agrees_with_sql,
    create_documents_df,
    make_document_rows,
)


def test_removal_matches_exact_counts_in_sql(spark, corpus_dir):
    cleaned = queries.without_boilerplate(spark, corpus_dir)
    path = f"{corpus_dir}/*.parquet"
    assert_agrees_with_sql(cleaned, queries.WITHOUT_BOILERPLATE_SQL, documents=path)
    assert not cleaned.filter("n_removed > 0").isEmpty()


@pytest.mark.parametrize("keep_first", [False, True])
def test_threshold_counts_distinct_sites_not_documents(spark, keep_first):
    cases = [
        (1, "a", "menu\nown\n\nmenu", "menu\nown\n\nmenu" if keep_first else "own\n"),
        (2, "b", " menu\r\nlocal\n", "local\n"),
        (2, "b", "local", "local"),
        (3, None, "menu\nlocal", "local"),
        (3, None, "menu\nlocal", "local"),
        (None, None, "menu", ""),
        (4, "c", None, None),
        (5, "d", "\n \n", "\n \n"),
    ]
    docs = create_documents_df(
        spark, [(doc_id, text, "en", site) for doc_id, site, text, _ in cases]
    )
    cleaned = remove_boilerplate(docs, min_sites=3, keep_first=keep_first)
    assert cleaned.columns == docs.columns
    extras = ["extra"] * len(CONFLICTING_COLUMNS)
    expected = [
        (doc_id, text, "en", site, None, *extras) for doc_id, site, _, text in cases
    ]
    assert_same_rows(collect_rows(cleaned), expected)


def test_threshold_is_exact_with_low_precision_sketch(spark):
    site_counts = [20, *range(290, 311), 900]
    rows = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            "en",
            str(site),
        )
        for site in range(900)
    ]
    cleaned = remove_boilerplate(
        create_documents_df(spark, rows), min_sites=300, precision=7
    )
    remaining_text = cleaned.filter("doc_id = 0").first().text
    assert remaining_text == "\n".join(f"on {n} sites" for n in site_counts if n < 300)


def test_avoids_shuffling_documents_when_auto_broadcast_is_disabled(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = create_df(
        spark,
        DOCUMENTS_DDL,
        make_document_rows(f"menu\nown {n}\nfooter {n % 3}" for n in range(200)),
    )
    cleaned = remove_boilerplate(docs)
    assert shuffled_rows(cleaned) == 0
    expected = [(n, f"own {n}") for n in range(200)]
    assert_same_rows(collect_rows(cleaned.select("doc_id", "text")), expected)


@pytest.mark.parametrize("keep_first", [False, True])
def test_join_fallback_matches_broadcast_result(
    spark, corpus_dir, monkeypatch, keep_first
):
    rows = [
        (doc_id, "menu\n\n menu\r", "en", site)
        for doc_id in (7, 8, None)
        for site in "abcde"
    ]
    rows += [(None, "own\nwithout id", "en", site) for site in "abcde"]
    docs = queries.read_documents(spark, corpus_dir).union(
        create_df(spark, DOCUMENTS_DDL, rows)
    )
    docs = docs.withColumn("doc_id", docs.doc_id.cast("string"))
    broadcast_result = remove_boilerplate(
        docs, keep_first=keep_first, count_as="n_removed"
    )
    monkeypatch.setattr(boilerplate, "MAX_BROADCAST_LINES", 1)
    monkeypatch.delattr(boilerplate, "_marked_in_place")
    join_result = remove_boilerplate(docs, keep_first=keep_first, count_as="n_removed")
    assert join_result.schema == broadcast_result.schema
    assert_same_rows(collect_rows(join_result), collect_rows(broadcast_result))


def test_documents_without_boilerplate_are_unchanged(spark):
    docs = create_documents_df(
        spark, make_document_rows(["one\n\ntwo", "one", "", None])
    )
    assert_same_rows(collect_rows(remove_boilerplate(docs)), collect_rows(docs))


def test_empty_input(no_documents):
    assert remove_boilerplate(no_documents).collect() == []
