"""Quality filter tests. The low-quality texts are synthetic."""

from cratebook.llm import quality, queries
from tests.helpers import collect_rows
from tests.llm.corpus import (
    assert_agrees_with_sql,
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

CLEAN_TEXT = generate_text(1, 200)
WORDS = CLEAN_TEXT.split()
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_words": " ".join(WORDS * 2),
    "odd_word_length": " ".join(word * 4 if len(word) > 3 else word for word in WORDS),
    "symbols": CLEAN_TEXT + "#" * 21,
    "few_letters": CLEAN_TEXT + " " + " ".join(map(str, range(1000, 1051))),
    "capitals": CLEAN_TEXT.upper(),
    "few_stop_words": " ".join(word for word in WORDS if len(word) > 3),
    "repeated_lines": " ".join(WORDS) + "\nagain" * 4,
    "bullet_lines": "- " + CLEAN_TEXT.replace("\n", "\n• "),
    "cut_off_lines": CLEAN_TEXT.replace("\n", "... \n"),
}


def test_counts_agree_with_sql(spark, corpus_dir):
    verdicts_df = queries.quality_verdicts(spark, corpus_dir)
    assert_agrees_with_sql(
        verdicts_df, queries.TEXT_COUNTS_SQL, documents=f"{corpus_dir}/*.parquet"
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()


def test_each_rule_flags_only_its_violation_and_bounds_are_inclusive(spark):
    passing_texts = [CLEAN_TEXT, generate_text(1, 50), CLEAN_TEXT + "#" * 20]
    verdicts_df = quality.evaluate_quality(
        create_documents_df(
            spark, make_document_rows([*LOW_QUALITY_TEXTS.values(), *passing_texts])
        )
    )
    failed_rules = [row.failed_rules for row in verdicts_df.orderBy("doc_id").collect()]
    assert failed_rules == [[rule.name] for rule in quality.RULES] + [[]] * len(
        passing_texts
    )


def test_stop_word_rule_skips_languages_without_a_list(spark):
    rows = [
        (n, LOW_QUALITY_TEXTS["few_stop_words"], lang)
        for n, lang in enumerate(["fi", "en", None])
    ]
    assert collect_rows(
        quality.filter_passing_documents(create_documents_df(spark, rows)).select(
            "lang"
        )
    ) == [("fi",)]


def test_custom_rules_replace_defaults(spark):
    docs_df = create_documents_df(spark, make_document_rows(["a b", "a b c"])).drop(
        "lang"
    )
    filtered_df = quality.filter_passing_documents(
        docs_df, [quality.QualityRule("long", "n_words", most=2)]
    )
    assert collect_rows(filtered_df.select("text")) == [("a b",)]
    assert quality.filter_passing_documents(docs_df, []).count() == 2


def test_verdicts_match_labels_for_documents_meeting_min_length(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    verdicts_df = queries.quality_verdicts(spark, medium_dir).filter("n_words >= 50")
    by_label = (
        verdicts_df.join(labels_df, "doc_id")
        .selectExpr("quality", "int(kept)")
        .groupBy("quality")
    )
    pass_rates = dict(collect_rows(by_label.avg("kept")))
    assert pass_rates[0] <= 0.01 and pass_rates[1] >= 0.99


def test_filtering_keeps_whole_rows_without_a_shuffle(spark, no_documents, capsys):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    assert sorted(
        collect_rows(quality.filter_passing_documents(docs_df)), key=repr
    ) == sorted(
        (row for row in collect_rows(docs_df) if " the " in (row[1] or "")), key=repr
    )
    quality.evaluate_quality(no_documents).explain()
    assert not {"Exchange", "Python"} & set(capsys.readouterr().out.split())
    assert quality.evaluate_quality(no_documents).isEmpty()
