from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from cratebook.llm import mixing, queries
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    tokenize,
)

SOURCES = ["big"] * 12 + ["Z", "Z", "a", "é", "\uffff", "🌙", "🌙", None]
ROWS = [
    (n, generate_text(n, n % 50), "en", SOURCES[n % 20]) for n in range(800)
] + make_edge_case_rows()


def allocate_budget(sizes, weights, budget):
    targets = {}
    while remaining_sources := [source for source in sizes if source not in targets]:
        rate = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        capped_targets = {
            x: 2.0 * sizes[x]
            for x in remaining_sources
            if rate * weights[x] > 2 * sizes[x]
        }
        targets |= capped_targets or {
            source: rate * weights[source] for source in remaining_sources
        }
    return targets


@pytest.fixture(scope="module")
def plan(spark):
    return mixing.plan_mix(
        create_documents_df(spark, ROWS), queries.MIX_CONFIG
    ).collect()


def test_budget_is_redistributed_until_no_target_exceeds_two_epochs(plan):
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(tokenize(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets = allocate_budget(sizes, weights, 1.5 * sizes.total())
    expected = [
        (doc_id, source, len(tokenize(text)), sizes[source], targets[source])
        for doc_id, text, _, source in ROWS
    ]
    assert_same_rows([row[:5] for row in plan], expected)


def test_full_epochs_are_allocated_first_and_source_totals_are_near_target(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source_size, row.target].append(row)
    for (size, target), rows in rows_by_source.items():
        assert {row.copies for row in rows if row.size} <= {
            target // size,
            min(target // size + 1, 2),
        }
        sampled_size = sum(row.size * row.copies for row in rows)
        assert abs(sampled_size - target) <= max(row.size for row in rows) / 2


def test_mix_matches_plan_regardless_of_partitioning(spark, plan, many_partitions):
    docs_df = create_documents_df(spark, ROWS[::-1], partitions=5)
    mixed_df = mixing.mix_sources(docs_df, queries.MIX_CONFIG)
    expected = Counter()
    for row in plan:
        expected[row.doc_id] += row.copies
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected
    assert mixed_df.columns == docs_df.columns and set(collect_rows(mixed_df)) <= set(
        collect_rows(docs_df)
    )


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'only' AS source"
    )
    quality = F.lit([None, 1.0, 3.0])[F.col("doc_id") % 3]
    mixed_df = mixing.mix_sources(
        docs_df, mixing.MixConfig({"only": 1}, budget=0.05), quality
    )
    sample_counts = Counter(row.doc_id % 3 for row in mixed_df.collect())
    assert (sample_counts.total(), sample_counts[0]) == (1500, 0)
    assert sample_counts[2] / sample_counts[1] == pytest.approx(2.9, rel=0.15)


def test_named_weights_exclude_unlisted_sources_and_may_leave_budget_unmet(spark):
    sizes_df = create_df(
        spark, "source string, size bigint", [("a", 10), ("b", 10), (None, 5), ("c", 0)]
    )
    targets_df = mixing.compute_source_targets(
        sizes_df, mixing.MixConfig({"a": 1, None: 9, "c": 1}, budget=9)
    )
    assert dict(collect_rows(targets_df.drop("source_size"))) == {
        "a": 20,
        "b": 0,
        None: 10,
        "c": 0,
    }


def test_empty_input_returns_no_rows(no_documents):
    assert mixing.mix_sources(no_documents, queries.MIX_CONFIG).collect() == []
