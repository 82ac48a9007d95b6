import random
import statistics

import pytest
from pyspark.sql import functions as F

from cratebook.operators import ordering
from tests.helpers import assert_same_rows, create_df, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def values():
    """Return skewed rows: a hot key spanning partitions, a null key, a frequent value and nulls."""
    rng = random.Random(1)
    groups = rng.choices(["hot"] * 6 + ["a", "b", None], k=600)
    rows = [(group, rng.choice([0, None, rng.randint(-99, 99)])) for group in groups]
    return [*rows, ("single", 4), ("pair", 1), ("pair", 2), ("blank", None)]


def test_row_numbers_are_contiguous_across_partitions(spark, values):
    df = create_df(spark, "g string, x bigint", values).dropna()
    numbered_df = ordering.number_rows(df, [F.desc("x")], "n", 2**40).select("n", "x")
    expected = sorted((x for g, x in values if None not in (g, x)), reverse=True)
    assert sorted(collect_rows(numbered_df)) == list(enumerate(expected, 2**40))


def test_ranks_non_null_values_descending_per_group(spark, values):
    def compute_rank(group, value):
        return 1 + sum(g == group and x is not None and x > value for g, x in values)

    ranked_df = ordering.with_rank(
        create_df(spark, "g string, x bigint", values), ["g"], "x", "rank"
    )
    expected = [(g, x, None if x is None else compute_rank(g, x)) for g, x in values]
    assert_same_rows(collect_rows(ranked_df), expected)


def test_computes_exact_median_per_group(spark, values):
    non_null_rows = [(g, x) for g, x in values if x is not None]
    expected = {
        group: statistics.median(x for g, x in non_null_rows if g == group)
        for group, _ in non_null_rows
    }
    medians_df = ordering.compute_medians(
        create_df(spark, "g string, x bigint", values), ["g"], "x", "median"
    )
    assert dict(collect_rows(medians_df)) == expected
