import re
from itertools import accumulate

from pyspark.sql import functions as F

from cratebook.llm import expressions
from cratebook.llm.frames import prefilter
from tests.helpers import create_df, collect_rows


def test_exclusive_scan_carries_sum_and_max_across_block_boundaries(spark):
    arrays = [
        [],
        [5],
        [(n * 37) % 101 for n in range(64)],
        [(n * n) % 997 for n in range(1000)],
    ]
    numbers = F.col("numbers")
    scanned_df = create_df(
        spark, "numbers array<bigint>", [(x,) for x in arrays]
    ).select(
        expressions.exclusive_scan(numbers),
        expressions.exclusive_scan(numbers, F.greatest),
    )
    assert collect_rows(scanned_df) == [
        (list(accumulate([0, *x]))[:-1], list(accumulate([0, *x], max))[:-1])
        for x in arrays
    ]


def test_match_spans_and_slices_use_code_point_offsets(spark):
    texts = ["", "  ", "ab", "\ufeffé 🌙🌙  x\n", "\ufffe \ufeff", "word 🌙 " * 300]
    text_col = F.col("text")
    spans = expressions.find_match_spans(text_col, r"\S+")
    code_points = expressions.to_code_points(text_col)
    slices = F.transform(
        spans,
        lambda span: expressions.slice_code_points(
            code_points, span["start"], span["end"]
        ),
    )
    matches_df = create_df(spark, "text string", zip(texts)).select(
        text_col, spans, slices
    )
    for text, actual_spans, actual_slices in matches_df.collect():
        assert list(map(tuple, actual_spans)) == [
            (*m.span(), m[0]) for m in re.finditer(r"\S+", text)
        ]
        assert actual_slices == text.split()


def test_prefilter_keeps_all_listed_keys_including_null(spark):
    df = create_df(spark, "k bigint", [(None,), *zip(range(1000))])
    filtered_df = prefilter(
        df, create_df(spark, "k bigint", [(None,), (7,), (7,)]), "k"
    )
    assert set(collect_rows(filtered_df)) == {(None,), (7,)}
