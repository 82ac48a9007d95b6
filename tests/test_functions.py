"""Test text normalisation, parsing and exact arithmetic. The malformed values are synthetic."""

import sys
import unicodedata
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cratebook.functions import exact, parsing, text
from tests import brute_force
from tests.helpers import create_df, collect_rows

MAX_BIGINT = 2**63 - 1


def evaluate(spark, expression, inputs):
    return dict(
        collect_rows(
            create_df(spark, "x string", [(x,) for x in inputs]).select("x", expression)
        )
    )


def test_fold_all_marks_matches_unicode_decomposition(spark):
    characters = map(chr, range(sys.maxunicode + 1))
    names = [
        name
        for name in characters
        if unicodedata.category(name) not in ("Cn", "Co", "Cs")
    ]
    names += ["Zoé", "ZOE\u0301", "Tiếng Việt", "방탄 Crew🌙", "a\u00a0b", "İz", ""]
    expected = {name: brute_force.normalise_name(name) for name in names}
    assert evaluate(spark, text.fold_all_marks("x"), names) == expected


def test_decomposition_map_excludes_hangul_syllables():
    assert not any(
        "가" <= character <= "힣" for character in text._build_decomposition_map()
    )


def test_fold_ignores_only_case_and_accent_differences(spark):
    groups = [
        ["Zoé", "ZOE", "Zoe\u0301"],
        ["Ёж", "еж"],
        ["한", "\u1112\u1161\u11ab"],
        ["Zoe "],
    ]
    groups += [["a b"], ["a\u00a0b"], ["दिल"], ["दाल"], ["ดี"], ["ดู"]]
    normalised = evaluate(
        spark, text.fold("x"), [name for group in groups for name in group]
    )
    assert all(len({normalised[name] for name in group}) == 1 for group in groups)
    assert len(set(normalised.values())) == len(groups)


def test_missing_value_tokens_are_matched_exactly(spark):
    expected = dict.fromkeys([None, "", "NA", "#N/A N/A"], True)
    expected |= dict.fromkeys(["none", " NA", " "], False)
    assert evaluate(spark, text.is_missing("x"), expected) == expected


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {"\t\u00a0a \u2003 b\u3000\n": "a \u2003 b", "   ": "", "a": "a"}
    assert evaluate(spark, text.strip(F.col("x")), expected) == expected


def test_integer_parsing(spark):
    expected = {
        "1,234": 1234,
        "\u00a042\n": 42,
        "12.7": 12,
        "-3.9": -3,
        "+5.": 5,
        "007": 7,
    }
    expected |= {
        str(MAX_BIGINT): MAX_BIGINT,
        f"{-MAX_BIGINT - 1}.9": -MAX_BIGINT - 1,
        "0" * 50 + "1": 1,
    }
    expected |= dict.fromkeys([str(MAX_BIGINT + 1), "9" * 60], None)
    expected |= dict.fromkeys(
        [None, "", ",", "-", ".5", "1.2E+06", "1_000", "inf", "1 2"], 0
    )
    expected |= dict.fromkeys(["1\n2", "x\n1", "٣", "\x011", "--1", "-1.#IND"], 0)
    assert evaluate(spark, parsing.whole_number("x"), expected) == expected


def test_iso_date_parsing_is_strict(spark):
    expected = {"2020-02-29": date(2020, 2, 29), "0001-01-01": date(1, 1, 1)}
    expected |= dict.fromkeys(
        ["2021-02-29", "0000-01-01", "2021-1-01", "2021-01-01\n", "", None]
    )
    assert evaluate(spark, parsing.iso_date("x"), expected) == expected


def test_ratios_round_half_away_from_zero_without_double_rounding(spark):
    cases = [
        (1, 32, 0.0313),
        (-1, 32, -0.0313),
        (1, -32, -0.0313),
        (1234496, 10**7, 0.1234),
        (MAX_BIGINT, 1, float(MAX_BIGINT)),
        (0, 0, None),
        (None, 3, None),
    ]
    ratio = exact.rounded_ratio(F.col("n"), F.col("d"))
    assert (
        collect_rows(create_df(spark, "n bigint, d bigint", cases).select("*", ratio))
        == cases
    )


def test_total_allows_intermediate_sums_beyond_64_bits(spark):
    values_df = create_df(
        spark, "x bigint", [(MAX_BIGINT,), (5,), (None,), (-5,)]
    ).coalesce(1)
    assert collect_rows(values_df.agg(exact.total("x"))) == [(MAX_BIGINT,)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_total_raises_on_bigint_overflow(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(PySparkException, match="64 bits"):
        create_df(spark, "x bigint", [(MAX_BIGINT,), (1,)]).agg(
            exact.total("x")
        ).collect()
