"""Test data cleaning and row rejection. The malformed rows are synthetic."""

from datetime import date

import pytest

from cratebook.operators import cleaning
from cratebook.operators.rejects import find_load_rejects
from tests.helpers import assert_same_rows, create_df, make_raw_row, collect_rows, table


def test_conform_columns_maps_external_table_to_raw_schema(spark):
    ddl = (
        "src_row bigint, track_name string, `artist(s)_name` string, `energy_%` double"
    )
    source_df = create_df(
        spark, f"{ddl}, artist_count int", [(7, "Rain", "Ann", 2e9, 1)]
    )
    conformed_df = cleaning.conform_columns(source_df)
    columns = (
        "src_row",
        "artist_names",
        "energy",
        "bpm",
        "musical_key",
        "released_day",
    )
    assert collect_rows(conformed_df.select(*columns)) == [
        (7, "Ann", "2000000000.000000", "0", "", None)
    ]
    with pytest.raises(ValueError, match="artist_count"):
        cleaning.conform_columns(source_df.drop("artist_count"))


def test_release_dates(spark):
    cases = [
        ("2021.0", "03", " +5 ", date(2021, 3, 5), "ok"),
        ("21", "1", "1", date(21, 1, 1), "ok"),
        ("1582", "10", "10", date(1582, 10, 10), "ok"),
        ("soon", "0", "1", None, "missing"),
        ("2021", "-0.9", "1", None, "missing"),
        ("2021", "13", "NA", None, "missing"),
        (None, "1", "1", None, "missing"),
        ("2021/3", None, "5", None, "missing"),
        ("2023", "2", "30", None, "invalid"),
        ("2,021", "1", "1", None, "invalid"),
        ("10000", "1", "1", None, "invalid"),
        ("2021", "-1", "1", None, "invalid"),
        ("2021", "1", "9" * 30, None, "invalid"),
    ]
    date_parts_df = create_df(
        spark, "released_year string, released_month string, released_day string", cases
    )
    result_df = cleaning.compose_release_date(date_parts_df).select(
        "release_date", cleaning.date_status()
    )
    assert collect_rows(result_df) == [case[3:] for case in cases]


def test_credits_split_on_comma_followed_by_space(spark):
    rows = [
        make_raw_row(1, "t", "A,B"),
        make_raw_row(2, "t", "A,  A\t, "),
        make_raw_row(3, "NA", "C"),
        make_raw_row(4, "t", "x, NA"),
    ]
    credits_df = cleaning.extract_raw_credits(table(spark, "track_rows", rows))
    assert collect_rows(credits_df.select("src_row", "pos", "artist_name")) == [
        (1, 0, "A,B"),
        (2, 0, "A"),
        (2, 1, "A"),
        (2, 2, ""),
        (4, 0, "x"),
        (4, 1, "NA"),
    ]


def test_reports_first_reject_reason_per_row_and_table(spark):
    long_name, overflow_value = "🌙" * 256, "9" * 20
    bad_date = {"released_year": "2023", "released_month": "2", "released_day": "30"}
    rows = [
        make_raw_row(
            1,
            long_name[1:],
            long_name[1:],
            artist_count=str(2**31 - 1),
            musical_key="k" * 50,
        ),
        make_raw_row(
            2, long_name, f"{long_name}, A, {long_name}", artist_count=overflow_value
        ),
        make_raw_row(3, "a", "A", artist_count=str(2**31), **bad_date),
        make_raw_row(4, "b", "A", streams=overflow_value, **bad_date),
        make_raw_row(
            5,
            "c",
            "A",
            streams=overflow_value,
            bpm=overflow_value,
            musical_mode="m" * 51,
        ),
        make_raw_row(6, "d", "A", energy=overflow_value),
        make_raw_row(7, None, long_name),
    ]
    assert_same_rows(
        collect_rows(
            find_load_rejects(cleaning.clean_tracks(table(spark, "track_rows", rows)))
        ),
        [
            (2, "artist", long_name, "too_long"),
            (2, "track", long_name, "too_long"),
            (3, "track", "a", "out_of_range"),
            (4, "track", "b", "bad_date"),
            (5, "streaming_metrics", "c", "out_of_range"),
            (5, "musical_attributes", "c", "too_long"),
            (6, "musical_attributes", "d", "out_of_range"),
        ],
    )
