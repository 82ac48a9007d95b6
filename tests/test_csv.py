"""Test ingestion of CSV track lists. The malformed records are synthetic."""

import csv
import gzip
import io
import random

import pytest
from cratebook.plans.load import add_csv_folder, load_csv_folder
from tests.helpers import collect_rows, table

HEADER = "track_name,artist(s)_name,artist_count"
SELECTED_COLUMNS = (
    "file_name",
    "record_no",
    "track_name",
    "artist_names",
    "artist_count",
)


@pytest.fixture
def faulty_folder(tmp_path):
    valid_records = [f"Title {n},Ann,1" for n in range(30)]
    records_by_file = {
        "good.csv": [
            *valid_records,
            '"Two\nlines",Ann,1,',
            "Short",
            f"{'t' * 256},Ann,1",
            f"Rain,{'n' * 256},1",
        ],
        "open.csv": ['"Two\nlines",Ann,1', "", '"Stray,Ann,1', *valid_records],
        "runs_on.csv": [*valid_records, '"Two\nlines" and more,Ann,1', *valid_records],
        "_hidden.csv": valid_records,
    }
    input_dir = tmp_path / "lists"
    input_dir.mkdir()
    for name, records in records_by_file.items():
        (input_dir / name).write_text("\n".join([HEADER, *records]))
    for name, text in {
        "empty.csv": "",
        "blank.csv": " \n\t\n",
        "other.csv": "x\n1\n",
    }.items():
        (input_dir / name).write_text(text)
    return str(input_dir)


def test_csv_load_reports_rejects_and_is_idempotent(
    spark, faulty_folder, tmp_path, caplog
):
    store = load_csv_folder(spark, faulty_folder, str(tmp_path / "catalog"))
    assert all(
        f"Refused {name}.csv" in caplog.text for name in ("open", "empty", "_hidden")
    )
    add_csv_folder(faulty_folder, store)
    assert (store.read("track").count(), store.read("refused_files").count()) == (32, 6)
    rejects_df = store.read("rejects").select("source", "src_row", "target_table")
    assert sorted(collect_rows(rejects_df)) == [
        ("good.csv", 33, "track"),
        ("good.csv", 34, "artist"),
    ]
