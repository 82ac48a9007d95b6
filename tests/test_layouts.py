"""Test schema validation. The schema violations are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cratebook.cli import main
from cratebook.queries import loading, upkeep
from cratebook.schema import SchemaError
from cratebook.sources.layouts import check_layouts
from tests.helpers import create_df, collect_rows, write_tables

RAW_DATA = {
    "src_row": [1, 2],
    "track_name": ["a", None],
    "artist_names": ["b", "c"],
    "artist_count": ["1", "1"],
}


@pytest.mark.parametrize(
    ("columns", "fault"),
    [
        (
            {"artist_id": [1], "name": ["Ann"]},
            "absent columns: artist_name; extra columns: name",
        ),
        ({"artist_id": [1], "artist_name": ["Ann"], "age": [3]}, "extra columns: age"),
        ({"artist_id": ["1"], "artist_name": ["Ann"]}, "mistyped columns: artist_id"),
        ({"artist_id": [1, 2, 3], "artist_name": ["", None, None]}, "null rows: 2"),
    ],
)
def test_import_reports_schema_errors_and_writes_nothing(
    spark, tmp_path, capsys, columns, fault
):
    data_dir = write_tables(tmp_path, {})
    pq.write_table(pa.table(columns), tmp_path / "artist.parquet")
    with pytest.raises(SchemaError, match=fault):
        upkeep.catalog_write(spark, data_dir)
    assert main(["import", data_dir, str(tmp_path / "catalog")]) == 1
    assert fault in capsys.readouterr().err and not (tmp_path / "catalog").exists()


@pytest.mark.parametrize(
    ("columns", "fault"),
    [
        (
            {
                name.replace("track", "Track"): values
                for name, values in RAW_DATA.items()
            },
            "absent columns: track_name",
        ),
        (RAW_DATA | {"src_row": [1, None]}, "null rows: 1"),
    ],
)
def test_load_raises_on_raw_schema_violations(spark, tmp_path, columns, fault):
    pq.write_table(pa.table(columns), tmp_path / "track_rows.parquet")
    with pytest.raises(SchemaError, match=fault):
        loading.load_catalog(spark, str(tmp_path))


def test_schema_check_ignores_column_order_and_counts_rows_with_nulls(spark):
    df = create_df(
        spark, "track_id bigint, artist_id bigint", [(None, None), (1, None), (1, 1)]
    )
    assert collect_rows(check_layouts(df, ["artist_track", "track"])) == [
        ("artist_track", "", "", "", 2, False),
        ("track", "artist_count, release_date, track_name", "", "artist_id", 1, False),
    ]
    assert check_layouts(df.dropna(), ["artist_track"]).first().accepted
