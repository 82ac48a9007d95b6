import pytest

from cratebook.cli import main
from tests import sample_list
from tests.helpers import create_df, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_maintenance_commands_run_sequentially_in_place(small_dir, tmp_path, capsys):
    catalog_dir = str(tmp_path)
    assert main(["import", small_dir, catalog_dir]) == 0
    assert main(["drop-orphans", catalog_dir]) == 0
    assert main(["insert", catalog_dir, f"{small_dir}/staged_rows.parquet"]) == 0
    assert main(["delete", catalog_dir, f"{small_dir}/removals.parquet"]) == 0
    assert main(["purge-copies", catalog_dir]) == 0
    assert main(["compact", catalog_dir]) == 0
    assert main(["bucket", catalog_dir, "corrected", "2"]) == 0
    assert main(["verify", catalog_dir]) == 0
    stdout = capsys.readouterr().out
    assert "verdicts:" in stdout and "purged_tracks:" in stdout


def test_raw_rows_without_optional_columns(spark, tmp_path, capsys):
    rows_dir, catalog_dir, totals_dir = (
        str(tmp_path / name) for name in ("rows", "catalog", "totals")
    )
    required_ddl = "track_name string, artist_names string, artist_count string"
    ddl = f"src_row bigint, delivery_no int, {required_ddl}"
    create_df(
        spark, ddl, [(1, 4, "Rain", "Zoé", "1"), (2, 4, "Sun", "zoe", "1")]
    ).write.parquet(rows_dir)

    assert main(["inspect", rows_dir, "artist_spellings"]) == 0
    assert main(["load-deliveries", rows_dir, catalog_dir]) == 0
    assert main(["load-rows", rows_dir, catalog_dir, "--merge"]) == 0
    assert main(["watch-rows", rows_dir, "artist_totals", totals_dir]) == 0
    assert main(["show", totals_dir, "totals"]) == 0
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("Zoé", "loaded: 4", "track: 2 rows", "total_streams")
    )


def test_check_layout_audit_csv_and_diff_commands(small_dir, tmp_path, capsys):
    old_dir, new_dir, audit_dir = (
        str(tmp_path / name) for name in ("old", "new", "audit")
    )
    assert main(["check-layout", f"{small_dir}/track.parquet", "track"]) == 0
    assert main(["check-layout", f"{small_dir}/track.parquet", "artist"]) == 1
    (tmp_path / "list.csv").write_text(sample_list.CSV)
    assert main(["audit-csv", str(tmp_path / "list.csv"), audit_dir]) == 0
    assert "n_loaded" in capsys.readouterr().out

    assert main(["import", small_dir, old_dir]) == 0
    assert main(["import", write_tables(tmp_path, {}), new_dir]) == 0
    for limit, is_expected_count in (
        ("3", lambda n: n == 3),
        ("0", lambda n: n > 1000),
    ):
        assert main(["diff", old_dir, new_dir, "--show", limit]) == 0
        assert is_expected_count(capsys.readouterr().out.count("deleted"))
