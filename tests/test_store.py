from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cratebook import Catalog
from cratebook.operators.changes import delete, insert, upsert
from cratebook.plans.maintenance import compact_catalog
from cratebook.schema import SchemaError
from cratebook.sources import store as store_module
from cratebook.sources.store import TableStore, open_catalog, write_catalog
from tests.helpers import create_catalog, collect_catalog, create_df, collect_rows


def create_key_value_df(spark, *rows):
    return create_df(spark, "k bigint, v string", rows)


def read_rows_on_disk(directory):
    """Read all Parquet rows under a directory, including files not listed in a manifest."""
    tables = (pq.ParquetFile(file).read() for file in directory.rglob("*.parquet"))
    return sorted(
        (tuple(row.values()) for table in tables for row in table.to_pylist()), key=repr
    )


def test_write_catalog_overwrites_and_preserves_empty_table_schemas(spark, tmp_path):
    catalog_dir = str(tmp_path / "my [1] catalog")
    write_catalog(
        create_catalog(spark, artist=[(1, "Old")], track=[(1, "Old")]), catalog_dir
    )
    catalog = create_catalog(
        spark, artist=[(2, ""), (3, "Zoé🌙")], artist_track=[(2, 99)]
    )
    write_catalog(catalog, catalog_dir)
    reopened = open_catalog(spark, catalog_dir)
    assert collect_catalog(reopened) == collect_catalog(catalog)
    assert reopened.track.dtypes == Catalog.empty(spark).track.dtypes
    assert read_rows_on_disk(tmp_path) == [(2, ""), (2, 99), (3, "Zoé🌙")]


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.drop("artist_name"),
        lambda df: df.withColumn("extra", F.lit(1)),
        lambda df: df.withColumn("artist_id", F.lit("1")),
    ],
)
def test_schema_mismatch_is_rejected_before_writing(spark, tmp_path, spoil):
    catalog = Catalog.empty(spark)
    with pytest.raises(SchemaError, match="artist"):
        write_catalog(replace(catalog, artist=spoil(catalog.artist)), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_open_catalog_raises_when_catalog_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_catalog(spark, str(tmp_path))


def test_changes_apply_in_order_across_compaction(spark, tmp_path):
    key_df = create_key_value_df(spark, (1,)).select("k")
    steps = [
        (
            [insert("t", create_key_value_df(spark, (1, "a"), (2, "b")))],
            {1: "a", 2: "b"},
        ),
        (
            [upsert("t", create_key_value_df(spark, (2, "c"), (3, "d")), ["k"])],
            {1: "a", 2: "c", 3: "d"},
        ),
        (
            [
                upsert("t", create_key_value_df(spark, (1, "e")), ["k"]),
                delete("t", key_df),
            ],
            {2: "c", 3: "d"},
        ),
        (
            [delete("t", key_df), insert("t", create_key_value_df(spark, (1, "f")))],
            {1: "f", 2: "c", 3: "d"},
        ),
        ([upsert("t", create_key_value_df(spark), ["k"])], {1: "f", 2: "c", 3: "d"}),
    ]
    for step, (changes, expected) in enumerate(steps):
        if step == 3:
            TableStore(spark, str(tmp_path)).compact()
        TableStore(spark, str(tmp_path)).commit(changes)
        assert sorted(collect_rows(TableStore(spark, str(tmp_path)).read("t"))) == list(
            expected.items()
        )


def test_staged_rows_are_not_visible_until_published(spark, tmp_path):
    writer = TableStore(spark, str(tmp_path))
    writer.commit([insert("t", create_key_value_df(spark, (1, "a")))], {"step": 1})
    staged_manifest = writer.stage(
        [insert("t", create_key_value_df(spark, (2, "b")))], {"step": 2}
    )
    snapshot_before = TableStore(spark, str(tmp_path))
    writer.publish(staged_manifest)
    snapshot_after = TableStore(spark, str(tmp_path))
    assert (snapshot_before.read("t").count(), snapshot_before.progress) == (
        1,
        {"step": 1},
    )
    assert (snapshot_after.read("t").count(), snapshot_after.progress) == (
        2,
        {"step": 2},
    )


def test_second_writer_fails_on_commit_conflict(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit([insert("t", create_key_value_df(spark, (1, "a")))])
    with pytest.raises(FileExistsError):
        second_writer.commit([insert("t", create_key_value_df(spark, (2, "b")))])
    assert collect_rows(TableStore(spark, str(tmp_path)).read("t")) == [(1, "a")]


def test_small_commits_are_append_only_until_compaction(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit(
        [insert("t", create_key_value_df(spark, *((k, "old") for k in range(100))))],
        {"step": 1},
    )
    for k in range(40):
        store.commit([upsert("t", create_key_value_df(spark, (k, "new")), ["k"])])
    store.commit([upsert("t", create_key_value_df(spark), ["k"])])
    assert (len(read_rows_on_disk(tmp_path)), len(list(tmp_path.glob("t/part=*")))) == (
        140,
        41,
    )

    (tmp_path / "t" / "notes.txt").write_text("not the store's")
    current_rows = sorted(collect_rows(store.read("t")), key=repr)
    for _ in range(2):
        assert compact_catalog(spark, str(tmp_path)) == []
        assert read_rows_on_disk(tmp_path) == current_rows and len(current_rows) == 100
    assert (tmp_path / "t" / "notes.txt").exists()
    assert TableStore(spark, str(tmp_path)).progress == {"step": 1}


def test_compaction_reports_parts_from_previous_run_without_deleting_them(
    spark, tmp_path, monkeypatch
):
    df = create_key_value_df(spark, (1, "a"))
    TableStore(spark, str(tmp_path)).commit(
        [insert("t", df), delete("t", df.select("k"))]
    )
    monkeypatch.setattr(store_module, "_own_parts", {})
    part_paths = sorted(map(str, tmp_path.glob("t/part=*")))
    assert (
        compact_catalog(spark, str(tmp_path))
        == part_paths
        == sorted(map(str, tmp_path.glob("t/*")))
    )
    compacted_df = TableStore(spark, str(tmp_path)).read("t")
    assert (compacted_df.dtypes, compacted_df.count()) == (df.dtypes, 0)
