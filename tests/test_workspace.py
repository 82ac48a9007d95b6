from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from cratebook import workspace


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = workspace.materialize(spark.range(2))
    with workspace.scratch_scope(spark) as retain:
        [inner_df] = workspace.run_concurrently(
            spark, lambda: workspace.materialize(spark.range(3))
        )
        retained_df = retain(inner_df)
    assert not any(file.exists() for file in get_input_files(inner_df))
    assert (outer_df.count(), retained_df.count()) == (2, 3)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        file.is_relative_to(checkpoint_dir)
        for file in get_input_files(inner_df) + get_input_files(retained_df)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_spark)
