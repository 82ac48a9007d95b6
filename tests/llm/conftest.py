import pyarrow.parquet as pq
import pytest

from tests.helpers import create_df
from tests.llm.corpus import DOCUMENTS_DDL, make_edge_case_rows


@pytest.fixture(scope="session")
def corpus_dir(spark, small_dir, tmp_path_factory):
    """Return a folder whose ``documents`` table holds the smallest sample plus edge-case rows."""
    folder = tmp_path_factory.mktemp("corpus")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    pq.write_table(
        docs.union(create_df(spark, DOCUMENTS_DDL, make_edge_case_rows())).toArrow(),
        folder / "documents.parquet",
    )
    return str(folder)


@pytest.fixture
def no_documents(spark):
    return create_df(spark, DOCUMENTS_DDL, [])
