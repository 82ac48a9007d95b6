from datetime import date

import pytest
from pyspark.errors import AnalysisException
from cratebook.reports.sql import run_sql
from cratebook.sources.tables import read_catalog
from tests.helpers import collect_rows, write_tables


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT nothing FROM artist",
        "SELEC 1",
        "INSERT OVERWRITE artist VALUES (2, 'x')",
    ],
)
def test_catalog_remains_usable_after_rejected_statement(spark, tmp_path, statement):
    catalog = read_catalog(spark, write_tables(tmp_path, {"artist": [(1, "Ann")]}))
    with pytest.raises(AnalysisException):
        run_sql(catalog, statement)
    result_df = run_sql(catalog, "SELECT artist_name || '{x}' AS who FROM artist")
    assert (result_df.columns, collect_rows(result_df)) == (["who"], [("Ann{x}",)])
