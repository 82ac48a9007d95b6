"""CSV ingestion jobs. Input files are first extracted from the ``track_csv`` archive table."""

from pyspark.sql import DataFrame, SparkSession

from cratebook.operators.views import concat_artists_by_id, track_sheet
from cratebook.plans.load import load_and_report, load_csv_folder
from cratebook.queries.cleaning import missing_sql
from cratebook.queries.loading import LOAD_CATALOG_SQL, NEW_CATALOG_SQL
from cratebook.queries.reports import RUN_REPORTS_SQL
from cratebook.reports.menu import stack_reports
from cratebook.schema import CSV_NAMES, DEFAULTS, RAW_FIELDS, REQUIRED_FIELDS
from cratebook.sources.csv_archive import check_headers, unpack
from cratebook.sources.csv_lists import TrackLists
from cratebook.sources.tables import read_table
from cratebook.workspace import new_folder_path

_CELLS_SQL = """
list_transform(regexp_extract_all({} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell))
"""

_REQUIRED_COLUMNS = [CSV_NAMES[name] for name in REQUIRED_FIELDS]
_OPTIONAL_COLUMNS = [
    name for name in CSV_NAMES.values() if name not in _REQUIRED_COLUMNS
]

RECORDS_SQL = f"""
headers AS (
    SELECT file_name, {_CELLS_SQL.format("arg_min(header_text, record_id)")} AS names
    FROM track_csv GROUP BY file_name
),
records AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY record_id) AS record_no,
           {_CELLS_SQL.format("record_text")} AS cells
    FROM track_csv WHERE NOT regexp_full_match(record_text, ' *')
)
"""


def _fields_sql(defaults: dict[str, str]) -> str:
    def build_field_sql(name: str) -> str:
        position = f"list_position(names, '{CSV_NAMES[name]}')"
        default = repr(defaults[name]) if name in defaults else "NULL"
        return f"""CASE WHEN {position} IS NULL THEN {default}
                        WHEN NOT {missing_sql(f"cells[{position}]")} THEN cells[{position}]
                   END AS {name}"""

    return ", ".join(map(build_field_sql, RAW_FIELDS))


def _unpack_csv_files(spark: SparkSession, data_dir: str) -> str:
    csv_dir = new_folder_path(spark, "track-lists")
    unpack(read_table(spark, data_dir, "track_csv"), csv_dir)
    return csv_dir


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archived file's missing and extra columns, and whether it can be loaded."""
    return check_headers(read_table(spark, data_dir, "track_csv"))


_MISSING_COLUMNS_SQL = (
    "array_to_string(list_sort(list_filter({}, lambda name: name NOT IN {})), ', ')"
)

CHECK_CSV_HEADERS_SQL = f"""
WITH {RECORDS_SQL}
SELECT file_name, (SELECT count(*) FROM records WHERE file_name = headers.file_name) AS records,
       {_MISSING_COLUMNS_SQL.format(_REQUIRED_COLUMNS, "names")} AS absent_required,
       {_MISSING_COLUMNS_SQL.format(_OPTIONAL_COLUMNS, "names")} AS absent_optional,
       {_MISSING_COLUMNS_SQL.format("names", _REQUIRED_COLUMNS + _OPTIONAL_COLUMNS)} AS extra_columns,
       list_has_all(names, {_REQUIRED_COLUMNS}) AS accepted
FROM headers
"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all CSV files as string fields."""
    return TrackLists(spark, _unpack_csv_files(spark, data_dir)).fields()


CSV_SCAN_SQL = f"""
WITH {RECORDS_SQL}
SELECT file_name, record_no, {_fields_sql({})} FROM records JOIN headers USING (file_name)
"""


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read files with valid headers as string fields, filling missing columns with defaults."""
    return TrackLists(spark, _unpack_csv_files(spark, data_dir)).conformed()


CONFORM_COLUMNS_SQL = f"""
WITH {RECORDS_SQL}
SELECT file_name, record_no, {_fields_sql(DEFAULTS)} FROM records JOIN headers USING (file_name)
WHERE list_has_all(names, {_REQUIRED_COLUMNS})
"""

# CTE that shadows the ``track_rows`` table with the conformed CSV records.
CSV_TRACK_ROWS_SQL = f"""
track_rows AS (
    SELECT row_number() OVER (ORDER BY file_name, record_no) AS src_row, *
    FROM ({CONFORM_COLUMNS_SQL})
)
"""


def csv_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into a new catalog, and return one denormalised row per track."""
    store = load_csv_folder(
        spark, _unpack_csv_files(spark, data_dir), new_folder_path(spark, "catalog")
    )
    return track_sheet(store.catalog(), concat_artists_by_id())


CSV_TO_CATALOG_SQL = f"WITH {CSV_TRACK_ROWS_SQL} FROM ({LOAD_CATALOG_SQL})"


def csv_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into a new catalog, validate it, and union all ten reports."""
    catalog_dir = new_folder_path(spark, "catalog")
    return stack_reports(
        load_and_report(spark, _unpack_csv_files(spark, data_dir), catalog_dir)
    )


CSV_TO_REPORTS_SQL = f"WITH {CSV_TRACK_ROWS_SQL}, {NEW_CATALOG_SQL} {RUN_REPORTS_SQL}"
