"""Command-line interface. Each command is a function whose docstring is its help text."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from cratebook.analytics.menu import CATALOG_ANALYSES, ROW_ANALYSES
from cratebook.operators.cleaning import conform_columns
from cratebook.operators.diff import diff_catalogs
from cratebook.operators.integrity import IntegrityError, verify_keys
from cratebook.plans import maintenance
from cratebook.plans.csv_audit import FILES, audit_csv_folder
from cratebook.plans.deliveries import load_deliveries
from cratebook.plans.load import add_csv_folder, add_rows, load_csv_folder, load_rows
from cratebook.reports.menu import MENU, list_reports, run_reports
from cratebook.reports.sql import run_sql
from cratebook.schema import TRACK_ROWS_SCHEMA
from cratebook.session import build_session
from cratebook.sources.bucketed import write_bucketed
from cratebook.sources.layouts import LAYOUTS, require_layout
from cratebook.sources.store import TableStore, write_catalog
from cratebook.sources.tables import read_with_inferred_schema, read_validated_catalog
from cratebook.streaming import artist_totals, catalog_load, monitors, resends
from cratebook.streaming.csv_folder import stream_csv_folder
from cratebook.streaming.runner import read_parquet_stream

_ROW_STREAMS = {
    "catalog": catalog_load.stream_catalog_load,
    "artist_totals": artist_totals.stream_artist_totals,
    "daily_quality": monitors.stream_daily_quality,
    "weekly_gains": monitors.stream_weekly_gains,
    "distinct_rows": resends.stream_drop_resent,
}

_ARGUMENTS = {
    "catalog": {"help": "the folder of a stored catalog"},
    "other": {"help": "the folder of a later version of that catalog"},
    "path": {"help": "a Parquet table"},
    "layout": {"choices": LAYOUTS, "metavar": "layout", "help": "one of %(choices)s"},
    "csv_folder": {"help": "a folder of CSV track lists, or a single file"},
    "data_dir": {"help": "a folder with one <table>.parquet per catalog table"},
    "rows": {"help": "a Parquet table of raw track rows"},
    "requests": {"help": "a Parquet table with the columns artist_id and track_id"},
    "staged": {"help": "a Parquet table of staged rows"},
    "inbox": {"help": "the folder in which files arrive"},
    "target": {"help": "the folder for the result"},
    "folder": {"help": "the folder of a stored catalog or of a streaming job"},
    "table": {"help": "the name of a table in that folder, such as rejects"},
    "database": {"help": "a database of the cluster's metastore"},
    "buckets": {"type": int, "help": "the number of buckets per table"},
    "statement": {"help": "a Spark SQL query"},
    "names": {"nargs": "*", "help": "the reports to run; all ten if none is named"},
    "analysis": {
        "choices": CATALOG_ANALYSES,
        "metavar": "analysis",
        "help": "one of %(choices)s",
    },
    "check": {
        "choices": ROW_ANALYSES,
        "metavar": "check",
        "help": "one of %(choices)s",
    },
    "result": {
        "choices": _ROW_STREAMS,
        "metavar": "result",
        "help": "one of %(choices)s",
    },
    "--merge": {
        "action": "store_true",
        "help": "add to the stored catalog, don't start afresh",
    },
    "--interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "--out": {"help": "write the whole result to this new folder and don't print it"},
    "--out-format": {"choices": ("parquet", "csv"), "default": "parquet"},
    "--show": {
        "type": int,
        "default": 100,
        "help": "how many rows to print; 0 for all",
    },
}


def _store(folder: str) -> TableStore:
    return TableStore(build_session(), folder)


def _read_table(table: str) -> DataFrame:
    return read_with_inferred_schema(build_session(), table)


def _output_result(
    result: DataFrame, out: str | None, out_format: str, show: int
) -> None:
    if out:
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        result.write.save(
            out, out_format, header=True, escape='"', **whitespace_options
        )
    else:
        result.show(show or 2**31 - 1, truncate=False)


def _print_row_counts(folder: str) -> None:
    store = _store(folder)
    for table in store.table_names():
        print(f"{table}: {store.read(table).count()} rows")


def _apply_correction(catalog: str, correction: maintenance.Correction) -> None:
    maintenance.apply_correction(_store(catalog), correction)
    _print_row_counts(catalog)


def _cmd_load(csv_folder: str, catalog: str, merge: bool) -> None:
    """Clean CSV track lists and store them as a catalog."""
    if merge:
        add_csv_folder(csv_folder, _store(catalog))
    else:
        load_csv_folder(build_session(), csv_folder, catalog)
    _print_row_counts(catalog)


def _cmd_load_rows(rows: str, catalog: str, merge: bool) -> None:
    """Clean raw track rows and store them as a catalog."""
    if merge:
        add_rows(_read_table(rows), _store(catalog))
    else:
        load_rows(_read_table(rows), catalog)
    _print_row_counts(catalog)


def _cmd_load_deliveries(rows: str, catalog: str) -> None:
    """Incrementally load new deliveries into a catalog. Rerun to resume after a failure."""
    loaded_deliveries = load_deliveries(_read_table(rows), _store(catalog))
    print(f"Deliveries loaded: {', '.join(map(str, loaded_deliveries)) or 'none'}")


def _cmd_import(data_dir: str, catalog: str) -> None:
    """Import five plain Parquet tables as a catalog."""
    write_catalog(read_validated_catalog(build_session(), data_dir), catalog)
    _print_row_counts(catalog)


def _cmd_show(folder: str, table: str, **output) -> None:
    """Show or export one stored table."""
    _output_result(_store(folder).read(table), **output)


def _cmd_reports() -> None:
    """List the available reports."""
    for name, description in list_reports().items():
        print(f"{name:28}{description}")


def _cmd_report(catalog: str, names: list[str], out: str | None, **output) -> None:
    """Run reports by name."""
    for name, report_df in run_reports(
        _store(catalog).catalog(), names or MENU
    ).items():
        print(f"{name}: {MENU[name].description}")
        _output_result(report_df, out and f"{out}/{name}", **output)


def _cmd_sql(catalog: str, statement: str, **output) -> None:
    """Run a Spark SQL query against the five catalog tables."""
    _output_result(run_sql(_store(catalog).catalog(), statement), **output)


def _cmd_analyse(catalog: str, analysis: str, **output) -> None:
    """Run an analysis of a whole catalog."""
    _output_result(CATALOG_ANALYSES[analysis](_store(catalog).catalog()), **output)


def _cmd_inspect(rows: str, check: str, **output) -> None:
    """Inspect raw track rows before loading them."""
    _output_result(ROW_ANALYSES[check](conform_columns(_read_table(rows))), **output)


def _cmd_verify(catalog: str) -> None:
    """Fail if a catalog contains duplicate keys or orphaned rows."""
    verify_keys(_store(catalog).catalog())
    print("No repeated keys and no orphans.")


def _cmd_insert(catalog: str, staged: str) -> None:
    """Insert staged rows that satisfy all constraints."""
    _apply_correction(catalog, maintenance.make_insert_correction(_read_table(staged)))


def _cmd_delete(catalog: str, requests: str) -> None:
    """Delete artists and tracks, cascading to dependent rows."""
    _apply_correction(
        catalog, maintenance.make_delete_correction(_read_table(requests))
    )


def _cmd_purge_copies(catalog: str) -> None:
    """Delete unreferenced duplicate tracks."""
    _apply_correction(catalog, maintenance.purging_copies)


def _cmd_drop_orphans(catalog: str) -> None:
    """Delete orphaned rows that reference a missing artist or track."""
    _apply_correction(catalog, maintenance.dropping_orphans)


def _cmd_compact(folder: str) -> None:
    """Compact a folder's tables to remove stale rows, and list the parts that can be deleted."""
    for path in maintenance.compact_catalog(build_session(), folder):
        print(path)


def _cmd_bucket(catalog: str, database: str, buckets: int) -> None:
    """Copy a catalog into bucketed metastore tables for shuffle-free joins."""
    write_bucketed(_store(catalog).catalog(), database, buckets)


def _cmd_diff(catalog: str, other: str, **output) -> None:
    """List the rows and values that differ between two catalogs."""
    _output_result(
        diff_catalogs(_store(catalog).catalog(), _store(other).catalog()), **output
    )


def _cmd_check_layout(path: str, layout: str) -> None:
    """Validate a table's schema, failing on mismatched columns or types, or on null keys."""
    require_layout(_read_table(path), layout)
    print(f"The table fits the layout {layout!r}.")


def _cmd_audit_csv(csv_folder: str, target: str, **output) -> None:
    """Audit which CSV files and records a load would ingest or drop."""
    _output_result(
        audit_csv_folder(build_session(), csv_folder, target).read(FILES), **output
    )


def _cmd_watch_csv(inbox: str, target: str, interval: str | None) -> None:
    """Stream incoming CSV track lists and append the cleaned rows to a table."""
    stream_csv_folder(build_session(), inbox, target, interval).awaitTermination()


def _cmd_watch_rows(inbox: str, result: str, target: str, interval: str | None) -> None:
    """Incrementally update a result from a Parquet file stream of raw track rows."""
    stream_df = read_parquet_stream(build_session(), inbox, TRACK_ROWS_SCHEMA)
    _ROW_STREAMS[result](stream_df, target, interval).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cratebook", description="Music catalog jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Callable[..., None], *arguments: str) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    output_flags = ("--out", "--out-format", "--show")
    add_command("load", _cmd_load, "csv_folder", "catalog", "--merge")
    add_command("load-rows", _cmd_load_rows, "rows", "catalog", "--merge")
    add_command("load-deliveries", _cmd_load_deliveries, "rows", "catalog")
    add_command("import", _cmd_import, "data_dir", "catalog")
    add_command("show", _cmd_show, "folder", "table", *output_flags)
    add_command("reports", _cmd_reports)
    add_command("report", _cmd_report, "catalog", "names", *output_flags)
    add_command("sql", _cmd_sql, "catalog", "statement", *output_flags)
    add_command("analyse", _cmd_analyse, "catalog", "analysis", *output_flags)
    add_command("inspect", _cmd_inspect, "rows", "check", *output_flags)
    add_command("verify", _cmd_verify, "catalog")
    add_command("insert", _cmd_insert, "catalog", "staged")
    add_command("delete", _cmd_delete, "catalog", "requests")
    add_command("purge-copies", _cmd_purge_copies, "catalog")
    add_command("drop-orphans", _cmd_drop_orphans, "catalog")
    add_command("compact", _cmd_compact, "folder")
    add_command("bucket", _cmd_bucket, "catalog", "database", "buckets")
    add_command("diff", _cmd_diff, "catalog", "other", *output_flags)
    add_command("check-layout", _cmd_check_layout, "path", "layout")
    add_command("audit-csv", _cmd_audit_csv, "csv_folder", "target", *output_flags)
    add_command("watch-csv", _cmd_watch_csv, "inbox", "target", "--interval")
    add_command(
        "watch-rows", _cmd_watch_rows, "inbox", "result", "target", "--interval"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = vars(_build_parser().parse_args(argv))
    try:
        arguments.pop("command")(**arguments)
    except (FileNotFoundError, IntegrityError, PySparkException, ValueError) as error:
        print(f"cratebook: {error}", file=sys.stderr)
        return 1
    return 0
