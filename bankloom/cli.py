"""Command-line interface: ``python -m bankloom <command>``."""

from __future__ import annotations

import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.analytics.investments import join_positions_and_trades
from bankloom.analytics.quality import find_constraint_violations, count_table_rows
from bankloom.functions.times import time_literal, utc_now
from bankloom.jobs import (
    archive,
    categories,
    enrichment,
    investments,
    refresh,
    retention,
    undo,
)
from bankloom.jobs.compaction import compact
from bankloom.jobs.exports import export_tables, write_count_report
from bankloom.jobs.imports import FILE_KINDS, import_files
from bankloom.operators.enrichers import Enricher, NamedEnricher
from bankloom.operators.labelling import ByJoin, BatchLabeller, build_rule_enricher
from bankloom.operators.logins import at_bank
from bankloom.plans.catalog import all_plans
from bankloom.schema.documents import DOCUMENT_SCHEMAS
from bankloom.schema.tables import FAILED_REQUESTS, LOADED_TABLES
from bankloom.scratch import temporary_scratch
from bankloom.session import build_session
from bankloom.sources.database import Database
from bankloom.sources.inbox import Inbox
from bankloom.sources.landing import list_landing_folder, read_landing_folder
from bankloom.sources.provider import LiveProvider
from bankloom.sources.snapshots import NUM_BANK_BUCKETS, LandingArea
from bankloom.sources.statement_files import scan_statement_files
from bankloom.sources.warehouse import ROWS_PER_FILE, Warehouse
from bankloom.streaming.files import watch_folder


def list_plans() -> None:
    """List the built-in plans."""
    for name, plan in sorted(all_plans().items()):
        print(f"{name:30} {inspect.getdoc(plan).splitlines()[0]}")


def run_plan(spark: SparkSession, args: Namespace) -> None:
    """Run a plan on a folder of raw tables, and show or save its result."""
    plan = all_plans()[args.plan]
    parameters = inspect.signature(plan).parameters
    settings = dict(setting.split("=", 1) for setting in args.set)
    if unknown := settings.keys() - parameters.keys():
        raise SystemExit(f"{args.plan} has no setting {', '.join(sorted(unknown))}")
    result = plan(
        spark,
        args.data_dir,
        **{name: _parse_setting(parameters[name], settings[name]) for name in settings},
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _parse_setting(parameter: inspect.Parameter, raw_value: str) -> Any:
    """Parse a setting as its annotated type. Enrichers and provider clients are specified as ``module:function``."""
    parsers = {
        "bool": lambda flag: {"true": True, "false": False}[flag.lower()],
        "Provider": lambda client: LiveProvider(pkgutil.resolve_name(client)),
        "int": int,
        "float": float,
        "date": date.fromisoformat,
        "datetime": datetime.fromisoformat,
        "Enricher": pkgutil.resolve_name,
    }
    return parsers.get(parameter.annotation.removesuffix(" | None"), str)(raw_value)


def refresh_logins(warehouse: Warehouse, args: Namespace) -> None:
    """Fetch provider data for every linked login, land the responses and load the kinds that have tables."""
    provider = LiveProvider(
        pkgutil.resolve_name(args.client), concurrency=args.concurrency
    )
    logins = at_bank(warehouse.spark.read.parquet(args.logins), args.bank)
    landing = LandingArea(warehouse.spark, args.landing, args.bank_groups)
    if categories.KIND in args.kinds:
        run_sql = f"SELECT {args.run_at:%Y%m%d%H%M%S} AS fetch_id, TIMESTAMP_NTZ '{args.run_at}' AS run_at"
        categories.fetch_categories(
            warehouse, provider, warehouse.spark.sql(run_sql), landing
        )
    schedule = refresh.schedule_all(logins, args.run_at, args.kinds)
    if set(args.kinds) & set(investments.INVESTMENT_KINDS):
        investments.refresh_investments(warehouse, provider, logins, schedule, landing)
    if kinds := [
        kind
        for kind in args.kinds
        if kind not in (categories.KIND, *investments.INVESTMENT_KINDS)
    ]:
        refresh.refresh_banks(warehouse, provider, logins, schedule, landing, kinds)


def import_replies(warehouse: Warehouse, args: Namespace) -> None:
    """Load the responses landed by previous refreshes, without calling the provider."""
    refresh.import_landed(
        warehouse, LandingArea(warehouse.spark, args.landing), args.kinds
    )


def import_folder(warehouse: Warehouse, args: Namespace) -> None:
    """Load new JSON files from a landing folder, once or continuously."""
    if args.every:
        watch_folder(
            args.folder, warehouse, args.kinds, args.every, args.prefix
        ).awaitTermination()
    else:
        files = list_landing_folder(
            warehouse.spark, args.folder, args.kinds, args.prefix
        )
        recent_files = (
            files.filter(F.col("landed_at") > time_literal(args.since))
            if args.since
            else files
        )
        print(
            "Files imported:",
            import_files(warehouse, recent_files, args.kinds) or "none",
        )


def archive_folder(warehouse: Warehouse, args: Namespace) -> None:
    """Import a landing folder, archive the processed files, and list those that are safe to delete."""
    archived_files = archive.import_and_archive(
        warehouse, Inbox(warehouse.spark, args.folder)
    )
    archived_files.select("stored_at").write.text(args.finished)


def show_positions(spark: SparkSession, args: Namespace) -> None:
    """Show each account's positions and trades from the investment data in the landing area."""
    landing = LandingArea(spark, args.landing)
    holdings, trades = (
        investments.read_landed_documents(landing, kind)
        for kind in investments.INVESTMENT_KINDS
    )
    join_positions_and_trades(holdings, trades).orderBy(
        "account_id", "security_id"
    ).show(args.rows, truncate=False)


def enrich_statements(warehouse: Warehouse, args: Namespace) -> None:
    """Label statement lines from a folder of CSV files or from a database table."""
    spark = warehouse.spark
    if args.table:
        requests = enrichment.build_requests_from_table(
            Database(args.source).read(spark, args.table, args.split_on)
        )
    else:
        statements = scan_statement_files(
            list_landing_folder(spark, args.source), args.source
        )
        requests = enrichment.build_requests_from_rows(statements)
    labeller = (
        ByJoin(spark.read.parquet(args.join_rules))
        if args.join_rules
        else BatchLabeller(_build_enricher(spark, args))
    )
    labelled = enrichment.enrich(
        warehouse, requests, labeller, LandingArea(spark, args.landing)
    )
    labelled.selectExpr(
        "count(*) - count(error) AS n_enriched", "count(error) AS n_failed"
    ).show()


def retry_requests(warehouse: Warehouse, args: Namespace) -> None:
    """Retry the requests from failed batches to isolate the bad records."""
    labeller = BatchLabeller(_build_enricher(warehouse.spark, args))
    enrichment.retry_failed(
        warehouse, labeller, LandingArea(warehouse.spark, args.landing)
    )
    print("Requests still failed:", warehouse.read(FAILED_REQUESTS).count())


def _build_enricher(spark: SparkSession, args: Namespace) -> Enricher:
    enricher = (
        build_rule_enricher(spark.read.parquet(args.rules))
        if args.rules
        else pkgutil.resolve_name(args.enricher)
    )
    return NamedEnricher(args.name, enricher) if args.name else enricher


def count_files(spark: SparkSession, args: Namespace) -> None:
    """Write a CSV report of the transaction and account counts for each file in a folder."""
    write_count_report(
        read_landing_folder(spark, args.folder, ["transactions"], args.prefix),
        args.report,
    )


def show_tables(warehouse: Warehouse, args: Namespace) -> None:
    """Show the row count of every stored table, or the first rows of one table."""
    if args.table:
        df = _read_table(warehouse, args.table)
        sort_columns = [name for name, dtype in df.dtypes if "map<" not in dtype]
        df.orderBy(*sort_columns).show(args.rows, truncate=False)
    elif table_dfs := {
        table: warehouse.read(table) for table in warehouse.tables().values()
    }:
        count_table_rows(table_dfs).orderBy("table_name").show(
            len(table_dfs), truncate=False
        )


def _read_table(warehouse: Warehouse, name: str) -> DataFrame:
    tables = warehouse.tables()
    if name not in tables:
        raise SystemExit(f"No table {name}. There are: {', '.join(sorted(tables))}")
    return warehouse.read(tables[name])


def query_tables(warehouse: Warehouse, args: Namespace) -> None:
    """Run a Spark SQL query over the stored tables."""
    warehouse.create_views()
    warehouse.spark.sql(args.query).show(args.rows, truncate=False)


def check_tables(warehouse: Warehouse, args: Namespace) -> None:
    """Validate the unique key and foreign key constraints of the loaded tables."""
    violations = find_constraint_violations(
        {table: warehouse.read(table) for table in LOADED_TABLES}
    )
    if examples := violations.take(args.rows):
        raise SystemExit(
            "\n".join(
                f"{rule}: {key} ({n_rows} rows)" for rule, key, n_rows in examples
            )
        )


def export_table(warehouse: Warehouse, args: Namespace) -> None:
    """Export one stored table, or "all" loaded tables, to a SQL database, overwriting tables of the same name."""
    database = Database(args.jdbc_url)
    if loaded_tables := [
        table for table in LOADED_TABLES if args.table in ("all", table.name)
    ]:
        export_tables(
            {table: warehouse.read(table) for table in loaded_tables}, database
        )
    else:
        database.write(_read_table(warehouse, args.table), args.table)


def delete_rows(warehouse: Warehouse, args: Namespace) -> None:
    """Delete imports or asset reports, cascading to their dependent rows."""
    if args.imports:
        retention.delete_imports(warehouse, _build_import_ids_df(warehouse, args))
    if args.reports:
        retention.delete_reports(
            warehouse,
            warehouse.spark.tvf.explode(F.lit(args.reports)).toDF("asset_report_id"),
        )


def undo_rows(warehouse: Warehouse, args: Namespace) -> None:
    """Roll back imports, restore the rows they superseded, and exclude the imports from later runs."""
    files = (
        list_landing_folder(warehouse.spark, args.folder, prefix=args.prefix)
        if args.folder
        else None
    )
    landing = LandingArea(warehouse.spark, args.landing) if args.landing else None
    undo.undo_imports(
        warehouse, _build_import_ids_df(warehouse, args), files=files, landing=landing
    )


def reload_rows(warehouse: Warehouse, args: Namespace) -> None:
    """Reload deleted or rolled-back imports from their landing folder or from a refresh's landing area."""
    if args.landing:
        undo.reload_landed(
            warehouse,
            _build_import_ids_df(warehouse, args),
            LandingArea(warehouse.spark, args.landing),
        )
    else:
        files = list_landing_folder(warehouse.spark, args.folder, prefix=args.prefix)
        undo.reload_files(warehouse, _build_import_ids_df(warehouse, args), files)


def _build_import_ids_df(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return warehouse.spark.tvf.explode(F.lit(args.imports)).toDF("import_id")


def compact_tables(warehouse: Warehouse, args: Namespace) -> None:
    """Compact small files, and print the paths that can now be expired."""
    compact(warehouse)
    print(*warehouse.unused_paths(), sep="\n")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="bankloom", description="Fetch, load, enrich and analyse bank data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[..., None], *positionals: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional)
        if "warehouse" in positionals:
            subparser.add_argument(
                "--rows-per-file",
                type=int,
                default=ROWS_PER_FILE,
                help="for tables it writes",
            )
        return subparser

    add_command("plans", list_plans)

    run_cmd = add_command("run", run_plan)
    run_cmd.add_argument("plan", choices=sorted(all_plans()), metavar="plan")
    run_cmd.add_argument("data_dir")
    run_cmd.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a keyword of the plan",
    )
    run_cmd.add_argument(
        "--save", metavar="FOLDER", help="write the result as Parquet into a new folder"
    )

    refresh_cmd = add_command(
        "refresh", refresh_logins, "warehouse", "logins", "landing"
    )
    refresh_cmd.add_argument(
        "--client",
        required=True,
        metavar="MODULE:FUNCTION",
        help="returns the provider's client",
    )
    refresh_cmd.add_argument("--kinds", nargs="+", default=refresh.REFRESHED_KINDS)
    refresh_cmd.add_argument(
        "--bank", default="", help="only logins whose bank name contains this"
    )
    refresh_cmd.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="repeat it to resume a run",
    )
    refresh_cmd.add_argument(
        "--concurrency", type=int, default=LiveProvider.concurrency
    )
    refresh_cmd.add_argument(
        "--bank-groups",
        type=int,
        default=NUM_BANK_BUCKETS,
        help="landing folders per kind and month",
    )

    import_landed_cmd = add_command(
        "import-landed", import_replies, "warehouse", "landing"
    )
    import_landed_cmd.add_argument(
        "--kinds", nargs="+", default=refresh.LOGIN_KINDS, choices=refresh.LOGIN_KINDS
    )

    import_cmd = add_command("import", import_folder, "warehouse", "folder")
    import_cmd.add_argument(
        "--kinds", nargs="+", default=FILE_KINDS, choices=DOCUMENT_SCHEMAS
    )
    timing_group = import_cmd.add_mutually_exclusive_group()
    timing_group.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep watching the folder, such as "1 minute"',
    )
    timing_group.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="open only files modified after this UTC time",
    )

    enrich_cmd = add_command(
        "enrich", enrich_statements, "warehouse", "source", "landing"
    )
    enrich_cmd.add_argument(
        "--table", help="read this table; the source is then a JDBC address"
    )
    enrich_cmd.add_argument(
        "--split-on",
        metavar="COLUMN",
        help="read the table in parallel ranges of this column",
    )
    for subparser in (
        enrich_cmd,
        add_command("retry", retry_requests, "warehouse", "landing"),
    ):
        labeller_group = subparser.add_mutually_exclusive_group(required=True)
        labeller_group.add_argument(
            "--rules", metavar="PARQUET", help="a rule table, used as the enricher"
        )
        labeller_group.add_argument("--enricher", metavar="MODULE:FUNCTION")
        subparser.add_argument(
            "--name",
            help="store the enricher's answers under this name; a new name asks anew",
        )
        if subparser is enrich_cmd:
            labeller_group.add_argument(
                "--join-rules",
                metavar="PARQUET",
                help="a rule table of any size, used by a join",
            )

    count_cmd = add_command("count", count_files, "folder", "report")
    show_cmd = add_command("show", show_tables, "warehouse")
    show_cmd.add_argument("table", nargs="?")
    sql_cmd = add_command("sql", query_tables, "warehouse", "query")
    check_cmd = add_command("check", check_tables, "warehouse")
    add_command("export", export_table, "warehouse", "table", "jdbc_url")
    add_command("compact", compact_tables, "warehouse")

    delete_cmd = add_command("delete", delete_rows, "warehouse")
    delete_cmd.add_argument("--imports", nargs="+", type=int, metavar="ID")
    delete_cmd.add_argument("--reports", nargs="+", metavar="ID")

    undo_cmd = add_command("undo", undo_rows, "warehouse")
    reload_cmd = add_command("reload", reload_rows, "warehouse")
    for subparser in (undo_cmd, reload_cmd):
        source_group = subparser.add_mutually_exclusive_group(
            required=subparser is reload_cmd
        )
        source_group.add_argument(
            "--folder", help="the landing folder that holds their files"
        )
        source_group.add_argument(
            "--landing", help="the landing area of the refresh that fetched them"
        )
        subparser.add_argument(
            "--imports", nargs="+", type=int, metavar="ID", required=True
        )

    archive_cmd = add_command("archive", archive_folder, "warehouse", "folder")
    archive_cmd.add_argument(
        "finished", help="a new folder for the list of files that are safely archived"
    )
    positions_cmd = add_command("positions", show_positions, "landing")

    for subparser in (import_cmd, count_cmd, undo_cmd, reload_cmd):
        subparser.add_argument(
            "--prefix", default="", help="text that file names carry before their kind"
        )
    for subparser in (run_cmd, show_cmd, sql_cmd, check_cmd, positions_cmd):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.action is list_plans:
        return list_plans()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_scratch(spark):
        return args.action(
            (
                Warehouse(spark, args.warehouse, args.rows_per_file)
                if "warehouse" in args
                else spark
            ),
            args,
        )
