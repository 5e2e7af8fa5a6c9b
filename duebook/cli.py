"""Build, update and query a consumer lender's loan and payment warehouse."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from duebook.catalog import AREAS, JOBS, get_jobs_in_area, get_job_summary
from duebook.plans.book import open_book
from duebook.quality.checks import load_suite, run_checks
from duebook.quality.health import WAREHOUSE_SUITE
from duebook.session import build_session
from duebook.sources.files import InvalidHeaderError
from duebook.sources.layout import LAYER_BY_TABLE, Warehouse
from duebook.sources.replay import ArchiveChangedError
from duebook.streaming.feeds import line_feed, table_feed
from duebook.streaming.ingest import PaymentFactSink, PaymentFileSink, union_feeds
from duebook.streaming.signals import DelinquencyFlags, PaymentBursts
from duebook.streaming.totals import DailyCollections, FeedQuality
from duebook.warehouse.current import ingest_deliveries, update_derived
from duebook.warehouse.evolution import append_landed_details
from duebook.warehouse.export import publish_catalog
from duebook.warehouse.facts import FACT_TABLE, FactLoader, repair_orphans
from duebook.warehouse.gate import StagingValidationError
from duebook.warehouse.loans import current_loans
from duebook.warehouse.refresh import TABLE_DEPENDENCIES, refresh

STREAMING_JOBS = {
    "payment-files": PaymentFileSink,
    "payment-facts": PaymentFactSink,
    "daily-collections": DailyCollections,
    "delinquency-flags": DelinquencyFlags,
    "feed-quality": FeedQuality,
    "payment-bursts": PaymentBursts,
}
DEFAULT_SHOW_ROWS = 50


def _open(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.rows, truncate=False)


def _refresh(options: Namespace) -> None:
    """Build the nine tables from loans.csv and payments.jsonl, and check them."""
    warehouse = refresh(
        build_session(),
        options.sources,
        options.warehouse,
        tables=options.tables,
        resume=options.resume,
        strict=options.strict,
        general_csv=options.general_csv,
        by_header=not options.no_header,
        checks=load_suite(options.suite),
    )
    warehouse.read("run_metrics").show(truncate=False)
    if warehouse.table("check_results").exists():
        failed_df = warehouse.read("check_results").where("NOT passed")
        for check in failed_df.collect():
            print(
                f"{check.severity} {check.table_name}: not true that {check.description}"
            )


def _check(options: Namespace) -> int:
    """Run a check suite on the stored tables. Exits with 1 if a check of severity ERROR fails."""
    warehouse = _open(options)
    suite = load_suite(options.suite)
    error_metrics = {"errors": expr("count_if(NOT passed AND severity = 'ERROR')")}
    table = warehouse.table("check_results")
    table.replace(run_checks(suite, warehouse.read), measures=error_metrics)
    table.read().show(len(suite), truncate=False)
    return min(table.latest().metrics["errors"], 1)


def _sql(options: Namespace) -> None:
    """Run a SQL query against the warehouse tables."""
    warehouse = _open(options)
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(options.query), options)


def _history(options: Namespace) -> None:
    """List the latest versions of every stored table, newest first."""
    _write_or_show(_open(options).history().orderBy(desc("committed_at")), options)


def _paths(options: Namespace) -> None:
    """Print the Parquet directories of each table's current version."""
    warehouse = _open(options)
    for name in options.tables or warehouse.table_names():
        for path in warehouse.table(name).paths():
            print(f"{name}\t{path}")


def _publish(options: Namespace) -> None:
    """Publish a catalog of the nine tables' paths, columns and control totals for other tools."""
    _write_or_show(publish_catalog(_open(options)), options)


def _superseded(options: Namespace) -> None:
    """List superseded version directories, which are safe to delete while no job is running."""
    for path in _open(options).superseded():
        print(path)


def _lineage(_: Namespace) -> None:
    """Show the upstream dependencies of each table in the refresh."""
    for name, inputs in TABLE_DEPENDENCIES.items():
        print(f"{name} <- {', '.join(inputs) or 'source file'}")


def _jobs(_: Namespace) -> None:
    """List the jobs that can be run by name."""
    for area in AREAS:
        print(area)
        for name, job in get_jobs_in_area(area).items():
            print(f"  {name}: {get_job_summary(job)}")


def _run(options: Namespace) -> None:
    """Run a job on a refreshed warehouse or on a directory of raw Parquet tables."""
    job = JOBS[options.job]
    job_kwargs = {
        name: value for name in ("output", "as_of") if (value := getattr(options, name))
    }
    for name in job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{options.job} takes no --{name.replace('_', '-')}")
    _write_or_show(job(build_session(), options.data, **job_kwargs), options)


def _load(options: Namespace) -> None:
    """Merge new deliveries of raw payments, then refresh the report and the checks."""
    ingest_deliveries(
        _open(options),
        payment_landing=options.landing,
        checks=load_suite(options.suite),
    )


def _update_loans(options: Namespace) -> None:
    """Merge new loan updates and propagate them to payments, dimensions, report and checks."""
    ingest_deliveries(
        _open(options), loan_landing=options.landing, checks=load_suite(options.suite)
    )


def _backfill(options: Namespace) -> None:
    """Backfill payments from the raw tables for a range of months."""
    warehouse = _open(options)
    raw_payments = open_book(warehouse.spark, options.data).raw_payments
    FactLoader(warehouse).backfill(raw_payments, options.first, options.last)
    update_derived(warehouse, load_suite(options.suite))


def _repair(options: Namespace) -> None:
    """Update stored orphan payments with their loan's current customer."""
    warehouse = _open(options)
    repair_orphans(warehouse.table(FACT_TABLE), current_loans(warehouse))


def _load_details(options: Namespace) -> None:
    """Append new deliveries to payment_details, adding a column for each new JSON key."""
    append_landed_details(_open(options), options.landing)


def _follow(options: Namespace) -> None:
    """Run a streaming job on a landing directory, resuming from its checkpoint."""
    warehouse = _open(options)
    job_cls = STREAMING_JOBS[options.job]
    read_feed = line_feed if job_cls is PaymentFileSink else table_feed
    feed = read_feed(warehouse.spark, options.landing)
    if job_cls is PaymentFactSink:
        if not options.loan_landing:
            raise SystemExit("payment-facts also needs --loan-landing")
        feed = union_feeds(
            feed, table_feed(warehouse.spark, options.loan_landing, "loan_updates")
        )
    if options.every:
        job_cls(warehouse).start(feed, options.every).awaitTermination()
    else:
        job_cls(warehouse).catch_up(feed)
        if job_cls is PaymentFactSink:
            update_derived(warehouse, load_suite(options.suite))


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="duebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        action: Callable,
        *dir_args: str,
        prints_rows: bool = False,
        runs_checks: bool = False,
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for dir_arg in dir_args:
            subparser.add_argument(dir_arg, help=f"the {dir_arg} folder")
        if prints_rows:
            subparser.add_argument(
                "--rows",
                type=int,
                default=DEFAULT_SHOW_ROWS,
                help="how many rows to print",
            )
            subparser.add_argument(
                "--save", help="write the whole result to this new Parquet folder"
            )
        if runs_checks:
            subparser.add_argument(
                "--suite", default=WAREHOUSE_SUITE, help="a TOML file of checks"
            )
        return subparser.add_argument

    add_arg = add_command("refresh", _refresh, "sources", "warehouse", runs_checks=True)
    add_arg(
        "--tables",
        nargs="+",
        choices=TABLE_DEPENDENCIES,
        default=list(TABLE_DEPENDENCIES),
        metavar="TABLE",
    )
    add_arg("--resume", action="store_true", help="continue the latest run")
    add_arg(
        "--strict",
        action="store_true",
        help="stop at fatal values instead of rejecting them",
    )
    add_arg(
        "--general-csv", action="store_true", help="allow line breaks in quoted fields"
    )
    add_arg(
        "--no-header",
        action="store_true",
        help="take the loan columns in their usual order",
    )

    add_command("check", _check, "warehouse", runs_checks=True)
    add_command("paths", _paths, "warehouse")(
        "--tables", nargs="+", choices=LAYER_BY_TABLE, metavar="TABLE"
    )
    add_command("publish", _publish, "warehouse", prints_rows=True)
    add_command("sql", _sql, "warehouse", prints_rows=True)("query")
    add_command("history", _history, "warehouse", prints_rows=True)
    add_command("superseded", _superseded, "warehouse")
    add_command("lineage", _lineage)
    add_command("jobs", _jobs)

    add_arg = add_command("run", _run, prints_rows=True)
    add_arg(
        "job",
        choices=JOBS,
        metavar="job",
        help="one of those that 'duebook jobs' lists",
    )
    add_arg("data", help="the folder to read")
    add_arg("--output", help="the warehouse in which the job stores its tables")
    add_arg(
        "--as-of", type=date.fromisoformat, help="the last day of arrears and balances"
    )

    add_command("load", _load, "landing", "warehouse", runs_checks=True)
    add_command("update-loans", _update_loans, "landing", "warehouse", runs_checks=True)
    add_command("load-details", _load_details, "landing", "warehouse")
    add_command("repair", _repair, "warehouse")

    add_arg = add_command("backfill", _backfill, "data", "warehouse", runs_checks=True)
    add_arg("first", type=_parse_month, help="the first month, as YYYY-MM")
    add_arg("last", type=_parse_month, help="the last month, as YYYY-MM")

    add_arg = add_command("follow", _follow, "landing", "warehouse", runs_checks=True)
    add_arg("job", choices=STREAMING_JOBS)
    add_arg("--loan-landing", help="the folder in which loan updates land")
    add_arg(
        "--every",
        help="keep running, with a batch at this interval, such as '5 minutes'",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. Each commit is logged as a line of JSON."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    try:
        return options.action(options) or 0
    except (
        StagingValidationError,
        InvalidHeaderError,
        ArchiveChangedError,
        FileNotFoundError,
    ) as error:
        print(error, file=sys.stderr)
        return 1
