"""Command-line interface for the scheduled jobs, via ``python -m edgelog`` or ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import SparkSession

from edgelog.ingest.run import ingest, refresh
from edgelog.networks.fetch import fetch_droplist, fetch_registry
from edgelog.networks.naming import resolve_network_names, find_unnamed_networks
from edgelog.reports.summary import REPORTS, write_summary
from edgelog.reports.views import run_sql
from edgelog.session import start_session
from edgelog.site import Site
from edgelog.storage.tableset import TableSet
from edgelog.streaming.ingest import ingest_available
from edgelog.warehouse.retention import expire_and_compact
from edgelog.warehouse.tables import Warehouse

_ARGUMENTS = {
    "landing": {"help": "folder of gzipped log objects, or a .parquet table of them"},
    "warehouse": {"help": "the warehouse's folder"},
    "output": {"help": "folder for the summary's tables"},
    "statement": {"help": "Spark SQL over the warehouse's tables and views"},
    "--feeds": {"help": "folder with the saved registry responses and drop lists"},
    "--checkpoint": {
        "help": "read the landing folder as a stream, keeping its progress here"
    },
    "--registry-url": {
        "required": True,
        "help": "the registry's URL, with {asn} for the number",
    },
    "--droplist-url": {"required": True, "help": "the drop list's URL"},
    "--commits": {
        "type": int,
        "default": 1,
        "help": "split a large backlog into this many loads",
    },
    "--site": {"required": True, "type": Site, "help": "the site's domain"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "ISO time to run for; now by default",
    },
    "--days": {"required": True, "type": int, "help": "days of requests to keep"},
    "--rows": {"type": int, "default": 100, "help": "most rows to print"},
    "--save": {"help": "write the whole answer as Parquet to this new folder instead"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="edgelog", description="CDN access-log analytics"
    )
    subparsers = parser.add_subparsers(required=True)
    for name, command, arguments in (
        ("ingest", _run_ingest, "landing warehouse --feeds --checkpoint --commits"),
        ("name", _run_name_networks, "warehouse --registry-url --droplist-url"),
        ("summary", _run_summary, "warehouse output --site --as-of --rows"),
        (
            "refresh",
            _run_refresh,
            "landing warehouse output --site --feeds --commits --as-of --rows",
        ),
        ("sql", _run_sql, "warehouse statement --site --as-of --rows --save"),
        ("expire", _run_expire, "warehouse --days --as-of"),
    ):
        subparser = subparsers.add_parser(name, help=command.__doc__)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(command=command, as_of=datetime.now(timezone.utc))
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("edgelog").setLevel(logging.INFO)
    args.command(start_session(), args)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest pending log objects and resolve their network names."""
    job = (
        partial(ingest_available, checkpoint=args.checkpoint)
        if args.checkpoint
        else ingest
    )
    print(
        job(spark, args.landing, args.warehouse, feeds=args.feeds, commits=args.commits)
    )


def _run_name_networks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resolve missing network names from the live feeds."""
    warehouse = _open_existing_warehouse(spark, args.warehouse)
    unnamed_networks = find_unnamed_networks(warehouse.read("autonomous_systems"))
    fetch_responses = partial(fetch_registry, unnamed_networks, args.registry_url)
    print(
        resolve_network_names(
            warehouse,
            fetch_responses,
            partial(fetch_droplist, spark, args.droplist_url),
        )
    )


def _run_summary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save and print the weekly summary."""
    star = _open_existing_warehouse(spark, args.warehouse).star(args.site)
    _show_summary(write_summary(star, args.as_of, args.output), args.rows)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, then save and print the weekly summary."""
    arguments = (
        args.landing,
        args.warehouse,
        args.feeds,
        args.site,
        args.as_of,
        args.output,
    )
    report, summary = refresh(spark, *arguments, commits=args.commits)
    print(report)
    _show_summary(summary, args.rows)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run an SQL statement and print or save the result."""
    star = _open_existing_warehouse(spark, args.warehouse).star(args.site)
    result = run_sql(star, args.as_of, args.statement)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _run_expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop old requests, compact the rest, and print the paths that are no longer used."""
    warehouse = _open_existing_warehouse(spark, args.warehouse)
    expire_and_compact(warehouse, args.as_of - timedelta(days=args.days))
    print(*warehouse.unused_paths(), sep="\n")


def _open_existing_warehouse(spark: SparkSession, root: str) -> Warehouse:
    warehouse = Warehouse(spark, root)
    if warehouse.version == 0:
        raise SystemExit(f"there is no warehouse at {root}")
    return warehouse


def _show_summary(summary: TableSet, max_rows: int) -> None:
    for report in REPORTS:
        print(report.name)
        report.in_reading_order(summary).show(max_rows, truncate=False)
