"""The command line. A command that fails exits with a non-zero status, which is all that a scheduler needs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from claimloom.operators.conversion import balance_status
from claimloom.plans.export import (
    SAMPLE_SEED,
    convert_export,
    write_feed_summary,
    write_feeds,
)
from claimloom.plans.refresh import ALL_LAYERS, LOAD_AUDIT, run_layers
from claimloom.plans.reports import REPORTS
from claimloom.plans.silver import request_rebuild
from claimloom.queries.catalog import discover_queries, describe_queries
from claimloom.schemas import LAYER_SCHEMAS
from claimloom.session import build_session, create_small_df
from claimloom.settings import Settings
from claimloom.sources.exports import CsvExport
from claimloom.sources.inputs import Inputs
from claimloom.sources.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print its result or write it to a new folder."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)
    result = args.run(args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimloom", description="Load and analyse health-insurance claims."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[argparse.Namespace], DataFrame], on_store: bool
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        if on_store:
            options.add_argument(
                "--settings", required=True, help="TOML file with the store's settings"
            )
        options.add_argument(
            "--output", help="write the whole result to this new folder, as Parquet"
        )
        options.add_argument(
            "--rows", type=int, default=50, help="rows to print without --output"
        )
        return options

    refresh = command(_refresh, on_store=True)
    refresh.add_argument(
        "--layer", choices=[*LAYER_SCHEMAS, ALL_LAYERS], default=ALL_LAYERS
    )
    refresh.add_argument(
        "--rebuild", action="store_true", help="build silver from scratch this time"
    )

    report = command(_report, on_store=True)
    report.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="one of: %(choices)s"
    )

    command(_sql, on_store=True).add_argument("statement")

    query = command(_query, on_store=False)
    query.formatter_class, query.epilog = (
        argparse.RawDescriptionHelpFormatter,
        describe_queries(),
    )
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of the queries below",
    )
    query.add_argument("--inputs", required=True, help="folder of the input tables")

    convert = command(_convert, on_store=False)
    convert.add_argument("export", help="folder of the export")
    convert.add_argument("feeds", help="folder in which to create the feeds")
    convert.add_argument(
        "--parquet", action="store_true", help="read export tables instead of CSV files"
    )
    convert.add_argument(
        "--sample", type=int, help="convert only this many claims, drawn at random"
    )
    convert.add_argument("--seed", type=int, default=SAMPLE_SEED)
    convert.add_argument(
        "--status-from-balances",
        action="store_true",
        help="instead of from the claim's id",
    )
    return parser


def _open_store(args: argparse.Namespace) -> Store:
    settings = Settings.load(args.settings)
    return Store(build_session(settings.spark), settings)


def _refresh(args: argparse.Namespace) -> DataFrame:
    """Take in the feed files and bring the store's layers up to date."""
    store = _open_store(args)
    if args.rebuild:
        request_rebuild(store)
    return create_small_df(
        store.spark,
        map(asdict, run_layers(store.spark, store.settings, args.layer)),
        LOAD_AUDIT,
    )


def _report(args: argparse.Namespace) -> DataFrame:
    """Draw a report from the store."""
    return REPORTS[args.name](_open_store(args))


def _sql(args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL on the store's tables, which are named like gold_monthly_cost_by_plan_state."""
    store = _open_store(args)
    store.register_views()
    return store.spark.sql(args.statement)


def _query(args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of input tables."""
    return discover_queries()[args.name](build_session(), args.inputs)


def _convert(args: argparse.Namespace) -> DataFrame:
    """Convert a clinical export into the three CSV feeds."""
    spark = build_session()
    export = (
        Inputs(spark, args.export) if args.parquet else CsvExport(spark, args.export)
    )
    status = balance_status() if args.status_from_balances else None
    feeds = convert_export(export, args.sample, args.seed, status)
    write_feeds(feeds, args.feeds)
    return write_feed_summary(feeds, args.feeds)["row_counts"]
