"""Load, publish and query lobbying disclosures."""

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from anteroom import schemas
from anteroom.jobs.backfill import PAGES_PER_COMMIT, run_backfill
from anteroom.jobs.load import load_feed
from anteroom.jobs.publish import publish
from anteroom.jobs.refresh import OVERLAP_DAYS, refresh
from anteroom.jobs.replay import replay
from anteroom.operators.backfill import FIRST_YEAR, LAST_YEAR
from anteroom.reports.deliveries import delivery_outcomes
from anteroom.session import build_session
from anteroom.sources import files, pages
from anteroom.sources.dictionary import read_topics
from anteroom.sources.layout import DEFAULT_PERIOD, PERIOD_FORMATS, DEFAULT_NUM_SHARDS
from anteroom.sources.publication import Publication
from anteroom.sources.store import Store
from anteroom.sources.tables import FILES_PER_BATCH, stream_parquet
from anteroom.streaming.ingest import ingest_pages, merge_feed

PAGE_READERS = {
    "parquet": pages.read_fetch_table,
    "log": pages.read_fetch_log,
    "files": pages.read_page_files,
}
LOCATION_HELP = {
    "store": "location of the store",
    "pages": "folder of fetched listing pages",
    "landing": "location of the landed documents and of their checkpoint",
    "feed": "Parquet table of deliveries",
    "topics": "JSON file of topics",
    "corrections": "JSON file that maps faulty texts to right ones, or to null",
    "destination": "base location of the publication",
    "data": "store, publication or plain folder of tables",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Failures print a traceback and exit with a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("anteroom").setLevel(logging.INFO)
    args.run(build_session(), args)


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill full reporting years from fetched pages."""
    run_backfill(
        _open_store(spark, args),
        PAGE_READERS[args.layout](spark.read, args.pages),
        year=args.year,
        start_year=args.start_year,
        end_year=args.end_year,
        max_pages=args.max_pages,
        pages_per_save=args.pages_per_save,
    )


def _run_land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append documents from newly fetched pages to the landing table, by reporting year."""
    reader = spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH)
    ingest_pages(PAGE_READERS[args.layout](reader, args.pages), args.landing)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the feed into the store, optionally only the filings posted since a given time."""
    load_feed(_open_store(spark, args), args.feed, args.since)


def _run_follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally merge the feed files added since the last run."""
    merge_feed(stream_parquet(spark, args.feed, schemas.FEED), _open_store(spark, args))


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the datasets and their manifest."""
    publish(_open_store(spark, args), read_topics(spark, args.topics), args.destination)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge recent filings and republish."""
    result_df = refresh(
        _open_store(spark, args),
        args.feed,
        read_topics(spark, args.topics),
        args.destination,
        overlap_days=args.overlap_days,
        dry_run=args.dry_run,
    )
    result_df.show(truncate=False, vertical=True)


def _run_replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply corrections to quarantined deliveries and merge those that pass validation."""
    corrections = json.loads(files.read_text(spark, args.corrections))
    outcomes_df = replay(_open_store(spark, args), corrections)
    outcomes_df.groupBy("outcome", "faults").count().orderBy("outcome").show(
        truncate=False
    )


def _run_ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show delivery outcome counts for the latest runs, or save every delivery's outcome."""
    published_df = Publication(spark, args.destination).read("filings")
    outcomes_df = delivery_outcomes(_open_store(spark, args), published_df)
    if args.save:
        outcomes_df.write.parquet(args.save)
    else:
        counts_df = outcomes_df.groupBy(
            "run_no", "since", "outcome", "published"
        ).count()
        counts_df.orderBy(counts_df.run_no.desc(), "outcome", "published").show(
            args.rows
        )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows of a query, or save the full result."""
    query = pkgutil.resolve_name(f"anteroom.plans.{args.name}")
    result_df = query(spark, args.data, **dict(args.set))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=60)


def _run_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the store folders and releases that the current version does not use."""
    paths = _open_store(spark, args).superseded_folders()
    if args.destination:
        paths += Publication(spark, args.destination).superseded_folders()
    for path in paths:
        print(path)


def _open_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    return Store(spark, args.store, args.seed, period=args.period, shards=args.shards)


def _parse_query_param(text: str) -> tuple[str, object]:
    """Parse ``name=value``, reading the value as JSON (``5``, ``["a", "b"]``) or else as text."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="anteroom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *locations: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=LOCATION_HELP[location]
            )
        if "store" in locations:
            subparser.add_argument(
                "--seed", help="folder of tables that a new store starts from"
            )
            layout = subparser.add_argument_group("partitions of a new store")
            layout.add_argument(
                "--period",
                choices=PERIOD_FORMATS,
                default=DEFAULT_PERIOD,
                help="of filings",
            )
            layout.add_argument(
                "--shards",
                type=int,
                default=DEFAULT_NUM_SHARDS,
                help="of each kind of party",
            )
        if "pages" in locations:
            subparser.add_argument("--layout", choices=PAGE_READERS, default="parquet")
        return subparser.add_argument

    add_arg = add_command("backfill", _run_backfill, "store", "pages")
    add_arg("--year", type=int, help="one year, instead of the range")
    add_arg("--start-year", type=int, default=FIRST_YEAR)
    add_arg("--end-year", type=int, default=LAST_YEAR)
    add_arg("--max-pages", type=int, help="trial run of this many pages a year")
    add_arg(
        "--pages-per-save",
        type=int,
        default=PAGES_PER_COMMIT,
        help="interval of saved progress",
    )

    add_arg = add_command("load", _run_load, "store", "feed")
    add_arg(
        "--since",
        type=datetime.fromisoformat,
        help="wall-clock time; an offset is dropped",
    )

    add_command("land", _run_land, "pages", "landing")
    add_command("follow", _run_follow, "store", "feed")
    add_command("publish", _run_publish, "store", "topics", "destination")

    add_arg = add_command(
        "refresh", _run_refresh, "store", "feed", "topics", "destination"
    )
    add_arg("--overlap-days", type=int, default=OVERLAP_DAYS)
    add_arg(
        "--dry-run", action="store_true", help="show what is due and change nothing"
    )

    add_command("replay", _run_replay, "store", "corrections")

    add_arg = add_command("query", _run_query, "data")
    add_arg("name", help="area and query, such as topics.topic_volume")
    add_arg(
        "--set",
        type=_parse_query_param,
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
    )
    for add_arg in (
        add_arg,
        add_command("ledger", _run_ledger, "store", "destination"),
    ):
        add_arg("--rows", type=int, default=50, help="number of rows to show")
        add_arg("--save", help="new folder for the whole result, as Parquet")

    add_arg = add_command("superseded", _run_superseded, "store")
    add_arg("--destination", help=LOCATION_HELP["destination"])
    return parser
