"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from slotwise.events import Events
from slotwise.periods import Periods, as_date
from slotwise.plans import (
    backfill,
    build,
    compaction,
    daily_activity,
    ingest,
    raw,
    reporting,
    scoring,
    user_sql,
)
from slotwise.plans.late_rows import merge_late_events
from slotwise.plans.sliding_history import slide_history
from slotwise.schemas import DELIVERY_ID_COLUMN
from slotwise.session import start_session
from slotwise.sources.deliveries import LandingFolder
from slotwise.sources.drift import schema_drift
from slotwise.sources.judging import validate_files
from slotwise.sources.manifest import CAROUSEL_MANIFEST, JSONL, in_format, read_manifest
from slotwise.sources.refusals import count_lost_rows_by_day
from slotwise.storage.lake import Lake
from slotwise.storage.scratch import temporary_scratch
from slotwise.streaming import enrichment, impressions, payment_pairs, spells, totals
from slotwise.streaming.ingest import ingest_arrivals
from slotwise.streaming.loads import publish_load, read_loads

Arguments = argparse.Namespace
Job = Callable[[Lake, Arguments], None]

STREAMING_JOBS = {
    "daily-counts": totals.update_daily_counts,
    "sliding-revenue": totals.update_sliding_revenue,
    "user-offer-totals": totals.update_user_offer_totals,
    "labels": impressions.update_labels,
    "distinct-taps": impressions.update_distinct_taps,
    "payment-pairs": payment_pairs.update_payment_pairs,
    "spells": spells.update_spells,
}


def iso_date(text: str) -> date:
    """Parse a date option. argparse includes this function's name in its error message for invalid values."""
    return as_date(text)


def name_and_value(text: str) -> tuple[str, str]:
    """Parse a ``NAME=VALUE`` option."""
    name, value = text.split("=", 1)
    return name, value


def _option(
    *flags: str, **kwargs: object
) -> Callable[[argparse.ArgumentParser], object]:
    return lambda parser: parser.add_argument(*flags, **kwargs)


def _date_option(
    flag: str, help_text: str, required: bool = True
) -> Callable[[argparse.ArgumentParser], object]:
    return _option(
        flag, type=iso_date, required=required, metavar="YYYY-MM-DD", help=help_text
    )


_PIVOT_OPTION = _date_option("--pivot", "the day after the label week")
_PIVOT_RANGE_OPTIONS = [
    _date_option("--first", "the first pivot"),
    _date_option("--last", "the last pivot, inclusive"),
]
_LANDING_OPTIONS = [
    _option(
        "--landing",
        required=True,
        help="the folder into which this environment's files are delivered",
    ),
    _option(
        "--manifest",
        help="a JSON file that lists the sources; by default prints, taps and pays",
    ),
]
_RAW_TABLE_OPTION = _option("table", help="the name of a raw table")
_LOADS_OPTION = _option(
    "--loads",
    required=True,
    help="the folder under which Parquet files arrive in prints, taps and pays",
)

_COMMANDS: dict[str, tuple[Job, Sequence[Callable]]] = {}


def _command(name: str, *options: Callable) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = (job, options)
        return job

    return register


def _create_landing_folder(lake: Lake, args: Arguments) -> LandingFolder:
    manifest = read_manifest(args.manifest) if args.manifest else CAROUSEL_MANIFEST
    return LandingFolder(lake.spark, args.landing, lake.environment, manifest)


@_command("inspect", *_LANDING_OPTIONS)
def _inspect(lake: Lake, args: Arguments) -> None:
    """Validate delivered files without loading them, and report the rows and fields that a load would drop."""
    landing = _create_landing_folder(lake, args)
    lake.audit("file_verdicts").replace(
        landing.listing().join(validate_files(landing, landing.manifest), "file_id")
    )
    lake.audit("refused_file_impact").replace(
        count_lost_rows_by_day(landing, landing.manifest, lake.environment)
    )
    if in_format(landing.manifest, JSONL):
        lake.audit("schema_drift").replace(schema_drift(landing, landing.manifest))


@_command(
    "ingest",
    *_LANDING_OPTIONS,
    _option(
        "--infer", action="store_true", help="keep every column found in the files"
    ),
)
def _ingest(lake: Lake, args: Arguments) -> None:
    """Load new deliveries into the raw tables and remove records from superseded deliveries."""
    landing = _create_landing_folder(lake, args)
    ingest_fn = ingest.ingest_inferred if args.infer else ingest.ingest
    ingest_fn(lake, landing, landing.manifest)


@_command(
    "daily-load",
    *_LANDING_OPTIONS,
    _option("--run-at", type=datetime.fromisoformat, required=True, metavar="TIME"),
)
def _daily_load(lake: Lake, args: Arguments) -> None:
    """Load files delivered by the cutoff time and record the number of rows added and removed per day."""
    landing = _create_landing_folder(lake, args)
    ingest.run_daily_load(lake, landing, landing.manifest, args.run_at)


@_command("ingest-new", *_LANDING_OPTIONS)
def _ingest_new(lake: Lake, args: Arguments) -> None:
    """Incrementally append new files to the raw tables."""
    landing = _create_landing_folder(lake, args)
    ingest_arrivals(lake, landing.arrivals(), landing, landing.manifest)


@_command(
    "build",
    _PIVOT_OPTION,
    _option(
        "--check", action="store_true", help="publish only if no blocking rule fails"
    ),
)
def _build(lake: Lake, args: Arguments) -> None:
    """Build the training table from the raw tables."""
    if not args.check:
        build.build_training_table(lake, args.pivot)
    elif not build.build_and_publish_training_table(lake, args.pivot):
        raise SystemExit(
            f"the training table was not published; see {lake.audit(build.CHECKS_TABLE).path}"
        )


@_command("daily", *_LANDING_OPTIONS, _PIVOT_OPTION)
def _daily(lake: Lake, args: Arguments) -> None:
    """Load the delivered files, then build the training table."""
    landing = _create_landing_folder(lake, args)
    build.ingest_and_build(lake, landing, landing.manifest, args.pivot)


@_command("backfill", *_PIVOT_RANGE_OPTIONS)
def _backfill(lake: Lake, args: Arguments) -> None:
    """Build the training tables of a range of pivots from all rows known now."""
    backfill.backfill(lake, args.first, args.last)


@_command("catch-up", *_PIVOT_RANGE_OPTIONS)
def _catch_up(lake: Lake, args: Arguments) -> None:
    """Run missed daily builds, each using only the rows loaded as of its pivot date."""
    backfill.catch_up(lake, args.first, args.last)


@_command(
    "sql",
    _option("name", help="the product table, whose statement is <folder>/<name>.sql"),
    _option(
        "--folder",
        default=user_sql.BUNDLED_STATEMENTS,
        help="where the statements are kept",
    ),
    _option(
        "--set",
        type=name_and_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter",
    ),
    _PIVOT_OPTION,
)
def _sql(lake: Lake, args: Arguments) -> None:
    """Run a Spark SQL file and write the result to a product table."""
    user_sql.build_from_sql(
        lake, args.name, {**dict(args.set), "pivot_date": args.pivot}, args.folder
    )


@_command(
    "jobs",
    _option(
        "settings", nargs="+", help="JSON files, each beside the statement of its table"
    ),
)
def _jobs(lake: Lake, args: Arguments) -> None:
    """Run SQL jobs with typed parameters in dependency order."""
    user_sql.run_product_jobs(lake, map(user_sql.ProductJob.from_file, args.settings))


@_command(
    "reload",
    _RAW_TABLE_OPTION,
    _option("--rows", required=True, help="Parquet files with the days sent again"),
    _option(
        "--preview",
        action="store_true",
        help="only report what would be added and removed",
    ),
)
def _reload(lake: Lake, args: Arguments) -> None:
    """Replace days of a raw table, then correct the training tables and counts that depend on them."""
    reloads = lake.spark.read.schema(
        lake.raw(args.table).read([]).drop(DELIVERY_ID_COLUMN).schema
    ).parquet(args.rows)
    if args.preview:
        raw.preview_reloads(lake, args.table, reloads).groupBy("change").count().show()
    else:
        raw.refresh_products(lake, raw.apply_reloads(lake, args.table, reloads))


@_command(
    "merge-late",
    _PIVOT_OPTION,
    _date_option("--built-on", "the last load that the stored table has seen"),
)
def _merge_late(lake: Lake, args: Arguments) -> None:
    """Merge late rows into the stored training table."""
    merge_late_events(lake, args.pivot, args.built_on).groupBy("change").count().show()


@_command("slide-history", _PIVOT_OPTION)
def _slide_history(lake: Lake, args: Arguments) -> None:
    """Advance the sliding window of stored history counts to the pivot date."""
    slide_history(lake, args.pivot)


@_command(
    "activity",
    _date_option(
        "--load-day", "the load to merge, or to build through if there is no table yet"
    ),
)
def _activity(lake: Lake, args: Arguments) -> None:
    """Merge a load into the daily activity table."""
    table = daily_activity.get_activity_table(lake)
    table.recover()
    update_fn = (
        daily_activity.merge_activity
        if table.applied()
        else daily_activity.build_activity
    )
    update_fn(lake, args.load_day)


@_command("compact", _RAW_TABLE_OPTION)
def _compact(lake: Lake, args: Arguments) -> None:
    """Compact small files in a raw table."""
    compaction.compact_days(lake.raw(args.table))


@_command("dashboard")
def _dashboard(lake: Lake, _: Arguments) -> None:
    """Refresh the dashboard's totals from the stored training table."""
    build.refresh_dashboard(lake)


@_command(
    "report",
    _option(
        "name", choices=reporting.REPORTS, metavar="name", help="one of: %(choices)s"
    ),
    _date_option(
        "--pivot",
        "without it, reports on the training table read the stored one",
        required=False,
    ),
)
def _report(lake: Lake, args: Arguments) -> None:
    """Run a report on the raw tables and write it to the product table of the same name."""
    reporting.publish_report(lake, args.name, args.pivot)


@_command(
    "reach",
    _date_option("--since", "the first day whose prints have changed", required=False),
)
def _reach(lake: Lake, args: Arguments) -> None:
    """Update the daily audience summaries and each offer's rolling reach."""
    reporting.publish_rolling_reach(lake, args.since)


@_command("train", _PIVOT_OPTION)
def _train(lake: Lake, args: Arguments) -> None:
    """Train a tap model on the week before the pivot's label week and save it."""
    scoring.train_for_pivot(lake, args.pivot)


@_command("score", _PIVOT_OPTION)
def _score(lake: Lake, args: Arguments) -> None:
    """Score the pivot's training rows with the stored tap model."""
    scoring.score_week(lake, args.pivot)


@_command(
    "backtest",
    _PIVOT_OPTION,
    _option("--weeks", type=int, default=3, help="how many weeks to test on"),
)
def _backtest(lake: Lake, args: Arguments) -> None:
    """Run a walk-forward backtest: tune and fit the tap model weekly and evaluate it on the following week."""
    scoring.publish_backtest(lake, args.pivot, args.weeks).show(truncate=False)


@_command("carousel", _PIVOT_OPTION)
def _carousel(lake: Lake, args: Arguments) -> None:
    """Recommend offers for each recently active user."""
    scoring.publish_carousel(lake, args.pivot)


@_command("segments")
def _segments(lake: Lake, _: Arguments) -> None:
    """Segment users by the offers they tap."""
    scoring.publish_segments(lake)


@_command(
    "feed",
    _LOADS_OPTION,
    _date_option("--load-day", "the finished load; feed loads in order"),
)
def _feed(lake: Lake, args: Arguments) -> None:
    """Publish one load from the raw tables for the streaming jobs to consume."""
    publish_load(lake, args.load_day, args.loads)


@_command("stream", _option("name", choices=STREAMING_JOBS), _LOADS_OPTION)
def _stream(lake: Lake, args: Arguments) -> None:
    """Update a streaming job's output table with all available loads."""
    STREAMING_JOBS[args.name](lake, read_loads(lake.spark, args.loads))


@_command(
    "enrich",
    _LOADS_OPTION,
    _PIVOT_OPTION,
    _option("--score", action="store_true", help="add the stored model's score"),
)
def _enrich(lake: Lake, args: Arguments) -> None:
    """Enrich the available label-week prints with history features."""
    periods = Periods(args.pivot)
    enrichment.store_history(lake, Events.from_lake(lake), periods)
    enrich_fn = (
        enrichment.score_impressions if args.score else enrichment.enrich_impressions
    )
    enrich_fn(lake, read_loads(lake.spark, args.loads), periods)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="slotwise", description="Jobs on the logs of an offer carousel."
    )
    parser.add_argument(
        "--lake",
        required=True,
        help="the root folder of the tables, as any Hadoop-compatible URI",
    )
    parser.add_argument("--environment", required=True, help="such as dev, uat or prd")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_option in options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job. Exits with a one-line error message on invalid arguments or inputs."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("slotwise").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session("slotwise")
    try:
        lake = Lake(spark, args.lake, args.environment)
        with temporary_scratch(spark):
            args.job(lake, args)
    except (ValueError, FileNotFoundError) as exc:
        raise SystemExit(f"slotwise: {exc}") from exc
