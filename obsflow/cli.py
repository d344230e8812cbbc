"""Clean, aggregate, cross-check and analyse an archive of daily weather observations.

Commands that publish to a database take the connection from the Spark setting spark.obsflow.jdbc.url,
and options such as user and password from settings with the same prefix.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from obsflow import workspace
from obsflow.errors import ObsflowError
from obsflow.functions.agreement import PASS_THRESHOLD_PCT, TOLERANCE
from obsflow.functions.parsing import TENTHS_PER_UNIT
from obsflow.models.learning import SPLIT_YEAR
from obsflow.operators.extremes import compute_monthly_record_highs
from obsflow.operators.observations import pack_tmax_months
from obsflow.operators.readings import LAYOUT_RULES, TMAX
from obsflow.operators.reports import SPOT_CHECK_YEARS
from obsflow.plans import training
from obsflow.plans.daily_store import DailyStore
from obsflow.plans.full_run import run_archive_to_verdict
from obsflow.plans.ingest import run_compaction, run_ingest
from obsflow.plans.reconcile import run_reconcile
from obsflow.plans.release import run_release
from obsflow.plans.repair import run_repair
from obsflow.plans.reports import run_chart_series, run_spot_check
from obsflow.plans.yearly import run_yearly_mean
from obsflow.queries.catalog import get_all_queries
from obsflow.session import build_session
from obsflow.sources.archive import read_lines, stream_lines
from obsflow.sources.database import Database
from obsflow.sources.files import require_no_path_overlap
from obsflow.sources.tables import CHANGE_SCHEMA, SCHEMAS, stream_parquet
from obsflow.streaming import archive, feed
from obsflow.streaming.job import StreamJob

Command = Callable[[SparkSession, Namespace], None]

RAW_FILES_HELP = "raw CSV files: a pattern, a folder or one file"
FEED_FILES_HELP = "Parquet files of the change feed"

log = logging.getLogger(__name__)


def yearly_mean(spark: SparkSession, args: Namespace) -> None:
    """Store the yearly mean of raw files as one CSV file."""
    run_yearly_mean(
        spark,
        args.input,
        args.result_folder,
        LAYOUT_RULES[args.layout],
        args.element,
        args.divisor,
    )


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Publish two stored series, and fail unless they agree."""
    limits = {"tolerance": args.tolerance, "threshold_pct": args.threshold}
    print(
        run_reconcile(
            spark,
            args.stations_folder,
            args.years_folder,
            Database.from_session(spark),
            **limits,
        ).message
    )


def spot_check(spark: SparkSession, args: Namespace) -> None:
    """Stack chosen years of stored series into one named CSV file."""
    run_spot_check(spark, args.root, args.sources, args.output_file, args.years)


def chart_series(spark: SparkSession, args: Namespace) -> None:
    """Deliver a stored series as labelled chart points."""
    run_chart_series(spark, args.result_folder, args.label, args.output_folder)


def full_run(spark: SparkSession, args: Namespace) -> None:
    """Run or resume all jobs from raw files to verdict, spot check and charts."""
    run_archive_to_verdict(
        spark,
        args.by_year,
        args.by_station,
        args.output_root,
        Database.from_session(spark),
    ).show()


def repair(spark: SparkSession, args: Namespace) -> None:
    """Supersede the station files that differ from the per-year archive, then reconcile and publish again."""
    report = run_repair(
        spark,
        args.by_year,
        args.by_station,
        args.output_root,
        Database.from_session(spark),
    )
    report.groupBy("action").count().show()


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load raw files into a validated table, and quarantine the other lines."""
    run_ingest(
        spark, args.input, args.output_folder, regroup=args.regroup
    ).quarantine.groupBy("reason").count().show()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite many small raw files as a few large ones per year."""
    run_compaction(spark, args.input, args.output_folder)


def release(spark: SparkSession, args: Namespace) -> None:
    """Release the quality-controlled daily maxima of raw files, and their yearly series."""
    for path in (args.input, args.stations):
        require_no_path_overlap(spark, path, args.release_folder)
    stations = spark.read.schema(SCHEMAS["stations"]).parquet(args.stations)
    run_release(read_lines(spark, args.input), stations, args.release_folder).groupBy(
        "status", "reason"
    ).count().show()


def load_store(spark: SparkSession, args: Namespace) -> None:
    """Store the daily values of raw files, and their yearly series."""
    store = DailyStore(spark, args.store)
    store.load(read_lines(spark, args.input))
    store.refresh_series()


def merge_changes(spark: SparkSession, args: Namespace) -> None:
    """Apply changes to stored daily values, and update their yearly series."""
    store = DailyStore(spark, args.store)
    store.merge(spark.read.schema(CHANGE_SCHEMA).parquet(args.changes))
    store.refresh_series()


def fold_changes(spark: SparkSession, args: Namespace) -> None:
    """Write the changes that follow-changes has left pending into the stored daily values."""
    store = DailyStore(spark, args.store)
    store.fold_pending()
    store.refresh_series()


def _read_change_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_parquet(spark, args.changes, CHANGE_SCHEMA)


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    job.start(args.every).awaitTermination()


def follow_archive(spark: SparkSession, args: Namespace) -> None:
    """Keep the yearly series current as raw files arrive."""
    _run_streaming_job(
        archive.yearly_mean_job(
            stream_lines(spark, args.input), args.folder, LAYOUT_RULES[args.layout]
        ),
        args,
    )


def follow_layouts(spark: SparkSession, args: Namespace) -> None:
    """Keep the comparison of both layouts current as raw files arrive."""
    layouts = (stream_lines(spark, path) for path in (args.by_year, args.by_station))
    _run_streaming_job(archive.layout_comparison_job(*layouts, args.folder), args)


def follow_changes(spark: SparkSession, args: Namespace) -> None:
    """Keep stored daily values current from the change feed."""
    _run_streaming_job(
        feed.upsert_job(_read_change_feed(spark, args), args.folder), args
    )


def follow_health(spark: SparkSession, args: Namespace) -> None:
    """Keep daily statistics of the change feed."""
    _run_streaming_job(
        feed.feed_health_job(
            _read_change_feed(spark, args),
            args.folder,
            copies_within=args.copies_within,
        ),
        args,
    )


def follow_sessions(spark: SparkSession, args: Namespace) -> None:
    """Keep each station's periods of reporting in the change feed."""
    _run_streaming_job(
        feed.station_sessions_job(
            _read_change_feed(spark, args),
            args.folder,
            copies_within=args.copies_within,
        ),
        args,
    )


def follow_records(spark: SparkSession, args: Namespace) -> None:
    """Store an alert whenever the change feed beats an archived monthly record."""
    records = compute_monthly_record_highs(
        pack_tmax_months(read_lines(spark, args.input))
    )
    _run_streaming_job(
        feed.record_alerts_job(_read_change_feed(spark, args), records, args.folder),
        args,
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on the older years of raw files, and save it."""
    training.train_and_test(
        training.TASKS[args.task],
        read_lines(spark, args.input),
        args.model,
        args.split_year,
    )


def predict(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved model to raw files, and write a new Parquet table."""
    training.predict(
        training.TASKS[args.task], read_lines(spark, args.input), args.model
    ).write.parquet(args.output)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a data folder."""
    result = get_all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def build_parser() -> ArgumentParser:
    """One subcommand for each command function above, named and described by it."""
    parser = ArgumentParser(prog="obsflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, **positionals: str) -> ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for name, meaning in positionals.items():
            sub.add_argument(name, help=meaning)
        return sub

    def add_follower(command: Command, **inputs: str) -> ArgumentParser:
        sub = add(command, **inputs, folder="holds the job's tables and checkpoint")
        sub.add_argument(
            "--every",
            help="poll at this interval, such as '5 minutes', instead of ending when caught up",
        )
        return sub

    def add_layout(sub: ArgumentParser) -> None:
        sub.add_argument(
            "--layout",
            choices=LAYOUT_RULES,
            required=True,
            help="selects the cleaning rule",
        )

    sub = add(yearly_mean, input=RAW_FILES_HELP, result_folder="is replaced")
    add_layout(sub)
    sub.add_argument("--element", default=TMAX)
    sub.add_argument(
        "--divisor",
        type=float,
        default=TENTHS_PER_UNIT,
        help="scales values to their unit",
    )

    sub = add(
        reconcile,
        stations_folder="result of the by-station job",
        years_folder="result of the by-year job",
    )
    sub.add_argument(
        "--tolerance",
        type=float,
        default=TOLERANCE,
        help="largest difference that is a match",
    )
    sub.add_argument(
        "--threshold",
        type=float,
        default=PASS_THRESHOLD_PCT,
        help="percentage of years that must match",
    )

    sub = add(
        spot_check, root="the folder that holds the sources", output_file="is replaced"
    )
    sub.add_argument(
        "--sources",
        nargs="+",
        required=True,
        help="result folders, relative to the root",
    )
    sub.add_argument("--years", nargs="+", type=int, default=SPOT_CHECK_YEARS)

    add(
        chart_series,
        result_folder="result of a yearly job",
        label="the legend",
        output_folder="is replaced",
    )
    add(
        full_run,
        by_year=RAW_FILES_HELP,
        by_station=RAW_FILES_HELP,
        output_root="new, or that of a stopped run",
    )
    add(
        repair,
        by_year=RAW_FILES_HELP,
        by_station=RAW_FILES_HELP,
        output_root="new, or that of earlier repairs of these files",
    )

    sub = add(ingest, input=RAW_FILES_HELP, output_folder="is replaced")
    sub.add_argument(
        "--regroup",
        action="store_true",
        help="shuffle by year, for files that mix many years",
    )

    add(compact, input=RAW_FILES_HELP, output_folder="is replaced")
    add(
        release,
        input=RAW_FILES_HELP,
        stations="Parquet table of the stations",
        release_folder="its outputs are replaced",
    )
    add(load_store, input=RAW_FILES_HELP, store="the store's folder")
    add(merge_changes, changes=FEED_FILES_HELP, store="the store's folder")
    add(fold_changes, store="the store's folder")

    add_layout(add_follower(follow_archive, input=RAW_FILES_HELP))
    add_follower(follow_layouts, by_year=RAW_FILES_HELP, by_station=RAW_FILES_HELP)
    add_follower(follow_changes, changes=FEED_FILES_HELP)
    for command in (follow_health, follow_sessions):
        sub = add_follower(command, changes=FEED_FILES_HELP)
        sub.add_argument(
            "--copies-within",
            help="forget change ids after this time, such as '90 days'",
        )
    add_follower(follow_records, changes=FEED_FILES_HELP, input=RAW_FILES_HELP)

    sub = add(train, input=RAW_FILES_HELP, model="is replaced")
    sub.add_argument("--task", choices=training.TASKS, required=True)
    sub.add_argument(
        "--split-year",
        type=int,
        default=SPLIT_YEAR,
        help="the first year that is not learned from",
    )

    sub = add(
        predict,
        input=RAW_FILES_HELP,
        model="saved by the train command",
        output="must not exist yet",
    )
    sub.add_argument("--task", choices=training.TASKS, required=True)

    sub = add(query, data_dir="the folder of Parquet tables")
    sub.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    sub.add_argument(
        "--output",
        help="write a new Parquet table here instead of showing the first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("obsflow").setLevel(logging.INFO)
    spark = build_session(f"obsflow {args.command.__name__}")
    try:
        with workspace.disposable(spark):
            args.command(spark, args)
    except ObsflowError as error:
        log.error("%s", error)
        return 1
    return 0
