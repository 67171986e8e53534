"""Command-line interface: list or run jobs, watch an inbox, or inspect stored results."""

import argparse
import inspect
import logging
import pkgutil
import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverledger.jobs import JOBS, JOBS_BY_AREA, STREAMS, Job
from coverledger.operators.enrichment import (
    Enricher,
    FixedReplyProvider,
    ServiceProvider,
)
from coverledger.operators.validation import profile_columns
from coverledger.plans.ingest.table_load import create_loaded_views
from coverledger.session import build_session
from coverledger.sources.csv_files import write_csv
from coverledger.sources.deliveries import read_csv_inferred
from coverledger.sources.filesystem import FileSystem
from coverledger.sources.store import Store
from coverledger.streaming.landing import CsvLanding


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coverledger").setLevel(logging.INFO)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coverledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="say what each job does").set_defaults(
        command=_list
    )

    run = commands.add_parser("run", help="run a job and show the start of its result")
    job_parsers = run.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_job_arguments(
            job_parsers.add_parser(name, description=inspect.getdoc(job)), job
        )

    watch = commands.add_parser("watch", help="keep a store current as files arrive")
    watch.add_argument("stream", choices=STREAMS)
    watch.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    watch.add_argument(
        "--csv", action="store_true", help="the files are CSV, not Parquet"
    )
    watch.add_argument("--output-dir", required=True, help="the stream's own store")
    watch.add_argument(
        "--data-dir", default=".", help="the tables that a stream needs besides"
    )
    watch.add_argument(
        "--every", help='keep running, and look this often, such as "5 minutes"'
    )
    watch.add_argument(
        "--max-files", type=int, help="the most files to take in one batch"
    )
    _add_enricher_arguments(watch)
    watch.set_defaults(command=_watch)

    show = commands.add_parser(
        "show", help="list a store, or preview a table or a CSV file"
    )
    show.add_argument("path", help="a store, or a path that ends in .csv")
    show.add_argument("table", nargs="?", help="a table of the store")
    show.add_argument("--rows", type=int, default=5, help="how many rows to show")
    show.set_defaults(command=_show)

    sql = commands.add_parser("sql", help="query the tables of a store")
    sql.add_argument("store")
    sql.add_argument("query")
    sql.add_argument("--rows", type=int, default=20, help="how many rows to show")
    sql.set_defaults(command=_sql)
    return parser


def _get_job_options(job: Job) -> dict[str, object]:
    """Return a job's keyword-only arguments and their defaults."""
    return job.__kwdefaults__ or {}


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument("--rows-shown", type=int, default=20, help="default: 20")
    parser.add_argument(
        "--save-as", metavar="PATH", help="save the result: CSV if PATH ends so"
    )
    for name, default in _get_job_options(job).items():
        flag = f"--{name.replace('_', '-')}"
        if name == "enricher":
            _add_enricher_arguments(parser)
        elif name == "output_dir":
            parser.add_argument(flag, required=True, help="the store to publish to")
        elif default is False:
            parser.add_argument(flag, action="store_true")
        else:
            arg_type = (
                date.fromisoformat if isinstance(default, date) else type(default)
            )
            parser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )
    parser.set_defaults(command=_run, job=job)


def _add_enricher_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--service",
        metavar="MODULE:FUNCTION",
        type=pkgutil.resolve_name,
        help="enrich by calling function(ein) -> (status_code, body), not from recorded replies",
    )
    group.add_argument(
        "--fixed-reply", metavar="FILE", help="enrich with this one JSON reply"
    )


def _build_enricher(spark: SparkSession, args: argparse.Namespace) -> Enricher | None:
    if args.service:
        return Enricher(ServiceProvider(args.service))
    if args.fixed_reply:
        return Enricher(
            FixedReplyProvider(
                FileSystem(spark, args.fixed_reply).read_text(args.fixed_reply)
            )
        )
    return None


def _list(args: argparse.Namespace) -> None:
    for area, jobs in JOBS_BY_AREA.items():
        print(area)
        for job in jobs:
            print(
                f"  {job.__name__:<28}{inspect.getdoc(job).splitlines()[0].replace('``', '')}"
            )


def _run(args: argparse.Namespace) -> None:
    spark = build_session()
    options = {
        name: (
            _build_enricher(spark, args) if name == "enricher" else getattr(args, name)
        )
        for name in _get_job_options(args.job)
    }
    result_df = args.job(spark, args.data_dir, **options)
    if not args.save_as:
        result_df.show(args.rows_shown, truncate=60)
    elif args.save_as.endswith(".csv"):
        write_csv(result_df, args.save_as)
    else:
        result_df.write.parquet(args.save_as)


def _watch(args: argparse.Namespace) -> None:
    spark = build_session()
    job = STREAMS[args.stream].prepare(
        Store(spark, args.output_dir), args.data_dir, _build_enricher(spark, args)
    )
    stages = [(job, args.inbox)]
    if args.csv:
        landed_dir = f"{job.store.root}/landed"
        job.store.files.make_folder(landed_dir)
        landing_job = CsvLanding(
            Store(spark, f"{job.store.root}/landing"), job.source, landed_dir
        )
        stages = [(landing_job, args.inbox), (job, landed_dir)]
    for stage, input_dir in stages:
        query = stage.start(input_dir, every=args.every, max_files=args.max_files)
        if not args.every:
            query.awaitTermination()
    if args.every:
        spark.streams.awaitAnyTermination()
    job.result().show(truncate=60)


def _show(args: argparse.Namespace) -> None:
    spark = build_session()
    if args.path.endswith(".csv"):
        _preview(read_csv_inferred(spark, args.path), args.rows)
    elif args.table:
        _preview(Store(spark, args.path).read(args.table), args.rows)
    else:
        store = Store(spark, args.path)
        snapshot = store.snapshot()
        print(f"version: {snapshot.version}\nstate: {snapshot.state}")
        print("tables:", *sorted(snapshot.tables), sep="\n  ")
        print("no longer in use:", *store.superseded_folders(), sep="\n  ")


def _sql(args: argparse.Namespace) -> None:
    spark = build_session()
    store = Store(spark, args.store)
    store.snapshot().create_views()
    create_loaded_views(store, re.findall(r"\w+", args.query))
    spark.sql(args.query).show(args.rows, truncate=60)


def _preview(df: DataFrame, num_rows: int) -> None:
    ordered_df = df.orderBy("file_pos") if "file_pos" in df.columns else df
    ordered_df.show(num_rows, truncate=60)
    profile_columns(df).show(len(df.columns), truncate=False)
