"""Command-line interface for the distance report, built-in queries and streaming jobs."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from castgraph.defaults import FIRST_YEAR, LAST_YEAR, MAX_HOPS
from castgraph.jobs import lists as list_jobs
from castgraph.operators.cleaning import CleaningRules
from castgraph.operators.identity import UnknownOriginError
from castgraph.plans import (
    distances,
    estimates,
    lists,
    lookups,
    models,
    network,
    steps,
    structure,
)
from castgraph.plans.inputs import (
    ORIGIN_SETTING,
    load_catalogue_graph,
    find_catalogue_origin,
    origin_name,
)
from castgraph.session import build_session
from castgraph.sources.list_files import UTF_8
from castgraph.sources.store import current_folder, replace_table
from castgraph.sources.tables import read_table
from castgraph.streaming.base import StreamJob
from castgraph.streaming.credits import CastSizes, DailyActivity, UniqueCredits
from castgraph.streaming.graph import Components, Distances, FirstCollaborations
from castgraph.streaming.lists import ListIngest, RecordUpdates
from castgraph.streaming.requests import RequestResponder

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        lists,
        steps,
        network,
        distances,
        structure,
        lookups,
        estimates,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Basic streaming jobs need only their input feed; catalogue streams also read the catalogue.
_BASIC_STREAM_JOBS = {
    "list-ingest": ListIngest,
    "record-updates": RecordUpdates,
    "daily-activity": DailyActivity,
    "cast-sizes": CastSizes,
    "first-collaborations": FirstCollaborations,
    "components": Components,
}
_CATALOGUE_STREAMS = ("unique-credits", "distances", "request-answers")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is _stream and args.job in _CATALOGUE_STREAMS and not args.tables:
        parser.error(f"the stream {args.job} needs --tables")
    if args.run is _report and (args.first_year > args.last_year or args.max_hops < 1):
        parser.error("a report needs at least one year and one hop")
    spark = SparkSession.getActiveSession() or build_session(args.master)
    if args.origin:
        spark = spark.newSession()
        spark.conf.set(ORIGIN_SETTING, args.origin)
    try:
        args.run(spark, args)
    except UnknownOriginError as error:
        sys.exit(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="castgraph", description=__doc__)
    parser.add_argument("--master", help="Spark master, such as local[8]")
    subparsers = parser.add_subparsers(required=True)

    report = subparsers.add_parser(
        "report", help="from two credit lists to the distance report"
    )
    report.add_argument("actors", help="file, folder or glob of the first list")
    report.add_argument("actresses", help="file, folder or glob of the second list")
    report.add_argument("output", help="where the report is stored")
    report.add_argument("--first-year", type=int, default=FIRST_YEAR)
    report.add_argument("--last-year", type=int, default=LAST_YEAR)
    report.add_argument("--max-hops", type=int, default=MAX_HOPS)
    report.add_argument("--encoding", default=UTF_8)
    report.add_argument(
        "--lenient", action="store_true", help="use the repaired cleaning rules"
    )
    report.set_defaults(run=_report)

    query = subparsers.add_parser("query", help="run a query on a folder of tables")
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("tables", help="folder of Parquet tables")
    query.add_argument(
        "--output", help="store the result here instead of showing its first rows"
    )
    query.set_defaults(run=_query)

    stream = subparsers.add_parser(
        "stream", help="keep tables current from arriving files"
    )
    stream.add_argument("job", choices=[*_BASIC_STREAM_JOBS, *_CATALOGUE_STREAMS])
    stream.add_argument(
        "inbox", help="folder to watch; for lists, its actors/ and actresses/"
    )
    stream.add_argument(
        "output", help="where the job keeps its tables and its checkpoint"
    )
    stream.add_argument("--tables", help="folder of the catalogue's Parquet tables")
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    stream.set_defaults(run=_stream)

    for subparser in (report, query, stream):
        subparser.add_argument(
            "--origin", help="the name to measure from, exactly as listed"
        )
    return parser


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    list_jobs.run_distance_report(
        spark,
        args.actors,
        args.actresses,
        origin_name(spark),
        args.output,
        rules=CleaningRules(args.first_year, args.last_year, args.lenient),
        max_hops=args.max_hops,
        encoding=args.encoding,
    )
    print(current_folder(spark, args.output))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = QUERIES[args.name](spark, args.tables)
    if args.output:
        replace_table(result, args.output)
        print(current_folder(spark, args.output))
    else:
        result.show(truncate=80)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = _create_stream_job(spark, args.job, args.output, args.tables)
    job.start(job.watch(args.inbox), args.every).awaitTermination()


def _create_stream_job(
    spark: SparkSession, name: str, output_path: str, tables_path: str
) -> StreamJob:
    if name in _BASIC_STREAM_JOBS:
        return _BASIC_STREAM_JOBS[name](spark, output_path)
    if name == "distances":
        return Distances(spark, output_path, find_catalogue_origin(spark, tables_path))
    people = read_table(spark, tables_path, "people")
    if name == "unique-credits":
        return UniqueCredits(spark, output_path, people)
    job = RequestResponder(spark, output_path)
    job.prepare(
        load_catalogue_graph(spark, tables_path),
        people,
        read_table(spark, tables_path, "anchors"),
    )
    return job
