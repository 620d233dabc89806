"""Command-line interface to list queries, run a query or process a streaming job's backlog."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadcube import queries
from loadcube.project import streams
from loadcube.project.tables import SCHEMAS, ProjectTables
from loadcube.session import build_session
from loadcube.sources.datasets import load_dataset, read_spec
from loadcube.sources.readers import Format
from loadcube.sources.writers import write_table
from loadcube.streaming.arrivals import read_parquet_stream

# Streaming job name -> (job function, source table).
STREAMS = {
    "latest_uploads": (streams.latest_uploads, "load_uploads"),
    "county_load": (streams.county_load, "home_loads"),
    "series_coverage": (streams.series_coverage, "load_series"),
    "daily_peak": (streams.daily_peak, "load_series"),
}


def _parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common.add_argument(
        "--result", help="write the result here instead of showing its first rows"
    )
    common.add_argument(
        "--format", type=Format, choices=list(Format), default=Format.PARQUET
    )
    common.add_argument(
        "--overwrite", action="store_true", help="replace earlier output"
    )

    parser = argparse.ArgumentParser(prog="loadcube", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")

    run = commands.add_parser("run", parents=[common], help="run a query")
    run.add_argument("query", choices=queries.discover_queries(), metavar="query")
    run.add_argument("--data", required=True, help="the folder of the project's tables")
    run.add_argument("--output-dir", help="where a job keeps the tables that it writes")
    run.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help="the query's own, as a JSON object",
    )
    run.set_defaults(compute=_run_query)

    load = commands.add_parser(
        "load", parents=[common], help="stack a described dataset"
    )
    load.add_argument("description", help="a JSON file that describes the dataset")
    load.set_defaults(compute=_load)

    stream = commands.add_parser(
        "stream", parents=[common], help="process newly arrived files"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--data", required=True, help="the folder of the project's tables"
    )
    stream.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--store", required=True, help="the job's own folder, the same every time"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.set_defaults(compute=_build_stream)
    return parser


def _call_with_supported_kwargs(
    job: queries.Query, *job_args: object, **kwargs: object
) -> DataFrame:
    """Call `job`, dropping any keyword arguments not named in its signature."""
    parameters = inspect.signature(job).parameters
    return job(
        *job_args,
        **{name: value for name, value in kwargs.items() if name in parameters},
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = partial(queries.discover_queries()[args.query], **args.parameters)
    return _call_with_supported_kwargs(
        query, spark, args.data, output_dir=args.output_dir, overwrite=args.overwrite
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_dataset(spark, read_spec(spark, args.description))


def _build_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job, table = STREAMS[args.job]
    stream_df = read_parquet_stream(
        spark, args.inbox, SCHEMAS[table], args.files_per_batch
    )
    return _call_with_supported_kwargs(
        job, stream_df, tables=ProjectTables(spark, args.data), store=args.store
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested command."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(queries.discover_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loadcube").setLevel(logging.INFO)
    result = args.compute(build_session(args.master), args)
    if args.result:
        write_table(result, args.result, args.format, args.overwrite)
    else:
        result.show(truncate=False)
