"""Run a batch or streaming job from the command line."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import chain
from types import ModuleType
from typing import Any

from pyspark.sql import SparkSession

from encore.plans.evaluation import curves, scores, splits
from encore.plans.factors import interactions, taste, text
from encore.plans.features import habits, hybrid, joined, neural, ranking, scoring
from encore.plans.maintenance import catalog, increments
from encore.plans.preprocessing import jobs
from encore.plans.reports import exploration, profiles, validation
from encore.plans.training import boosters, networks, rounds, saved_model, search
from encore.session import get_session
from encore.sources.parquet import csv_to_parquet, write_parquet
from encore.sources.tables import Tables
from encore.streaming import per_entity, per_play, running
from encore.streaming.job import read_play_stream
from encore.workspace import resolve_output_dir, scratch_scope

_JOB_MODULES = (
    *(validation, jobs),
    *(joined, ranking, habits, hybrid, neural, scoring, taste, text, interactions),
    *(profiles, exploration, splits, scores, curves),
    *(boosters, rounds, saved_model, networks, search),
    *(catalog, increments),
)


def _jobs_of(module: ModuleType) -> list[Callable]:
    """Return the public functions defined in ``module`` whose first two parameters are ``spark`` and ``data_dir``."""
    return [
        function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    ]


_FILE_JOBS = (scoring.align_test_schema, csv_to_parquet, curves.read_training_log_files)

JOBS: dict[str, Callable] = {
    job.__name__: job for job in chain(*map(_jobs_of, _JOB_MODULES), _FILE_JOBS)
}

STREAMS: dict[str, Callable] = {
    stream.__name__: stream
    for stream in (
        per_play.enriched_plays,
        per_play.scored_plays,
        per_entity.activity_counts,
        per_entity.context_shares,
        per_entity.last_play,
        running.running_features,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job or stream."""
    run_command(_build_parser().parse_args(argv))


def run_command(arguments: argparse.Namespace) -> None:
    """Run a parsed command in the active SparkSession, creating one if needed."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("encore").setLevel(logging.INFO)
    try:
        arguments.run(SparkSession.getActiveSession() or get_session(), arguments)
    except (FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"encore: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="encore", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    add_job_commands(subparsers, JOBS)
    _add_stream_commands(subparsers)
    return parser


def add_job_commands(subparsers: argparse.Action, jobs: Mapping[str, Callable]) -> None:
    """Register a subcommand for each job, exposing the job's parameters as options."""
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        job_parser.add_argument("input", help="the folder to read")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            is_path = parameter.name.endswith(("_dir", "_path"))
            is_required = parameter.default is parameter.empty
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=str if is_path else _literal,
                required=is_required,
                default=parameter.default,
                help=None if is_required else "default: %(default)s",
            )
        job_parser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet instead of showing its start",
        )
        job_parser.set_defaults(run=partial(_run_job, job))


def _add_stream_commands(subparsers: argparse.Action) -> None:
    stream_parser = subparsers.add_parser(
        "stream", help="Keep a table current as play files arrive."
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "input", help="the folder in which Parquet files of plays arrive"
    )
    stream_parser.add_argument("table", help="the folder of the maintained table")
    stream_parser.add_argument(
        "--static",
        help="the folder with members, songs and models, for streams that need them",
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=100)
    stream_parser.add_argument(
        "--every",
        help="an interval such as '1 minute'; without it the stream stops once drained",
    )
    stream_parser.set_defaults(run=_run_stream)


def _run_job(job: Callable, spark: SparkSession, arguments: argparse.Namespace) -> None:
    output_path = arguments.save and resolve_output_dir(
        spark, arguments.input, arguments.save
    )
    options = {
        name: getattr(arguments, name)
        for name in list(inspect.signature(job).parameters)[2:]
    }
    with scratch_scope(spark):
        result = job(spark, arguments.input, **options)
        if output_path:
            write_parquet(result, output_path)
        else:
            result.show(truncate=48)


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    build_job = STREAMS[arguments.name]
    options = {"path": resolve_output_dir(spark, arguments.input, arguments.table)}
    if "static" in inspect.signature(build_job).parameters:
        if not arguments.static:
            raise SystemExit(f"the stream {arguments.name} needs --static")
        options["static"] = Tables(spark, arguments.static)
    schema_name = "test_plays" if build_job is per_play.scored_plays else "train_plays"
    job = build_job(
        read_play_stream(
            spark, arguments.input, schema_name, arguments.files_per_batch
        ),
        **options,
    )
    if arguments.every:
        job.start(processingTime=arguments.every).awaitTermination()
    else:
        job.drain().show(truncate=48)


def _literal(text: str) -> Any:
    """Parse a Python literal such as a number, tuple or None, falling back to the raw string."""
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text
