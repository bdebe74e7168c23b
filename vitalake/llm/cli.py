"""Clean, score or mix a text corpus, and save the result as Parquet."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from vitalake.llm import queries
from vitalake.session import start_session
from vitalake.storage.files import exists

Job = Callable[[SparkSession, str], DataFrame]

_JOBS = [
    queries.exact_dedup,
    queries.jaccard_join,
    queries.paragraph_dedup,
    queries.suffix_dedup,
    queries.decontamination,
    queries.license_scan,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.language_model_scores,
    queries.source_mix,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line. Exceptions propagate to the caller."""
    parser = argparse.ArgumentParser(prog="python -m vitalake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        _add_arguments(subparsers.add_parser(job.__name__, help=job.__doc__), job)
    _save_result(parser.parse_args(argv))


def run_as_command(job: Job, argv: Sequence[str] | None = None) -> None:
    """Run a single job as a standalone script, with the same options as `main`."""
    parser = argparse.ArgumentParser()
    _add_arguments(parser, job)
    _save_result(parser.parse_args(argv))


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.description = job.__doc__
    parser.set_defaults(job=job)
    parser.add_argument(
        "--tables", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--result", required=True, help="new folder in which to save the result"
    )


def _save_result(args: argparse.Namespace) -> None:
    spark = start_session()
    # Fail fast: the writer also rejects an existing path, but only after most of the work is done.
    if exists(spark, args.result):
        raise SystemExit(
            f"{args.result} exists already; name a new folder with --result"
        )
    args.job(spark, args.tables).write.parquet(args.result)
