"""Turn raw public-health files into clean tables, and run reports and models on them."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from vitalake.jobs import JOB_GROUPS, JOBS
from vitalake.plans.catalog_files import load_catalog_folder
from vitalake.plans.from_files import build_from_folder
from vitalake.plans.input_tables import import_bronze, import_catalogs
from vitalake.plans.landing import land_downloads
from vitalake.plans.silver import compute_control_totals
from vitalake.session import start_session
from vitalake.sources.folders import read_downloads

_FOLDER_HELP = {
    "downloads": "folder of fetched files, each named <source>.zip or <source>.csv",
    "bronze": "folder of raw files, most named <source>_<yyyyMMdd>.csv",
    "catalogs": "folder of the eight raw code catalogs",
    "tables": "folder of the input tables",
    "output": "folder to publish in",
}
_MAX_REPORT_ROWS = 200


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command, propagating any exception."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def land(arguments: argparse.Namespace) -> None:
    """Unpack fetched files into <output>/bronze, and report those that hold no data."""
    downloads = read_downloads(_create_session(arguments), arguments.downloads)
    land_downloads(downloads, arguments.output).groupBy("status").count().show()


def build(arguments: argparse.Namespace) -> None:
    """Publish the six clean datasets from raw files, and show their control totals."""
    spark = _create_session(arguments)
    catalogs = load_catalog_folder(spark, arguments.catalogs, arguments.output)
    options = {"resume": arguments.resume, "allow_missing": arguments.allow_missing}
    datasets = build_from_folder(
        spark, arguments.bronze, catalogs, arguments.output, **options
    )
    compute_control_totals(datasets).orderBy("dataset", "anio").show(
        _MAX_REPORT_ROWS, truncate=False
    )


def import_tables(arguments: argparse.Namespace) -> None:
    """Turn raw files into the input tables that `run` needs."""
    spark = _create_session(arguments)
    import_catalogs(spark, arguments.catalogs, arguments.tables)
    import_bronze(spark, arguments.bronze, arguments.tables)


def run(arguments: argparse.Namespace) -> None:
    """Run one job on the input tables, and save or show its result."""
    job = JOBS[arguments.job]
    options = {name: _parse_value(text) for name, text in arguments.option}
    if arguments.output:
        options["output_dir"] = arguments.output
    accepted = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(options.keys() - accepted):
        hint = ", ".join(accepted) or "none; save its rows with --result"
        raise SystemExit(
            f"{arguments.job} doesn't take {', '.join(unknown)} (options: {hint})"
        )

    result = job(_create_session(arguments), arguments.tables, **options)
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show()


def list_jobs(_: argparse.Namespace) -> None:
    """List the jobs available to `run`."""
    for title, jobs in JOB_GROUPS.items():
        print(title)
        for job in jobs:
            print(f"  {job.__name__}\n      {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vitalake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    key_value_kwargs = {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    def add_command(
        name: str, command: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=_FOLDER_HELP[folder]
            )
        if folders:
            subparser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
        return subparser

    add_command("list", list_jobs)
    add_command("land", land, "downloads", "output")
    build_parser = add_command("build", build, "bronze", "catalogs", "output")
    build_parser.add_argument(
        "--resume", action="store_true", help="keep jobs that finished before"
    )
    build_parser.add_argument(
        "--allow-missing",
        action="store_true",
        help="let a job without files write empty datasets",
    )
    add_command("import", import_tables, "bronze", "catalogs", "tables")
    run_parser = add_command("run", run, "tables")
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from `vitalake list`"
    )
    run_parser.add_argument(
        "--output", help="folder to publish in, for jobs that publish datasets"
    )
    run_parser.add_argument(
        "--result", help="new folder in which to save the result as Parquet"
    )
    run_parser.add_argument(
        "--option",
        help="an argument of the job, such as resume=True",
        **key_value_kwargs,
    )
    return parser


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return start_session(dict(arguments.conf))


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_value(text: str) -> object:
    """Parse a Python literal, such as a number or boolean, falling back to the raw string."""
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text
