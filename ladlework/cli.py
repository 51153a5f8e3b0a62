"""Command-line interface for listing jobs, running them and saving their results."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ladlework import streaming
from ladlework.plans import (
    activity,
    audit,
    customers,
    delivery,
    lookups,
    menu,
    models,
    orders,
    publishing,
)
from ladlework.session import build_session
from ladlework.sources.files import Folder
from ladlework.sources.scratch import scratch_scope
from ladlework.sources.tables import SCHEMAS, InputError, Tables

Job = Callable[..., DataFrame]

JOB_MODULES = (
    publishing,
    audit,
    delivery,
    customers,
    menu,
    activity,
    orders,
    models,
    streaming,
    lookups,
)
JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def run_job(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Validate the available input tables, run a job and return its result.

    If `output_dir` is set, jobs that write their own tables receive `<output_dir>/<name>` as their
    output directory. For other jobs, the result is published to that path as a Parquet table.
    """
    job = JOBS[name]
    tables = Tables(spark, data_dir)
    tables.check(filter(tables.holds, SCHEMAS))
    if output_dir is None:
        return job(spark, data_dir)
    output = Folder(spark, output_dir)
    if _accepts_parameter(job, "output_dir"):
        return job(spark, data_dir, output.path(name))
    if output.holds(name):
        raise FileExistsError(f"{output.path(name)} exists already")
    job_kwargs = (
        {"metrics_dir": output.path("metrics")}
        if _accepts_parameter(job, "metrics_dir")
        else {}
    )
    output.publish_table(name, job(spark, data_dir, **job_kwargs))
    return output.read_table(name)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(_format_job_list())
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ladlework").setLevel(logging.INFO)
    spark = build_session(f"ladlework {args.job}", args.master, dict(args.conf))
    try:
        with scratch_scope(spark):
            run_job(spark, args.job, args.input, args.output).show(truncate=40)
    except (InputError, FileExistsError) as error:
        print(f"ladlework: {error}", file=sys.stderr)
        return 1
    return 0


def _accepts_parameter(job: Job, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def _format_job_list() -> str:
    lines = []
    for module in JOB_MODULES:
        lines.append(module.__name__.rpartition(".")[2])
        lines += [
            f"  {name:34}{JOBS[name].__doc__.splitlines()[0]}"
            for name in module.__all__
        ]
    return "\n".join(lines)


def _job_name(text: str) -> str:
    if text not in JOBS:
        raise argparse.ArgumentTypeError(
            f"there is no job {text!r}; see `ladlework list`"
        )
    return text


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ladlework", description="Meal-kit analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run a job and show its first rows")
    run_parser.add_argument("job", type=_job_name)
    run_parser.add_argument(
        "--input", required=True, help="a folder of tables, or catalog:[database]"
    )
    run_parser.add_argument("--output", help="the folder in which to keep the result")
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    run_parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    return parser
