"""Command-line interface: ``python -m freightloom <job> <data_dir> [options]``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Mapping, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from freightloom.catalog import Job, get_jobs
from freightloom.plans.kpis.procedures import register_sql
from freightloom.session import build_session
from freightloom.sources.outputs import Output
from freightloom.sources.tables import read_star

_PARSERS = {int: int, date: date.fromisoformat, str: str}
_HELP = {
    "data_dir": "the folder with the input tables, or several separated by commas",
    "output_dir": "the folder of published tables; without one, a job keeps nothing after it ends",
    "model_dir": "the output folder of delay_risk_model; without one, a model is trained first",
    "staging_dir": "the output folder of stream_csv_folder_load, to append what it has staged",
    "address": "the one folder in which outside tools always find the current flat CSV file",
    "run_id": "repeat the id of a stopped run to resume it",
    "interval": 'keep running and take a batch this often, as in "1 minute"',
}


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job and save its result or print the first rows.

    ``offered`` maps subcommand names to jobs and defaults to the star schema jobs.
    """
    offered = offered or {"sql": sql, "tables": tables, **get_jobs()}
    options = vars(_build_parser(offered).parse_args(argv))
    job, save_to, num_rows = (options.pop(name) for name in ("job", "save_to", "rows"))
    result_df = job(build_session(), **options)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(num_rows, truncate=False)


def sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run Spark SQL against the star schema, its detail view and the two parameterised reports."""
    register_sql(read_star(spark, data_dir))
    return spark.sql(statement)


def tables(spark: SparkSession, output_dir: str) -> DataFrame:
    """List the directories of each published table; unused directories have a null table name."""
    output = Output(spark, output_dir)
    used_dirs = [
        (name, path) for name in output for path in output.folders(name).values()
    ]
    unused_dirs = [(None, path) for path in output.unused_folders()]
    return spark.createDataFrame(
        [*used_dirs, *unused_dirs], "table string, folder string"
    )


def _build_parser(offered: Mapping[str, Job]) -> ArgumentParser:
    """Build a parser with one subcommand per job, deriving arguments from the job's signature."""
    parser = ArgumentParser(
        "freightloom", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        help_text = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, description=description, help=help_text)
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save-to", help="a new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to print if not saving"
        )
    return parser


def _add_argument(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, help=_HELP.get(parameter.name))
        return
    value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=_PARSERS[value_type],
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        default=parameter.default,
        help=_HELP.get(parameter.name, "default: %(default)s"),
    )
