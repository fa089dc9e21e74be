"""Command-line interface: ``python -m nextbuy <job> --config config.yaml``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

import yaml
from pyspark.sql import DataFrame, SparkSession

from nextbuy.config import Config
from nextbuy.plans import (
    calibration,
    campaigns,
    evaluation,
    experiments,
    explanation,
    incremental,
    lifecycle,
    monitoring,
    outcomes,
    preparation,
    publishing,
    quality,
    scoring,
    targeting,
    training,
    tuning,
)
from nextbuy.session import build_session
from nextbuy.sources.tables import open_table
from nextbuy.streaming import changes, purchases

Job = Callable[[SparkSession, Config], DataFrame]

JOB_MODULES = (
    preparation,
    tuning,
    training,
    scoring,
    publishing,
    targeting,
    campaigns,
    lifecycle,
    incremental,
    quality,
    evaluation,
    calibration,
    experiments,
    explanation,
    monitoring,
    outcomes,
    changes,
    purchases,
)
# Config fields that can be overridden on the command line.
_OVERRIDE_FIELDS = (
    "data_dir",
    "output_dir",
    "target_column",
    "model_name",
    "model_handle",
)


def discover_jobs() -> dict[str, Job]:
    """Return jobs by name: functions in ``JOB_MODULES`` that take ``spark`` and ``setup`` first."""
    return {
        name: func
        for module in JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and list(inspect.signature(func).parameters)[:2] == ["spark", "setup"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--config", metavar="FILE", help="a YAML configuration")
    for name in _OVERRIDE_FIELDS:
        common_parser.add_argument(
            f"--{name.replace('_', '-')}", help=f"overrides {name}"
        )
    common_parser.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "LOCATION"),
        help="where one input or output table is: a path or a catalog name",
    )
    common_parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("PARAMETER", "VALUE"),
        help="one of the job's own parameters, with its value in YAML",
    )
    common_parser.add_argument(
        "--save", metavar="LOCATION", help="store the job's result as a table"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    parser = argparse.ArgumentParser(prog="nextbuy")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        job_params = list(inspect.signature(job).parameters.values())[2:]
        subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.partition("\n")[0].replace("%", "%%"),
            description=description,
            epilog="\n".join(
                f"parameter {p.name}, by default {p.default}" for p in job_params
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        ).set_defaults(job=job)
    return parser


def build_config(args: argparse.Namespace) -> Config:
    """Load the config file, if given, and apply command-line overrides."""
    config = Config.from_yaml(args.config) if args.config else Config()
    overrides = {
        name: value for name in _OVERRIDE_FIELDS if (value := getattr(args, name))
    }
    return replace(config, tables={**config.tables, **dict(args.table)}, **overrides)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    config = build_config(args)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("nextbuy").setLevel(logging.INFO)

    spark = build_session(f"nextbuy {args.job.__name__}")
    job_params = {name: yaml.safe_load(value) for name, value in args.set}
    result_df = args.job(spark, config, **job_params)
    if args.save:
        result_df = open_table(spark, args.save, config.table_format).replace(result_df)
    result_df.show(args.show)
