"""CLI entry point: ``python -m breachlake <job> --option ...``. Options are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame, SparkSession

from breachlake import plans, streaming
from breachlake.plans.bronze.ingest import load_extracts, load_landed_files
from breachlake.plans.end_to_end import run_end_to_end
from breachlake.plans.exploration.rankings import publish_rankings
from breachlake.plans.exploration.report import publish_exploration
from breachlake.plans.gold.report import report_model_readiness
from breachlake.plans.gold.tables import build_gold, features_of_new_incidents
from breachlake.plans.modelling.training import train_models
from breachlake.plans.quality.checks import validate_bronze
from breachlake.plans.silver.tables import build_silver
from breachlake.plans.storage import compare_layers
from breachlake.session import build_session
from breachlake.sources.lake import Lake
from breachlake.sources.nanoseconds import rewrite_with_microseconds
from breachlake.streaming.runner import AVAILABLE_NOW, Pace
from breachlake.streaming.scoring import score_feed

Job = Callable[..., DataFrame]

# Jobs that load the lake or process its persisted layers, in typical execution order.
STAGES: tuple[Job, ...] = (
    run_end_to_end,
    load_extracts,
    load_landed_files,
    validate_bronze,
    build_silver,
    publish_exploration,
    publish_rankings,
    build_gold,
    train_models,
    report_model_readiness,
    compare_layers,
    features_of_new_incidents,
    score_feed,
    rewrite_with_microseconds,
)

_DIR_ARG_HELP = {
    "source_dir": "the folder of the raw Parquet tables",
    "input_dir": "the folder of the files to read",
    "output_dir": "the folder to write to",
    "lake": "the folder of the stored layers",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = _run_job(args.job, build_session(args.master), args)
    if args.save_result:
        result_df.write.parquet(args.save_result)
    else:
        result_df.show(args.show)


def get_source_jobs() -> dict[str, Job]:
    """Discover the jobs that require only ``spark`` and ``source_dir``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                if is_public_definition and _get_required_parameters(function) == [
                    "spark",
                    "source_dir",
                ]:
                    jobs[name] = function
    return jobs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="breachlake", description="Run one job, and show or save its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*STAGES, *get_source_jobs().values()):
        doc, parameters = inspect.getdoc(job), inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        for name in (name for name in parameters if name in _DIR_ARG_HELP):
            required = name in _get_required_parameters(job)
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                help=_DIR_ARG_HELP[name],
            )
        if "resume" in parameters:
            subparser.add_argument(
                "--resume",
                action="store_true",
                help="skip the stages that have finished",
            )
        if "pace" in parameters:
            subparser.add_argument(
                "--interval",
                help="keep running, with a batch this often, such as '1 minute'",
            )
            subparser.add_argument(
                "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
            )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="how many result rows to print",
        )
        subparser.add_argument(
            "--save-result",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder",
        )
    return parser


def _run_job(job: Job, spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_args = {**vars(args), "spark": spark}
    if "lake" in args:
        job_args["lake"] = Lake(spark, args.lake)
    if "interval" in args:
        job_args["pace"] = Pace(args.files_per_batch, args.interval)
    return job(
        **{
            name: job_args[name]
            for name in inspect.signature(job).parameters
            if name in job_args
        }
    )


def _get_required_parameters(job: Job) -> list[str]:
    return [
        name
        for name, param in inspect.signature(job).parameters.items()
        if param.default is param.empty
    ]
