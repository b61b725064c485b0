"""Run the library's jobs from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import tomllib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from storelens import plans, streaming
from storelens.plans.documents.uploads import ingest_folder
from storelens.plans.retail.generation import write_star_schema
from storelens.plans.retail.metrics import metric
from storelens.plans.retail.publishing import drop_tables
from storelens.session import build_session
from storelens.settings import Settings
from storelens.sources.workspace import Workspace


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in the job packages whose required parameters are exactly ``(spark, source)``."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if (
                    required == ["spark", "source"]
                    and function.__module__ == module.name
                    and name[0] != "_"
                ):
                    jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return
    if not args.settings and not getattr(args, "source", None):
        parser.error(
            "give --source or --settings" if "source" in args else "give --settings"
        )
    try:
        settings = Settings.load(args.settings) if args.settings else None
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"{args.settings}: {error}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("storelens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        conf=dict(pair.split("=", 1) for pair in args.conf)
    )
    workspace = Workspace.from_settings(spark, settings) if settings else None
    if workspace and spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        logging.warning(
            "Spark's catalog is in memory, so the next command will not know this one's tables"
        )
    match args.command:
        case "generate":
            result_df = write_star_schema(spark, settings)
        case "drop":
            result_df = drop_tables(workspace)
        case "ingest":
            result_df = ingest_folder(workspace, args.folder, args.pattern).drop(
                "content"
            )
        case "metric":
            result_df = metric(
                spark, args.source or workspace, args.measure, args.by, args.where
            )
        case _:
            job, parameters = jobs[args.job], dict(args.set)
            if "workspace" in inspect.signature(job).parameters:
                parameters["workspace"] = workspace
            result_df = job(spark, args.source or workspace, **parameters)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=60)


def _assignment(text: str) -> tuple[str, object]:
    [pair] = tomllib.loads(text).items()
    return pair


def _build_parser(jobs: dict) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--settings", help="TOML file that names the workspace")
    common_parser.add_argument(
        "--output",
        help="new folder to write the result to as Parquet, instead of showing it",
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    source_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    source_parser.add_argument(
        "--source",
        help="folder of NAME.parquet tables; by default the workspace's tables",
    )

    parser = argparse.ArgumentParser(prog="storelens", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run_parser = commands.add_parser("run", parents=[source_parser], help="run one job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_assignment,
        help="a job's parameter in TOML, as k=5",
    )
    commands.add_parser(
        "generate",
        parents=[common_parser],
        help="generate the star schema at the configured sizes",
    )
    commands.add_parser(
        "drop",
        parents=[common_parser],
        help="drop the workspace's retail and document tables",
    )
    ingest_parser = commands.add_parser(
        "ingest",
        parents=[common_parser],
        help="load a folder of files as the doc_files table",
    )
    ingest_parser.add_argument("folder")
    ingest_parser.add_argument("--pattern", default="*")
    metric_parser = commands.add_parser(
        "metric", parents=[source_parser], help="compute a named measure"
    )
    metric_parser.add_argument("measure")
    metric_parser.add_argument("--by", nargs="*", default=[], help="dimensions")
    metric_parser.add_argument("--where", nargs="*", default=[], help="filters")
    return parser
