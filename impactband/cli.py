"""Command-line interface: ``python -m impactband JOB DATA_DIR [options]``.

Each job's options are derived from the keyword parameters of its function.
"""

import argparse
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from impactband.plans import (
    banding,
    evaluation,
    experiments,
    features,
    ingest,
    predictions,
    profile,
    quality,
    scoring,
    splits,
    streams,
    study,
    trees,
)
from impactband.session import build_session
from impactband.sources.storage import resolve_output_dir, publish

log = logging.getLogger(__name__)

_JOB_MODULES = (
    ingest,
    quality,
    profile,
    banding,
    splits,
    features,
    predictions,
    experiments,
    trees,
    evaluation,
    scoring,
    streams,
    study,
)


def discover_jobs(
    modules: Sequence[types.ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` with the signature ``(spark, data_dir, ...) -> DataFrame``."""
    jobs = {}
    for module in modules:
        for name, job in vars(module).items():
            if (
                inspect.isfunction(job)
                and job.__module__ == module.__name__
                and not name.startswith("_")
            ):
                signature = inspect.signature(job)
                if (
                    list(signature.parameters)[:2] == ["spark", "data_dir"]
                    and signature.return_annotation is DataFrame
                ):
                    jobs[name] = job
    return jobs


def _argparse_options(annotation: Any) -> dict[str, Any] | None:
    """Return the ``add_argument`` options for a type annotation, or None if the type is unsupported."""
    for arg_type in (
        typing.get_args(annotation)
        if isinstance(annotation, types.UnionType)
        else [annotation]
    ):
        if arg_type is bool:
            return {"action": argparse.BooleanOptionalAction}
        if arg_type in (str, int, float):
            return {"type": arg_type}
        if typing.get_origin(arg_type) is Mapping:
            return {"type": json.loads, "metavar": "JSON"}
        if typing.get_origin(arg_type) is Sequence and (
            item_options := _argparse_options(*typing.get_args(arg_type))
        ):
            return item_options | {"nargs": "+"}
    return None


def build_parser(
    modules: Sequence[types.ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="impactband", description="Citation-impact bands on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("data_dir", help="folder with the input tables")
        command.add_argument(
            "--out-dir",
            help="folder for all outputs (default: a new one in the shared folder)",
        )
        command.add_argument(
            "--master",
            help="Spark master, such as local[*] (default: as set by spark-submit)",
        )
        command.add_argument(
            "--show", type=int, default=20, help="result rows to print (default: 20)"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name != "out_dir" and (
                options := _argparse_options(parameter.annotation)
            ):
                flag = "--" + parameter.name.replace("_", "-")
                command.add_argument(
                    flag,
                    default=argparse.SUPPRESS,
                    help=f"default: {parameter.default}",
                    **options,
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[types.ModuleType] = _JOB_MODULES,
) -> int:
    """Run a job from ``modules``, save its result and print the first rows. Return 1 on invalid or missing input."""
    options = vars(build_parser(modules).parse_args(argv))
    name = options.pop("job")
    n_preview_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    job = discover_jobs(modules)[name]
    spark = build_session(f"impactband {name}", options.pop("master"))
    out_dir = resolve_output_dir(spark, options.pop("out_dir"))
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = out_dir
    try:
        result = publish(
            getattr(job, "strict", job)(spark, **options), f"{out_dir}/results/{name}"
        )
    except (ValueError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    result.show(n_preview_rows, truncate=60)
    log.info("outputs are in %s", out_dir)
    return 0
