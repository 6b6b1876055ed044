"""Command-line interface: ``rainledger <job> <input> [<output>] [options]``.

Options are generated from each job function's keyword-only parameters, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from rainledger.jobs import JOBS
from rainledger.session import build_session
from rainledger.sources.outputs import Outputs
from rainledger.sources.storage import scratch

PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, preview its result and clean up its intermediate tables."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rainledger").setLevel(logging.INFO)
    name, source, output_dir = (options.pop(key) for key in ("job", "input", "output"))
    try:
        with scratch(build_session(f"rainledger {name}")):
            run_job(name, source, output_dir, **options).show(
                PREVIEW_ROWS, truncate=False
            )
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"rainledger: {error}", file=sys.stderr)
        return 1
    return 0


def run_job(
    name: str, source: str, output_dir: str | None, **options: object
) -> DataFrame:
    """Run a job. If it writes no output itself, save its result under ``output_dir`` when given."""
    job = JOBS[name]
    spark = build_session(f"rainledger {name}")
    if _writes_output(job):
        return job(spark, source, output_dir, **options)
    overwrite = bool(options.pop("overwrite", False))
    if output_dir is None:
        return job(spark, source, **options)
    outputs = Outputs(spark, output_dir, overwrite, [name])
    return outputs.table(name, job(spark, source, **options))


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="rainledger",
        description="Rainfall history, forecasts and drought analytics.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument("input", help="the input folder, or the source described above")
    if _writes_output(job):
        parser.add_argument("output", help="where the job keeps what it writes")
    else:
        parser.add_argument(
            "output", nargs="?", help="a folder to save the result in, as Parquet"
        )
        parser.add_argument(
            "--overwrite", action="store_true", help="replace existing output"
        )

    type_hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = f"--{name.replace('_', '-')}"
        param_type = type_hints[name]
        if param_type is bool:
            parser.add_argument(flag, action="store_true", help="default: off")
            continue
        parser.add_argument(
            flag,
            type=next(iter(typing.get_args(param_type)), param_type),
            nargs="+" if typing.get_origin(param_type) is Sequence else None,
            default=parameter.default,
            help="default: %(default)s",
        )


def _writes_output(job: Callable[..., DataFrame]) -> bool:
    return "output_dir" in inspect.signature(job).parameters
