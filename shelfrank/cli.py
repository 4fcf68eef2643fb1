"""Run any job from the command line: ``python -m shelfrank JOB FOLDER [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from shelfrank.jobs.registry import get_all_commands
from shelfrank.session import create_session

_FOLDER_HELP = {
    "data_dir": "folder of the input tables",
    "model_dir": "folder of a saved model",
}


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each of its keyword parameters."""
    parser = argparse.ArgumentParser(
        prog="shelfrank", description="Product recommendations from reviews."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or get_all_commands()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, dir_parameter, *parameters = inspect.signature(job).parameters.values()
        subparser.add_argument(
            dir_parameter.name, help=_FOLDER_HELP[dir_parameter.name]
        )
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_option_kwargs(parameter.default),
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "json"), default="parquet", help="of --save"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --save"
        )
    return parser


def _get_option_kwargs(default: object) -> dict[str, object]:
    if isinstance(default, bool):
        return {"action": "store_true"}
    if default is None:
        return {}
    common_kwargs = {"default": default, "help": f"default: {default}"}
    if isinstance(default, tuple):
        return {"type": type(default[0]), "nargs": "+", **common_kwargs}
    return {"type": type(default), **common_kwargs}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    jobs = jobs or get_all_commands()
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, output_path, file_format, num_rows = (
        options.pop(name) for name in ("job", "save", "format", "show")
    )
    result = jobs[job_name](create_session(), **options)
    if output_path is None:
        result.show(num_rows, truncate=40)
    else:
        result.write.format(file_format).save(output_path)
