"""Command-line interface: `python -m wardlight JOB --data-dir FOLDER [options]`."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from fractions import Fraction
from textwrap import shorten

from pyspark.sql import DataFrame

from wardlight.annotators import ChatService
from wardlight.model.training import Boosting
from wardlight.plans import (
    alert_jobs,
    evaluation,
    exports,
    feeds,
    imports,
    modelling,
    outcomes,
    profiles,
    quality,
    samples,
    scores,
    streams,
    updates,
)
from wardlight.session import build_session
from wardlight.sources.tables import write_table

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    alert_jobs,
    feeds,
    quality,
    profiles,
    scores,
    outcomes,
    samples,
    evaluation,
    modelling,
    exports,
    imports,
    updates,
    streams,
)

# Maps a job parameter's type annotation to the parser for its CLI option.
_PARSERS = {
    str: str,
    int: int,
    float: float,
    Fraction: Fraction,
    datetime.date: datetime.date.fromisoformat,
}


def discover_jobs() -> dict[str, Job]:
    """Return the public plan functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, optionally save its full result, and print the first rows."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardlight").setLevel(logging.INFO)

    job_name = options.pop("job")
    output_path = options.pop("save_as")
    num_rows = options.pop("show")
    if "trees" in options:
        options["boosting"] = Boosting(trees=options.pop("trees"))
    if "chat" in options:
        options["annotator"] = ChatService(
            *options.pop("chat"), key_variable=options.get("chat_key_variable")
        )
    options.pop("chat_key_variable", None)

    result_df = discover_jobs()[job_name](
        build_session(f"wardlight {job_name}"), **options
    )
    if output_path:
        result_df = write_table(result_df, output_path)
    result_df.show(num_rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlight", description="Run a job on hospital discharge data."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0].replace("%", "%%"),
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-as",
            metavar="FOLDER",
            default=None,
            help="store the result as Parquet",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows of the result to print",
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.name == "boosting":
        subparser.add_argument(
            "--trees", type=int, help=f"default: {parameter.default.trees}"
        )
    elif parameter.name == "annotator":
        subparser.add_argument(
            "--chat",
            nargs=2,
            metavar=("URL", "MODEL"),
            help="a chat-completions endpoint to ask",
        )
        subparser.add_argument(
            "--chat-key-variable",
            metavar="NAME",
            help="the executors' variable with its key",
        )
    elif parameter.annotation is bool:
        subparser.add_argument(flag, action="store_true")
    else:
        parse = next(
            parse
            for type_, parse in _PARSERS.items()
            if parameter.annotation in (type_, type_ | None)
        )
        required = parameter.default is parameter.empty
        help_text = (
            None
            if required or parameter.default is None
            else shorten(f"default: {parameter.default}", 60)
        )
        subparser.add_argument(flag, type=parse, required=required, help=help_text)
