"""Command-line interface to list, describe and run jobs."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from tallyshire.jobs import JOBS
from tallyshire.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "describe":
        print(inspect.getdoc(JOBS[args.job]), end="\n\n")
        for name, parameter in _get_job_options(JOBS[args.job]).items():
            print(f"{name} = {parameter.default!r}")
    else:
        try:
            options = _parse_options(JOBS[args.job], args.set, args.output)
        except (TypeError, ValueError) as error:
            parser.error(str(error))
        _run(args, options)


def _run(args: argparse.Namespace, options: dict) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyshire").setLevel(logging.INFO)
    spark = build_session(f"tallyshire {args.job}", settings=dict(args.conf))
    result_df = JOBS[args.job](spark, args.input, **options)
    if result_df is None:
        return
    if args.save:
        result_df.write.mode("errorifexists").parquet(args.save)
    else:
        result_df.show(args.rows, truncate=40)


def _get_job_options(job: Callable) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _parse_options(
    job: Callable, settings: Sequence[tuple[str, str]], output: str | None
) -> dict:
    """Parse job options, passing string options through and decoding the rest as JSON."""
    job_params, options = _get_job_options(job), {}
    for name, raw_value in [*settings, *([("output", output)] if output else [])]:
        if name not in job_params:
            raise ValueError(
                f"{job.__name__} takes no {name}; its options are {list(job_params)}"
            )
        default = job_params[name].default
        if default is None or isinstance(default, str):
            options[name] = raw_value
        elif dataclasses.is_dataclass(default):
            options[name] = dataclasses.replace(default, **json.loads(raw_value))
        else:
            options[name] = json.loads(raw_value)
    return options


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyshire", description="Regional market analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job")
    describe_parser = subparsers.add_parser(
        "describe", help="say what a job does and list its options"
    )
    run_parser = subparsers.add_parser("run", help="run a job")
    for subparser in (describe_parser, run_parser):
        subparser.add_argument("job", choices=JOBS, metavar="JOB")

    assignment_kwargs = {
        "action": "append",
        "default": [],
        "type": _assignment,
        "metavar": "NAME=VALUE",
    }
    run_parser.add_argument(
        "input", help="the data folder, or the landing folder of an ingest job"
    )
    run_parser.add_argument(
        "--output", help="the folder for stored tables, quarantines and reports"
    )
    run_parser.add_argument(
        "--save", help="write the result as Parquet to this new path"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --save"
    )
    run_parser.add_argument(
        "--set", help="an option of the job, as text or JSON", **assignment_kwargs
    )
    run_parser.add_argument("--conf", help="a Spark setting", **assignment_kwargs)
    return parser
