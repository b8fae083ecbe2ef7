"""The command line: ``python -m revspine JOB --source-dir DIR ...``. A job's parameters are its options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from revspine.jobs import JOBS
from revspine.quality.runner import DataQualityError
from revspine.session import build_session
from revspine.sinks.csv import export_csv
from revspine.sinks.tables import SnapshotTable

_PARSERS = {date: date.fromisoformat, int: int, float: float}

_HELP = {
    "source_dir": "folder of input tables",
    "output_dir": "where the job keeps its tables and progress; without it, a trial run in scratch space",
    "as_of": "reporting date, as YYYY-MM-DD",
    "extracted_on": "day at whose end the raw tables were extracted, as YYYY-MM-DD",
    "first_run": "first day to backfill, as YYYY-MM-DD",
    "last_run": "last day to backfill, as YYYY-MM-DD",
    "strict": "fail if a check fails, instead of warning",
    "load_count": "loads into which the backlog is cut (default: %(default)s)",
    "batch_count": "micro-batches into which the backlog is cut (default: %(default)s)",
    "seed": "another seed draws another sample (default: %(default)s)",
    "threshold": "least score to report, in standard deviations (default: %(default)s)",
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run the selected job and show or save its result. Return 1 if data quality checks fail in strict mode."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    parquet_dir = options.pop("to_parquet")
    csv_dir = options.pop("to_csv")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("revspine").setLevel(logging.INFO)
    spark = build_session()
    try:
        result = job(spark, **options)
    except DataQualityError as error:
        print(f"Stopped by failed checks: {error}", file=sys.stderr)
        return 1

    if parquet_dir:
        table = SnapshotTable(spark, parquet_dir)
        result = table.replace(result)
        print(table.latest().path)
    if csv_dir:
        print(export_csv(result, csv_dir))
    if not (parquet_dir or csv_dir):
        result.show(truncate=False)
    return 0


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="revspine", description="Recurring-revenue analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--to-parquet",
            metavar="DIR",
            help="save the result in a new subfolder of DIR",
        )
        subparser.add_argument(
            "--to-csv",
            metavar="DIR",
            help="export the result to a new subfolder of DIR",
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type = parameter.annotation
    if param_type is bool:
        kwargs = {"action": "store_true"}
    elif param_type is date or parameter.default is parameter.empty:
        # Dates are required; otherwise a scheduled run would silently keep using the default date.
        kwargs = {"type": _PARSERS.get(param_type, str), "required": True}
    else:
        kwargs = {"type": _PARSERS.get(param_type, str), "default": parameter.default}
    parser.add_argument(flag, help=_HELP.get(parameter.name), **kwargs)
