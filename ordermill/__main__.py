"""CLI entry point for the report job. Run ``python -m ordermill`` or ``spark-submit`` this file."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from functools import partial

from ordermill.errors import OrderJobError
from ordermill.functions.dates import DATE_FORMATS
from ordermill.model import DuplicatePolicy, RunSettings
from ordermill.plans.report_run import run_folder_report, run_report
from ordermill.session import build_session

_LOG = logging.getLogger("ordermill")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job and return an exit code that lets a scheduler distinguish the outcomes."""
    parser = _parser()
    args = parser.parse_args(argv)
    overrides = {field.name: getattr(args, field.name) for field in fields(RunSettings)}
    try:
        settings = RunSettings(
            **{key: val for key, val in overrides.items() if val is not None}
        )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _LOG.setLevel(args.log_level)

    uploads_job = partial(run_folder_report, keep_extra_columns=args.keep_extra_columns)
    job = uploads_job if args.uploads else run_report
    try:
        job(build_session(), args.input, args.output_dir, args.run_id, settings)
    except OrderJobError as error:
        _LOG.error("%s: %s", type(error).__name__, error)
        return error.exit_code
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ordermill",
        description="Turn CSV orders into a reconciled set of revenue reports.",
        epilog="exit codes: 0 success, 1 quality or reconciliation, 2 input or setup, 3 export",
    )
    parser.add_argument(
        "input", help="a CSV file, or a folder or glob of files with one header"
    )
    parser.add_argument(
        "--uploads",
        action="store_true",
        help="the input is a folder of files with differing headers; set unusable ones aside",
    )
    parser.add_argument(
        "--keep-extra-columns",
        action="store_true",
        help="with --uploads: publish every extra column as a column of its own",
    )
    parser.add_argument(
        "--output-dir", default="reports", help="where report sets are published"
    )
    parser.add_argument(
        "--run-id", help="names the run in its report; generated by default"
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=logging.getLevelNamesMapping()
    )

    rules = parser.add_argument_group("business rules")
    rules.add_argument("--supported-statuses", nargs="*", metavar="STATUS")
    rules.add_argument("--revenue-statuses", nargs="*", metavar="STATUS")
    rules.add_argument(
        "--duplicate-policy", type=DuplicatePolicy, choices=list(DuplicatePolicy)
    )
    formats = f"{', '.join(DATE_FORMATS)} or a Spark datetime pattern"
    rules.add_argument("--date-formats", nargs="+", metavar="FORMAT", help=formats)
    rules.add_argument(
        "--detect-dates", action="store_true", help="find each file's date format"
    )

    gates = parser.add_argument_group("quality gates, applied after publishing")
    gates.add_argument("--strict", action="store_true", help="allow no rejected row")
    gates.add_argument(
        "--max-rejection-rate", type=float, metavar="SHARE", help="from 0 to 1"
    )
    return parser


if __name__ == "__main__":
    sys.exit(main())
