"""Run any job from the command line: ``python -m orderloom JOB DATA [options]``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from orderloom.errors import ConsistencyError
from orderloom.jobs import Job, get_all_jobs
from orderloom.plans.quality.gate import assert_checks_passed
from orderloom.semantic.measures import MEASURES
from orderloom.session import build_session
from orderloom.sources.folders import staged
from orderloom.sources.warehouse import Warehouse


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom",
        description="Order fulfilment analytics on Spark. Exits with 1 if a check of the job fails.",
    )
    parser.add_argument("job", nargs="?", help="the job to run; see --list")
    parser.add_argument(
        "data",
        nargs="?",
        help="the folder of input tables, or the CSV path for a CSV job",
    )
    parser.add_argument(
        "--output",
        help="the folder for the job's tables; a report is saved under the job's name",
    )
    parser.add_argument(
        "--database", help="the catalog database for star tables and views"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="a further argument of the job, as JSON or plain text",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many result rows to print (default: 50)",
    )
    parser.add_argument(
        "--list", action="store_true", help="list the jobs and the measures"
    )
    return parser


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _format_catalogue(jobs: dict[str, Job]) -> str:
    job_lines = [
        f"  {name:34}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    ]
    measure_lines = [
        f"  {name:34}{measure.description}" for name, measure in MEASURES.items()
    ]
    return "\n".join(["Jobs:", *job_lines, "", "Measures:", *measure_lines])


def _run_job(job: Job, args: argparse.Namespace) -> None:
    spark = build_session()
    warehouse = Warehouse(spark, args.output, args.database) if args.output else None
    job_params = inspect.signature(job).parameters
    common_kwargs = {"output": warehouse, "database": args.database}
    job_kwargs = {
        name: value for name, value in common_kwargs.items() if name in job_params
    } | dict(args.set)

    result = job(spark, args.data, **job_kwargs)
    has_checks = "passed" in result.columns
    if warehouse and "output" not in job_params:
        result = warehouse.write(job.__name__, result)
    elif has_checks:
        result = staged(result)
    result.show(args.rows, truncate=False)
    if has_checks:
        assert_checks_passed(result)
        print("All checks passed.")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    jobs = get_all_jobs()
    if args.list:
        print(_format_catalogue(jobs))
        return 0
    if args.job not in jobs or not args.data:
        parser.error("name a job and its data; --list shows the jobs")
    job = jobs[args.job]
    allowed_params = list(inspect.signature(job).parameters)[2:]
    if unknown := [name for name, _ in args.set if name not in allowed_params]:
        parser.error(
            f"{args.job} takes no {', '.join(unknown)}; it takes: {', '.join(allowed_params) or 'nothing'}"
        )
    if args.database and not (args.output or "database" in allowed_params):
        parser.error(f"{args.job} needs --output to put anything into a database")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        _run_job(job, args)
    except ConsistencyError as exc:
        print(exc, file=sys.stderr)
        return 1
    except ValueError as exc:
        parser.error(str(exc))
    return 0
