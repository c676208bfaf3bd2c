"""Command line: ``python -m tillroll JOB SOURCE_DIR [options]``.

Runs one job from :mod:`tillroll.jobs` against a folder of raw tables. With ``--out`` the result
is written as Parquet; otherwise the first rows are printed. Filters and other arguments
are passed on to jobs that take them. The exit status is 1 when data tests have failed
(run_data_tests, run_batch_elt); the result is delivered nevertheless.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll.filters import Filters
from tillroll.jobs import JOBS, failing_tests
from tillroll.plans.quality import DataTestsFailed
from tillroll.session import build_session

FILTERS = ("start_date", "end_date", "countries", "categories", "brands", "payment_methods", "statuses")
ARGUMENTS = {"n": int, "limit": int, "places": int, "periods": int, "q": str, "as_of": str}


def arguments(parser: argparse.ArgumentParser, args: argparse.Namespace) -> dict:
    """Keyword arguments for the chosen job; one that it doesn't take is an error."""
    given = {name: getattr(args, name) for name in ARGUMENTS if getattr(args, name) is not None}
    filters = {name: getattr(args, name) for name in FILTERS if getattr(args, name)}
    if filters:
        given["filters"] = Filters(**filters)
    unknown = set(given) - set(inspect.signature(JOBS[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    return given


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    for name, kind in ARGUMENTS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", type=kind)
    for name in FILTERS:
        parser.add_argument(f"--{name.replace('_', '-')}", nargs=None if name.endswith("date") else "+")
    args = parser.parse_args(argv)
    given = arguments(parser, args)
    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.source_dir, **given)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    failing = failing_tests(spark, args.source_dir, args.job)
    if failing:
        print(DataTestsFailed(failing), file=sys.stderr)
    return 1 if failing else 0


if __name__ == "__main__":
    sys.exit(main())
