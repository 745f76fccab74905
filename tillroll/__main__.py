"""Command line: run one named analysis over a folder of input tables.

    python -m tillroll list
    python -m tillroll run cohort_retention /data/tables --output /data/out/cohorts
    python -m tillroll run winback_list /data/tables --set k=50
    python -m tillroll run quality_report /data/tables --set out_dir=/data/warehouse
    python -m tillroll validate /data/tables --expected expected.json

``--set`` passes parameters of the analysis, as JSON or plain text. ``validate``
builds the warehouse and writes the validation report. It exits with status 1
when any check fails, and so does ``run`` for an analysis that returns checks
or their verdict, after writing its report.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession

from tillroll import jobs


def _queries() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    }


# Analyses that fail as a command, and their rows that say so.
JUDGED = {"quality_report": "status != 'ok'", "validate_warehouse": "overall_status != 'pass'"}


def _parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("query")
    run.add_argument("tables_dir")
    run.add_argument("--output", help="write the result here (Parquet); show it when absent")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the analysis")
    check = sub.add_parser("validate")
    check.add_argument("tables_dir")
    check.add_argument("--expected", help="JSON file mapping check names to expected values")
    check.add_argument("--warehouse", help="folder to build the warehouse in")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_queries().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    spark = SparkSession.builder.appName(f"tillroll-{args.command}").getOrCreate()
    if args.command == "run":
        df = _queries()[args.query](spark, args.tables_dir, **dict(map(_parameter, args.set)))
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(50, truncate=False)
        return int(args.query in JUDGED and df.where(JUDGED[args.query]).count() > 0)
    expected = None
    if args.expected:
        with open(args.expected) as handle:
            expected = json.load(handle)
    verdict = jobs.validate_warehouse(spark, args.tables_dir, expected, args.warehouse, raise_on_failure=False)
    row = verdict.first()
    print(json.dumps(row.asDict(), default=str))
    return 0 if row.overall_status == "pass" else 1


if __name__ == "__main__":
    sys.exit(main())
