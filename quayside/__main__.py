"""Command line: ``python -m quayside <command> ...``.

Commands
  run      run a stored load definition by name (overrides as key=value)
  check    list rule violations of stored load definitions
  history  show the latest runs and per-pipeline throughput
  profile  profile every column of a Parquet source

Submit through ``spark-submit`` on a cluster; ``--master`` defaults to the
session's own setting.
"""

from __future__ import annotations

import argparse
import json
import sys


def _value(text: str):
    low = text.lower()
    if low in ("true", "false"):
        return low == "true"
    try:
        return int(text)
    except ValueError:
        return text


def _print_rows(df) -> None:
    """Print every row, however many there are, fetching one partition at a time."""
    print(" | ".join(df.columns))
    for row in df.toLocalIterator():
        print(" | ".join("NULL" if value is None else str(value) for value in row))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quayside", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run")
    run.add_argument("--configs", required=True, help="Parquet table of load definitions")
    run.add_argument("--name", required=True)
    run.add_argument("--base", required=True, help="folder that relative paths resolve against")
    run.add_argument("--state", required=True, help="watermark state table")
    run.add_argument("--history", required=True, help="run history table")
    run.add_argument("--set", action="append", default=[], metavar="KEY=VALUE", help="call-time override")
    check = sub.add_parser("check")
    check.add_argument("--configs", required=True)
    hist = sub.add_parser("history")
    hist.add_argument("--history", required=True)
    prof = sub.add_parser("profile")
    prof.add_argument("--path", required=True)
    args = parser.parse_args(argv)

    from quayside.session import build_session
    spark = build_session(args.master)
    if args.command == "run":
        from quayside.plans.stored import run_stored
        from quayside.state.history import RunHistory
        from quayside.state.watermarks import WatermarkStore
        overrides = dict((k, _value(v)) for k, v in (item.split("=", 1) for item in args.set))
        result = run_stored(spark, spark.read.parquet(args.configs), args.name, args.base,
                            WatermarkStore(spark, args.state), RunHistory(spark, args.history), overrides)
        print(json.dumps({"pipeline": result.pipeline, "status": result.status, "rows": result.rows,
                          "new_mark": None if result.new_mark is None else str(result.new_mark),
                          "rows_per_s": round(result.rows_per_s, 1), "timings": result.timings,
                          "warnings": result.warnings}))
    elif args.command == "check":
        from quayside.plans.catalog import check_configs
        _print_rows(check_configs(spark.read.parquet(args.configs)))
    elif args.command == "history":
        from quayside.analytics.runs import recent_runs, throughput
        from quayside.state.history import RunHistory
        frame = RunHistory(spark, args.history).frame()
        recent_runs(frame).show(truncate=False)
        _print_rows(throughput(frame).orderBy("pipeline"))
    else:
        from quayside.operators.profile import profile_columns
        from quayside.sources.files import read_parquet
        _print_rows(profile_columns(read_parquet(spark, args.path)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
