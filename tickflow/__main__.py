"""Command line: list the jobs or run one and write its result as Parquet.

    python -m tickflow list
    python -m tickflow run JOB --tables DIR [--output PATH] [--set NAME=VALUE ...] [--master local[8]]
    python -m tickflow stream {speed,lake,deliver} --config CONFIG.json [--master ...]

``--set`` gives a job's text parameters, such as the serving collection that a refresh replaces:
``python -m tickflow run serving_refresh --tables DIR --set target=s3a://ticks/serving``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tickflow.plans import analytics, catalog, lake, live, ml, points, snapshots, streams, topic

MODULES = [points, topic, snapshots, catalog, lake, live, analytics, streams, ml]
SHARED = {"ticks", "read_topic"}  # what the jobs themselves read


def _is_job(fn) -> bool:
    if not inspect.isfunction(fn) or fn.__name__.startswith("_") or fn.__name__ in SHARED:
        return False
    params = list(inspect.signature(fn).parameters)
    return params[:2] == ["spark", "tables"]


def jobs() -> dict:
    """Job name to function, over every plans module."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if _is_job(fn) and fn.__module__ == module.__name__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--output", help="write the result there as Parquet")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    run.add_argument("--master", default=None)
    stream = sub.add_parser("stream")
    stream.add_argument("job", choices=["speed", "lake", "deliver"])
    stream.add_argument("--config", required=True)
    stream.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "stream":
        import json

        from tickflow.session import build_session
        from tickflow.streaming.jobs import start

        with open(args.config) as handle:
            config = json.load(handle)
        spark = build_session(f"tickflow-{args.job}", master=args.master)
        start(spark, args.job, config).awaitTermination()
        return 0
    known = jobs()
    if args.command == "list":
        for name in sorted(known):
            print(name)
        return 0
    if args.job not in known:
        print(f"unknown job {args.job}", file=sys.stderr)
        return 2
    from tickflow.session import build_session

    spark = build_session(f"tickflow-{args.job}", master=args.master)
    result = known[args.job](spark, args.tables, **dict(setting.split("=", 1) for setting in args.set))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
