"""Command line: run one batch job over a folder of input tables.

    python -m linewise list
    python -m linewise run dept_name_counts_lenient /data/lines [--out /shared/out] [--show 20]
    python -m linewise stream name_counts /landing/dept /state/dept_counts [--show 20]

Jobs read ``<base_dir>/<table>.parquet``.  Jobs that write files put them in
``--out`` or, without it, in a fresh folder under ``spark.checkpoint.dir``.
Run it with ``python -m linewise`` where PySpark is installed, or pass
``linewise/__main__.py`` to ``spark-submit`` with the package on the path.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from linewise.plans import attendance, dept, events, exports, names, numbers, readings, tokens
from linewise.streaming import jobs as streams

JOBS = {
    name: fn
    for module in (attendance, dept, events, exports, names, numbers, readings, tokens)
    for name, fn in vars(module).items()
    if inspect.isfunction(fn)
    and fn.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
}


# Streams that take (spark, landing, state_dir), with the reader of their result.
STREAMS = {
    "name_counts": (streams.start_name_counts, streams.name_counts_result),
    "branch_counts": (streams.start_branch_counts, streams.branch_counts_result),
    "token_count": (streams.start_token_count, streams.token_count_result),
    "token_history": (streams.start_token_history, streams.token_history_result),
    "arrival_log": (streams.start_arrival_log, streams.arrival_log_result),
    "token_frequencies": (streams.start_token_frequencies, streams.token_frequencies_result),
    "mean": (streams.start_mean, streams.mean_result),
    "series_means": (streams.start_series_means, streams.series_means_result),
    "file_ingest": (streams.start_file_ingest, streams.file_ingest_result),
}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="linewise", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("base_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="output folder for jobs that write files")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    stream = sub.add_parser("stream", help="process everything landed for one stream, then stop")
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("landing", help="folder the input files land in")
    stream.add_argument("state_dir", help="folder of the stream's checkpoint and results")
    stream.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"linewise-{args.job}").getOrCreate()
    if args.command == "stream":
        start, result_of = STREAMS[args.job]
        with streams.grouped_listing(spark):
            streams.run_to_end(start(spark, args.landing, args.state_dir))
        if args.show:
            result_of(spark, args.state_dir).show(args.show, truncate=False)
        return 0
    fn = JOBS[args.job]
    kwargs = {"out_dir": args.out} if args.out and "out_dir" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.base_dir, **kwargs)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
