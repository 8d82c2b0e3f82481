"""Command line: run one job over a folder of tables, or the live abuse monitor.

    python -m reelstats list
    python -m reelstats run genre_ratings /data/ratings-service --show 20
    python -m reelstats run rating_drop_detection /data/ratings-service --write /shared/out/drops
    python -m reelstats monitor --kafka broker:9092 --partitions 12 --out /shared/monitor
    python -m reelstats monitor --files /landing/messages --out /shared/monitor
    python -m reelstats files clean_rating_files /landing/ratings-csv --out /shared/clean
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reelstats.plans import catalogue, drops, enrichment, files, floods, recommender, reports, streams

JOB_MODULES = (reports, drops, floods, catalogue, enrichment, streams, recommender)


def jobs() -> dict:
    """Every public ``(spark, base, ...)`` job of the plans modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelstats")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of <table>.parquet files")
    run.add_argument("job")
    run.add_argument("base")
    run.add_argument("--write", help="write the result as Parquet here (replacing it)")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    arrived = sub.add_parser("files", help="run a job over a folder of newly arrived ratings CSV files")
    arrived.add_argument("job", choices=["clean_rating_files", "train_and_evaluate"])
    arrived.add_argument("csv_folder")
    arrived.add_argument("--out", required=True, help="shared folder for the job's outputs")
    arrived.add_argument("--show", type=int, default=20)
    arrived.add_argument("--master")
    mon = sub.add_parser("monitor", help="run the rating-bomb and flood detectors until one stops")
    source = mon.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers of the ratings topic")
    source.add_argument("--files", help="folder that receives message Parquet files")
    mon.add_argument("--partitions", type=int, help="topic partitions, to cap intake per micro-batch")
    mon.add_argument("--out", required=True, help="shared folder for checkpoints and alert sinks")
    mon.add_argument("--master")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    from reelstats.session import build_session

    spark = build_session(master=args.master)
    if args.command == "run":
        table = jobs().get(args.job)
        if table is None:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        df = table(spark, args.base)
        if args.write:
            df.write.mode("overwrite").parquet(args.write)
        else:
            df.show(args.show, truncate=False)
        return 0

    if args.command == "files":
        getattr(files, args.job)(spark, args.csv_folder, args.out).show(args.show, truncate=False)
        return 0

    from reelstats.streaming import messages, monitor

    if args.kafka:
        raw = messages.read_kafka(spark, messages.kafka_intake_options(args.kafka, partitions=args.partitions))
    else:
        raw = messages.read_message_files(spark, args.files, "*.parquet")
    queries = monitor.start_monitor(messages.parse_messages(raw), args.out, as_alerts=True)
    monitor.run_until_any_stops(spark, queries)
    return 0


if __name__ == "__main__":
    sys.exit(main())
