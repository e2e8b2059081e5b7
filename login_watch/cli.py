"""Command line for the batch and streaming jobs.

Run with ``spark-submit`` (ship the package with ``--py-files``) or ``python -m
login_watch``:

    python -m login_watch backfill --tables s3://bucket/login --out s3://bucket/out --batch-id 0
    python -m login_watch incremental --tables s3://bucket/slice-7 --store s3://bucket/pairs --batch-id 7
    python -m login_watch stream --attempts s3://in/attempts --registrations s3://in/known \\
        --out s3://bucket/out --checkpoint s3://bucket/checkpoints/detect
    python -m login_watch wire --tables s3://bucket/capture --out s3://bucket/out --batch-id 0

``--tables`` names a folder holding ``<table>.parquet`` for each input table.
"""

from __future__ import annotations

import argparse

from login_watch.plans import backfill, incremental, sinks, wire_job
from login_watch.session import build_session
from login_watch.sources import tables
from login_watch.streaming import detect_stream


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="login_watch", description="Unknown-IP login detection on Spark")
    sub = p.add_subparsers(dest="job", required=True)

    b = sub.add_parser("backfill", help="detect over stored history and write both outputs")
    b.add_argument("--tables", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--store", help="also write the learned pairs as a new version of this pair store")
    b.add_argument("--batch-id", type=int, default=0)

    i = sub.add_parser("incremental", help="process a slice against the stored pair table")
    i.add_argument("--tables", required=True)
    i.add_argument("--store", required=True, help="pair store folder; starts empty if it does not exist")
    i.add_argument("--out", required=True)
    i.add_argument("--batch-id", type=int, required=True)

    s = sub.add_parser("stream", help="continuous detection from two folders of arriving files")
    s.add_argument("--attempts", required=True)
    s.add_argument("--registrations", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--trigger", default="1 minute", help="processing-time trigger interval")

    w = sub.add_parser("wire", help="decode a message capture, quarantine bad messages, detect")
    w.add_argument("--tables", required=True)
    w.add_argument("--out", required=True)
    w.add_argument("--batch-id", type=int, default=0)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(f"login_watch-{args.job}")
    if args.job == "backfill":
        backfill.run_backfill(
            tables.attempts(spark, args.tables),
            tables.registrations(spark, args.tables),
            f"{args.out}/alerts",
            f"{args.out}/known_ips",
            args.batch_id,
        )
        if args.store:
            incremental.store_pairs_after_run(
                tables.attempts(spark, args.tables), tables.registrations(spark, args.tables), args.store, args.batch_id
            )
    elif args.job == "incremental":
        alerts = incremental.run_incremental_batch(
            spark,
            tables.attempts(spark, args.tables),
            tables.registrations(spark, args.tables),
            args.store,
            args.batch_id,
        )
        sinks.fan_out(alerts, f"{args.out}/alerts", f"{args.out}/known_ips", args.batch_id)
    elif args.job == "stream":
        attempts = spark.readStream.schema(tables.SCHEMAS[tables.LOGIN_ATTEMPTS]).parquet(args.attempts)
        registrations = spark.readStream.schema(tables.SCHEMAS[tables.KNOWN_IP_REGISTRATIONS]).parquet(
            args.registrations
        )
        firsts = detect_stream.first_records_stream(attempts, registrations)
        query = detect_stream.start_detection(
            firsts,
            f"{args.out}/alerts",
            f"{args.out}/known_ips",
            args.checkpoint,
            processing_time=args.trigger,
            query_name="login_watch_detect",
        )
        query.awaitTermination()
    elif args.job == "wire":
        wire_job.run_wire_job(
            tables.wire(spark, args.tables),
            f"{args.out}/alerts",
            f"{args.out}/known_ips",
            f"{args.out}/quarantine",
            args.batch_id,
        )


if __name__ == "__main__":
    main()
