"""Command line: run the batch chain or one of its stages, or keep silver current from landing files.

    python -m paysift batch --landing 's3://bucket/landing/*.csv' --root s3://bucket/fraud
    python -m paysift ingest --landing 's3://bucket/landing/*.csv' --root s3://bucket/fraud
    python -m paysift clean --root s3://bucket/fraud      (then features, profile, train)
    python -m paysift stream-silver --landing 's3://bucket/landing/*' --root s3://bucket/fraud

Session settings (master, memory, ``spark.checkpoint.dir``) come from
spark-submit or spark-defaults, as usual.
"""

from __future__ import annotations

import argparse
import sys

from paysift.plans.jobs import STAGES, run_batch_jobs, run_stage
from paysift.sources.layers import read_raw_csv


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paysift", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    batch = sub.add_parser("batch", help="landed CSV lines -> bronze, silver, features, profile, model, gold")
    batch.add_argument("--landing", required=True, help="CSV files or glob of landed lines")
    batch.add_argument("--root", required=True, help="folder for every layer, report and model")
    for stage in STAGES:
        alone = sub.add_parser(stage, help=f"run the {stage} stage alone on what earlier stages stored")
        if stage == "ingest":
            alone.add_argument("--landing", required=True, help="CSV files or glob of landed lines")
        alone.add_argument("--root", required=True, help="folder for every layer, report and model")
    stream = sub.add_parser("stream-silver", help="keep the silver store current from landing files")
    stream.add_argument("--landing", required=True, help="glob of landing files")
    stream.add_argument("--root", required=True, help="folder for the silver store and its checkpoint")
    stream.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"paysift-{args.command}").getOrCreate()
    if args.command == "batch":
        run_batch_jobs(spark, read_raw_csv(spark, args.landing), args.root).show(truncate=False)
    elif args.command in STAGES:
        raw = read_raw_csv(spark, args.landing) if args.command == "ingest" else None
        print("{}: {} rows read, {} written".format(*run_stage(spark, args.command, args.root, raw)))
    else:
        from paysift.streaming.jobs import start_silver_stream

        query = start_silver_stream(
            spark, args.landing, f"{args.root}/silver-store", f"{args.root}/_checkpoints/silver",
            available_now=not args.continuous,
        )
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
