"""Command line: the batch and streaming landing jobs.

    python -m sluice text-to-csv SOURCE ROOT
    python -m sluice stream-to-csv APP_NAME STREAM_NAME STORE ROOT --progress-root PATH
"""

from __future__ import annotations

import argparse
import sys


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sluice", description="Land text files and record streams as CSV.")
    commands = parser.add_subparsers(dest="command", required=True)

    batch = commands.add_parser("text-to-csv", help="land every line of the files under SOURCE in ROOT/<epoch ms>")
    batch.add_argument("source")
    batch.add_argument("root")

    stream = commands.add_parser("stream-to-csv", help="land every shard of a stream, one folder per micro-batch")
    stream.add_argument("app_name", help="progress is stored per application name")
    stream.add_argument("stream_name")
    stream.add_argument("store", help="shard store root")
    stream.add_argument("root", help="output root")
    stream.add_argument("--progress-root", required=True, help="checkpoint root, outside the output root")
    stream.add_argument("--starting-position", default="latest", choices=["latest", "earliest"])
    stream.add_argument("--trigger-seconds", type=int, default=10)
    stream.add_argument("--available-now", action="store_true", help="drain what is there and stop")
    stream.add_argument("--layout", default="partitioned", choices=["partitioned", "flat"])
    stream.add_argument("--region", help="region of a hosted stream service (recorded as a source option)")
    stream.add_argument("--endpoint", help="endpoint of a hosted stream service (recorded as a source option)")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from pyspark.sql import SparkSession

    from sluice.plans import jobs
    from sluice.session import configure

    spark = configure(SparkSession.builder.appName(f"sluice-{args.command}").getOrCreate())
    if args.command == "text-to-csv":
        print(jobs.text_to_csv(spark, args.source, args.root))
        return 0
    options = {}
    if args.region:
        options["regionName"] = args.region
    if args.endpoint:
        options["endpointUrl"] = args.endpoint
    trigger = {"availableNow": True} if args.available_now else {"processingTime": f"{args.trigger_seconds} seconds"}
    query = jobs.stream_to_csv(
        spark,
        args.store,
        args.stream_name,
        args.root,
        args.app_name,
        args.progress_root,
        args.starting_position,
        trigger=trigger,
        layout=args.layout,
        **options,
    )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
