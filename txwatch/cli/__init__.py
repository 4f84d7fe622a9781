"""Command-line entry point. Run with ``python -m txwatch <command>`` or through ``spark-submit``."""

import argparse
import signal
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from txwatch.cli import batch, streams
from txwatch.cli.options import Settings
from txwatch.jobs.quality import ChecksFailed
from txwatch.session import build_session

EXIT_INTERRUPTED = 130


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, which is 1 if data quality checks fail."""
    parser = argparse.ArgumentParser(
        prog="txwatch", description="Payment monitoring and fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for registry in (streams.command, batch.command):
        registry.add_to(subparsers)
    args = parser.parse_args(argv)
    try:
        args.run(Settings(spark or _create_standalone_session(args.command), args))
    except ChecksFailed as error:
        print(error, file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        return EXIT_INTERRUPTED
    return 0


def _create_standalone_session(command: str) -> SparkSession:
    """Create a session for a standalone process, handling SIGTERM like SIGINT for a graceful shutdown."""
    spark = build_session(f"txwatch {command}")
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, signal.default_int_handler)
    return spark
