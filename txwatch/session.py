"""SparkSession creation and library defaults for settings the user has not configured."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Microsecond timestamps carry min/max statistics, so time filters skip row groups.
PARQUET_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_conf_ref_counts: Counter[tuple[int, str]] = Counter()
_conf_lock = threading.Lock()


def build_session(
    app_name: str = "txwatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the jobs. The master and cluster size are left to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Large enough that streaming jobs avoid recompiling generated code for every micro-batch.
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` the user has not set, unsetting each when the last context using it exits."""
    session_id = id(spark)
    with _conf_lock:
        managed_keys = [
            key
            for key in settings
            if _conf_ref_counts[session_id, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _conf_ref_counts[session_id, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _conf_lock:
            for key in managed_keys:
                _conf_ref_counts[session_id, key] -= 1
                if not _conf_ref_counts[session_id, key]:
                    del _conf_ref_counts[session_id, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run a few independent jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in a single local JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the user-configured shuffle partition count or the default parallelism, whichever is greater."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 1),
        spark.sparkContext.defaultParallelism,
    )
