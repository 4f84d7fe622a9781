"""Intermediate results, stored in the cluster's shared directory so they survive executor loss."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.session import PARQUET_DEFAULTS, is_single_machine, preferring
from txwatch.sources.files import Location

SURELY_SMALL_BYTES = 1024 * 1024
BROADCAST_MAX_BYTES = 32 * 1024 * 1024
BROADCAST_MAX_ROWS = 2_000_000

# Scratch files are read only once or twice, so favor fast writes and small row groups that split evenly across tasks.
_SCRATCH_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 1024 * 1024),
}
# Shuffle files are no longer needed once a result is materialized.
_SCRATCH_WRITE_CONF = {
    **PARQUET_DEFAULTS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_contexts_with_library: WeakSet[SparkContext] = WeakSet()
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on a single machine may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="txwatch-")


def generate_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/txwatch/{purpose}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, purpose: str) -> Location:
    """Return a new directory that is deleted when the enclosing ``short_lived`` block or the application exits."""
    scratch_dir = Location(spark, generate_unique_path(spark, purpose))
    stack = _cleanup_stack.get()
    if stack is None:
        scratch_dir.remove_at_exit()
    else:
        stack.callback(scratch_dir.remove)
    return scratch_dir


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete the intermediate results created in a ``with`` block or decorated job when it exits."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating their lineage.

    Uses Parquet rather than a checkpoint so that later reads can prune columns and the optimizer
    has accurate size statistics. Pass a different ``session`` to move a micro-batch out of its
    streaming session, where adaptive query execution may be disabled.
    """
    return store(rows, session or rows.sparkSession)[0]


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the measured size is within the broadcast limits.

    A larger table is returned without a hint and uses a shuffle join, where adaptive query execution
    splits skewed partitions.
    """
    materialized, can_broadcast = materialize_and_check_size(rows)
    return F.broadcast(materialized) if can_broadcast else materialized


def materialize_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize ``rows`` and return the result and whether it is small enough to broadcast."""
    df, location = store(rows, rows.sparkSession)
    size = location.size()
    return df, size <= SURELY_SMALL_BYTES or (
        size <= BROADCAST_MAX_BYTES and df.count() <= BROADCAST_MAX_ROWS
    )


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without having it installed."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    staging_dir = Location(spark, generate_unique_path(spark, "library"))
    staging_dir.remove_at_exit()
    zip_file = staging_dir / f"txwatch-{uuid.uuid4().hex}.zip"
    zip_file.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_file.uri)
    _contexts_with_library.add(spark.sparkContext)


def write_scratch(rows: DataFrame, location: Location, *partition_by: str) -> None:
    with preferring(rows.sparkSession, _SCRATCH_WRITE_CONF):
        rows.write.mode("append").options(**_SCRATCH_WRITE_OPTIONS).partitionBy(
            *partition_by
        ).parquet(location.path)


def store(rows: DataFrame, spark: SparkSession) -> tuple[DataFrame, Location]:
    """Materialize ``rows`` and return the result and its storage location."""
    location = create_scratch_dir(spark, "step")
    write_scratch(rows, location)
    return spark.read.schema(rows.schema).parquet(location.path), location
