"""A data lake of plain Parquet tables under one root, updated by staging new files and then committing them."""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from posixpath import dirname
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txwatch.session import (
    PARQUET_DEFAULTS,
    run_concurrently,
    preferring,
    get_shuffle_partitions,
)
from txwatch.sources.files import Location
from txwatch.workspace import generate_unique_path

BRONZE = "bronze/transactions"
SILVER = "silver/transactions"
ALERTS = "gold/fraud_alerts"

TARGET_FILE_BYTES = 128 * 1024 * 1024
SUPERSEDED = "_superseded"
_MAX_TABLE_DEPTH = 5

# Opening a file costs more than writing a few rows, so spread partition writes over all cores even for small tables.
_WRITE_DEFAULTS = {
    **PARQUET_DEFAULTS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.unionOutputPartitioning": "false",
}

# Table files and directories created by this process. These are the only paths it may delete.
_made_here: set[str] = set()


class IdempotencyKey(NamedTuple):
    """Identifies a write so that a table applies it only once.

    ``number`` must increase with each write by the same ``writer``. The table stores the latest non-null ``note``.
    """

    writer: str
    number: int
    note: Any = None


class Table:
    """A table that any Parquet reader can read directly and that one writer at a time can update safely.

    Spark's overwrite mode deletes before it writes, so a failed job loses the table and a job cannot
    read the table it overwrites. This class writes each change to a hidden staging directory, with a manifest
    of the files it supersedes, before committing it. The next writer completes any interrupted commit. A table
    opened with ``read_only`` skips this recovery, and reads see either all of a pending commit or none of it.

    Superseded files are deleted if the current run wrote them. Files from earlier runs are moved to the table's
    hidden ``SUPERSEDED`` directory, where they remain until the lake's owner deletes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        read_only: bool = False,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        for staging_dir in () if read_only else self._unfinished():
            self._carry_out(staging_dir)
        self.partition_by = tuple(self._state().get("partition_by", partition_by))

    def exists(self) -> bool:
        return self._state()["version"] > 0

    @property
    def note(self) -> Any:
        return self._state()["note"]

    def last_number(self, writer: str) -> int:
        """Return the writer's last committed sequence number, or -1 if there is none."""
        return self._state()["steps"].get(writer, -1)

    def has(self, idempotency_key: IdempotencyKey) -> bool:
        return idempotency_key.number <= self.last_number(idempotency_key.writer)

    def files(self) -> list[str]:
        """List the data files, relative to the table path."""
        return self._files_in(self.location)

    def leftovers(self) -> list[str]:
        """List the superseded data files archived from earlier runs."""
        archive_dir = self.location / SUPERSEDED
        return [(archive_dir / name).path for name in self._files_in(archive_dir)]

    def read(self, files: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the specified ``files``."""
        state = self._state()
        if not state["version"]:
            raise FileNotFoundError(
                f"No table has been written at {self.location.path}."
            )
        for staging_dir in self._unfinished() if files is None else ():
            manifest = (staging_dir / "plan.json").read_json()
            existing_files = set(self.files())
            files = existing_files - set(
                manifest["in" if self._files_in(staging_dir / "new") else "out"]
            )
        return self._read(self.location, StructType.fromJson(state["schema"]), files)

    def files_with(self, row_filter: Callable[[DataFrame], DataFrame]) -> list[str]:
        """List the files that contain at least one row matching ``row_filter``."""
        matched_df = row_filter(
            self.read().withColumn("_file", F.col("_metadata.file_path"))
        )
        paths_df = matched_df.select(
            F.substring_index("_file", "/", -len(self.partition_by) - 1)
        ).distinct()
        return [unquote(path) for (path,) in paths_df.collect()]

    def replace(
        self,
        df: DataFrame,
        idempotency_key: IdempotencyKey | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> "Table":
        """Overwrite the table with ``df``, aborting if ``audit`` raises on the staged data."""
        return self._change(
            df, df.schema, lambda _: self.files(), idempotency_key, audit
        )

    def append(
        self,
        df: DataFrame,
        idempotency_key: IdempotencyKey | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> "Table":
        """Append ``df``. New columns are merged into the table schema and are null in existing rows."""
        return self._change(
            df, self._widened(df.schema), lambda _: [], idempotency_key, audit
        )

    def rewrite(
        self,
        files: Sequence[str],
        df: DataFrame,
        idempotency_key: IdempotencyKey | None = None,
    ) -> "Table":
        """Replace the specified ``files`` with the rows of ``df``."""
        return self._change(
            df, self._widened(df.schema), lambda _: list(files), idempotency_key
        )

    def drop(self, files: Sequence[str]) -> "Table":
        """Remove ``files`` from the table one at a time (not atomically)."""
        for name in files:
            self._retire(name)
        return self

    def replace_partitions(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> "Table":
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""

        def get_superseded_files(staged_files: list[str]) -> list[str]:
            partition_dirs = set(map(dirname, staged_files))
            return [name for name in self.files() if dirname(name) in partition_dirs]

        return self._change(
            df, self._widened(df.schema), get_superseded_files, idempotency_key
        )

    def delete(
        self, keys: DataFrame, on: str | Column, adding: DataFrame | None = None
    ) -> "Table":
        """Delete rows matching ``keys`` and optionally insert ``adding``, rewriting only the affected files."""
        files = self.files_with(lambda df: df.join(keys, on, "left_semi"))
        retained_df = self.read(files).join(keys, on, "left_anti")
        if adding is None:
            return self.rewrite(files, retained_df) if files else self
        return self.rewrite(files, retained_df.unionByName(adding))

    def _unfinished(self) -> list[Location]:
        return [
            self.location / dirname(manifest_path)
            for manifest_path in self.location.glob("_draft-*/plan.json")
        ]

    def _state(self) -> dict:
        if state_files := self.location.glob("_table-*.json"):
            return (self.location / state_files[-1]).read_json()
        return {
            "version": 0,
            "schema": StructType().jsonValue(),
            "steps": {},
            "note": None,
        }

    def _files_in(self, directory: Location) -> list[str]:
        return directory.glob(
            "/".join(
                [*(f"{column}=*" for column in self.partition_by), "part-*.parquet"]
            )
        )

    def _read(
        self,
        directory: Location,
        schema: StructType,
        files: Iterable[str] | None = None,
    ) -> DataFrame:
        paths = (
            [directory.path]
            if files is None
            else [f"{directory.path}/{name}" for name in files]
        )
        settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                get_shuffle_partitions(self.spark)
            )
        }
        with preferring(self.spark, settings):
            df = (
                self.spark.read.schema(schema)
                .option("basePath", directory.path)
                .parquet(*paths)
            )
        return df.select(*schema.fieldNames())

    def _change(
        self,
        df: DataFrame,
        schema: StructType,
        get_superseded_files: Callable[[list[str]], list[str]],
        idempotency_key: IdempotencyKey | None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> "Table":
        state = self._state()
        if idempotency_key:
            if idempotency_key.number <= state["steps"].get(idempotency_key.writer, -1):
                return self
            state["steps"][idempotency_key.writer] = idempotency_key.number
            state["note"] = (
                state["note"] if idempotency_key.note is None else idempotency_key.note
            )
        if not state["version"] and self.location.glob("{part-*,*=*,_spark_metadata}"):
            raise FileExistsError(
                f"{self.location.path} holds a table that was written by other means."
            )

        staging_dir = self.location / f"_draft-{uuid.uuid4().hex}"
        _made_here.add(staging_dir.path)
        try:
            with preferring(
                df.sparkSession,
                _WRITE_DEFAULTS if self.partition_by else PARQUET_DEFAULTS,
            ):
                df.write.partitionBy(*self.partition_by).parquet(
                    (staging_dir / "new").path
                )
            if audit:
                audit(self._read(staging_dir / "new", df.schema))
        except Exception:
            staging_dir.remove()
            raise
        staged_files = self._files_in(staging_dir / "new")
        old_state_file, new_state_file = (
            f"_table-{state['version'] + offset:012d}.json" for offset in (0, 1)
        )
        state |= {
            "version": state["version"] + 1,
            "schema": schema.jsonValue(),
            "partition_by": self.partition_by,
        }
        (staging_dir / "new" / new_state_file).write_json(state)
        (staging_dir / "plan.json").write_json(
            {
                "in": [*staged_files, new_state_file],
                "out": [*get_superseded_files(staged_files), old_state_file],
            }
        )
        self._carry_out(staging_dir)
        return self

    def _carry_out(self, staging_dir: Location) -> None:
        """Commit a staged change idempotently.

        New files are added before old ones are removed, so an interruption never loses data.
        """
        manifest = (staging_dir / "plan.json").read_json()
        is_owned = staging_dir.path in _made_here
        created_paths = _move_files(staging_dir / "new", self.location, manifest["in"])
        _made_here.update(created_paths if is_owned else ())
        for name in manifest["out"]:
            self._retire(name)
        if is_owned:
            staging_dir.remove()
            _made_here.discard(staging_dir.path)
        else:
            (staging_dir / "plan.json").move_to(staging_dir / "done.json")

    def _retire(self, name: str) -> None:
        entry = self.location / name
        if entry.path not in _made_here and entry.exists():
            (self.location / SUPERSEDED / dirname(name)).make_folder()
            entry.move_to(self.location / SUPERSEDED / name)
        while entry.path in _made_here and (entry.is_file() or not entry.glob("*")):
            entry.remove()
            _made_here.discard(entry.path)
            entry = Location(self.spark, dirname(entry.path))

    def _widened(self, incoming_schema: StructType) -> StructType:
        fields = {
            field.name: field for field in StructType.fromJson(self._state()["schema"])
        }
        for field in incoming_schema:
            stored_type = fields.setdefault(field.name, field).dataType.simpleString()
            new_type = field.dataType.simpleString()
            if stored_type != new_type:
                raise ValueError(
                    f"Column {field.name} is stored as {stored_type} and cannot take {new_type}."
                )
        return StructType(list(fields.values()))


def _move_files(
    source: Location, target: Location, relative_paths: Iterable[str]
) -> list[str]:
    """Move files to the same relative paths under ``target`` and return all created paths.

    A directory that does not exist in ``target`` is moved with a single rename.
    """
    subpaths_by_child, created_paths = {}, []
    for path in relative_paths:
        child, _, subpath = path.partition("/")
        subpaths_by_child.setdefault(child, []).append(subpath)
    for child, subpaths in subpaths_by_child.items():
        destination = target / child
        if not destination.exists():
            (source / child).move_to(destination)
            for parts in (
                [child, *filter(None, subpath.split("/"))] for subpath in subpaths
            ):
                created_paths += [
                    "/".join([target.path, *parts[: depth + 1]])
                    for depth in range(len(parts))
                ]
        elif any(subpaths):
            created_paths += _move_files(source / child, destination, subpaths)
    return created_paths


def partition_values(relative_path: str) -> list[str | None]:
    """Parse Hive-style partition values from a data file's relative path, as strings or ``None`` for nulls."""
    values = (
        partition_dir.partition("=")[2]
        for partition_dir in relative_path.split("/")[:-1]
    )
    return [
        None if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value)
        for value in values
    ]


def rebalance_for_write(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance ``df`` for a partitioned write, coalescing small partitions and splitting skewed ones."""
    return df.hint("rebalance", *columns) if columns else df


@dataclass(frozen=True)
class Lake:
    """The root directory where jobs store their tables, topics, models and streaming checkpoints."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lake":
        """Return a new, empty lake in the session's shared directory."""
        return cls(spark, generate_unique_path(spark, "lake"))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str, *partition_by: str) -> Table:
        return Table(self.spark, self.path(name), partition_by)

    def view(self, name: str) -> Table:
        """Open a table read-only, which is safe while another job writes to it."""
        return Table(self.spark, self.path(name), read_only=True)

    def table_names(self) -> list[str]:
        root = Location(self.spark, self.root)
        names, level = [], [""]
        for _ in range(_MAX_TABLE_DEPTH):
            level = [
                f"{name}{entry}/"
                for name in level
                if name not in names
                for entry in (root / name).glob("[^_]*")
            ]
            names += [name for name in level if (root / name).glob("_table-*.json")]
            level = [name for name in level if name != "checkpoints/"]
        return sorted(name.rstrip("/") for name in names)

    def save(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        return (
            self.table(name, *partition_by)
            .replace(rebalance_for_write(df, *partition_by))
            .read()
        )

    def save_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several independent tables concurrently and read them back."""
        return run_concurrently(
            self.spark, (partial(self.save, name, df) for name, df in tables.items())
        )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. If ``schema`` is provided, a table that a stream has not yet written to reads as empty."""
        table = self.view(name)
        if table.exists():
            return table.read()
        return (
            self.spark.read.schema(schema).parquet()
            if schema
            else self.spark.read.parquet(self.path(name))
        )
