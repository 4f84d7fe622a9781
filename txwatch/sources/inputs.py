"""Batch and streaming readers for the input tables, using their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txwatch.schemas import INPUT_SCHEMAS
from txwatch.sources.files import Location


@dataclass(frozen=True)
class Inputs:
    """A directory of input tables, each stored as a file or subdirectory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        return stream_parquet(self.spark, self.path(name), INPUT_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a streaming DataFrame."""
    if Location(spark, path).is_file():
        # The streaming file source requires a directory or glob, so convert the file path to a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)
