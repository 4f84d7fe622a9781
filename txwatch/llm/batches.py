"""Run vectorized functions on Arrow batches in Spark tasks. Functions return a tuple of columns in DDL schema order."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txwatch.llm.words import utf8_bytes
from txwatch.workspace import distribute_library

# Target text size per batch. Documents are never split, so the last one may run past this limit.
BATCH_BYTES = 2 * 1024 * 1024


def measure_text(
    spark: SparkSession, measure: Callable[[pa.StringArray], tuple], schema: str
) -> Column:
    """Apply ``measure`` to the ``text`` column and return its results as a struct column."""
    build_batch = _make_batch_builder(spark, schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def measure_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in _split_batch(pa.record_batch({"text": texts})):
                yield build_batch(measure(chunk["text"])).to_struct_array()

    return measure_udf(_sanitize_text())


def map_texts(
    docs: DataFrame, function: Callable[[pa.RecordBatch], tuple], schema: str
) -> DataFrame:
    """Apply ``function`` to each batch of documents."""
    return map_text_partitions(docs, lambda batches: map(function, batches), schema)


def map_text_partitions(
    docs: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``function`` to each partition's iterator of document batches."""
    return map_partitions(
        docs.withColumn("text", _sanitize_text()),
        lambda batches: function(
            chunk for batch in batches for chunk in _split_batch(batch, batch_bytes)
        ),
        schema,
    )


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    build_batch = _make_batch_builder(rows.sparkSession, schema)
    return rows.mapInArrow(lambda batches: map(build_batch, function(batches)), schema)


def map_tiles(
    rows: DataFrame, keys: list[str], function: Callable[[pa.Table], tuple], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``function`` to each group. The caller must ensure that group sizes are bounded."""
    build_batch = _make_batch_builder(rows.sparkSession, schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches([build_batch(function(group))]), schema
    )


def _sanitize_text() -> Column:
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def _split_batch(
    batch: pa.RecordBatch, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    batch = batch.set_column(
        batch.schema.get_field_index("text"), "text", batch["text"].cast(pa.string())
    )
    _, starts = np.unique(
        utf8_bytes(batch["text"]).offsets[:-1] // batch_bytes, return_index=True
    )
    return (batch[start:stop] for start, stop in pairwise([*starts, len(batch)]))


def _make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[tuple], pa.RecordBatch]:
    distribute_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)
