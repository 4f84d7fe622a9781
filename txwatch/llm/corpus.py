"""Corpus table schemas and helpers for reading, deduplicating, filtering and sampling documents."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.sources.inputs import Inputs
from txwatch.workspace import broadcast_if_small, materialize

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(Inputs(spark, input_dir).path(name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, one of ``n_folds`` deterministic folds of similar size."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop null IDs and keep one row per ID, preferring the greatest ``text`` if that column exists.

    Only IDs are shuffled to detect duplicates, and only duplicate rows are shuffled to resolve them.
    """
    df = df.where(F.col(key).isNotNull())
    duplicate_ids = (
        df.groupBy(key)
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
        .select(key)
    )
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = broadcast_if_small(duplicate_ids)
    record = F.struct("*")
    sort_key = F.struct(*({"text"} & set(df.columns)), F.to_json(record))
    resolved_df = (
        df.join(duplicate_ids, key, "left_semi")
        .groupBy(key)
        .agg(F.max_by(record, sort_key).alias("kept"))
    )
    return resolved_df.select("kept.*").unionByName(
        df.join(duplicate_ids, key, "left_anti")
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop documents whose ID is in ``excluded_docs``. Text is shuffled only if there are too many IDs to broadcast."""
    excluded_ids = broadcast_if_small(excluded_docs.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` labelled documents by hash, returning ``doc_id``, ``text`` and boolean ``label``.

    Null labels are ignored, and conflicting labels for a document resolve to true.
    """
    sampled_labels = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("boolean")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return materialize(
        sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )


def storage_order_keys(docs: DataFrame) -> list[Column]:
    """Return sort keys that restore the source Parquet table's write order, or an empty list if there is no such table.

    A scan can read files in any order, but each file name contains the index of the partition that wrote it.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return []
    return [
        F.length(metadata["file_name"]),
        metadata["file_name"],
        metadata["row_index"],
    ]
