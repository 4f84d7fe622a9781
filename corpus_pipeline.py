"""From raw documents to training tokens: drop toxic ones, near duplicates and benchmark leaks, mix, and encode.

A stage takes the session, the documents that the stage before it kept, and the folder of the corpus
tables. All but the last return documents with their columns unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from txwatch.llm import decontamination, jaccard, mixing, queries, toxicity
from txwatch.llm.corpus import read_table, storage_order_keys
from txwatch.workspace import create_scratch_dir, short_lived


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the corpus labels."""
    return toxicity.drop_toxic(docs, queries.learn_corpus_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles). Drop null ids."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents interleaved by temperature-scaled source weights, dropping the surplus from large sources."""
    return mixing.mix_documents(docs, queries.build_temperature_schedule(docs))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids in the documents' storage order and return each document's position in the token store."""
    return queries.store_and_audit(docs, storage_order_keys(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each output in shared storage until the next stage completes."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_dir(spark, name)
        with short_lived():
            stage(spark, docs, sf_dir).write.mode("append").parquet(stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs
