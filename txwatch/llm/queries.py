"""Predefined corpus queries. Each runs one operator with production settings on a directory of tables."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm import (
    decontamination,
    jaccard,
    language,
    mixing,
    quality,
    token_counts,
    top_k,
    toxicity,
    urls,
)
from txwatch.llm.corpus import in_fold, read_table
from txwatch.llm.token_store import write_tokens
from txwatch.workspace import generate_unique_path

END_ID = 2
QUALITY_THRESHOLD = 0.3
# Static URL allowlist and blocklist.
LISTED_RULES = (
    urls.ListedRule(urls.ALLOW, "org", "/"),
    urls.ListedRule(urls.BLOCK, "example.org", "/es/"),
    urls.ListedRule(urls.BLOCK, "example.org", "/en/1"),
    urls.ListedRule(urls.ALLOW, "com", "/fr/"),
    urls.ListedRule(urls.BLOCK, "com", "/de/"),
)


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all token ids in ``doc_id`` order, then read back each document's offset and checksum."""
    return store_and_audit(read_table(spark, sf_dir, "documents"))


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    scored = quality.score_quality(
        docs, quality.train_quality_model(docs, read_training_labels(spark, sf_dir))
    )
    return _with_prediction(
        scored,
        QUALITY_THRESHOLD,
        "good_share",
        F.size("bad_lines").alias("n_bad_lines"),
    )


def source_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document's blocks to slots in a mix that downweights large sources."""
    return build_temperature_schedule(read_table(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's component and link count, using four-word shingles and a Jaccard threshold of 0.85."""
    return jaccard.jaccard_join(
        read_table(spark, sf_dir, "documents"), shingle_words=4, threshold=0.85
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. Pages matched by the static rules are training labels for the rest."""
    pages = read_table(spark, sf_dir, "pages")
    return urls.judge_urls(
        pages,
        urls.mine_url_rules(urls.apply_listed_rules(pages, LISTED_RULES)),
        LISTED_RULES,
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest neighbours by inner product for every 50th embedding, excluding self-matches."""
    vectors = top_k.quantize(read_table(spark, sf_dir, "embeddings"))
    return top_k.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with filters trained on 75% of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = language.identify_language(
        docs, language.train_language_filters(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from 80% of the labels."""
    scored = toxicity.score_toxicity(
        read_table(spark, sf_dir, "documents"), learn_corpus_lexicon(spark, sf_dir)
    )
    return _with_prediction(scored, toxicity.REJECT_THRESHOLD, "n_matches")


def word_piece_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using longest-match tokenization with a 50k byte-level vocabulary."""
    counter = token_counts.PieceCounter.from_ranks(
        _read_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return token_counts.count_tokens(read_table(spark, sf_dir, "documents"), counter)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains a word 13-gram from a benchmark item, allowing up to two substitutions."""
    docs = read_table(spark, sf_dir, "documents")
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.report_contamination(
        docs, decontamination.find_overlaps(docs, benchmark)
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~_is_held_out())


def learn_corpus_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    return toxicity.learn_lexicon(
        read_table(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )


def build_temperature_schedule(docs: DataFrame) -> DataFrame:
    sizes = mixing.document_sizes(docs)
    return mixing.schedule_blocks(sizes, mixing.temperature_weights(sizes))


def store_and_audit(
    docs: DataFrame,
    order_by: Sequence[Column | str] = ("doc_id",),
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token store to the shared directory, then read back each document's offset, length and checksum."""
    tokenizer_json = _read_tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode()
    store = write_tokens(
        docs,
        generate_unique_path(docs.sparkSession, "tokens"),
        tokenizer_json,
        END_ID,
        order_by,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _read_tokenizer_file(filename: str, tokenizer_dir: str | None) -> bytes:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename).read_bytes()


def _is_held_out() -> Column:
    return in_fold(0, 5)


def _with_prediction(
    scored: DataFrame, threshold: float, *extra_cols: Column | str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols
    )
