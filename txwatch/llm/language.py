"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are interleaved, with one bit per
language in each slot, so a few lookups return the bitmask of all languages that contain an n-gram.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txwatch.llm.batches import map_text_partitions, measure_text
from txwatch.llm.hashing import (
    collect_bitmap,
    next_power_of_two,
    bloom_slots_column,
    bloom_slots,
    window_hashes,
)
from txwatch.llm.ragged import Ragged
from txwatch.llm.words import Words, to_code_points
from txwatch.workspace import materialize, short_lived

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_NGRAM_ORDERS = (2, 4)
_BLOOM_PROBES = 3


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language, in descending order of training data size.

    ``table[slot, i]`` holds the bits for languages ``8 * i`` to ``8 * i + 7``.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    false_positive_rates: np.ndarray

    def measure(self, texts: pa.StringArray) -> tuple:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        hits, totals = self._popcounts(Words.split(texts))
        # Correct for false positives: t true matches among n n-grams give t + (n - t) * rate expected hits.
        fp_rates = self.false_positive_rates
        corrected_hits = np.maximum(hits - totals[:, None] * fp_rates, 0) / np.maximum(
            1 - fp_rates, 1e-9
        )
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        predicted_ids = np.where(
            has_letter, corrected_hits.argmax(axis=1), len(self.languages)
        )
        scores = np.minimum(corrected_hits.max(axis=1) / np.maximum(totals, 1), 1)
        return (
            pa.array([*self.languages, UNDETERMINED]).take(predicted_ids),
            scores * has_letter,
        )

    def _popcounts(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's Bloom filter hit count per language and its total n-gram count."""
        hits = np.zeros((len(words.codes), len(self.languages)))
        totals = np.zeros(len(words.codes))
        for ngrams in _hash_ngrams(words.vocabulary):
            totals += words.replaced_by(ngrams.lengths).sums()
            probe_slots = [
                bloom_slots(ngrams.values, probe, len(self.table))
                for probe in range(_BLOOM_PROBES)
            ]
            for lang_id in range(len(self.languages)):
                plane, bit = divmod(lang_id, 8)
                if bit == 0:
                    masks = np.bitwise_and.reduce(
                        [self.table[:, plane][slots] for slots in probe_slots]
                    )
                hits[:, lang_id] += words.replaced_by(
                    ngrams.with_values(masks >> bit & 1).sums()
                ).sums()
        return hits, totals


@short_lived()
def train_language_filters(
    docs: DataFrame,
    min_frequency: float = 5e-6,
    min_ratio: float = 0.2,
    bits_per_ngram: int = 10,
) -> LanguageFilters:
    """Build per-language Bloom filters from the n-gram counts of texts with a non-null ``lang``.

    A filter includes an n-gram if its relative frequency in that language is at least ``min_frequency`` and
    at least ``min_ratio`` times its maximum across languages, which removes noise from mislabelled texts.
    Each filter therefore holds at most ``1 / min_frequency`` n-grams, regardless of corpus size.
    """
    labelled = docs.select("lang", "text").where(F.col("lang").isNotNull())
    partial_counts = map_text_partitions(
        labelled, _count_ngrams, "lang string, gram long, uses long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    )
    totals = counts.groupBy("lang").agg(F.sum("uses").alias("total"))
    totals = totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"The filters hold at most {MAX_LANGUAGES} languages.")

    language_rows = [(lang_id, *row) for lang_id, row in enumerate(totals)]
    languages = docs.sparkSession.createDataFrame(
        language_rows, "number int, lang string, total long"
    )
    frequency = F.col("uses") / F.col("total")
    selected_ngrams = materialize(
        counts.join(F.broadcast(languages), "lang")
        .where(frequency >= min_frequency)
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
        .where(frequency >= min_ratio * F.col("highest"))
        .select("number", "gram")
    )
    max_ngrams = (
        selected_ngrams.groupBy("number").count().agg(F.max("count")).first()[0] or 0
    )
    n_slots = next_power_of_two(bits_per_ngram * max_ngrams)
    n_planes = (len(totals) + 7) // 8
    slots = selected_ngrams.select(
        "number",
        F.explode(bloom_slots_column(F.col("gram"), _BLOOM_PROBES, n_slots)).alias(
            "slot"
        ),
    )
    bits = slots.select((F.col("slot") * 8 * n_planes + F.col("number")).alias("bit"))
    table = collect_bitmap(bits, n_slots * 8 * n_planes).reshape(n_slots, n_planes)
    fill_ratios = np.array(
        [
            (table[:, lang_id // 8] >> lang_id % 8 & 1).mean()
            for lang_id in range(len(totals))
        ]
    )
    return LanguageFilters(
        tuple(row.lang for row in totals), table, fill_ratios**_BLOOM_PROBES
    )


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every input row, without deduplicating.

    The score is the fraction of the text's n-grams found in the predicted language. Ties go to the language
    with more training text. Texts without letters get ``und`` and 0, as do all texts if no language was trained.
    """
    prediction = measure_text(
        docs.sparkSession, filters.measure, "lang_pred string, score double"
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def _hash_ngrams(vocabulary: pa.StringArray) -> Iterator[Ragged]:
    """Yield each word's character n-gram hashes, once per n-gram order.

    Words are lowercased and padded with a space at each end, and non-letters are replaced with spaces.
    """
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(vocabulary), " ", "")
    code_points = to_code_points(
        pc.replace_substring_regex(padded, r" ?[^\pL\pM ][^\pL\pM]*", " ")
    )
    for order in _NGRAM_ORDERS:
        starts = Ragged.ranges(
            code_points.offsets[:-1], np.maximum(code_points.lengths - order + 1, 0)
        )
        yield starts.with_values(
            window_hashes(code_points.values, range(order))[starts.values]
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for language in batch["lang"].unique():
            words = Words.split(batch["text"].filter(pc.equal(batch["lang"], language)))
            word_counts = np.bincount(
                words.codes.values, minlength=len(words.vocabulary)
            )
            for ngrams in _hash_ngrams(words.vocabulary):
                encoded = pa.array(ngrams.values).dictionary_encode()
                ngram_counts = np.bincount(
                    encoded.indices, np.repeat(word_counts, ngrams.lengths)
                ).astype(np.int64)
                yield pa.repeat(
                    language, len(ngram_counts)
                ), encoded.dictionary, ngram_counts
