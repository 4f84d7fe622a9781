"""Detect benchmark contamination in documents using spaced seeds, which tolerate word substitutions.

A sliding mask hashes only the words at its 1 positions, so a substitution at a 0 position does not change the
hash. Hashes shared by a document and a benchmark item are seed hits, verified by comparing the surrounding words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch.llm.batches import map_text_partitions
from txwatch.llm.corpus import exclude_documents
from txwatch.llm.hashing import (
    collect_bitmap,
    next_power_of_two,
    bloom_slots_column,
    bloom_slots,
    window_hashes,
)
from txwatch.llm.ragged import Ragged
from txwatch.llm.words import Words
from txwatch.workspace import materialize

MAX_FILTER_BITS = 1 << 27
_BITS_PER_SEED = 256
_BLOOM_PROBES = 2
_NO_WORD = 0


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed configuration. An overlap is ``window`` consecutive item words with at most ``substitutions`` mismatches.

    The masks must be lossless: for any substituted positions, some mask placement within the window avoids them all.
    """

    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if not all(
            mask[0] == mask[-1] == "1" and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError(
                "A mask must begin and end with 1 and fit into the window."
            )
        placements = [
            {start + position for position in _mask_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"The masks miss a window whose words {substituted} are replaced."
                )

    @property
    def reach(self) -> int:
        """Maximum offset, in words, of a seed hit from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find the spans that documents share with ``benchmark`` (``item_id``, ``text``), merging overlapping windows.

    Output columns are ``doc_id``, ``item_id``, ``doc_start``, ``item_start`` (0-based word offsets) and ``n_words``.
    Matching ignores case and non-alphanumeric characters. Items shorter than the window must match in full
    with no substitutions, and items shorter than every mask never match. Rows with a null ID are
    ignored, and duplicate rows do not affect the result.
    """
    doc_seeds, item_seeds = _build_seed_tables(docs, benchmark, seeds)
    matched_windows = (
        doc_seeds.join(item_seeds, "seed")
        .withColumn("lead", F.explode(_matching_window_offsets(seeds)))
        .selectExpr(
            "doc_id",
            "item_id",
            "doc_at - item_at AS shift",
            "length",
            "item_at - lead AS start",
        )
        .distinct()
    )
    window_spec = Window.partitionBy("doc_id", "item_id", "shift").orderBy("start")
    starts_new_span = F.col("start") > F.lag(F.col("start") + F.col("length")).over(
        window_spec
    )
    return (
        matched_windows.withColumn("after_gap", starts_new_span)
        .withColumn("stretch", F.count_if("after_gap").over(window_spec))
        .groupBy("doc_id", "item_id", "shift", "stretch")
        .agg(
            (F.min("start") + F.col("shift")).alias("doc_start"),
            F.min("start").alias("item_start"),
            (F.max(F.col("start") + F.col("length")) - F.min("start")).alias("n_words"),
        )
        .drop("shift", "stretch")
    )


def report_contamination(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Report each row's ``doc_id``, ``contaminated``, ``n_items`` and longest overlap (``overlap_words``, ``item_id``)."""
    stats = overlaps.groupBy("doc_id").agg(
        F.count_distinct("item_id").alias("n_items"),
        F.max("n_words").alias("overlap_words"),
        F.min_by("item_id", F.struct(-F.col("n_words"), "item_id")).alias("item_id"),
    )
    joined = (
        docs.select("doc_id")
        .join(materialize(stats), "doc_id", "left")
        .fillna(0, ["n_items", "overlap_words"])
    )
    return joined.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), *stats.columns[1:]
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop all rows whose ``doc_id`` has an overlap with the benchmark, preserving the input columns.

    The semi join against distinct passages stops at each seed's first verified match, so an instruction
    prefix shared by thousands of items does not cause join fan-out.
    """
    doc_seeds, item_seeds = _build_seed_tables(docs, benchmark, seeds)
    passages = materialize(
        item_seeds.selectExpr("seed AS item_seed", "item_context", "length").distinct()
    )
    is_match = (F.col("seed") == F.col("item_seed")) & (
        F.size(_matching_window_offsets(seeds)) > 0
    )
    return exclude_documents(
        docs,
        doc_seeds.join(passages, is_match, "left_semi").select("doc_id").distinct(),
    )


def _build_seed_tables(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> tuple[DataFrame, DataFrame]:
    """Return the document seeds and the item seeds. Item seeds include the ``length`` of the window to match.

    A size-capped Bloom filter discards document seeds that cannot occur in any item.
    """
    docs = docs.select("doc_id", "text").dropna()
    items = benchmark.select("item_id", "text").dropna()
    schema = (
        "{0}_id long, seed long, {0}_at long, {0}_words long, {0}_context array<long>"
    )
    item_seeds = materialize(
        map_text_partitions(
            items, partial(_hash_seeds, seeds, _select_all), schema.format("item")
        )
    )
    n_bits = min(
        next_power_of_two(_BITS_PER_SEED * item_seeds.count()), MAX_FILTER_BITS
    )
    bloom = collect_bitmap(
        item_seeds.select(
            F.explode(bloom_slots_column(F.col("seed"), _BLOOM_PROBES, n_bits)).alias(
                "bit"
            )
        ),
        n_bits,
    )
    doc_seeds = map_text_partitions(
        docs,
        partial(_hash_seeds, seeds, partial(_select_bloom_matches, bloom)),
        schema.format("doc"),
    )
    return doc_seeds, item_seeds.withColumn(
        "length", F.least("item_words", F.lit(seeds.window))
    )


def _matching_window_offsets(seeds: SpacedSeeds) -> Column:
    """Return a seed hit's word offset in each window that fits in both texts and is within the substitution limit."""
    length = F.col("length")

    def mismatch_cost(left: Column, right: Column) -> Column:
        return F.when((left == _NO_WORD) | (right == _NO_WORD), seeds.window).otherwise(
            (left != right).cast("int")
        )

    max_cost = F.when(length == seeds.window, seeds.substitutions).otherwise(0)

    def is_match(offset: Column) -> Column:
        windows = (
            F.slice(column, seeds.reach - offset + 1, length)
            for column in ("doc_context", "item_context")
        )
        return (
            F.aggregate(
                F.zip_with(*windows, mismatch_cost), F.lit(0), lambda acc, x: acc + x
            )
            <= max_cost
        )

    return F.filter(F.sequence(F.lit(0), F.lit(seeds.reach)), is_match)


def _hash_seeds(
    seeds: SpacedSeeds, choose: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield the selected seeds, each with the word hashes from ``reach`` before its start to ``window`` after it."""
    for batch in batches:
        words = Words.split(batch["text"])
        normalized_vocab = pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
        )
        hashes = words.respelled(normalized_vocab).hashes()
        # Pad each text by one window so that masks and contexts never cross into an adjacent text.
        starts = hashes.offsets[:-1] + seeds.window * np.arange(1, len(hashes) + 1)
        padded = np.full(
            len(hashes.values) + seeds.window * (len(hashes) + 1), _NO_WORD, np.int64
        )
        padded[Ragged.ranges(starts, hashes.lengths).values] = hashes.values
        for mask_idx, mask in enumerate(seeds.masks):
            seed_hashes = window_hashes(padded, _mask_positions(mask)) + mask_idx
            indices = choose(seed_hashes)
            indices = indices[
                (padded[indices] != _NO_WORD)
                & (padded[indices + len(mask) - 1] != _NO_WORD)
            ]
            rows = np.searchsorted(starts, indices, "right") - 1
            context_ranges = Ragged.ranges(
                indices - seeds.reach, np.full(len(indices), seeds.reach + seeds.window)
            )
            context = context_ranges.with_values(
                padded[context_ranges.values]
            ).to_arrow()
            yield batch.column(0).take(rows), seed_hashes[indices], indices - starts[
                rows
            ], hashes.lengths[rows], context


def _select_all(hashes: np.ndarray) -> np.ndarray:
    return np.arange(len(hashes))


def _select_bloom_matches(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    indices = _select_all(hashes)
    for probe in range(_BLOOM_PROBES):
        slots = bloom_slots(hashes[indices], probe, 8 * len(bloom))
        indices = indices[bloom[slots >> 3] >> (slots & 7) & 1 == 1]
    return indices
