"""Mix sources to target weights using proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

Block ``j`` (zero-based) of a source with weight ``w`` is released at slot ``floor(j / w)`` and due before slot
``ceil((j + 1) / w)``. Each slot is assigned the released block with the earliest deadline. After any ``t``
slots, each source's block count differs from ``w * t`` by less than one.

With weights expressed as integer shares, the schedule repeats with a period equal to the sum of the shares.
One period is precomputed, so each block's slot can be looked up independently.
"""

import heapq
import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txwatch.llm.corpus import deduplicate_by_id
from txwatch.session import get_shuffle_partitions
from txwatch.workspace import broadcast_if_small, materialize

MAX_SOURCES = 25_000
# Weights are rounded to this many total shares, which keeps percentages and fractions with denominators up to 10 exact.
TOTAL_SHARES = 25_200


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` (character count plus one for the end-of-document marker).

    Rows with a null id are dropped, and duplicate ids keep the row with the maximum text.
    """
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long") + 1
    docs = deduplicate_by_id(docs.select("doc_id", "source", "text"))
    return materialize(docs.select("doc_id", "source", size.alias("size")))


def temperature_weights(
    sizes: DataFrame, exponent: float = 0.7
) -> dict[str | None, float]:
    """Return each source's total size raised to ``exponent``: 1 keeps the proportions and 0 gives uniform weights."""
    return {source: total**exponent for source, total in _source_totals(sizes).items()}


def pfair_slots(shares: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each source in one period. Deadline ties go to the lower source index."""
    period = sum(shares)
    assigned = [[] for _ in shares]
    pending = [(0, source) for source in range(len(shares))]
    released = []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            _, source = heapq.heappop(pending)
            deadline = (
                (len(assigned[source]) + 1) * period + shares[source] - 1
            ) // shares[source]
            heapq.heappush(released, (deadline, source))
        _, source = heapq.heappop(released)
        assigned[source].append(slot)
        heapq.heappush(
            pending, (len(assigned[source]) * period // shares[source], source)
        )
    return assigned


def schedule_blocks(
    sizes: DataFrame,
    weights: Mapping[str | None, float],
    block_size: int = 8192,
    tolerance: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Shuffle each source's documents, pack them into blocks of ``block_size`` and assign each block a slot.

    Returns one row per document and block it overlaps: ``doc_id``, ``source``, the rounded ``weight``,
    ``block``, ``release``, ``deadline``, ``slot``, the segment's offset in the block (``block_offset``) and
    in the document (``doc_offset``), its ``length``, and ``in_mix``.

    An exhausted source leaves its slots empty. The mix ends once exhausted sources exceed ``tolerance`` of
    the total weight; later blocks from the other sources are surplus. Null is treated as a regular source.
    A document whose source has no weight gets a single row with a null block and is excluded from the mix.
    """
    spark = sizes.sparkSession
    sources, shares = _allocate_integer_shares(weights)
    period = max(sum(shares), 1)
    slots = pfair_slots(shares)
    totals = _source_totals(sizes)
    end_slot = _find_mix_end(
        slots,
        [math.ceil(totals.get(source, 0) / block_size) for source in sources],
        tolerance,
    )

    # Small enough to broadcast: at most MAX_SOURCES and TOTAL_SHARES + MAX_SOURCES rows, respectively.
    source_lookup = pa.table(
        {
            "name": pa.array(sources, pa.string()),
            "number": range(len(sources)),
            "share": shares,
        }
    )
    slot_lookup = pa.table(
        {
            "number": [
                source_id
                for source_id, share in enumerate(shares)
                for _ in range(share)
            ],
            "turn": [turn for share in shares for turn in range(share)],
            "first_slot": [slot for source_slots in slots for slot in source_slots],
        }
    )
    source_lookup = F.broadcast(
        spark.createDataFrame(source_lookup, "name string, number long, share long")
    )
    slot_lookup = F.broadcast(
        spark.createDataFrame(slot_lookup, "number long, turn long, first_slot long")
    )

    with_offsets = _assign_start_offsets(
        sizes.join(source_lookup, F.col("source").eqNullSafe(F.col("name")), "left"),
        seed,
    )
    blocks = F.expr(
        f"sequence(start div {block_size}, (start + size - 1) div {block_size})"
    )
    block_start = F.col("block") * block_size
    segment_start = F.greatest("start", block_start)
    slot = F.expr(f"(block div share) * {period} + first_slot")
    return (
        with_offsets.withColumn("block", F.explode_outer(blocks))
        .withColumn("turn", F.col("block") % F.col("share"))
        .join(slot_lookup, ["number", "turn"], "left")
        .select(
            "doc_id",
            "source",
            F.coalesce(F.col("share") / period, F.lit(0.0)).alias("weight"),
            "block",
            F.expr(f"block * {period} div share").alias("release"),
            F.expr(f"((block + 1) * {period} + share - 1) div share").alias("deadline"),
            slot.alias("slot"),
            (segment_start - block_start).alias("block_offset"),
            F.coalesce(segment_start - F.col("start"), F.lit(0)).alias("doc_offset"),
            F.coalesce(
                F.least(F.expr("start + size"), block_start + block_size)
                - segment_start,
                "size",
            ).alias("length"),
            F.coalesce(slot < end_slot, F.lit(False)).alias("in_mix"),
        )
    )


def mix_documents(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the documents that start within the mix, untruncated and with all columns, ordered by start position."""
    docs = deduplicate_by_id(docs)
    doc_starts = broadcast_if_small(
        schedule.where("in_mix AND doc_offset = 0").select(
            "doc_id", "slot", "block_offset"
        )
    )
    doc_structs = docs.select("doc_id", F.struct("*").alias("whole"))
    return (
        doc_structs.join(doc_starts, "doc_id")
        .orderBy("slot", "block_offset")
        .select("whole.*")
    )


def _source_totals(sizes: DataFrame) -> dict[str | None, int]:
    totals = sizes.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"A mix has at most {MAX_SOURCES} sources; put the small ones together."
        )
    return dict(totals)


def _allocate_integer_shares(
    weights: Mapping[str | None, float],
) -> tuple[list[str | None], list[int]]:
    """Return the sources with nonzero weight, sorted by name, and their integer shares (at least one each)."""
    if len(weights) > MAX_SOURCES or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            f"Give finite weights of 0 or more for at most {MAX_SOURCES} sources."
        )
    sources = sorted(
        (name for name in weights if weights[name]),
        key=lambda name: (name is None, name),
    )
    total = math.fsum(weights.values())
    shares = [max(round(TOTAL_SHARES * weights[name] / total), 1) for name in sources]
    divisor = math.gcd(*shares)
    return sources, [share // divisor for share in shares]


def _find_mix_end(
    slots_by_source: list[list[int]], n_blocks: list[int], tolerance: float
) -> int:
    period = sum(map(len, slots_by_source))
    first_empty_slots = sorted(
        (n // len(slots) * period + slots[n % len(slots)], len(slots))
        for slots, n in zip(slots_by_source, n_blocks)
    )
    end_slot = exhausted_shares = 0
    for end_slot, share in first_empty_slots:
        exhausted_shares += share
        if exhausted_shares > tolerance * period:
            break
    return end_slot


def _assign_start_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's ``start`` offset within its source, ordering documents by a seeded hash.

    Prefix sums are computed per hash range and then offset by the total of the preceding ranges, so a large
    source is spread across all tasks. The number of ranges does not affect the result.
    """
    range_bits = (4 * get_shuffle_partitions(sizes.sparkSession)).bit_length()
    hashed = sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    hashed = hashed.withColumn("range", F.shiftright("draw", 64 - range_bits))

    def exclusive_cumsum(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    range_sizes = hashed.groupBy("number", "range").agg(F.sum("size").alias("size"))
    range_offsets = range_sizes.select(
        "number",
        "range",
        exclusive_cumsum(Window.partitionBy("number").orderBy("range")).alias("base"),
    )
    local_offset = exclusive_cumsum(
        Window.partitionBy("number", "range").orderBy("draw", "doc_id")
    )
    return hashed.join(range_offsets, ["number", "range"], "left").withColumn(
        "start", F.col("base") + local_offset
    )
