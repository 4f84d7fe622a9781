"""64-bit sequence hashing, Bloom filter and bitmap helpers. Hashes are signed, like Spark's ``long``."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The increment and the multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15).view(np.int64)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every output bit depends on every input bit."""
    bits = (values + _STEP).view(np.uint64)
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        bits ^= bits >> shift
        bits *= multiplier
    bits ^= bits >> 31
    return bits.view(np.int64)


def window_hashes(values: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the elements at ``offsets`` in each full sliding window over ``values``. Offsets must be ascending."""
    hashes = np.zeros(max(len(values) - offsets[-1], 0), np.int64)
    for offset in offsets:
        hashes *= _STEP
        hashes += values[offset : offset + len(hashes)]
    return mix64(hashes)


def bloom_slots(hashes: np.ndarray, probe: int, n_slots: int) -> np.ndarray:
    """Return each hash's Bloom filter slot for the given probe. ``n_slots`` must be a power of two."""
    return (hashes + probe * (hashes >> 32)) & (n_slots - 1)


def bloom_slots_column(hash_col: Column, n_probes: int, n_slots: int) -> Column:
    """Return an array column with the hash's slot for every probe, matching ``bloom_slots``."""
    low = hash_col.bitwiseAND(n_slots - 1)
    high = F.shiftright(hash_col, 32)
    return F.array(
        *((low + probe * high).bitwiseAND(n_slots - 1) for probe in range(n_probes))
    )


def collect_bitmap(df: DataFrame, n_bits: int) -> np.ndarray:
    """Collect the positions in column ``bit`` into a bitmap of ``n_bits`` bits, returned as a byte array.

    Bits are aggregated into 64-bit words on the executors, so ``n_bits`` bounds the data collected to the driver.
    """
    words = (
        df.groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros((n_bits + 63) // 64, "<i8")
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint8)[: n_bits // 8]


def next_power_of_two(min_value: int) -> int:
    return 1 << max(min_value - 1, 63).bit_length()
