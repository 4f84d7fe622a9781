"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Level 0 stores the low bits of every value and a continuation bitmap marking values with more bits. Level 1
stores the next bits of only those values, and so on. A value's index in the next level is its rank (the number
of preceding set bits), looked up in constant time in a rank directory. Byte and bit order are little-endian.
"""

from collections.abc import Callable, Sequence

import numpy as np

from txwatch.llm.ragged import prefix_sums

# Number of bitmap bits covered by each 32-bit count in the rank directory.
RANK_BITS = 512
_FLAG_COST = 1 + 32 / RANK_BITS
_CHUNK_SIZE = 1 << 18

# Reads a byte range, given a section name, an offset within that section and a size.
SectionReader = Callable[[str, int, int], bytes]


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the per-level bit widths with the smallest encoded size. Values must be unsigned and below 2**32."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        n_values = np.count_nonzero(values >> low) if low else len(values)
        best[low] = min(
            (
                n_values * (high - low + _FLAG_COST * (high < max_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, max_bits + 1)
        )
    return best[0][1]


def encode(values: np.ndarray, widths: Sequence[int]) -> dict[str, bytes]:
    """Encode into sections ``chunks<level>`` and, except at the last level, ``bitmap<level>`` and ``ranks<level>``."""
    sections = {}
    for level, width in enumerate(widths):
        batches = (
            values[start : start + _CHUNK_SIZE]
            for start in range(0, len(values), _CHUNK_SIZE)
        )
        sections[f"chunks{level}"] = b"".join(
            _pack_bits(batch, width) for batch in batches
        )
        if level + 1 < len(widths):
            has_more_bits = values >> width > 0
            bitmap = np.packbits(has_more_bits, bitorder="little")
            ranks = prefix_sums(np.bitwise_count(bitmap))[:: RANK_BITS // 8]
            sections |= {
                f"bitmap{level}": bitmap.tobytes(),
                f"ranks{level}": ranks.astype("<u4").tobytes(),
            }
            values = values[has_more_bits] >> width
    return sections


def decode(
    read: SectionReader, widths: Sequence[int], start: int, count: int, level: int = 0
) -> np.ndarray:
    """Decode ``count`` values from index ``start``, reading only their bits plus at most 68 bytes per level."""
    if not count:
        return np.zeros(0, "<u4")
    width = widths[level]
    byte_offset, bit_offset = divmod(start * width, 8)
    values = _unpack_bits(
        read(f"chunks{level}", byte_offset, (bit_offset + count * width + 7) // 8),
        bit_offset,
        width,
        count,
    )
    if level + 1 < len(widths):
        block, flag_offset = divmod(start, RANK_BITS)
        bitmap = read(
            f"bitmap{level}", block * RANK_BITS // 8, (flag_offset + count + 7) // 8
        )
        flags = np.unpackbits(
            np.frombuffer(bitmap, np.uint8),
            count=flag_offset + count,
            bitorder="little",
        ).view(bool)
        rank = int.from_bytes(read(f"ranks{level}", 4 * block, 4), "little") + int(
            flags[:flag_offset].sum()
        )
        continuation_idx = np.flatnonzero(flags[flag_offset:])
        values[continuation_idx] |= (
            decode(read, widths, rank, len(continuation_idx), level + 1) << width
        )
    return values


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    bits = np.empty((len(values), width), np.uint8)
    for bit in range(width):
        bits[:, bit] = values >> bit & 1
    return np.packbits(bits, bitorder="little").tobytes()


def _unpack_bits(data: bytes, bit_offset: int, width: int, count: int) -> np.ndarray:
    """Unpack fixed-width values with one strided read per bit alignment, which repeats every eight values."""
    data = data + bytes(8)
    values = np.empty(count, "<u4")
    for phase in range(min(8, count)):
        byte_offset, shift = divmod(bit_offset + phase * width, 8)
        words = np.ndarray(len(values[phase::8]), "<u8", data, byte_offset, (width,))
        values[phase::8] = words >> shift & (1 << width) - 1
    return values
