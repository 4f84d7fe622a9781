"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Sets are banded by size, which bounds the number of elements in which two similar ones can differ. Each
band cuts the hash domain into partitions, and each partition into three parts. A signature hashes a set's
elements in one of the three subsets that leave a part out. Two sets that differ in at most one element
of a partition share one of its signatures, and there are too many partitions for similar sets to differ
more in all of them.

Empty subsets give no signature, since unrelated sets would share it. Exactness rests instead on counting:
to lose any signature of a partition takes one difference, and to lose all three takes two. So a set meets
every similar one within any of its signatures that take more differences to lose than it can have.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from txwatch.llm.hashing import mix64
from txwatch.llm.ragged import Ragged, occurrence_numbers, prefix_sums

_PARTS = 3
# The largest set of each band.
_BAND_UPPER_BOUNDS = np.array([int(8 * 1.5**band) for band in range(50)])
# Partitions beyond the least that would do, so that a set can pass over those that hold only boilerplate.
_SLACK_FACTOR = 1.5
_NO_PARTITION = -1


@dataclass(frozen=True)
class Signatures:
    """The signatures of a batch of sets. A set has an *entry* in each band where it can meet a larger or equal one."""

    values: np.ndarray
    partitions: np.ndarray
    entries: np.ndarray
    entry_sets: np.ndarray
    # For each entry, the most differences from a similar set, and how many signatures it can do without.
    differences: np.ndarray
    slack: np.ndarray

    @property
    def sets(self) -> np.ndarray:
        return self.entry_sets[self.entries]

    def needed(self, frequencies: np.ndarray) -> np.ndarray:
        """Marks the rarest signatures of each entry, as many as no similar set can lack altogether.

        All sets rank signatures alike, so the first that two similar sets have in common is marked in both.
        """
        order = np.lexsort((self.values, frequencies, self.entries))
        partitions = self.partitions[order]
        entries = self.entries[order]
        costs_one = np.isin(occurrence_numbers(partitions), (0, _PARTS - 1)) & (
            partitions != _NO_PARTITION
        )
        before = prefix_sums(costs_one)
        marked = np.empty(len(order), bool)
        marked[order] = (
            before[:-1] - before[np.searchsorted(entries, entries)]
            <= self.differences[entries]
        )
        return marked


def meets_jaccard_threshold(common, sizes, threshold: Fraction):
    """Whether sets whose sizes add up to ``sizes`` have enough in common, in whole numbers. For columns and arrays."""
    return (
        common * (threshold.numerator + threshold.denominator)
        >= sizes * threshold.numerator
    )


def compute_signatures(sets: Ragged, threshold: Fraction) -> Signatures:
    """The signatures of sets of hashes, each sorted and free of repeats."""
    low = threshold.numerator
    high = threshold.denominator
    largest_partner = sets.lengths * high // low
    own_band, last_band = np.searchsorted(
        _BAND_UPPER_BOUNDS, [sets.lengths, largest_partner]
    )
    spans = Ragged.ranges(own_band, (last_band - own_band + 1) * (sets.lengths > 0))
    bands, entry_sets = spans.values, spans.owners
    elements = sets.take(entry_sets)
    tops = _BAND_UPPER_BOUNDS[bands]
    differences = (
        (elements.lengths + np.minimum(largest_partner[entry_sets], tops))
        * (high - low)
        // (high + low)
    )
    n_partitions = np.ceil(
        _SLACK_FACTOR * (2 * tops * (high - low) // (high + low) + 1) / 2
    ).astype(np.int64)

    # Parts are ranges of the hash domain, so the sorted elements fall into them in order.
    first_partition = prefix_sums(n_partitions)
    owners = elements.owners
    heights = (elements.values >> 33) + (1 << 30)
    parts = _PARTS * first_partition[owners] + (
        heights * _PARTS * n_partitions[owners] >> 31
    )
    sizes = np.bincount(parts, minlength=_PARTS * first_partition[-1]).reshape(
        -1, _PARTS
    )
    sums = (
        Ragged.from_lengths(elements.values, sizes.ravel()).sums().reshape(-1, _PARTS)
    )
    partitions, left_out = np.nonzero(sizes < sizes.sum(axis=1, keepdims=True))
    entries = np.repeat(np.arange(len(bands)), n_partitions)[partitions]
    contents = sums.sum(axis=1)[partitions] - sums[partitions, left_out]
    cost_to_lose = Ragged(
        np.minimum(np.count_nonzero(sizes, axis=1), 2), first_partition
    ).sums()
    slack = cost_to_lose - differences - 1

    # Two sets that both fill too few partitions meet in their least elements instead.
    n_least = elements.lengths * (high - low) // high + 1
    least = Ragged.ranges(elements.offsets[:-1], n_least * (slack < 0))
    entries = np.append(entries, least.owners)
    subsets = (
        np.append(left_out, np.full(len(least.values), _PARTS))
        + (_PARTS + 1) * bands[entries]
    )
    values = mix64(np.append(contents, elements.values[least.values]) + mix64(subsets))
    partitions = np.append(partitions, np.full(len(least.values), _NO_PARTITION))
    return Signatures(values, partitions, entries, entry_sets, differences, slack)
