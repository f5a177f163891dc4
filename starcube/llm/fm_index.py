"""A compressed full-text index over one shard, with batched pattern search.

See Ferragina and Manzini, "Indexing compressed text" (2005), and Claude, Navarro and Ordóñez,
"The wavelet matrix" (2015), for the layout of the tree's levels.
"""

from __future__ import annotations

import numpy as np

from starcube.llm.arrays import run_start_mask, lengths_to_offsets

_ONE = np.uint64(1)


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones = lengths_to_offsets(np.bitwise_count(self.words)).astype(np.int32)
        self.zeros = len(bits) - int(self._ones[-1])

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        low_mask = (_ONE << (positions & 63).view(np.uint64)) - _ONE
        return self._ones[word_index] + np.bitwise_count(
            self.words[word_index] & low_mask
        )


def _build_prefix_codes(depths: np.ndarray) -> np.ndarray:
    """Build LSB-first prefix codes of the given lengths, placing leaves last in each level."""
    codes = np.zeros(len(depths), np.int64)
    nodes = np.zeros(1, np.int64)
    for level in range(int(depths.max())):
        nodes = np.concatenate([nodes, nodes | 1 << level])
        leaves = np.flatnonzero(depths == level + 1)
        nodes, codes[leaves] = np.split(nodes, [len(nodes) - len(leaves)])
    return codes


class WaveletTree:
    """A compressed symbol sequence that supports rank queries.

    A symbol with relative frequency ``p`` has depth ``ceil(-log2(p))``, so the levels use at most
    one bit per symbol more than the sequence's entropy. Symbol ids must be contiguous from 0.
    """

    def __init__(self, sequence: np.ndarray) -> None:
        self.counts = np.bincount(sequence)
        self._depths = (
            np.ceil(np.log2(len(sequence) / self.counts)).clip(1).astype(np.int8)
        )
        self._codes = _build_prefix_codes(self._depths)
        self.levels: list[BitVector] = []
        codes = self._codes[sequence]
        for level, num_finished in enumerate(np.bincount(self._depths[sequence])[1:]):
            bits = (codes >> level & 1).astype(bool)
            self.levels.append(BitVector(bits))
            codes = np.concatenate([codes[~bits], codes[bits]])[
                : len(codes) - num_finished
            ]
        alphabet = np.arange(len(self.counts))
        self._leaf_starts = self._descend(
            alphabet, np.zeros((1, len(alphabet)), np.int64)
        )[0]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        deepest_first = np.argsort(-self._depths[symbols], kind="stable")
        symbols = symbols[deepest_first]
        cursors = positions.take(deepest_first, axis=1)
        codes = self._codes[symbols]
        depths = self._depths[symbols]
        for level, bits in enumerate(self.levels):
            pos = cursors[:, : np.count_nonzero(depths > level)]
            ones = bits.ones_before(pos)
            pos[:] = np.where(
                codes[: pos.shape[1]] >> level & 1, bits.zeros + ones, pos - ones
            )
        leaf_positions = np.empty_like(cursors)
        leaf_positions[:, deepest_first] = cursors
        return leaf_positions

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each position in ``positions[:, i]``."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]


def _build_suffix_array(ranks: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling."""
    size, prefix_len = len(ranks), 1
    while True:
        keys = ranks * (size + 1)
        keys[:-prefix_len] += ranks[prefix_len:] + 1
        order = np.argsort(keys)
        ranks = np.empty(size, np.int64)
        ranks[order] = np.cumsum(run_start_mask(keys[order])) - 1
        if ranks[order[-1]] == size - 1:
            return order
        prefix_len *= 2


class FMIndex:
    """An FM-index over texts ordered by ``ordinals``, where a lower ordinal means an earlier text.

    ``symbols`` holds the concatenated texts, with symbol ids contiguous from 0. The index stores
    their Burrows-Wheeler transform as a wavelet tree, and each row's text ordinal in ``_ages``.
    """

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, ordinals: np.ndarray
    ) -> None:
        num_texts = len(lengths)
        # Terminate each text with a unique sentinel that sorts before all symbols.
        terminated = np.insert(
            symbols.astype(np.int64) + num_texts,
            np.cumsum(lengths),
            np.arange(num_texts),
        )
        suffix_array = _build_suffix_array(terminated)
        self.transform = WaveletTree(
            np.maximum(terminated[suffix_array - 1] - num_texts + 1, 0)
        )
        self._first_rows = lengths_to_offsets(self.transform.counts)
        row_ordinals = np.append(
            np.repeat(ordinals, lengths + 1)[suffix_array], ordinals.max()
        )
        self._ages = row_ordinals.astype(np.min_scalar_type(ordinals.max()))

    def _lowest_age(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum text ordinal in each row range.

        The ranges come from patterns of equal length, so any two are identical or disjoint.
        """
        bounds = np.sort(ranges, axis=None)
        bounds = bounds[run_start_mask(bounds)]
        return np.minimum.reduceat(self._ages, bounds)[
            np.searchsorted(bounds, ranges[0])
        ]

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        ordinals: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest matching suffix of each ``symbols[start:end]``.

        A pattern only matches texts with a lower ordinal than its own. Backward search is
        vectorized across all patterns, one symbol at a time.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.flatnonzero(ends > starts)
        ranges = np.repeat([[0], [self._first_rows[-1]]], len(active), axis=1)
        match_len = 0
        while len(active):
            match_len += 1
            symbol = symbols[ends[active] - match_len] + 1
            ranges = self._first_rows[symbol] + self.transform.rank(symbol, ranges)
            found = (ranges[0] < ranges[1]) & (
                self._lowest_age(ranges) < ordinals[active]
            )
            lengths[active[found]] = match_len
            found &= ends[active] - match_len > starts[active]
            active = active[found]
            ranges = ranges.compress(found, axis=1)
        return lengths
