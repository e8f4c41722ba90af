"""Inner products and top-k selection on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

A *slice* is a bitmap holding one bit of one attribute for every row in a block. Attributes are summed with bitwise
full adders, 64 rows per machine word, and the result is also bit-sliced.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

WORD_DTYPE = np.dtype("<u8")


@dataclass(frozen=True)
class BitSlicedBlock:
    """``slices[bit, attribute]`` holds that bit of each row's value minus the attribute's minimum (``floors``)."""

    floors: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        min_values = values.min(axis=0)
        deltas = np.ascontiguousarray((values - min_values).T)
        bit_depth = max(1, int(deltas.max()).bit_length())
        return cls(
            min_values,
            np.array([to_bitmaps((deltas >> bit) & 1) for bit in range(bit_depth)]),
        )

    def top_rows(
        self, weights: np.ndarray, allowed: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, row and exact score for each query's top k allowed rows, breaking ties by row order."""
        sums = self._weighted_sums(weights)
        selected, candidates = _select_top_k(sums, to_bitmaps(allowed), k)
        # The remaining candidates all have the same score, so fill any open slots in row order.
        tied = _from_bitmaps(candidates)
        n_remaining = k - np.bitwise_count(selected).sum(
            axis=1, keepdims=True, dtype=np.int64
        )
        query, row = np.nonzero(
            _from_bitmaps(selected) | (tied & (tied.cumsum(axis=1) <= n_remaining))
        )
        bits = (sums[:, query, row // 64] >> (row % 64).astype(WORD_DTYPE)) & 1
        # Use Python integers to avoid overflow.
        place_values = np.array([1 << bit for bit in range(len(sums))], object)
        offsets = np.where(
            weights < 0, self.floors + (1 << len(self.slices)) - 1, self.floors
        )
        return (
            query,
            row,
            place_values @ bits.astype(object)
            + (weights.astype(object) * offsets).sum(axis=1)[query],
        )

    def _weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute each query's bit-sliced scores up to a constant offset. Negative weights use complemented slices."""
        bit_depth, n_attributes, n_words = self.slices.shape
        terms = np.concatenate(
            [self.slices, ~self.slices, np.zeros((bit_depth, 1, n_words), WORD_DTYPE)],
            axis=1,
        )
        term_ids = np.arange(n_attributes) + n_attributes * (weights < 0)
        weight_bits = max(1, int(np.abs(weights).max()).bit_length())
        ids_by_shift = []
        for shift in range(weight_bits):
            has_bit = (np.abs(weights) >> shift) & 1
            # Pad queries that have fewer terms with the empty bitmap, whose index sorts last.
            padded = np.sort(np.where(has_bit, term_ids, 2 * n_attributes), axis=1)
            ids_by_shift.append(padded[:, : max(1, has_bit.sum(axis=1).max())].T)
        sums, carries = [], []
        while len(sums) < bit_depth + weight_bits - 1 or carries:
            bit = len(sums)
            addends = [
                terms[bit - shift][ids]
                for shift, ids in enumerate(ids_by_shift)
                if 0 <= bit - shift < bit_depth
            ]
            total, carries = _carry_save_add(np.concatenate(addends + carries))
            sums.append(total)
        return np.array(sums)


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack each row of flags into a bitmap."""
    return np.packbits(
        np.pad(flags, ((0, 0), (0, -flags.shape[1] % 64))), axis=1, bitorder="little"
    ).view(WORD_DTYPE)


def _from_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)


def _carry_save_add(addends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add equal-weight bitmaps three at a time, returning the sum bitmap and the carries for the next bit position."""
    carries = []
    while len(addends) > 2:
        third = len(addends) // 3
        a = addends[:third]
        b = addends[third : 2 * third]
        c = addends[2 * third : 3 * third]
        partial_sum = a ^ b
        carries.append((a & b) | (partial_sum & c))
        c ^= partial_sum
        addends = addends[2 * third :]
    if len(addends) == 2:
        return addends[0] ^ addends[1], [*carries, addends[:1] & addends[1:]]
    return addends[0], carries


def _select_top_k(
    sums: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scan from the most significant slice, returning the confirmed top-k rows and those tied for the next rank."""
    selected = np.zeros_like(candidates)
    for bits in sums[::-1]:
        tentative = selected | (candidates & bits)
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, tentative)
        candidates = candidates & np.where(exceeds_k, bits, ~bits)
    return selected, candidates
