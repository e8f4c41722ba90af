"""A binary fuse filter (Graf and Lemire, 2022): approximate membership for a static set, at about 18 bits per key.

Each key maps to one slot in each of three consecutive segments, and the three slots XOR to the key's fingerprint.
There are no false negatives, and the false positive rate is about 1 in 65,536.
"""

import math
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np

FINGERPRINT_DTYPE = np.dtype("<u2")
_ARITY = 3


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment_length: int
    slots: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Build a filter from unsigned 64-bit keys. Key order and duplicates do not affect the result."""
        keys = np.unique(keys)
        # Sizing formulas from the paper, for arity 3.
        log_size = math.log(max(len(keys), 2))
        segment_length = 1 << min(int(log_size / math.log(3.33) + 2.25), 16)
        slots_per_key = max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        num_segments = max(
            _ARITY, math.ceil(len(keys) * slots_per_key / segment_length)
        )
        candidates = (
            cls(
                seed,
                segment_length,
                np.zeros(
                    (num_segments + seed // 2) * segment_length, FINGERPRINT_DTYPE
                ),
            )
            for seed in count()
        )
        return next(candidate for candidate in candidates if candidate._fill(keys))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        positions, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.slots[positions]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = _splitmix64(keys + np.uint64(self.seed))
        num_start_slots = len(self.slots) - (_ARITY - 1) * self.segment_length
        first = ((hashes >> 32) * num_start_slots) >> 32
        segment_mask = self.segment_length - 1
        second = (first + self.segment_length) ^ ((hashes >> 16) & segment_mask)
        third = (first + 2 * self.segment_length) ^ (hashes & segment_mask)
        return np.array([first, second, third], np.int64), _splitmix64(hashes).astype(
            FINGERPRINT_DTYPE
        )

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots in rounds, then assign the slots in reverse. Return False if peeling fails."""
        positions, fingerprints = self._locate(keys)
        key_counts = np.bincount(positions.ravel(), minlength=len(self.slots))
        # When a slot has one key left, its sum of key indices equals that key's index.
        key_index_sums = np.zeros(len(self.slots), np.int64)
        np.add.at(
            key_index_sums, positions.ravel(), np.tile(np.arange(len(keys)), _ARITY)
        )
        rounds = []
        singleton_slots = np.flatnonzero(key_counts == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            rounds.append((peeled, singleton_slots[first_indices]))
            affected_slots = positions[:, peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, np.tile(peeled, _ARITY))
            singleton_slots = affected_slots[key_counts[affected_slots] == 1]
        if key_counts.any():
            return False
        for peeled, assigned_slots in reversed(rounds):
            self.slots[assigned_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.slots[positions[:, peeled]]
            )
        return True


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
