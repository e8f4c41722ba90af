"""Vectorized word tokenization for a batch of texts. A word is a run of Unicode letters, marks and digits."""

import sys
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tripatlas.llm.batches import binary_array, sizes_to_offsets, find_true_runs


@dataclass(frozen=True)
class TokenizedWords:
    """Parallel token arrays in text order: source ``row``, ``start`` and ``end`` offsets, and index into ``terms``.

    ``terms`` holds the distinct lowercased words, so string operations run once per term.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    term: np.ndarray
    terms: pa.StringArray

    @classmethod
    def of(cls, texts: list[str]) -> Self:
        joined = " ".join([*texts, ""])
        starts, ends = find_true_runs(
            _build_word_char_table().take(
                np.frombuffer(joined.encode("utf-32-le"), "<u4")
            )
        )
        encoded = joined.encode()
        byte_offsets = np.flatnonzero((np.frombuffer(encoded, np.uint8) & 0xC0) != 0x80)
        boundaries = np.append(
            byte_offsets[np.column_stack([starts, ends]).ravel()], len(encoded)
        )
        raw_tokens = (
            binary_array(encoded, boundaries)
            .take(np.arange(0, 2 * len(starts), 2))
            .dictionary_encode()
        )
        lowercased = pc.utf8_lower(
            raw_tokens.dictionary.view(pa.string())
        ).dictionary_encode()
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        row = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
        )
        term = lowercased.indices.take(raw_tokens.indices).to_numpy()
        offsets = text_starts[row]
        return cls(row, starts - offsets, ends - offsets, term, lowercased.dictionary)


def count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (left, right) pairs in ascending order and their counts. Values must be below 2**31."""
    pairs, counts = np.unique((left.astype(np.int64) << 32) | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


@cache
def _build_word_char_table() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(all_chars), bool)
    for run in regex.finditer(r"[\p{L}\p{M}\p{N}]+", all_chars):
        table[run.start() : run.end()] = True
    return table
