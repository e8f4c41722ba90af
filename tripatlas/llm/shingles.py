"""Hashing of word shingles (n-grams)."""

from collections.abc import Iterator
from itertools import islice, repeat

from xxhash import xxh64_intdigest

# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
SEED = 42


def shingle_hashes(text: str, shingle_words: int) -> Iterator[int]:
    """Return the unsigned XXH64 of each space-joined shingle. Shorter texts give one shingle, or none if blank.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False
    )
    return map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))


def minhash_key(text: str) -> int:
    """Return a 63-bit MinHash value shared by all exact duplicates and most near duplicates of the text."""
    return min(shingle_hashes(text, 3), default=0) >> 1
