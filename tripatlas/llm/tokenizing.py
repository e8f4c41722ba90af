"""Tokenization with the ``tokenizers`` library, using a per-worker cache to avoid re-encoding repeated words."""

import os
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripatlas.llm.batches import binary_array, sizes_to_offsets

# Token id sequences are stored as bytes: little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[0] for code in range(0x3001) if chr(code).isspace()],
)
# Latin, Greek and Cyrillic letters. None of them combines with an adjacent character during normalization.
_LETTERS = [chr(code) for code in range(0x530) if chr(code).isalpha()]
# If word-by-word and full-text encoding disagree on this text, fall back to full-text encoding.
_PROBE_TEXT = "It's one of the 12345 camelCase words,\nand  so on.\n\n Über   l'été: ΟΔΟΣ да? \t x. (y)\n\n日本 z!  "
# These limits keep each worker's caches under about 80 MB.
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_FRAGMENTS = 40_000
_MAX_CACHED_TEXT_LENGTH = 48


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON definition. It is serialized with the job, so executors do not need the file."""
    return Path(path).read_text(encoding="utf-8")


def encode_texts(
    definition: str, texts: Sequence[str], end_id: int | None = None
) -> list[bytes]:
    """Encode each text in full and append ``end_id`` if given. Special tokens in a text are treated as plain text."""
    suffix = _ids_to_bytes([] if end_id is None else [end_id])
    return [ids + suffix for ids in _get_encoder(definition)(texts)]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Callable[[Sequence[str]], Iterable[bytes]]:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = _Encoder(Tokenizer.from_str(definition))
    return (
        encoder.by_words
        if encoder.by_words([_PROBE_TEXT]) == [encoder.whole(_PROBE_TEXT)]
        else partial(map, encoder.whole)
    )


class _Encoder:
    """A tokenizer wrapper that caches token ids per word.

    This works because most vocabularies never merge across the space before a word or from a letter into punctuation.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._words = _BoundedCache(self._word, _MAX_CACHED_WORDS)
        self._fragments = _BoundedCache(self.whole, _MAX_CACHED_FRAGMENTS)
        # Map the space and each letter to its pre-tokenized form, so alphabetic words can go directly to the model.
        letter_pieces = {letter: self._pieces(f"a{letter}a") for letter in _LETTERS}
        self._spelling = {
            ord(letter): pieces[0][1:-1]
            for letter, pieces in letter_pieces.items()
            if len(pieces) == 1
        }
        letters = "".join(map(chr, self._spelling))
        self._spelling[ord(" ")] = "".join(self._pieces(" a")).removesuffix("a")
        has_added_words = any(
            not token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._leading_letters = re.compile(
            "(?!)" if has_added_words else rf" [a{letters}]++(?=[.,:;!?\n]|\Z)"
        )

    def whole(self, text: str) -> bytes:
        return _ids_to_bytes(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    def by_words(self, texts: Sequence[str]) -> list[bytes]:
        encoded = [text.encode() for text in texts]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        text_offsets = sizes_to_offsets(list(map(len, encoded)))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE.take(
            data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(
            list(map(self._words.__getitem__, distinct_words)), pa.binary()
        ).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(boundaries, text_offsets), ids),
            b"",
        ).to_pylist()

    def _word(self, word: str) -> bytes:
        prefix_match = self._leading_letters.match(word)
        if not prefix_match:
            return self.whole(word)
        if suffix := word[prefix_match.end() :]:
            return self._words[prefix_match[0]] + self._fragments[suffix]
        return _ids_to_bytes(
            [token.id for token in self._model.tokenize(word.translate(self._spelling))]
        )

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


class _BoundedCache(dict[str, bytes]):
    """A size-limited cache that memoizes an encoding function for short texts."""

    def __init__(self, encode: Callable[[str], bytes], capacity: int):
        self._function, self._capacity = encode, capacity

    def __missing__(self, text: str) -> bytes:
        ids = self._function(text)
        if len(self) >= self._capacity:
            # Frequent texts tend to be cached first, so evict the newest half.
            for _ in range(self._capacity // 2):
                self.popitem()
        if len(text) <= _MAX_CACHED_TEXT_LENGTH:
            self[text] = ids
        return ids


def _ids_to_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()
