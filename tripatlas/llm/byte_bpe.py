"""Byte-level BPE encoding and decoding from a token rank file, using the ``tokenizers`` library.

The library merges characters, not bytes, so each byte is mapped to a printable character. Decoding maps the
characters back to bytes and concatenates them before interpreting them as UTF-8, since a token may contain only
part of a multi-byte character.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tripatlas.llm.batches import (
    SLICE_BYTES,
    Columns,
    split_by_budget,
    map_batches,
    map_texts,
    sizes_to_offsets,
)
from tripatlas.llm.documents import doc_id, select_texts
from tripatlas.llm.tokenizing import TOKEN_ID_DTYPE, encode_texts

# Pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace are merged separately.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Visible Latin-1 characters map to their own byte values. All other bytes map to code points starting at 256.
_INVISIBLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CHARACTER = {byte: 256 + index for index, byte in enumerate(_INVISIBLE)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level tokenizer without a normalizer, serialized as ``tokenizers`` JSON."""

    definition: str

    @classmethod
    def from_ranks(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a file with one base64 token and rank per line. The rank is both the token id and its merge priority.

        Two tokens can merge if their concatenation is also a token. A pre-token already in the vocabulary
        skips merging.
        """
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        ranks = {
            base64.b64decode(token)
            .decode("latin-1")
            .translate(_BYTE_TO_CHARACTER): int(rank)
            for token, rank in lines
        }
        merges = [
            (token[:split], token[split:])
            for token in sorted(ranks, key=ranks.get)
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(pattern), "removed", invert=True),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return cls(tokenizer.to_str())

    def encode(self, texts: list[str]) -> pa.ListArray:
        encoded = encode_texts(self.definition, texts)
        bounds = sizes_to_offsets(
            [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in encoded]
        )
        return pa.ListArray.from_arrays(
            bounds, np.frombuffer(b"".join(encoded), TOKEN_ID_DTYPE).astype(np.int32)
        )

    def offsets(self, ids: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return token start and end offsets in code points. Tokens that share a character each span all of it."""
        table = _build_token_table(self.definition)
        tokens = ids.values.to_numpy()
        bounds = ids.offsets.to_numpy()
        char_counts = table.characters_begun[tokens]
        char_offsets = sizes_to_offsets(char_counts)
        ends = (
            char_offsets[1:] - np.repeat(char_offsets[bounds[:-1]], np.diff(bounds))
        ).astype(np.int32)
        starts = ends - char_counts - table.continues_character[tokens]
        return pa.ListArray.from_arrays(bounds, starts), pa.ListArray.from_arrays(
            bounds, ends
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if it contains a null or out-of-vocabulary id."""
        token_bytes = _build_token_table(self.definition).spelling
        tokens = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(tokens, 0), pc.less(tokens, len(token_bytes))
        )
        parts = token_bytes.take(pc.if_else(in_range, tokens, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(
                sizes_to_offsets(ids.value_lengths().to_numpy()), parts
            ),
            b"",
        )


def encode_documents(
    docs: DataFrame, vocabulary: ByteVocabulary, *, decode: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids`` and their ``starts`` and ``ends`` in code points.

    If ``decode`` is set, the same task also converts the ids back to ``decoded`` bytes. Null or empty texts
    produce no tokens, texts are never truncated, and duplicate rows and null document ids are preserved. No
    shuffle is needed.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = vocabulary.encode(batch["text"].to_pylist())
        starts, ends = vocabulary.offsets(ids)
        columns = {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "starts": starts,
            "ends": ends,
        }
        return {**columns, "decoded": vocabulary.decode(ids)} if decode else columns

    schema = "doc_id bigint, ids array<int>, starts array<int>, ends array<int>"
    return map_texts(
        select_texts(docs),
        encode_batch,
        f"{schema}, decoded binary" if decode else schema,
    )


def decode_documents(encoded: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id``, the ``decoded`` bytes and their ``text``.

    A null ``ids`` array is treated as empty. If the ids start or end mid-character, the bytes are exact and the
    text contains U+FFFD. A null or unknown id in the array makes both outputs null.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, stop in split_by_budget(
                batch["ids"].value_lengths().to_numpy(), SLICE_BYTES
            ):
                yield {
                    "doc_id": batch["doc_id"][start:stop],
                    "decoded": vocabulary.decode(batch["ids"][start:stop]),
                }

    ids = encoded.select(
        doc_id(), coalesce(col("ids").cast("array<bigint>"), array()).alias("ids")
    )
    decoded = map_batches(ids, decode_batches, "doc_id bigint, decoded binary")
    return decoded.withColumn("text", make_valid_utf8(col("decoded").cast("string")))


@dataclass(frozen=True)
class _TokenTable:
    """Lookup by token id: the token's bytes, how many characters start in it, and whether it starts mid-character."""

    spelling: pa.BinaryArray
    characters_begun: np.ndarray
    continues_character: np.ndarray


@lru_cache(maxsize=1)
def _build_token_table(definition: str) -> _TokenTable:
    token_to_id = Tokenizer.from_str(definition).get_vocab()
    token_bytes: list[bytes | None] = [None] * (max(token_to_id.values()) + 1)
    char_counts, starts_mid_char = np.zeros((2, len(token_bytes)), np.int32)
    for token, token_id in token_to_id.items():
        token_bytes[token_id] = token.translate(_CHARACTER_TO_BYTE).encode("latin-1")
        is_continuation = [byte & 0xC0 == 0x80 for byte in token_bytes[token_id]]
        char_counts[token_id], starts_mid_char[token_id] = is_continuation.count(
            False
        ), any(is_continuation[:1])
    return _TokenTable(pa.array(token_bytes, pa.binary()), char_counts, starts_mid_char)
