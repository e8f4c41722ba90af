"""Tests for byte-level BPE against tiktoken, and round-trip tests for bit-packed token files."""

import base64
import hashlib
import io
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_documents_dir,
    make_documents_df,
    read_table_rows,
)
from tripatlas.llm import queries
from tripatlas.llm.bit_packing import (
    PackedReader,
    PackedWriter,
    bits_needed,
    pack_bits,
    unpack_bits,
)
from tripatlas.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteVocabulary,
    decode_documents,
    encode_documents,
)
from tripatlas.llm.token_files import (
    read_document,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tripatlas.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    encode_texts,
    read_tokenizer_json,
    vocabulary_path,
)

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0　.,!?:'aAsSéİΣ́ǅ19日😀",
    "  ",
    " the",
    "'ll",
    "ing",
    "<|endoftext|>",
]
tricky_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(max_codepoint=0x52F), max_size=25
).map("".join)


@cache
def by_tiktoken():
    lines = map(
        bytes.split, Path(vocabulary_path(RANKS_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@cache
def library(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.from_ranks(vocabulary_path(RANKS_FILE))


@pytest.fixture(
    scope="module",
    params=["byte_bpe_50k.json", "word_bpe_49k.json", "with a prefix space"],
)
def definition(request):
    if request.param.endswith(".json"):
        return read_tokenizer_json(vocabulary_path(request.param))
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    return tokenizer.to_str()


@given(text=tricky_texts)
@settings(max_examples=400, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(definition, text):
    assert (
        np.frombuffer(encode_texts(definition, [text])[0], TOKEN_ID_DTYPE).tolist()
        == library(definition)(text).ids
    )


@given(texts=st.lists(tricky_texts, max_size=3))
@settings(max_examples=300, deadline=None)
def test_encoding_round_trips_and_matches_reference_ids_and_offsets(vocabulary, texts):
    ids = vocabulary.encode(texts)
    assert ids.to_pylist() == [by_tiktoken()(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]
    for text, starts, ends in zip(
        texts,
        *(offsets.to_pylist() for offsets in vocabulary.offsets(ids)),
        strict=True,
    ):
        assert (
            list(zip(starts, ends, strict=True))
            == library(vocabulary.definition)(text).offsets
        )


def test_digests_match_reference_on_real_and_edge_case_documents(
    spark, tiny_dir, tmp_path
):
    rows = read_table_rows(tiny_dir) + EDGE_CASE_ROWS
    expected = []
    for doc_id, text in rows:
        ids = by_tiktoken()(text := text or "")
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests, len(text)))
    assert_rows(
        queries.encode_and_decode(spark, write_documents_dir(spark, tmp_path, rows)),
        expected,
    )


def test_decode_handles_truncated_utf8_and_unknown_ids(spark, vocabulary):
    ids = by_tiktoken()("a𓀀")
    rows = [
        (1, ids),
        (2, ids[:-1]),
        (3, []),
        (None, None),
        (5, [0, -1]),
        (6, [10**10]),
        (7, [None]),
    ]
    assert_rows(
        decode_documents(
            spark.createDataFrame(rows, "doc_id bigint, ids array<bigint>"), vocabulary
        ),
        [
            (1, "a𓀀".encode(), "a𓀀"),
            (2, "a𓀀".encode()[:-1], "a�"),
            (3, b"", ""),
            (None, b"", ""),
        ]
        + [(doc_id, None, None) for doc_id in (5, 6, 7)],
    )
    assert encode_documents(make_documents_df(spark, []), vocabulary).collect() == []


@pytest.mark.parametrize("width", range(1, 33))
def test_bits_are_packed_lsb_first_without_padding(width):
    for count in (0, 1, 8, 29):
        ids = (
            np.random.default_rng(width)
            .integers(1 << width, size=count)
            .astype(TOKEN_ID_DTYPE)
        )
        ids[-1:] = (1 << width) - 1
        expected_bits = sum(
            int(token_id) << position * width for position, token_id in enumerate(ids)
        )
        assert pack_bits(ids, width) == expected_bits.to_bytes(
            (count * width + 7) // 8, "little"
        )
        assert unpack_bits(pack_bits(ids, width), width, count).tolist() == ids.tolist()


def test_bit_width_is_minimal_and_overflow_raises():
    assert [bits_needed(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8], TOKEN_ID_DTYPE), 3)


def test_reader_reads_only_overlapping_blocks_and_detects_corruption():
    ids = np.arange(100, dtype=TOKEN_ID_DTYPE)
    stream = io.BytesIO()
    writer = PackedWriter(stream, width=7, block_ids=11)
    writer.append(pa.array([None, 5]), [ids[:3].tobytes(), ids[3:].tobytes()])
    writer.finish()
    reader = PackedReader(io.BytesIO(b"\xff" + stream.getvalue()[1:]))
    assert (reader.doc_ids.to_pylist(), reader.bounds.tolist()) == (
        [None, 5],
        [0, 3, 100],
    )
    for start, stop in ((11, 22), (12, 12), (21, 100), (99, 100)):
        assert reader.read(start, stop).tolist() == list(range(start, stop))
    with pytest.raises(ValueError, match="block 0 is damaged"):
        reader.read(10, 12)
    with pytest.raises(ValueError, match="not a complete file"):
        PackedReader(io.BytesIO(stream.getvalue()[:-1]))


def test_exported_token_ids_are_contiguous_and_ordered_by_doc_id(
    spark, tiny_dir, tmp_path
):
    rows = read_table_rows(tiny_dir) + EDGE_CASE_ROWS
    encode = library(read_tokenizer_json(vocabulary_path("byte_bpe_50k.json")))
    exported_df = queries.export_token_ids(
        spark, write_documents_dir(spark, tmp_path, rows)
    )
    encoded_docs = [
        (doc_id, np.array([*encode(text).ids, 2], TOKEN_ID_DTYPE))
        for doc_id, text in rows
    ]
    assert_rows(
        exported_df.drop("start"),
        [(doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded_docs],
    )
    doc_ids, starts, token_counts, _ = zip(
        *sorted(exported_df.collect(), key=lambda row: row.start), strict=True
    )
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert list(starts) == [0, *np.cumsum(token_counts)[:-1]]


def test_reads_ignore_orphan_files_and_support_lookup_by_doc_id(spark, tmp_path):
    path = tmp_path / "token files"
    tokenizer_path = vocabulary_path("byte_bpe_50k.json")
    write_token_files(
        make_documents_df(spark, [(None, "x"), (3, "Hello"), (9, "a b")]),
        str(path),
        tokenizer_path,
        end_id=70_000,
    )
    (shard,) = read_manifest(spark, str(path)).collect()
    (path / "part-000000-lost.bits").write_bytes(b"half a file")
    assert PackedReader(io.BytesIO((path / shard.file).read_bytes())).width == 17
    assert read_token_files(spark, str(path)).count() == 3
    assert_rows(
        read_document(spark, str(path), 3),
        [(3, 2, 2, np.array([15496, 70_000], TOKEN_ID_DTYPE).tobytes())],
    )
    assert read_document(spark, str(path), 4).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, []), str(path), tokenizer_path, end_id=2
        )


def test_empty_input_exports_no_tokens(spark, tmp_path):
    assert (
        queries.export_token_ids(
            spark, write_documents_dir(spark, tmp_path, [])
        ).collect()
        == []
    )
