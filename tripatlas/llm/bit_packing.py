"""Bit-packed file format that stores token ids at the minimum bit width for their vocabulary.

All numbers are little-endian. The file layout is:

- data blocks of ``block_ids`` token ids (the last may be shorter), byte-aligned, least significant bit first;
- a block index with each block's end offset in bytes and its CRC-32;
- a document index with each document's id, a validity flag for that id, and its end offset in tokens;
- a fixed-size footer.
"""

import struct
import zlib
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from tripatlas.llm.tokenizing import TOKEN_ID_DTYPE

_MAGIC = b"BITPACK1"
# Magic bytes, bits per id, ids per block, block count, document count.
_FOOTER = struct.Struct("<8sIIQQ")
_BLOCK_DTYPE = np.dtype([("end", "<i8"), ("crc", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])


def bits_needed(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack ids into a bit stream using ``width`` bits (1 to 32) per id."""
    if len(ids) and int(ids.max()) >> width:
        raise ValueError(f"id {ids.max()} does not fit in {width} bits")
    # Eight ids fill exactly `width` bytes, so each of the eight lanes has a constant shift.
    lanes = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8).astype(np.uint64)
    packed = np.zeros((len(lanes), width), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        shifted = lanes[:, lane] << shift
        for byte in range((shift + width + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: (len(ids) * width + 7) // 8]


def unpack_bits(data: bytes, width: int, count: int) -> np.ndarray:
    """Unpack ``count`` ids from the output of ``pack_bits``."""
    n_groups = (count + 7) // 8
    padded = data.ljust((n_groups + 1) * width + 8, b"\0")
    ids = np.empty((n_groups, 8), TOKEN_ID_DTYPE)
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        ids[:, lane] = (
            np.ndarray(n_groups, "<u8", padded, first_byte, (width,)) >> shift
        ) & ((1 << width) - 1)
    return ids.ravel()[:count]


class PackedWriter:
    """Appends documents to a stream, buffering token ids until a block is full."""

    def __init__(self, stream: BinaryIO, width: int, block_ids: int = 1 << 16):
        self._stream = stream
        self._width = width
        self._block_ids = block_ids
        self._waiting = np.empty(0, TOKEN_ID_DTYPE)
        self._blocks: list[tuple[int, int]] = []
        self._documents = bytearray()
        self.n_documents = self.n_ids = 0

    def append(self, doc_ids: pa.Array, encoded: list[bytes]) -> None:
        documents = np.empty(len(encoded), _DOCUMENT_DTYPE)
        documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
        documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        documents["end"] = self.n_ids + np.cumsum(
            [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in encoded]
        )
        self._documents += documents.tobytes()
        ids = np.frombuffer(b"".join(encoded), TOKEN_ID_DTYPE)
        self.n_documents += len(encoded)
        self.n_ids += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        self._stream.write(np.array(self._blocks, _BLOCK_DTYPE).tobytes())
        self._stream.write(self._documents)
        self._stream.write(
            _FOOTER.pack(
                _MAGIC,
                self._width,
                self._block_ids,
                len(self._blocks),
                self.n_documents,
            )
        )

    def _write_block(self) -> None:
        block = pack_bits(self._waiting[: self._block_ids], self._width)
        self._waiting = self._waiting[self._block_ids :]
        self._stream.write(block)
        self._blocks.append((self._stream.tell(), zlib.crc32(block)))


class PackedReader:
    """Random-access reader. Document ``i`` has id ``doc_ids[i]`` and spans tokens ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_offset = stream.seek(0, 2) - _FOOTER.size
        footer = self._bytes(footer_offset, _FOOTER.size) if footer_offset >= 0 else b""
        if not footer.startswith(_MAGIC):
            raise ValueError("not a complete file of bit-packed ids")
        _, self.width, self._block_ids, n_blocks, n_documents = _FOOTER.unpack(footer)
        index_size = (
            n_blocks * _BLOCK_DTYPE.itemsize + n_documents * _DOCUMENT_DTYPE.itemsize
        )
        index_data = self._bytes(footer_offset - index_size, index_size)
        blocks = np.frombuffer(index_data, _BLOCK_DTYPE, n_blocks)
        documents = np.frombuffer(
            index_data, _DOCUMENT_DTYPE, n_documents, blocks.nbytes
        )
        self._block_offsets = [0, *blocks["end"].tolist()]
        self._checksums = blocks["crc"]
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.bounds = np.concatenate([[0], documents["end"]])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``, fetching only the blocks that contain them."""
        if start >= stop:
            return np.empty(0, TOKEN_ID_DTYPE)
        first_block = start // self._block_ids
        last_block = (stop - 1) // self._block_ids
        ids = np.concatenate(
            [self._block(number) for number in range(first_block, last_block + 1)]
        )
        return ids[
            start - first_block * self._block_ids : stop - first_block * self._block_ids
        ]

    def _block(self, number: int) -> np.ndarray:
        start, end = self._block_offsets[number : number + 2]
        data = self._bytes(start, end - start)
        if zlib.crc32(data) != self._checksums[number]:
            raise ValueError(f"block {number} is damaged")
        return unpack_bits(
            data,
            self.width,
            min(self._block_ids, int(self.bounds[-1]) - number * self._block_ids),
        )

    def _bytes(self, start: int, size: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(size)
