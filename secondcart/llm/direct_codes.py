"""The token shard format: directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Token ids are encoded as their frequency rank within the shard, so common tokens get small values.
Level 0 stores the lowest bits of every rank. A continuation bitmap flags the ranks that need more
bits, level 1 stores their next bits, and so on. A value's index in the next level is the number of
set bits before its own, which a rank directory provides in constant time. Reading one token
therefore takes a few lookups, without decoding its neighbours.

A file contains ``MAGIC``, a ``ShardHeader``, the following little-endian arrays padded to 8 bytes,
and a trailing line feed:

- ``documents`` int64 document ids, and their validity (non-null) bitmap
- ``documents + 1`` int64 offsets: the start of each document and the end of the last one
- ``vocabulary`` uint32 token ids, ordered by rank
- for each of ``LEVEL_BITS``: the chunks, the continuation bitmap, and the rank directory, which has
  one uint32 per 512-bit block of the bitmap holding the number of set bits before that block
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np

MAGIC = b"TOKDAC01"
HEADER = "<8s4q"
HEADER_BYTES = struct.calcsize(HEADER)
LEVEL_BITS = (8, 4, 4, 8, 8)

_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8


class ShardHeader(NamedTuple):
    """A shard's sequence number, document count, token count and vocabulary size."""

    sequence: int
    documents: int
    tokens: int
    vocabulary: int

    @classmethod
    def of(cls, content: bytes | memoryview | np.ndarray) -> ShardHeader:
        """Parse the header from the start of a shard."""
        if bytes(content[: len(MAGIC)]) != MAGIC:
            raise ValueError("not a token shard")
        return cls(*struct.unpack_from(HEADER, content)[1:])


def pack_shard(
    sequence: int, documents: Sequence[tuple[int | None, np.ndarray]]
) -> bytes:
    """Encode one or more ``(doc_id, token_ids)`` pairs as a shard, without the trailing line feed."""
    doc_ids, token_arrays = zip(*documents)
    frequencies = np.zeros(
        int(max(token_ids.max(initial=0) for token_ids in token_arrays)) + 1, np.int64
    )
    for token_ids in token_arrays:
        np.add.at(frequencies, token_ids, 1)
    vocabulary = np.argsort(-frequencies, kind="stable")[
        : np.count_nonzero(frequencies)
    ]
    rank_by_id = np.zeros(
        len(frequencies), np.uint16 if len(vocabulary) <= 2**16 else np.uint32
    )
    rank_by_id[vocabulary] = np.arange(len(vocabulary))
    values = np.concatenate([rank_by_id[token_ids] for token_ids in token_arrays])
    header = struct.pack(
        HEADER, MAGIC, sequence, len(doc_ids), len(values), len(vocabulary)
    )
    arrays = [
        np.array([doc_id or 0 for doc_id in doc_ids], "<i8"),
        np.packbits(
            np.array([doc_id is not None for doc_id in doc_ids]), bitorder="little"
        ),
        np.cumsum([0, *map(len, token_arrays)], dtype="<i8"),
        vocabulary.astype("<u4"),
    ]
    for bits in LEVEL_BITS:
        chunks = values.astype(np.uint8) & (2**bits - 1)
        if bits == 4:
            chunks = np.pad(chunks, (0, len(chunks) % 2))
            chunks = chunks[::2] | chunks[1::2] << 4
        has_more_bits = values >= 2**bits
        bitmap = np.packbits(has_more_bits, bitorder="little")
        bitmap = np.pad(
            bitmap, (0, _count_blocks(len(values)) * _BLOCK_BYTES - len(bitmap))
        )
        popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_BYTES).sum(axis=1)
        arrays += [chunks, bitmap, (np.cumsum(popcounts) - popcounts).astype("<u4")]
        values = values[has_more_bits] >> bits
    return b"".join(
        [header, *(buffer for a in arrays for buffer in (a.data, bytes(-a.nbytes % 8)))]
    )


def _count_blocks(size: int) -> int:
    return size // _BLOCK_BITS + 1


@dataclass(frozen=True)
class _Level:
    bits: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def rank(self, position: int) -> int:
        """Count the continuation bits set before ``position``."""
        block, bit = divmod(position, _BLOCK_BITS)
        block_bytes = self.bitmap[
            block * _BLOCK_BYTES : (block + 1) * _BLOCK_BYTES
        ].tobytes()
        prefix_bits = int.from_bytes(block_bytes, "little") & ((1 << bit) - 1)
        return int(self.directory[block]) + prefix_bits.bit_count()

    def read(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a range's chunks and the relative indices of its set continuation bits."""
        if self.bits == 8:
            chunks = self.chunks[start:stop]
        else:
            packed = self.chunks[start // 2 : (stop + 1) // 2]
            chunks = np.stack([packed & 15, packed >> 4], axis=1).ravel()[start % 2 :][
                : stop - start
            ]
        flags = np.unpackbits(
            self.bitmap[start // 8 : (stop + 7) // 8], bitorder="little"
        )
        return chunks.astype("<u4"), np.flatnonzero(
            flags[start % 8 :][: stop - start].view(bool)
        )


class TokenShard:
    """Random-access reader for one token shard, backed by bytes or a memory-mapped file."""

    def __init__(self, content: bytes | memoryview | np.ndarray):
        self.header, offset = ShardHeader.of(content), HEADER_BYTES

        def read_array(dtype: str, count: int) -> np.ndarray:
            nonlocal offset
            array = np.frombuffer(content, dtype, count, offset)
            offset += array.nbytes + -array.nbytes % 8
            return array

        num_docs = self.header.documents
        doc_ids, validity_bitmap = read_array("<i8", num_docs), read_array(
            "u1", (num_docs + 7) // 8
        )
        is_null = np.unpackbits(validity_bitmap, count=num_docs, bitorder="little") == 0
        self.doc_ids = np.ma.masked_array(doc_ids, is_null)
        self.bounds = read_array("<i8", num_docs + 1)
        self._vocabulary = read_array("<u4", self.header.vocabulary)
        self._levels, size = [], self.header.tokens
        for bits in LEVEL_BITS:
            chunks, num_blocks = read_array(
                "u1", (size * bits + 7) // 8
            ), _count_blocks(size)
            level = _Level(
                bits,
                chunks,
                read_array("u1", num_blocks * _BLOCK_BYTES),
                read_array("<u4", num_blocks),
            )
            self._levels.append(level)
            size = level.rank(size)

    @classmethod
    def open(cls, path: str | Path) -> TokenShard:
        """Memory-map a local shard file, for example in a training job's data loader."""
        return cls(np.memmap(path, np.uint8, mode="r"))

    def __len__(self) -> int:
        return self.header.tokens

    def token(self, position: int) -> int:
        """Return the token id at ``position``."""
        return int(self.tokens(position, position + 1)[0])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)`` as a little-endian uint32 array."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(
                f"tokens {start} to {stop} are not among the {len(self)} of the shard"
            )
        return self._vocabulary[self._ranks(0, int(start), int(stop))]

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the zero-based ``index`` in this shard."""
        return self.tokens(self.bounds[index], self.bounds[index + 1])

    def _ranks(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        ranks, continued_indices = level.read(start, stop)
        if len(continued_indices):
            next_start = level.rank(start)
            high_bits = self._ranks(
                depth + 1, next_start, next_start + len(continued_indices)
            )
            ranks[continued_indices] |= high_bits << level.bits
        return ranks
