"""File format for token ids based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Ids are ranked by frequency within the file, and each rank is split into 8-bit chunks, least significant first.
Level ``k`` stores chunk ``k`` of every token that has one. A continuation bitmap flags tokens with more chunks,
and a rank directory stores the number of set bits before every 512th bit. The number of set bits before a token
is its index in the next level, so random access takes a few small reads and decodes no adjacent tokens.

All numbers are little-endian, and the sections are contiguous with no padding:

    header      magic; document count, distinct id count and the lengths of four levels (64 bits each)
    doc_ids     int64 per document
    has_id      one byte per document, 0 where its id is null
    bounds      int64 token start offset per document, plus the final end offset
    symbols     uint32 per distinct id, most frequent first
    per level   chunks (one byte each); then, unless it is the last level in use, bitmap and directory (int64)
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from stockloom.llm.kernels.arrays import lengths_to_offsets

_MAGIC = b"DACTOK01"
_HEADER = struct.Struct("<8s6q")
_MAX_LEVELS = 4
_RANK_STEP = 512


def encode_file(doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray) -> bytes:
    """Serialize a batch of tokenized documents into the bytes of a token file."""
    counts = np.bincount(token_ids)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    ranks = np.zeros(len(counts), np.uint32)
    ranks[symbols] = np.arange(len(symbols))
    sections = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_valid().to_numpy(zero_copy_only=False),
        offsets.astype("<i8"),
        symbols.astype("<u4"),
    ]
    remaining, level_lengths = ranks[token_ids], []
    while len(remaining):
        level_lengths.append(len(remaining))
        sections.append(remaining.astype(np.uint8))
        has_next_chunk = remaining > 0xFF
        remaining = remaining[has_next_chunk] >> 8
        if len(remaining):
            bitmap = np.packbits(has_next_chunk, bitorder="little")
            directory = lengths_to_offsets(np.bitwise_count(bitmap))[
                : -1 : _RANK_STEP // 8
            ]
            sections += [bitmap, directory.astype("<i8")]
    header = _HEADER.pack(
        _MAGIC,
        len(doc_ids),
        len(symbols),
        *level_lengths,
        *[0] * (_MAX_LEVELS - len(level_lengths)),
    )
    return b"".join([header, *(section.tobytes() for section in sections)])


class TokenFile:
    """Random-access reader for a file of directly addressable codes. Only the header is read eagerly."""

    def __init__(self, source: pa.NativeFile) -> None:
        header = source.read_at(_HEADER.size, 0)
        if len(header) < _HEADER.size or not header.startswith(_MAGIC):
            raise ValueError("not a file of directly addressable codes")
        _, n_documents, n_symbols, *level_lengths = _HEADER.unpack(header)
        self._source = source
        self._levels = np.count_nonzero(level_lengths)
        self.n_tokens = level_lengths[0]
        section_specs = {
            "doc_ids": ("<i8", n_documents),
            "has_id": ("?", n_documents),
            "bounds": ("<i8", n_documents + 1),
            "symbols": ("<u4", n_symbols),
        }
        for level, length in enumerate(level_lengths[: self._levels]):
            section_specs[f"chunks{level}"] = ("u1", length)
            if level + 1 < self._levels:
                section_specs[f"bitmap{level}"] = ("u1", -(-length // 8))
                section_specs[f"directory{level}"] = ("<i8", -(-length // _RANK_STEP))
        self._sections, offset = {}, _HEADER.size
        for name, (dtype, count) in section_specs.items():
            self._sections[name] = (offset, np.dtype(dtype), count)
            offset += np.dtype(dtype).itemsize * count
        if offset != source.size():
            raise ValueError(
                f"the file has {source.size()} bytes, but its header describes {offset}"
            )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Read the document ids and their token offsets."""
        return pa.array(self._read("doc_ids"), mask=~self._read("has_id")), self._read(
            "bounds"
        )

    def token(self, position: int) -> int:
        """Read the token id at ``position``."""
        if not 0 <= position < self.n_tokens:
            raise IndexError(
                f"position {position} is outside the file's {self.n_tokens} tokens"
            )
        rank = 0
        for level in range(self._levels):
            rank |= int(self._read(f"chunks{level}", position, 1)[0]) << 8 * level
            if level + 1 == self._levels:
                break
            block, bit = divmod(position, _RANK_STEP)
            bitmap = int.from_bytes(
                self._read(f"bitmap{level}", block * _RANK_STEP // 8, bit // 8 + 1),
                "little",
            )
            if not bitmap >> bit & 1:
                break
            position = (
                int(self._read(f"directory{level}", block, 1)[0])
                + (bitmap & (1 << bit) - 1).bit_count()
            )
        return int(self._read("symbols", rank, 1)[0])

    def tokens(self) -> np.ndarray:
        """Read all token ids in order."""
        ranks = np.zeros(0, np.uint32)
        for level in reversed(range(self._levels)):
            high_bits = ranks
            ranks = self._read(f"chunks{level}").astype(np.uint32)
            if len(high_bits):
                has_next_chunk = np.unpackbits(
                    self._read(f"bitmap{level}"), count=len(ranks), bitorder="little"
                )
                ranks[np.flatnonzero(has_next_chunk)] |= high_bits << 8
        return self._read("symbols")[ranks]

    def _read(
        self, section: str, start: int = 0, count: int | None = None
    ) -> np.ndarray:
        section_offset, dtype, length = self._sections[section]
        n_bytes = (length if count is None else count) * dtype.itemsize
        return np.frombuffer(
            self._source.read_at(n_bytes, section_offset + start * dtype.itemsize),
            dtype,
        )
