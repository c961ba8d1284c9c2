"""Task-local collections of compressed bitmaps, each storing only its nonzero 64-bit words."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stridelake.llm.arrays import pack_binary, row_numbers, unpack_binary

# Spark column type for a bitmap: the 32-bit word indices and the words, both little-endian.
BITMAP_SCHEMA = "struct<places: binary, words: binary>"


@dataclass(frozen=True)
class Bitmaps:
    """Sparse bitmaps whose ``words`` are sorted by ``keys``: ``bitmap_id << 32 | word_index``."""

    keys: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, bitmap_ids: np.ndarray, bits: np.ndarray) -> Self:
        """Build bitmaps from paired bitmap IDs and bit positions. Positions must be below 2^38."""
        return cls._merged(
            bitmap_ids << 32 | bits >> 6, np.uint64(1) << (bits & 63).view(np.uint64)
        )

    @classmethod
    def union(cls, parts: Sequence[Self]) -> Self:
        """Merge bitmaps with the same ID using bitwise OR."""
        keys, words = zip(*((part.keys, part.words) for part in parts))
        return cls._merged(np.concatenate(keys), np.concatenate(words))

    @classmethod
    def from_arrow(cls, column: pa.ChunkedArray) -> Self:
        """Deserialize a :data:`BITMAP_SCHEMA` column, using row indices as bitmap IDs."""
        word_idx, bounds = unpack_binary(pc.struct_field(column, "places"), "<u4")
        words, _ = unpack_binary(pc.struct_field(column, "words"), "<u8")
        return cls(row_numbers(bounds) << 32 | word_idx, words)

    def to_arrow(self, bitmap_ids: np.ndarray) -> pa.StructArray:
        """Serialize one :data:`BITMAP_SCHEMA` value per ID.

        ``bitmap_ids`` must be in ascending order and include every non-empty bitmap.
        """
        bounds = np.append(np.searchsorted(self.keys, bitmap_ids << 32), len(self.keys))
        fields = pack_binary(self.keys.astype("<u4"), bounds), pack_binary(
            self.words.astype("<u8"), bounds
        )
        return pa.StructArray.from_arrays(fields, ["places", "words"])

    def numbers(self) -> np.ndarray:
        """Return the IDs of the non-empty bitmaps."""
        return np.unique(self.keys >> 32)

    def members(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bitmap ID and position of every set bit. Inverse of :meth:`of`."""
        word_bytes = self.words.astype("<u8").view(np.uint8)
        nonzero_idx = np.flatnonzero(word_bytes)
        set_bits = np.flatnonzero(
            np.unpackbits(word_bytes[nonzero_idx], bitorder="little")
        )
        bit_offsets = nonzero_idx[set_bits >> 3] << 3 | set_bits & 7
        keys = self.keys[bit_offsets >> 6]
        return keys >> 32, (keys & 0xFFFFFFFF) << 6 | bit_offsets & 63

    @classmethod
    def _merged(cls, keys: np.ndarray, words: np.ndarray) -> Self:
        order = keys.argsort(kind="stable")
        key_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        return cls(
            keys[order[key_starts]], np.bitwise_or.reduceat(words[order], key_starts)
        )
