"""Split batches of text on ASCII whitespace and hash the resulting words and shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stridelake.llm.arrays import as_lists, lengths_to_bounds, flat, concat_ranges

# 2^64 divided by the golden ratio, the standard multiplier for 64-bit Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` index ``vocabulary`` and ``bounds`` delimit each text.

    Expensive operations run once per vocabulary entry and are reused for every occurrence.
    """

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into dictionary-encoded words. The texts must not be null."""
        token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        bounds = lengths_to_bounds(is_word)[token_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes
        ]

    def expand(self, lists: pa.ListArray) -> pa.ListArray:
        """Given one list per vocabulary entry, concatenate the lists for each text's words."""
        values, bounds = flat(lists)
        lengths = np.diff(bounds)[self.codes]
        return as_lists(
            values[concat_ranges(bounds[self.codes], lengths)],
            lengths_to_bounds(lengths)[self.bounds],
        )


def lowercase_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text bounds after lowercasing ASCII letters."""
    words = Words.of(pc.ascii_lower(texts))
    return words.hashes(), words.bounds


def shingle_hashes(
    words: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each row's ``width``-word shingles, in order, and their row bounds.

    A row with fewer than ``width`` words produces a single shingle, and an empty row produces none.
    """
    lengths = np.diff(bounds)
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.insert(words.astype(np.uint64), np.repeat(bounds[1:], pad_lengths), 0)
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    counts = np.maximum(lengths + pad_lengths - width + 1, 0)
    return hashes[
        concat_ranges(lengths_to_bounds(lengths + pad_lengths)[:-1], counts)
    ], lengths_to_bounds(counts)


def permutation_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each defining a permutation of the 64-bit hashes."""
    multipliers = [
        xxhash.xxh3_64_intdigest(b"permutation", seed=seed) | 1 for seed in range(count)
    ]
    return np.array(multipliers, np.uint64)
