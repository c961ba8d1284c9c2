"""Encode texts with two tokenizers within a task, and group the tokens at shared boundaries.

Neither tokenizer merges across a space that follows a non-whitespace character. Texts are therefore
split into words at those spaces, each word keeps its leading space, and all expensive work is done
once per distinct word.
"""

import json
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stridelake.llm.arrays import (
    as_lists,
    as_strings,
    lengths_to_bounds,
    flat,
    concat_ranges,
    row_numbers,
    utf8_bytes,
)
from stridelake.llm.vocabulary import byte_alphabet, resolve_tokenizer_path
from stridelake.llm.words import Words

_SPACE_MARKER = "▁"
_WORDS_PER_CALL = 256


class TokenGroups(NamedTuple):
    """Token ids ``a`` and ``b`` of each aligned group, with per-word offsets in ``bounds``."""

    a: pa.ListArray
    b: pa.ListArray
    bounds: np.ndarray

    def spelled(self) -> pa.StringArray:
        """Serialize each word's groups in the form ``a1,a2|b1;a3|b2,b3``."""
        id_strings = [
            pc.binary_join(ids.cast(pa.list_(pa.string())), ",")
            for ids in (self.a, self.b)
        ]
        return pc.binary_join(
            as_lists(pc.binary_join_element_wise(*id_strings, "|"), self.bounds), ";"
        )

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return aligned id pairs packed as ``a << 32 | b``, their counts, and per-word offsets.

        Duplicate ids are pre-aggregated, because two tokenizers can stay misaligned over an entire
        run of one character, which then forms one very large group.
        """
        a_ids, a_counts, a_offsets = _count_ids_per_list(self.a)
        b_ids, b_counts, b_offsets = _count_ids_per_list(self.b)
        group_ids = row_numbers(a_offsets)
        fanout = np.diff(b_offsets)[group_ids]
        left = np.repeat(np.arange(len(a_ids)), fanout)
        right = concat_ranges(b_offsets[group_ids], fanout)
        offsets = lengths_to_bounds(fanout)[a_offsets[self.bounds]]
        return (
            a_ids[left] << 32 | b_ids[right],
            a_counts[left] * b_counts[right],
            offsets,
        )


class TokenizerPair:
    """A byte-level BPE tokenizer from ``tokenizers`` (A) and a SentencePiece model (B).

    The defaults are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``. Both
    are loaded on the driver and serialized with the tasks. Special-token strings are encoded as
    plain text.
    """

    def __init__(
        self, a_path: str | Path | None = None, b_path: str | Path | None = None
    ):
        spec = json.loads(
            resolve_tokenizer_path(a_path, "byte_bpe_50k.json").read_text("utf-8")
        )
        pre_tokenizer = spec["pre_tokenizer"] or {}
        if (
            spec["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer["use_regex"]
        ):
            raise ValueError(
                "A must be a byte-level vocabulary that splits words, unnormalised"
            )
        overrides = {
            "added_tokens": [],
            "truncation": None,
            "padding": None,
            "post_processor": None,
        }
        self._a = Tokenizer.from_str(json.dumps(spec | overrides))
        vocab = spec["model"]["vocab"]
        if not vocab.keys() >= set(byte_alphabet()):
            raise ValueError("A must have an entry for every byte")
        self._a_sizes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._a_sizes[list(vocab.values())] = list(map(len, vocab))

        model_path = resolve_tokenizer_path(b_path, "piece_bpe_32k.model")
        self._b = SentencePieceProcessor(model_file=str(model_path))
        pieces = [
            self._bytes_of(piece_id) for piece_id in range(self._b.get_piece_size())
        ]
        if any(re.search(b"[^ ] ", piece) for piece in pieces):
            raise ValueError("no piece of B may reach into the next word")
        self._b_pieces = pa.array(pieces, pa.binary())

    def align(self, texts: pa.Array) -> tuple[Words, TokenGroups]:
        """Return the words of non-null ``texts`` and the aligned groups of each distinct word.

        A text that is empty, or does not round-trip through B byte for byte, yields no words.
        """
        words = _split_words_with_spaces(texts.cast(pa.string()))
        # Strip the leading space, since B adds its own.
        stripped = pc.utf8_slice_codeunits(words.vocabulary, 1).to_pylist()
        b_ids, offsets = flat(
            pa.array(self._b.encode(stripped, num_threads=1), pa.list_(pa.int64()))
        )
        decoded = pc.binary_join(as_lists(self._b_pieces.take(b_ids), offsets), b"")
        is_lossless = pc.equal(decoded, words.vocabulary.cast(pa.binary())).to_numpy(
            False
        )
        words = _filter_texts_by_vocabulary(words, is_lossless)
        b_ids = b_ids[np.repeat(is_lossless, np.diff(offsets))]

        data, word_offsets = utf8_bytes(words.vocabulary)
        a_ids = self._encode_a(data, word_offsets)
        a_ends = lengths_to_bounds(self._a_sizes[a_ids])
        b_ends = lengths_to_bounds(pc.binary_length(self._b_pieces).to_numpy()[b_ids])
        shared_ends, a_offsets, b_offsets = np.intersect1d(
            a_ends, b_ends, True, return_indices=True
        )
        offsets = np.searchsorted(shared_ends, word_offsets)
        return words, TokenGroups(
            as_lists(a_ids, a_offsets), as_lists(b_ids, b_offsets), offsets
        )

    def _encode_a(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode words with A into a flat id array, batching them unless their tokens may merge."""
        is_chunk_end = _may_follow_whitespace(data, offsets[1:])
        is_chunk_end[::-_WORDS_PER_CALL] = True
        chunks = as_strings(data, np.append(0, offsets[1:][is_chunk_end])).to_pylist()
        return flat(
            pa.array(
                [self._a.encode(chunk).ids for chunk in chunks], pa.list_(pa.int64())
            )
        )[0]

    def _bytes_of(self, piece_id: int) -> bytes:
        piece = self._b.id_to_piece(piece_id)
        if self._b.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace(_SPACE_MARKER, " ").encode()


def _split_words_with_spaces(texts: pa.StringArray) -> Words:
    prefixed = pc.if_else(
        pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
    )
    data, text_offsets = utf8_bytes(prefixed)
    space_positions = np.flatnonzero(data == ord(" "))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[space_positions] = ~_may_follow_whitespace(data, space_positions)
    # Keep a trailing space with the preceding word, since B cannot encode it on its own.
    is_word_start[text_offsets - 1] = False
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    encoded = as_strings(data, word_offsets).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )


def _may_follow_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Flag the positions that may be preceded by whitespace.

    In UTF-8, whitespace is a byte up to 0x20, or starts with 0xC2, 0xE1, 0xE2 or 0xE3.
    """
    prev1, prev2, prev3 = (data.take(positions - lag, mode="clip") for lag in (1, 2, 3))
    return (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))


def _filter_texts_by_vocabulary(words: Words, allowed: np.ndarray) -> Words:
    """Keep the ``allowed`` vocabulary entries, and empty any text containing a disallowed word."""
    lengths = np.diff(words.bounds)
    all_allowed = (
        np.diff(lengths_to_bounds(allowed[words.codes])[words.bounds]) == lengths
    )
    codes = lengths_to_bounds(allowed)[words.codes[np.repeat(all_allowed, lengths)]]
    return Words(
        words.vocabulary.filter(allowed),
        codes,
        lengths_to_bounds(lengths * all_allowed),
    )


def _count_ids_per_list(
    id_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ids of each list, their counts, and the list offsets."""
    ids, offsets = flat(id_lists)
    keys, counts = np.unique(row_numbers(offsets) << 32 | ids, return_counts=True)
    return (
        keys & 0xFFFFFFFF,
        counts,
        np.searchsorted(keys, np.arange(len(offsets)) << 32),
    )
