"""The rules of a word-level BPE vocabulary, applied to many words at once inside a task."""

import heapq
import json
import os
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer, pre_tokenizers

from stridelake.llm.arrays import as_lists, lengths_to_bounds, concat_ranges, utf8_bytes
from stridelake.llm.words import Words

_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Latin, Cyrillic, dashes, quotes and common ideographs: NFC leaves these alone, and Arrow gives
# them the same class and lower case as the tokenizers library. Other words go through that library.
_NORMALISATION_STABLE_PATTERN = r"^[!-~\x{a1}-\x{12f}\x{131}-\x{24f}\x{400}-\x{45f}\x{2010}-\x{2027}\x{4e00}-\x{9fa5}]+$"
# Merging in step takes one pass per merge, so longer words are merged one by one with a heap.
_LONG_WORD_BYTES = 64


def resolve_tokenizer_path(path: str | Path | None, default: str) -> Path:
    """The given file, or else the one named ``default`` in the folder ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default))


class Vocabulary:
    """A ``tokenizers`` file for BPE with word ends that lower-cases and drops white space.

    No rule of such a file reaches across white space, so the ids of a text are those of its words.
    The default is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names. The file is
    read once, where the job is submitted, and its tables travel with the tasks.
    """

    def __init__(self, path: str | Path | None = None):
        source = resolve_tokenizer_path(path, "word_bpe_49k.json")
        spec = json.loads(source.read_text("utf-8"))
        model = spec["model"]
        normaliser = spec["normalizer"] or {}
        word_end = model.get("end_of_word_suffix")
        if (
            not word_end
            or normaliser.get("normalizers") != _NORMALISERS
            or spec["decoder"]
        ):
            raise ValueError(
                f"{source} is not a lower-casing BPE vocabulary with word ends"
            )

        self._normaliser = Tokenizer.from_file(str(source)).normalizer
        self._pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._splitter = pre_tokenizers.Split(
            Regex(self._pattern), "removed", invert=True
        )
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }

        ids = model["vocab"] | self._special
        self._tokens = pa.array(sorted(ids, key=ids.get))
        self._inner_ids = np.array([ids[char] for char in byte_alphabet()])
        self._final_ids = np.array([ids[char + word_end] for char in byte_alphabet()])
        self._pairs = pd.Index(
            [ids[left] * len(ids) + ids[right] for left, right in model["merges"]]
        )
        self._merged = np.array([ids[left + right] for left, right in model["merges"]])

    def encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of each word: normalised, split at punctuation and digits, and merged."""
        pieces = Words.of(self._spaced(words))
        return pieces.expand(self._merge(pieces.vocabulary))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The tokens of each list joined by spaces. Null and unknown ids are skipped."""
        values = ids.flatten().fill_null(-1).to_numpy()
        bounds = lengths_to_bounds(ids.value_lengths().to_numpy())
        known = (values >= 0) & (values < len(self._tokens))
        tokens = as_lists(
            self._tokens.take(values[known]), lengths_to_bounds(known)[bounds]
        )
        return pc.binary_join(tokens, " ")

    def _spaced(self, words: pa.StringArray) -> pa.StringArray:
        """Each word in normal form, with a space wherever merges must stop."""
        spaced = pc.utf8_lower(words)
        mixed = pc.invert(pc.utf8_is_alpha(spaced))
        split = pc.replace_substring_regex(spaced.filter(mixed), self._pattern, r"\0 ")
        spaced = pc.replace_with_mask(spaced, mixed, split)

        unusual = pc.invert(
            pc.match_substring_regex(words, _NORMALISATION_STABLE_PATTERN)
        )
        for token in self._special:
            unusual = pc.or_(unusual, pc.match_substring(words, token))
        redone = [
            self._spaced_by_library(word) for word in words.filter(unusual).to_pylist()
        ]
        return pc.replace_with_mask(spaced, unusual, pa.array(redone, pa.string()))

    def _spaced_by_library(self, word: str) -> str:
        special = "|".join(map(re.escape, self._special))
        pieces = []
        for part in re.split(f"({special})", word) if special else [word]:
            if part in self._special:
                pieces.append(part)
            else:
                found = self._splitter.pre_tokenize_str(
                    self._normaliser.normalize_str(part)
                )
                pieces.extend(piece for piece, _ in found)
        return " ".join(pieces)

    def _merge(self, pieces: pa.StringArray) -> pa.ListArray:
        """Start from one id per byte. A merge keeps its left place and blanks the right with -1."""
        data, bounds = utf8_bytes(pieces)
        starts, ends = bounds[:-1], bounds[1:]
        ids = self._inner_ids[data]
        ids[ends - 1] = self._final_ids[data[ends - 1]]

        short = ends - starts <= _LONG_WORD_BYTES
        self._merge_in_step(ids, starts[short], (ends - starts)[short])
        for start, end in zip(starts[~short], ends[~short]):
            self._merge_by_heap(ids[start:end])
        for token, token_id in self._special.items():
            if (place := pc.index(pieces, token).as_py()) >= 0:
                ids[starts[place] : ends[place]] = -1
                ids[starts[place]] = token_id
        return as_lists(
            ids[ids >= 0].astype(np.int32), lengths_to_bounds(ids >= 0)[bounds]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair among the merges; their number for a pair that never merges."""
        found = self._pairs.get_indexer(left * len(self._tokens) + right)
        return np.where(found < 0, len(self._merged), found)

    def _merge_in_step(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """In each pass every unfinished word makes its best merge, the leftmost among equals.

        The last id of a word carries the word end and so starts no merge, whatever follows it.
        """
        live = concat_ranges(starts, lengths)
        rank = self._ranks(ids[live], ids[np.roll(live, -1)])
        while len(live):
            best = np.minimum.reduceat(
                rank << 32 | np.arange(len(live)), lengths_to_bounds(lengths)[:-1]
            )
            merges = best >> 32 < len(self._merged)
            at = best[merges] & 0xFFFFFFFF
            merged = self._merged[rank[at]]
            ids[live[at]] = merged
            rank[at - 1] = self._ranks(ids[live[at - 1]], merged)
            rank[at] = self._ranks(merged, ids[live[(at + 2) % len(live)]])
            ids[live[at + 1]] = -1

            stays = np.repeat(merges, lengths)
            stays[at + 1] = False
            live = live[stays]
            rank = rank[stays]
            lengths = lengths[merges] - 1

    def _merge_by_heap(self, ids: np.ndarray) -> None:
        before = list(range(-1, len(ids)))
        after = list(range(1, len(ids) + 1))
        offers: list[tuple[int, int, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(ids):
                pair = int(ids[left]), int(ids[after[left]])
                if (key := pair[0] * len(self._tokens) + pair[1]) in self._pairs:
                    heapq.heappush(offers, (self._pairs.get_loc(key), left, *pair))

        for place in range(len(ids)):
            offer(place)
        while offers:
            rank, left, left_id, right_id = heapq.heappop(offers)
            right = after[left]
            if ids[left] == left_id and ids[right] == right_id:
                ids[left], ids[right] = self._merged[rank], -1
                after[left], before[after[right]] = after[right], left
                offer(before[left])
                offer(left)


def byte_alphabet() -> list[str]:
    """The character that spells each byte: itself if it is visible, else the next from U+0100."""
    hidden = [byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()]
    return [
        chr(256 + hidden.index(byte) if byte in hidden else byte) for byte in range(256)
    ]
