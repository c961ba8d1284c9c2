"""Vectorized passage search steps: compact window generation, interval joins and verification.

A *span* is a fixed number of consecutive shingles, identified by its start position. Intervals of
spans run from ``first`` to ``last``, inclusive.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, substring
from pyspark.sql.types import StructType

from stridelake.llm.arrays import split_batches, pack_binary, row_numbers, unpack_binary
from stridelake.llm.words import (
    lowercase_word_hashes,
    permutation_multipliers,
    shingle_hashes,
)
from stridelake.operators.blocks import map_block_batches
from stridelake.schemas import LONG, struct_of

PASSAGES_SCHEMA = (
    "doc_id long, start_word long, end_word long,"
    " source_doc_id long, source_start_word long, similarity double"
)
# Size in bytes of each word hash in a binary ``words`` column.
WORD_BYTES = 4

_WINDOWS_SCHEMA = "doc_id long, function byte, key long, is_first boolean, anchor int, first int, last int"
_LOW_32_MASK = (1 << 32) - 1


class SimilarityRule(NamedTuple):
    """Sequences of ``min_words`` words match if they share ``min_percent`` of their shingles."""

    width: int
    min_words: int
    min_percent: int

    @property
    def span(self) -> int:
        """Number of shingles in a span."""
        return self.min_words - self.width + 1

    @property
    def margin(self) -> int:
        """Number of context words needed on each side of a similar span to confirm a passage.

        A run of this many spans still meets the minimum length after both ends are trimmed.
        """
        return 2 * (self.span * (100 - self.min_percent) // 100)


def cartesian_nodes(
    hashes: np.ndarray, is_start: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the nodes of each row's Cartesian tree whose subtree covers at least ``span`` values.

    A node is the minimum of every range within its subtree that contains it. The required nodes
    are therefore the span minima, which a range-minimum table gives without building the smaller
    subtrees. Returns each node's position and the first and last span for which it is the minimum.
    Adjacent nodes with equal values are merged.
    """
    range_min = hashes & ~np.uint64(_LOW_32_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    range_size = 1
    while range_size < span:
        step = min(range_size, span - range_size)
        range_min = np.minimum(range_min[:-step], range_min[step:])
        range_size += step
    starts = np.flatnonzero(is_start)
    positions = range_min[starts].view(np.int64) & _LOW_32_MASK
    is_boundary = (np.diff(hashes[positions]) != 0) | (np.diff(starts) > 1)
    is_first = np.append(True, is_boundary)[: len(starts)]
    is_last = np.append(is_boundary, True)[: len(starts)]
    return positions[is_first], starts[is_first], starts[is_last]


def compact_windows(
    texts: DataFrame, rule: SimilarityRule, num_hashes: int
) -> DataFrame:
    """Return one row per hash ``function`` and interval of spans sharing the MinHash ``key``.

    ``anchor`` is the position of the shingle with that hash, and ``is_first`` marks a document's
    first window for each key.
    """
    multipliers = permutation_multipliers(num_hashes)
    span = rule.span

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=1 << 20):
            shingles, offsets = shingle_hashes(
                *lowercase_word_hashes(batch["text"]), rule.width
            )
            row_ids = row_numbers(offsets)
            is_start = span_start_mask(offsets, span)
            for hash_index, multiplier in enumerate(multipliers):
                hashes = shingles * multiplier
                anchor, first, last = cartesian_nodes(hashes, is_start, span)
                positions = {"anchor": anchor, "first": first, "last": last}
                rows, keys = row_ids[anchor], hashes[anchor].view(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(rows),
                        "function": np.full(len(rows), hash_index, np.int8),
                        "key": keys,
                        "is_first": ~pd.Index(keys ^ rows).duplicated(),
                        **{
                            name: (pos - offsets[rows]).astype(np.int32)
                            for name, pos in positions.items()
                        },
                    }
                )

    return texts.mapInArrow(generate_windows, _WINDOWS_SCHEMA)


def word_lists(texts: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its word hashes packed in order into a ``words`` column."""

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, offsets = lowercase_word_hashes(batch["text"])
            words = pack_binary(hashes.astype(f"<u{WORD_BYTES}"), offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], "words": words})

    return texts.mapInArrow(encode_words, "doc_id long, words binary")


def word_count(words_col: str) -> Column:
    """Return the number of words in a binary ``words`` column."""
    return expr(f"octet_length({words_col}) div {WORD_BYTES}")


def slice_words(words_col: str, start: Column, length: Column) -> Column:
    """Return ``length`` words of a binary ``words`` column from the zero-based index ``start``."""
    offset, size = (WORD_BYTES * num_words.cast("int") for num_words in (start, length))
    return substring(words_col, offset + 1, size)


def hash_shingles(
    words: pa.Array | pa.ChunkedArray, rule: SimilarityRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes and row offsets for a binary ``words`` column."""
    return shingle_hashes(*unpack_binary(words, f"<u{WORD_BYTES}"), rule.width)


def find_candidate_regions(
    shared_windows: DataFrame, min_votes: int, max_gap: int
) -> DataFrame:
    """Self-join each document's windows, keeping those where at least ``min_votes`` overlap.

    Retained windows of the same ``family`` are merged into regions across gaps up to ``max_gap``.
    """
    schema = struct_of(doc_id=LONG, family=LONG, first=LONG, last=LONG)

    def merge_windows(table: pa.Table, offsets: np.ndarray) -> pa.Table:
        doc_ids, family, first, last = (
            table[name].to_numpy().astype(int) for name in schema.names
        )
        order = np.lexsort((family, doc_ids))
        order = order[
            _has_min_overlap(first, last, row_numbers(offsets), min_votes)[order]
        ]
        doc_ids = doc_ids[order]
        family = family[order]
        first = first[order]
        last = last[order]
        group = np.cumsum(np.diff([doc_ids, family], prepend=-1).any(axis=0)) + 1
        max_end = np.maximum.accumulate(group << 32 | last)
        is_start = (group << 32 | first) > np.append(0, max_end)[:-1] + max_gap
        ends = max_end[np.roll(is_start, -1)] & _LOW_32_MASK
        return pa.table(
            [doc_ids[is_start], family[is_start], first[is_start], ends], schema.names
        )

    return map_block_batches(
        shared_windows.select(*schema.names), ["doc_id"], "first", merge_windows, schema
    )


def verify_passages(
    aligned: DataFrame, rule: SimilarityRule, carried: Sequence[str]
) -> DataFrame:
    """Find matching passages between the equal-length ``words`` and ``source_words`` of each row.

    ``words`` starts at position ``first`` in its document, and ``source_words`` at ``first`` plus
    ``shift`` in the source. The ``carried`` columns are passed through to each output passage.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "words", size=WORD_BYTES << 16):
            doc_shingles, offsets = hash_shingles(batch["words"], rule)
            source_shingles, _ = hash_shingles(batch["source_words"], rule)
            start, end, similarity = find_similar_runs(
                doc_shingles, source_shingles, offsets, rule
            )
            rows = row_numbers(offsets)[start]
            doc_offset = batch["first"].to_numpy()[rows] - offsets[rows]
            passages = {
                "doc_id": batch["doc_id"].take(rows),
                "start_word": start + doc_offset,
                "end_word": end + doc_offset,
                "source_doc_id": batch["source_doc_id"].take(rows),
                "source_start_word": start
                + doc_offset
                + batch["shift"].to_numpy()[rows],
                "similarity": similarity,
            }
            yield pa.record_batch(
                passages | {name: batch[name].take(rows) for name in carried}
            )

    schema = StructType(
        [*StructType.fromDDL(PASSAGES_SCHEMA), *aligned.select(*carried).schema]
    )
    return aligned.mapInArrow(verify_batches, schema)


def find_similar_runs(
    doc_shingles: np.ndarray,
    source_shingles: np.ndarray,
    offsets: np.ndarray,
    rule: SimilarityRule,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and similarity of each passage in rows of aligned shingles.

    Positions index the flattened arrays. Each span is compared with its source span by exact
    Jaccard similarity. A run of similar spans is trimmed to the first and last shingle shared with
    the source, and counts as a passage if a full span remains. Its similarity is the minimum over
    its spans.
    """
    span = rule.span
    intersection, union, matched = _compare_spans(
        doc_shingles, source_shingles, row_numbers(offsets), span
    )
    is_similar = span_start_mask(offsets, span) & (
        100 * intersection >= rule.min_percent * union
    )
    _, first, last = trim_runs(is_similar, matched, span)
    first, last = np.stack([first, last])[:, last - first + 1 >= span]
    run_bounds = np.column_stack([first, last - span + 2]).ravel()
    return (
        first,
        last + rule.width,
        np.minimum.reduceat(intersection / union, run_bounds)[::2],
    )


def trim_runs(
    span_mask: np.ndarray, matched: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the run boundaries in ``span_mask`` and each run's first and last matched position."""
    run_bounds = np.flatnonzero(np.diff(span_mask, prepend=False, append=False))
    first = matched[np.searchsorted(matched, run_bounds[::2])]
    return (
        run_bounds,
        first,
        matched[np.searchsorted(matched, run_bounds[1::2] - 1 + span) - 1],
    )


def span_start_mask(offsets: np.ndarray, span: int) -> np.ndarray:
    """Return a mask of the start positions at which a full span fits within the row."""
    return np.arange(offsets[-1]) + span <= np.repeat(offsets[1:], np.diff(offsets))


def _has_min_overlap(
    first: np.ndarray, last: np.ndarray, group: np.ndarray, min_overlap: int
) -> np.ndarray:
    """Flag intervals with a point covered by at least ``min_overlap`` intervals of their group."""
    _, events = np.unique(
        np.append(group << 32 | first, group << 32 | last + 1), return_inverse=True
    )
    overlap_counts = np.cumsum(np.bincount(events, np.repeat([1, -1], len(first))))
    prefix_counts = np.append(0, np.cumsum(overlap_counts >= min_overlap))
    start_events, end_events = np.split(events, 2)
    return prefix_counts[end_events] > prefix_counts[start_events]


def _count_distinct_per_span(
    values: np.ndarray, positions: np.ndarray, length: int, span: int
) -> np.ndarray:
    """Count the distinct values in each span. Inputs must be sorted by value, then position."""
    # Count an occurrence only in spans that exclude the previous occurrence of the same value.
    after_previous = np.append(0, np.where(np.diff(values) == 0, positions[:-1] + 1, 0))
    increments = np.bincount(
        np.maximum(positions - span + 1, after_previous), minlength=length + 1
    )
    return np.cumsum(increments - np.bincount(positions + 1, minlength=length + 1))[:-1]


def _compare_spans(
    doc_shingles: np.ndarray,
    source_shingles: np.ndarray,
    row_ids: np.ndarray,
    span: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return intersection and union sizes per span, and document positions with a nearby match."""
    # Replace each hash's low bits with its position so that a single sort orders by both.
    bits = (2 * len(doc_shingles)).bit_length()
    salted_hashes = (
        np.column_stack([doc_shingles, source_shingles]).view(np.int64) >> bits
    ) + row_ids[:, None]
    packed = np.sort(salted_hashes.ravel() << bits | np.arange(2 * len(doc_shingles)))
    values = packed >> bits
    positions = (packed & (1 << bits) - 1) >> 1
    is_doc = packed & 1 == 0
    union = _count_distinct_per_span(values, positions, len(doc_shingles), span)
    size_sum = sum(
        _count_distinct_per_span(values[side], positions[side], len(doc_shingles), span)
        for side in (is_doc, ~is_doc)
    )
    is_match = (np.diff(values) == 0) & np.diff(is_doc) & (np.diff(positions) < span)
    matched = positions[
        is_doc & (np.append(is_match, False) | np.append(False, is_match))
    ]
    return size_sum - union, union, np.sort(matched)
