"""Vectorized generation of candidate pairs to verify within a family of excerpts.

An *excerpt* holds a document's ``words`` starting at position ``origin``. A *posting* is one
occurrence of a shingle, and a shingle is *seen* if it occurs in an earlier document of the family.
A window is *pending* while it has enough seen shingles for a match and no passage covers them.
Pending windows are resolved in rounds with an increasing quota:

* Each window probes its rarest shingle, retrieving the first posting and a hash-based sample of
  about ``quota`` others.
* It also probes every shingle with at most ``quota`` postings, retrieving all of them. No remaining
  source contains these shingles, so they no longer count as seen in later rounds.

A window that matches many sources is covered immediately. One that matches none runs out of seen
shingles after checking the postings of a few rare ones. No source is missed. The rounds depend only
on the family, so the single-task and join-based implementations give the same result.

A source window that repeats a shingle has fewer distinct shingles and can match with less overlap.
Such *repetitive* postings are counted and probed separately to keep the bound tight for the rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count, pairwise
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.llm.arrays import (
    lengths_to_bounds,
    split_batches,
    concat_ranges,
    row_numbers,
)
from stridelake.llm.compact_windows import (
    PASSAGES_SCHEMA,
    WORD_BYTES,
    SimilarityRule,
    cartesian_nodes,
    hash_shingles,
    find_similar_runs,
    span_start_mask,
    trim_runs,
)
from stridelake.llm.words import permutation_multipliers
from stridelake.operators.blocks import map_block_batches

# Limits the size of each comparison chunk, not the total amount compared.
_PART_WORDS = 1 << 16
# Approximate maximum number of positions compared around the probe that retrieved a source.
_CELL = 512
_EXCERPT_SCHEMA = "doc_id long, origin long, family long"

Batches = Iterator[pa.RecordBatch]


class Probes(NamedTuple):
    """Probe positions and their comparison ranges. ``kind`` 1 targets repetitive postings."""

    kind: np.ndarray
    at: np.ndarray
    low: np.ndarray
    high: np.ndarray


def round_quotas() -> Iterator[tuple[int, int]]:
    """Return each round's previous and current quota. Round one retrieves only first postings."""
    return pairwise(chain([0, 0], (4**exponent for exponent in count(1))))


class _Shingles:
    """Flattened shingles for a batch of excerpts, with ``keys`` salted by family."""

    def __init__(self, excerpts: pa.RecordBatch | pa.Table, rule: SimilarityRule):
        hashes, self.bounds = hash_shingles(excerpts["words"], rule)
        self.rows = row_numbers(self.bounds).astype(np.int32)
        all_positions = np.arange(len(hashes))
        self.keys = hashes.view(np.int64) ^ excerpts["family"].to_numpy()[self.rows]
        self.offsets = excerpts["origin"].to_numpy() - self.bounds[:-1]
        self.ids = excerpts["doc_id"].to_numpy()
        self._seeds = _mix_hash(self.ids) + excerpts["origin"].to_numpy().view(
            np.uint64
        )

        self.codes = pd.factorize(self.keys)[0]
        self.by_code = np.sort(self.codes << 32 | all_positions).astype(np.int32)
        self._is_again = (
            np.diff((self.codes << 32 | self.rows)[self.by_code], prepend=-1) == 0
        )
        repeats = np.flatnonzero(self._is_again)
        # Count an occurrence only in windows that do not also contain the previous occurrence.
        lookback = np.minimum(all_positions - self.bounds[self.rows], rule.span - 1)
        current = self.by_code[repeats]
        previous = self.by_code[repeats - 1]
        lookback[current] = np.minimum(lookback[current], current - previous - 1)
        self.back = lookback.astype(np.int16)
        self.sizes = _count_distinct_shingles(all_positions, lookback).astype(np.int16)
        self.sizes *= span_start_mask(self.bounds, rule.span)
        repetitive_starts = np.flatnonzero((self.sizes > 0) & (self.sizes < rule.span))
        self.is_repetitive = _range_mask(
            repetitive_starts, repetitive_starts + rule.span, len(hashes)
        )

    def places(self, indices: np.ndarray) -> np.ndarray:
        """Convert flat array indices to positions within their documents."""
        return indices + self.offsets[self.rows[indices]]

    def lots(self) -> np.ndarray:
        """Return 32-bit sampling hashes, which vary within an excerpt only on shingle repeats."""
        ranks = np.arange(len(self.keys), dtype=np.uint32)
        occurrence = np.empty_like(ranks)
        occurrence[self.by_code] = ranks - np.maximum.accumulate(
            ranks * ~self._is_again
        )
        return (_mix_hash(self._seeds[self.rows] + occurrence) >> 32).astype(np.uint32)


@dataclass(frozen=True)
class _QueryExcerpts:
    """A subset of the excerpts in a :class:`_Shingles`, located at the flat indices ``at``.

    ``holders`` stores posting counts per seen shingle: total in row 0 and repetitive in row 1.
    """

    shingles: _Shingles
    holders: np.ndarray
    at: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, shingles: _Shingles, posting_counts: np.ndarray, rows: np.ndarray
    ) -> Self:
        lengths = shingles.bounds[rows + 1] - shingles.bounds[rows]
        return cls(
            shingles,
            posting_counts,
            concat_ranges(shingles.bounds[rows], lengths),
            lengths_to_bounds(lengths),
        )

    def probes(
        self,
        match_lengths: np.ndarray,
        prev_quota: int,
        quota: int,
        rule: SimilarityRule,
    ) -> Probes:
        """Select one round's probes, given the length in shingles of the match at each position."""
        indices = self.at
        span = rule.span
        all_positions = np.arange(len(self.at))
        posting_counts = self.holders[:, indices]
        lookback = self.shingles.back[indices]
        sizes = self.shingles.sizes[indices]
        active_positions = [
            np.flatnonzero(counts > prev_quota) for counts in posting_counts
        ]
        can_match = []
        for positions, min_source_size in zip(active_positions, (span, 0)):
            overlap = _count_distinct_shingles(positions, lookback)
            union = sizes + np.maximum(min_source_size - overlap, 0)
            can_match.append((sizes > 0) & (100 * overlap >= rule.min_percent * union))
        covered_to = np.maximum.accumulate(all_positions + match_lengths[indices])
        # A covered shingle may not have been probed, so a remaining source can still contain it.
        is_usable = posting_counts[0] > prev_quota * (covered_to == all_positions)
        edges, first, last = trim_runs(
            can_match[0] | can_match[1], np.flatnonzero(is_usable), span
        )
        runs = edges.reshape(-1, 2)[last - first + 1 >= span]
        candidate_starts = concat_ranges(runs[:, 0], runs[:, 1] - runs[:, 0])

        probes_by_kind = []
        for kind, positions in enumerate(active_positions):
            starts = candidate_starts[can_match[kind][candidate_starts]]
            ranks = (
                np.searchsorted(positions, starts),
                np.searchsorted(positions, starts + span) - 1,
            )
            pending_starts = starts[
                covered_to[positions[ranks[0]]] <= positions[ranks[1]]
            ]
            probe_columns = self._probed(
                pending_starts, posting_counts[kind], prev_quota, quota, rule
            )
            probes_by_kind.append(
                [np.full(len(probe_columns[0]), kind), *probe_columns]
            )
        return Probes(*map(np.concatenate, zip(*probes_by_kind)))

    def _probed(
        self,
        pending_starts: np.ndarray,
        posting_counts: np.ndarray,
        prev_quota: int,
        quota: int,
        rule: SimilarityRule,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        span = rule.span
        is_range_start = np.diff(pending_starts, prepend=-span) >= span
        low = pending_starts[is_range_start]
        high = pending_starts[np.roll(is_range_start, -1)] + span
        positions = concat_ranges(low, high - low)
        range_ids = row_numbers(lengths_to_bounds(high - low))
        counts = posting_counts[positions]
        is_pending = np.zeros(len(positions), bool)
        is_pending[np.searchsorted(positions, pending_starts)] = True

        # Rank counts by magnitude and break ties by hash, so adjacent windows tend to share probes.
        magnitude = np.where(counts > prev_quota, np.frexp(counts)[1], 63).astype(
            np.uint64
        )
        rarity = (
            magnitude << 58 | _mix_hash(self.shingles.places(self.at[positions])) >> 6
        )
        is_probed = (counts > prev_quota) & (counts <= quota)
        is_probed[cartesian_nodes(rarity, is_pending, span)[0]] = True

        probe_positions = positions[is_probed]
        low = low[range_ids[is_probed]]
        high = high[range_ids[is_probed]]
        cell_start = probe_positions - (probe_positions - low) % _CELL
        row = np.searchsorted(self.bounds, probe_positions, "right")
        low = np.maximum(
            np.maximum(low, cell_start - span) - rule.margin, self.bounds[row - 1]
        )
        high = np.minimum(
            np.minimum(high, cell_start + _CELL + span) + rule.margin, self.bounds[row]
        )
        return self.at[probe_positions], self.at[low], self.at[high - 1] + 1


class _ShingleIndex:
    """Inverted shingle index over complete families, sorted by ``doc_id`` and ``origin``."""

    def __init__(self, shingles: _Shingles):
        codes = shingles.codes
        ids = shingles.ids
        rows = shingles.rows
        sampling_hashes = shingles.lots()
        counts = np.bincount(codes)
        self._codes = codes
        self._first = shingles.by_code[lengths_to_bounds(counts)[:-1]]
        is_seen = ids[rows[self._first]][codes] < ids[rows]
        repetitive_counts = np.bincount(
            codes[shingles.is_repetitive], minlength=len(counts)
        )
        self.counts = (
            np.array([counts, repetitive_counts], np.int32)[:, codes] * is_seen
        )

        positions = np.flatnonzero(shingles.is_repetitive)
        is_repeated = counts[codes] > 1
        kinds = np.repeat([False, True], [is_repeated.sum(), len(positions)])
        positions = np.append(np.flatnonzero(is_repeated), positions).astype(np.int32)
        sort_keys = (2 * codes[positions] + kinds) << 32 | sampling_hashes[positions]
        order = sort_keys.argsort()
        self._tickets = sort_keys[order]
        self._places = positions[order]

    def met_by(
        self, round_probes: Probes, quota: int
    ) -> Iterator[tuple[Probes, np.ndarray]]:
        """Yield chunks of probes and posting indices, with one entry per retrieved posting."""
        codes = self._codes[round_probes.at]
        thresholds = np.ceil(
            np.minimum(
                quota * 2.0**32 / self.counts[round_probes.kind, round_probes.at],
                2.0**32,
            )
        )
        min_keys = (2 * codes + round_probes.kind) << 32
        starts, ends = np.searchsorted(
            self._tickets, [min_keys, min_keys + thresholds.astype(np.int64)]
        )
        for chunk in _split_by_size(ends - starts + 1):
            sampled_postings = self._places[
                concat_ranges(starts[chunk], (ends - starts)[chunk])
            ]
            probe_indices = np.append(chunk, np.repeat(chunk, (ends - starts)[chunk]))
            postings = np.append(self._first[codes[chunk]], sampled_postings)
            yield Probes(*(column[probe_indices] for column in round_probes)), postings


def find_passages_in_small_families(
    excerpts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Find passages by running all rounds within tasks. Each ``family`` must fit in one task."""
    schema = StructType.fromDDL(PASSAGES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def search_batch(table: pa.Table, family_bounds: np.ndarray) -> pa.Table:
        family_bytes = np.diff(
            lengths_to_bounds(pc.binary_length(table["words"]).to_numpy())[
                family_bounds
            ]
        )
        sort_keys = [("doc_id", "ascending"), ("origin", "ascending")]
        passages = []
        for chunk in _split_by_size(family_bytes // WORD_BYTES):
            sorted_excerpts = table[
                family_bounds[chunk[0]] : family_bounds[chunk[-1] + 1]
            ].sort_by(sort_keys)
            passages += [
                pa.record_batch(columns, arrow_schema)
                for columns in _search_families(sorted_excerpts, rule)
            ]
        pa.default_memory_pool().release_unused()
        return pa.Table.from_batches(passages, arrow_schema)

    return map_block_batches(excerpts, ["family"], "doc_id", search_batch, schema)


def shingle_postings(excerpts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Explode excerpts into postings with ``key``, ``place``, ``lot`` and ``is_repetitive``."""

    def explode_shingles(batches: Batches) -> Batches:
        for batch in split_batches(batches, "words", WORD_BYTES * _PART_WORDS):
            shingles = _Shingles(batch, rule)
            yield pa.record_batch(
                {
                    **_excerpt_columns(batch, shingles.rows),
                    "key": shingles.keys,
                    "place": shingles.places(np.arange(len(shingles.keys))),
                    "lot": shingles.lots().astype(np.int64),
                    "is_repetitive": shingles.is_repetitive,
                }
            )

    columns = "key long, place long, lot long, is_repetitive boolean"
    return excerpts.mapInArrow(explode_shingles, f"{_EXCERPT_SCHEMA}, {columns}")


def probes(
    queries: DataFrame, prev_quota: int, quota: int, rule: SimilarityRule
) -> DataFrame:
    """Return one round's probes, with ``place``, ``low`` and ``high`` as document positions.

    Each query excerpt needs a ``seen`` column with the position and posting counts of each seen
    shingle, and a ``found`` column with the passages matched so far.
    """

    def select_probes(batches: Batches) -> Batches:
        for batch in split_batches(batches, "words", WORD_BYTES * _PART_WORDS):
            shingles = _Shingles(batch, rule)

            def flatten_column(column: str) -> tuple[np.ndarray, ...]:
                rows = row_numbers(
                    lengths_to_bounds(pc.list_value_length(batch[column]).to_numpy())
                )
                return shingles.offsets[rows], *map(
                    np.asarray, batch[column].flatten().flatten()
                )

            num_shingles = len(shingles.keys)
            posting_counts = np.zeros((2, num_shingles), np.int64)
            match_lengths = np.zeros(num_shingles, np.int64)
            offsets, positions, *counts = flatten_column("seen")
            posting_counts[:, positions - offsets] = counts
            offsets, start, end = flatten_column("found")
            np.maximum.at(match_lengths, start - offsets, end - start - rule.width + 1)
            query_excerpts = _QueryExcerpts.of(
                shingles, posting_counts, np.arange(len(batch))
            )
            kind, indices, low, high = query_excerpts.probes(
                match_lengths, prev_quota, quota, rule
            )
            offsets = shingles.offsets[shingles.rows[indices]]
            yield pa.record_batch(
                {
                    **_excerpt_columns(batch, shingles.rows[indices]),
                    "key": shingles.keys[indices],
                    "kind": kind.astype(np.int32),
                    "place": indices + offsets,
                    "low": low + offsets,
                    "high": high + offsets,
                }
            )

    columns = "key long, kind int, place long, low long, high long"
    return queries.mapInArrow(select_probes, f"{_EXCERPT_SCHEMA}, {columns}")


def _search_families(
    excerpts: pa.Table, rule: SimilarityRule
) -> Iterator[list[np.ndarray]]:
    """Yield the passages of complete families. Input must be sorted by ``doc_id``, ``origin``."""
    shingles = _Shingles(excerpts, rule)
    index = _ShingleIndex(shingles)
    match_lengths = np.zeros(len(shingles.keys), np.int32)
    for rows in _split_by_size(np.diff(shingles.bounds)):
        passages = []
        for prev_quota, quota in round_quotas():
            round_probes = _QueryExcerpts.of(shingles, index.counts, rows).probes(
                match_lengths, prev_quota, quota, rule
            )
            rows = np.unique(shingles.rows[round_probes.at])
            if not len(rows):
                break
            for paired_probes, postings in index.met_by(round_probes, quota):
                for query_indices, source_indices, bounds in _align_candidates(
                    shingles, paired_probes, postings, rule
                ):
                    query_keys = shingles.keys[query_indices]
                    source_keys = shingles.keys[source_indices]
                    start, end, similarity = find_similar_runs(
                        query_keys, source_keys, bounds, rule
                    )
                    np.maximum.at(
                        match_lengths,
                        query_indices[start],
                        end - start - rule.width + 1,
                    )
                    passages.append(
                        (
                            query_indices[start],
                            source_indices[start],
                            end - start,
                            similarity,
                        )
                    )
        if passages:
            yield _drop_nested_passages(shingles, *map(np.concatenate, zip(*passages)))


def _drop_nested_passages(
    shingles: _Shingles,
    query_indices: np.ndarray,
    source_indices: np.ndarray,
    length: np.ndarray,
    similarity: np.ndarray,
) -> list[np.ndarray]:
    """Drop passages nested in another passage of the same excerpt; return the rest as columns."""
    start = shingles.places(query_indices)
    ids = shingles.ids
    rows = shingles.rows
    source_id = ids[rows[source_indices]]
    source_start = shingles.places(source_indices)
    order = np.lexsort((source_start, source_id, -similarity, -length, query_indices))
    ends = (query_indices + length)[order]
    keep_indices = order[ends > np.append(0, np.maximum.accumulate(ends))[:-1]]
    columns = (
        ids[rows[query_indices]],
        start,
        start + length,
        source_id,
        source_start,
        similarity,
    )
    return [column[keep_indices] for column in columns]


def _align_candidates(
    shingles: _Shingles,
    paired_probes: Probes,
    postings: np.ndarray,
    rule: SimilarityRule,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Align probed ranges with their postings in earlier documents.

    Yield the distinct alignments in chunks of query indices, source indices and range bounds.
    """
    rows = shingles.rows
    bounds = shingles.bounds
    shift = postings - paired_probes.at
    start = np.maximum(paired_probes.low, bounds[rows[postings]] - shift)
    lengths = np.minimum(paired_probes.high, bounds[rows[postings] + 1] - shift) - start
    is_earlier = shingles.ids[rows[postings]] < shingles.ids[rows[paired_probes.at]]
    alignments = np.stack([start, lengths, shift])[
        :, is_earlier & (lengths >= rule.span)
    ]
    alignments = alignments[:, np.lexsort(alignments)]
    start, lengths, shift = alignments[:, np.diff(alignments, prepend=-1).any(axis=0)]
    for chunk in _split_by_size(lengths):
        query_indices = concat_ranges(start[chunk], lengths[chunk])
        yield query_indices, query_indices + np.repeat(
            shift[chunk], lengths[chunk]
        ), lengths_to_bounds(lengths[chunk])


def _split_by_size(sizes: np.ndarray) -> list[np.ndarray]:
    """Split item indices into consecutive chunks whose sizes sum to about ``_PART_WORDS``."""
    split_points = (
        np.flatnonzero(np.diff(lengths_to_bounds(sizes)[:-1] // _PART_WORDS)) + 1
    )
    return np.split(np.arange(len(sizes)), split_points)


def _excerpt_columns(excerpts: pa.RecordBatch, rows: np.ndarray) -> dict[str, pa.Array]:
    return {name: excerpts[name].take(rows) for name in ("doc_id", "origin", "family")}


def _count_distinct_shingles(positions: np.ndarray, lookback: np.ndarray) -> np.ndarray:
    """Count the distinct shingles in each window, considering only those at ``positions``."""
    deltas = np.bincount(positions - lookback[positions], minlength=len(lookback) + 1)
    deltas[positions + 1] -= 1
    return np.cumsum(deltas[:-1])


def _range_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` marking positions inside any ``[start, end)`` range."""
    start_counts, end_counts = (
        np.bincount(positions, minlength=length + 1) for positions in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values.view(np.uint64)
    for multiplier in permutation_multipliers(2):
        mixed = (mixed ^ mixed >> 31) * multiplier
    return mixed
