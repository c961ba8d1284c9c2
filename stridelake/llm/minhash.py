"""Vectorised near-duplicate detection steps: MinHash signatures, candidate search and verification."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from stridelake.llm.arrays import (
    as_lists,
    lengths_to_bounds,
    flat,
    split_batches,
    row_numbers,
)
from stridelake.llm.words import (
    lowercase_word_hashes,
    permutation_multipliers,
    shingle_hashes,
)
from stridelake.operators.blocks import map_block_batches
from stridelake.schemas import LONG, struct_of

_SHINGLE_BATCH_SIZE = 1024
_MATRIX_CELLS = 1 << 22


def compute_signatures(
    texts_df: DataFrame, shingle_size: int, n_hashes: int
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, a 128-bit shingle set ``digest`` and a MinHash ``signature``."""
    multipliers = permutation_multipliers(n_hashes)[:, None]

    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = _hash_shingle_sets(batch["text"], shingle_size)
            signatures = np.full(
                (len(sets), n_hashes), np.iinfo(np.uint64).max, np.uint64
            )
            for signature, shingles in zip(signatures, sets):
                for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                    permuted = (
                        multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
                    )
                    np.minimum(signature, permuted.min(axis=1), out=signature)
            bounds = np.arange(len(sets) + 1) * n_hashes
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": list(map(len, sets)),
                    "digest": list(map(xxhash.xxh3_128_digest, sets)),
                    "signature": as_lists(signatures.ravel().view(np.int64), bounds),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, signature array<long>"
    return texts_df.mapInArrow(minhash_batches, schema)


def shingle_sets(texts_df: DataFrame, shingle_size: int) -> DataFrame:
    """Return each ``doc_id`` with its full set of ``shingles`` as 64-bit hashes."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = _hash_shingle_sets(batch["text"], shingle_size)
            shingles = as_lists(
                np.concatenate(sets).view(np.int64),
                lengths_to_bounds(list(map(len, sets))),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    return texts_df.mapInArrow(shingle_batches, "doc_id long, shingles array<long>")


def find_candidates(entries_df: DataFrame, min_matches: int) -> DataFrame:
    """Return ``tile`` and ``doc_id`` for entries with a match from another ``cluster`` in their tile.

    A pair appears in every posting list shared by both prefixes, but is counted only at the lowest
    such ``coordinate``.
    """

    def search_tiles(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        cluster = table["cluster"].to_numpy()
        coordinate = table["coordinate"].to_numpy()
        sketch = _to_matrix(table["sketch"])
        in_prefix = _to_matrix(table["merged"])
        size = table["n_shingles"].to_numpy()
        max_match_size = table["reach"].to_numpy()
        is_candidate = np.zeros(len(table), bool)
        for left, right in _pairs(bounds):
            within_size_bound = (size[left] <= max_match_size[right]) & (
                size[right] <= max_match_size[left]
            )
            should_compare = within_size_bound & (cluster[left] != cluster[right])
            left = left[should_compare]
            right = right[should_compare]
            collisions = sketch[left] == sketch[right]
            is_match = np.count_nonzero(collisions, axis=1) >= min_matches
            left, right = left[is_match], right[is_match]
            is_first = (
                collisions[is_match] & in_prefix[left] & in_prefix[right]
            ).argmax(axis=1) == coordinate[left]
            is_candidate[left[is_first]] = is_candidate[right[is_first]] = True
        return table.select(["tile", "doc_id"]).filter(is_candidate)

    return map_block_batches(
        entries_df, ["tile"], "doc_id", search_tiles, struct_of(tile=LONG, doc_id=LONG)
    )


def verify_candidates(
    tiles_df: DataFrame, shingles_df: DataFrame, min_percent: int
) -> DataFrame:
    """Check exact Jaccard similarity per ``tile`` and return edges ``(a, b)`` spanning each component.

    A tile produces fewer edges than it has documents, regardless of how many pairs match.
    """

    def verify_tiles(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        doc_ids, (shingles, set_bounds) = table["doc_id"].to_numpy(), flat(
            table["shingles"]
        )
        root_ids = doc_ids.copy()
        for start, end in pairwise(bounds):
            tile_set_bounds = set_bounds[start : end + 1]
            intersection = _intersection_sizes(
                shingles[tile_set_bounds[0] : tile_set_bounds[-1]], tile_set_bounds
            )
            union = (
                np.add.outer(np.diff(tile_set_bounds), np.diff(tile_set_bounds))
                - intersection
            )
            root_ids[start:end] = doc_ids[
                start + _component_roots(100 * intersection >= min_percent * union)
            ]
        return pa.table({"a": root_ids, "b": doc_ids}).filter(root_ids != doc_ids)

    members_df = tiles_df.join(shingles_df, "doc_id")
    return map_block_batches(
        members_df, ["tile"], "doc_id", verify_tiles, struct_of(a=LONG, b=LONG)
    )


def _hash_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    shingles, bounds = shingle_hashes(*lowercase_word_hashes(texts), shingle_size)
    for start, end in pairwise(bounds):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    return np.split(shingles[is_first[:-1]], lengths_to_bounds(is_first)[bounds[1:-1]])


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return flat(lists)[0].reshape(len(lists), -1)


def _pairs(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield within-tile row index pairs by increasing distance, vectorised across all tiles."""
    left = np.arange(bounds[-1])
    tile_ends = bounds[1:][row_numbers(bounds)]
    for distance in range(1, np.diff(bounds).max()):
        left = left[left + distance < tile_ends[left]]
        yield left, left + distance


def _intersection_sizes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute intersection sizes as ``A @ A.T``, where ``A`` is the shared-shingle incidence matrix."""
    order = shingles.argsort()
    is_duplicate = np.diff(shingles[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_prev | equals_next
    rows = row_numbers(bounds)[order[is_shared]]
    columns = np.cumsum(~equals_prev[is_shared]) - 1

    n_sets = len(bounds) - 1
    chunk_width = _MATRIX_CELLS // n_sets
    sizes = np.zeros((n_sets, n_sets), np.int64)
    chunk_bounds = np.flatnonzero(
        np.diff(columns // chunk_width, prepend=-1, append=-1)
    )
    for start, end in pairwise(chunk_bounds):
        incidence = np.zeros((n_sets, columns[end - 1] % chunk_width + 1), np.float32)
        incidence[rows[start:end], columns[start:end] % chunk_width] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given an adjacency matrix."""
    roots = np.arange(len(adjacency))
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) != roots
    ).any():
        roots = min_roots[min_roots]
    return roots
