"""Pack tokenised documents into fixed-capacity sequences using sum-of-squares bin packing.

Open sequences are counted by gap (remaining capacity), and each piece is placed to minimise the sum
of the squared counts. This keeps gap sizes varied, so later pieces tend to fit exactly; see Csirik
et al., "On the sum-of-squares algorithm for bin packing" (2006). The algorithm is sequential, so
pieces are hash-partitioned into shards of bounded size that are packed in parallel. That step
shuffles only the piece lengths, without the token ids.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from stridelake.llm.arrays import lengths_to_bounds, flat, row_numbers
from stridelake.llm.bpe import encode_batches
from stridelake.llm.corpus import select_texts
from stridelake.llm.vocabulary import Vocabulary
from stridelake.scratch import materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENTS_SCHEMA = "doc_id long, piece int, sequence_id long, offset long"


def split_into_pieces(
    docs_df: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split the ids only if they exceed ``capacity``.

    The output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (the token offset in the
    document), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). An empty or null text
    produces one piece of length 1. See :mod:`stridelake.llm.corpus` for other edge cases.
    """

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encode_batches(batches, vocabulary):
            ids, bounds = flat(batch["ids"])
            doc_lengths = np.diff(bounds) + 1
            piece_bounds = lengths_to_bounds(-(-doc_lengths // capacity))
            doc_index = row_numbers(piece_bounds)
            piece_index = np.arange(len(doc_index)) - piece_bounds[doc_index]
            lengths = np.minimum(
                doc_lengths[doc_index] - piece_index * capacity, capacity
            )
            terminated_ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_index * capacity,
                    "length": lengths,
                    "ids": [
                        piece.tobytes()
                        for piece in np.split(terminated_ids, np.cumsum(lengths)[:-1])
                    ],
                }
            )

    return select_texts(docs_df).mapInArrow(encode_and_split, _PIECES_SCHEMA)


def pack(
    pieces_df: DataFrame, capacity: int = 2048, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign a ``sequence_id`` and contiguous ``offset`` to each row from :func:`split_into_pieces`.

    Only ``doc_id``, ``piece`` and ``length`` are required; other columns are passed through. Ties in
    length are broken by id, so the result does not depend on input partitioning.
    """
    pieces_df = materialize(pieces_df.drop("sequence_id", "offset"))
    n_shards = max(math.ceil(pieces_df.count() / shard_pieces), 1)

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        shard = shard.sort_by(sort_keys)
        lengths = shard["length"].to_pylist()
        packings = (
            pack_sum_of_squares(lengths, capacity, open_early)
            for open_early in (True, False)
        )
        sequence_ids, offsets = min(packings, key=lambda packing: packing[0].max())
        columns = (
            shard["doc_id"],
            shard["piece"],
            sequence_ids * n_shards + key[0].as_py(),
            offsets,
        )
        return pa.table(list(columns), ["doc_id", "piece", "sequence_id", "offset"])

    shard_id = pmod(xxhash64("doc_id", "piece"), lit(n_shards)).alias("shard")
    lengths_df = pieces_df.select(shard_id, "doc_id", "piece", "length")
    return pieces_df.join(
        lengths_df.groupBy("shard").applyInArrow(pack_shard, _PLACEMENTS_SCHEMA),
        ["doc_id", "piece"],
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int, open_early: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` in order and return the zero-based sequence id and offset of each piece.

    Ties are broken by best fit. The algorithm is designed for unbounded streams and tends to leave
    spare capacity. Here the total length is known, so once the open gaps add up to the remaining
    input, a new sequence is opened only when a piece fits in no existing one. With
    ``open_early=False`` this applies from the start, which tends to work better on small inputs.
    """
    if lengths and not 0 < min(lengths) <= max(lengths) <= capacity:
        raise ValueError(f"a piece must hold from 1 to {capacity} ids")
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    gap_counts = np.zeros(capacity + 1)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    n_sequences = 0
    min_sequences = sum(lengths) / capacity if open_early else 0
    for piece_index, length in enumerate(lengths):
        # Half the change in the sum of squares when a gap of ``length + i`` shrinks to ``i``. Full
        # and unopened sequences are excluded from the sum, hence the corrections at both ends.
        cost_delta = gap_counts[: capacity + 1 - length] - gap_counts[length:] + 1
        cost_delta[0] -= 0.5
        cost_delta[-1] += -0.5 if n_sequences < min_sequences else 2 * len(lengths)
        cost_delta[:-1][gap_counts[length:capacity] == 0] = np.inf
        remaining_gap = int(cost_delta.argmin())
        gap = remaining_gap + length
        if gap == capacity:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if remaining_gap:
            sequences_by_gap[remaining_gap].append(sequence_id)
            gap_counts[remaining_gap] += 1
        sequence_ids[piece_index], offsets[piece_index] = sequence_id, capacity - gap
    return sequence_ids, offsets
