import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence, xxhash64

from stridelake.llm import packing, queries
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, load_texts


def expected_pieces(tokenizer, texts):
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_idx, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            yield doc_id, piece_idx, start, len(piece_tokens), piece_tokens.tobytes()


def checked_sequence_lengths(packed_df):
    """Return each sequence's token count, asserting it is contiguous and within the length limit."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert max(token_counts.values()) <= 2048
    return list(token_counts.values())


def test_sequence_count_is_within_one_percent_of_lower_bound(spark, corpus, tokenizer):
    packed_df = queries.packed_pieces(spark, corpus)
    expected = expected_pieces(tokenizer, load_texts(corpus))
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*p[:4], zlib.crc32(p[4])) for p in expected],
    )
    sequence_lengths = checked_sequence_lengths(packed_df)
    assert len(sequence_lengths) <= 1.01 * math.ceil(sum(sequence_lengths) / 2048)


def test_sharding_adds_negligible_packing_overhead(spark, corpus, vocabulary):
    lengths_df = packing.split_into_pieces(
        queries.load(spark, corpus, "documents"), vocabulary
    ).drop("ids")
    replicated_df = lengths_df.withColumn("copy", explode(sequence(lit(1), lit(400))))
    pieces_df = replicated_df.withColumn("doc_id", xxhash64("doc_id", "copy"))
    num_pieces, num_tokens = pieces_df.agg(F.count("*"), F.sum("length")).first()
    sharded_count, unsharded_count = (
        packing.pack(pieces_df, **options).select("sequence_id").distinct().count()
        for options in ({}, {"shard_pieces": num_pieces})
    )
    assert num_pieces > 8 * 50_000
    assert (
        sharded_count <= 1.001 * unsharded_count
        and sharded_count <= 1.001 * num_tokens / 2048
    )


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    lengths, gaps = random.Random(1).choices(range(1, 13), k=300), {}
    for length, chosen_bin in zip(lengths, packing.pack_sum_of_squares(lengths, 12)[0]):
        candidate_bins = [bin_id for bin_id, gap in gaps.items() if gap >= length]
        if not candidate_bins or 12 * len(gaps) < sum(lengths):
            candidate_bins.append(len(gaps))
        outcomes = {
            bin_id: gaps | {bin_id: gaps.get(bin_id, 12) - length}
            for bin_id in candidate_bins
        }
        gaps = outcomes[chosen_bin]
        assert sum_of_squares(gaps) == min(map(sum_of_squares, outcomes.values()))


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack_sum_of_squares([9], 8)


def test_edge_case_rows_across_multiple_shards(odd_docs, vocabulary, tokenizer):
    pieces_df = packing.split_into_pieces(odd_docs, vocabulary)
    packed_df = packing.pack(pieces_df, shard_pieces=40)
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        expected_pieces(tokenizer, EDGE_CASE_TEXTS),
    )
    assert collect_sorted_rows(
        packing.pack(packed_df.repartition(3), shard_pieces=40)
    ) == collect_sorted_rows(packed_df)

    sequences = dict(
        collect_sorted_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert sorted(len(ids) // 4 for ids in sequences.values()) == sorted(
        checked_sequence_lengths(packed_df)
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)
