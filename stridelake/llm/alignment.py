"""Align the output of two tokenizers and compute token ID co-occurrence counts over a corpus.

The tokens between two consecutive boundaries shared by both tokenizers form a *group*. Each A token
in a group is *linked* to each of its B tokens. An ID pair is scored by the number of documents that
link it. The resulting table can map labels, logits or embeddings across vocabularies.

There are several times more links than words, so links are never materialized as rows. Each task
splits its documents into shards, numbers them and builds an inverted index. A *posting* stores, for
one pair and shard, a compressed document bitmap, plus one bit plane per binary digit of the link
counts beyond the first.

1. The bitmaps of a shard's parts are merged with bitwise OR inside the task.
2. Population counts are summed across shards to get each pair's document count.
3. The counts are joined to the postings and aggregated per document using the bitmaps.

Texts are read and encoded once and never shuffled. Even a pair that occurs in every document has
only one row per shard. Shards are disjoint, so a stored index supports incremental appends; see
:func:`index_pairs`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bitmap_count,
    col,
    split,
    struct,
    substring_index,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.llm.arrays import (
    as_lists,
    lengths_to_bounds,
    flat,
    split_batches,
    concat_ranges,
    row_numbers,
)
from stridelake.llm.bitmaps import BITMAP_SCHEMA, Bitmaps
from stridelake.llm.corpus import select_texts
from stridelake.llm.token_groups import TokenizerPair
from stridelake.operators.membership import KeySet
from stridelake.scratch import ScratchDirectory, materialize

_SHARD_BYTES = 6 << 20
_PART_WORDS = 1 << 17
_BITMAP_BYTES = 1 << 17
_PAIR_KEYS = ["a_id", "b_id"]
_SIZES = ("n_a", "n_b", "n_groups")
_SCORES = ("n_links", "n_best", "count_sum")
# Each row is either a document or a posting. Columns of the other row type are null.
_INDEX_SCHEMA = f"""
    shard long, number long, doc_id long, n_a long, n_b long, n_groups long, groups string,
    a_id int, b_id int, holders {BITMAP_SCHEMA}, planes {BITMAP_SCHEMA}
"""

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Alignment:
    """The result of :func:`align_tokenizers`.

    ``pairs`` contains each linked ``a_id`` and ``b_id``, its ``n_documents``, and ``is_best``, which
    is true if no pair with that A ID has a higher count. ``documents`` contains ``doc_id``; the
    counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, the number of links whose pair
    is best; ``count_sum``, the sum of ``n_documents`` over the links; and ``groups``.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame, tokenizers: TokenizerPair, groups: Column | None = None
) -> Alignment:
    """Encode each full text, prefixed with a space, with both tokenizers and score all links.

    A document's ``groups`` are serialized as ``a1,a2|b1;a3|b2,b3``; see :func:`parse_groups`. This
    is larger than the text, so callers can pass an expression over that column to store instead.

    A text that is null, empty or does not round-trip exactly through B has no tokens: its metrics
    are 0 and its groups are empty. Pairs tied for an A ID's highest count are all marked best. See
    :mod:`stridelake.llm.corpus` for other edge cases.
    """
    index = index_pairs(docs, tokenizers)
    with ScratchDirectory(docs.sparkSession, "pairs") as scratch:
        index_to_store = index if groups is None else index.withColumn("groups", groups)
        return score_links(scratch.materialize(index_to_store))


def index_pairs(
    docs: DataFrame, tokenizers: TokenizerPair, existing_index: DataFrame | None = None
) -> DataFrame:
    """Build an inverted index of token pairs, to be written as a table and read back.

    Documents whose ID is already in ``existing_index`` are not encoded or indexed again, so the
    result can be appended to it. Both indexes must use the same tokenizers. Edge cases are handled
    as in :func:`align_tokenizers`.
    """
    texts = select_texts(docs)
    schema = StructType.fromDDL(_INDEX_SCHEMA)
    if existing_index is not None:
        texts = KeySet(materialize(existing_index.select("doc_id").dropna())).reject(
            texts
        )
    return texts.mapInArrow(
        partial(_index_batches, tokenizers, to_arrow_schema(schema)), schema
    )


def score_links(index: DataFrame) -> Alignment:
    """Score all pairs and documents in a stored index without reading any text."""
    with ScratchDirectory(index.sparkSession, "alignment") as scratch:
        postings = index.where(col("a_id").isNotNull())
        pairs = materialize(_score_pairs(postings, scratch))
        documents = index.where(col("doc_id").isNotNull())
        scored = documents.join(
            _score_documents(postings, pairs), ["shard", "number"], "left"
        )
        metrics = scored.select("doc_id", *_SIZES, *_SCORES, "groups").fillna(
            0, _SCORES
        )
        return Alignment(materialize(metrics), pairs)


def find_documents_by_pairs(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` linking a requested ``a_id`` and ``b_id``, with ``n_links`` per pair.

    Only the postings of the requested pairs are decoded. Duplicate pairs count once. Pairs that
    contain a null or are missing from the stored index produce no rows.
    """
    pair_keys = KeySet(pairs.select(_PAIR_KEYS).dropna())
    postings = pair_keys.select(index.select("shard", *_PAIR_KEYS, "holders", "planes"))
    links = postings.mapInArrow(
        _decode_postings, "shard long, number long, a_id int, b_id int, n_links long"
    )
    documents = index.select("shard", "number", "doc_id").dropna()
    return links.join(documents, ["shard", "number"]).select(
        "doc_id", *_PAIR_KEYS, "n_links"
    )


def parse_groups(groups: Column | str) -> Column:
    """Parse serialized groups into an array of structs with token ID arrays ``a`` and ``b``."""

    def parse_ids(group: Column, side: int) -> Column:
        return split(substring_index(group, "|", side), ",").cast("array<int>")

    return transform(
        array_remove(split(groups, ";"), ""),
        lambda group: struct(
            parse_ids(group, 1).alias("a"), parse_ids(group, -1).alias("b")
        ),
    )


def _score_pairs(postings: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    n_documents = F.sum(bitmap_count("holders.words")).alias("n_documents")
    counts = scratch.materialize(postings.groupBy(*_PAIR_KEYS).agg(n_documents))
    max_counts = counts.groupBy("a_id").agg(F.max("n_documents").alias("highest"))
    is_best = (col("n_documents") == col("highest")).alias("is_best")
    return counts.join(max_counts, "a_id").select(*counts.columns, is_best)


def _score_documents(postings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Sum pair scores per document. Only posting keys are joined, so bitmaps are shuffled once."""
    bitmaps = postings.select("shard", *_PAIR_KEYS, "holders", "planes")
    pair_scores = postings.select("shard", *_PAIR_KEYS).join(pairs, _PAIR_KEYS)
    # Both sides derive from the same DataFrame, so their columns must be disambiguated.
    left, right = (
        df.toDF(*df.columns).groupBy("shard") for df in (bitmaps, pair_scores)
    )
    schema = ", ".join(f"{name} long" for name in ("shard", "number", *_SCORES))
    return left.cogroup(right).applyInArrow(_score_shard, schema)


def _score_shard(postings: pa.Table, rated: pa.Table) -> pa.Table:
    sort_keys = [(name, "ascending") for name in _PAIR_KEYS]
    postings, rated = postings.sort_by(sort_keys), rated.sort_by(sort_keys)
    link_scores = np.ones(len(rated), np.int64), rated["is_best"], rated["n_documents"]
    doc_bits, plane_bits = (
        Bitmaps.from_arrow(postings[n]).members() for n in ("holders", "planes")
    )
    sums = np.zeros((len(_SCORES), doc_bits[1].max() + 1), np.int64)
    for pair_idx, bit in (doc_bits, plane_bits):
        doc_idx, plane = bit & 0xFFFFFFFF, bit >> 32
        for total, values in zip(sums, link_scores):
            np.add.at(total, doc_idx, np.asarray(values, np.int64)[pair_idx] << plane)
    doc_numbers = np.arange(sums.shape[1])
    shard = pa.repeat(postings["shard"][0], len(doc_numbers))
    return pa.table({"shard": shard, "number": doc_numbers, **dict(zip(_SCORES, sums))})


def _decode_postings(batches: Batches) -> Batches:
    for batch in batches:
        words = pc.struct_field(batch["holders"], "words")
        for part in split_batches(
            [batch.append_column("words", words)], "words", _BITMAP_BYTES
        ):
            members = (
                Bitmaps.from_arrow(part[name]).members()
                for name in ("holders", "planes")
            )
            posting_idx, bit = map(np.concatenate, zip(*members))
            entries, entry_idx = np.unique(
                posting_idx << 32 | bit & 0xFFFFFFFF, return_inverse=True
            )
            n_links = np.zeros(len(entries), np.int64)
            np.add.at(n_links, entry_idx, 1 << (bit >> 32))
            keys = part.select(["shard", *_PAIR_KEYS]).take(entries >> 32)
            doc_pairs = keys.add_column(1, "number", pa.array(entries & 0xFFFFFFFF))
            yield doc_pairs.append_column("n_links", pa.array(n_links))


def _index_batches(
    tokenizers: TokenizerPair, schema: pa.Schema, batches: Batches
) -> Batches:
    for shard in split_batches(batches, size=_SHARD_BYTES):
        for columns in _index_shard(tokenizers, shard):
            n_rows = len(next(iter(columns.values())))
            # Shards are disjoint, so the first document's ID uniquely identifies the shard.
            columns["shard"] = pa.repeat(shard["doc_id"][0], n_rows)
            arrays = [
                columns.get(field.name, pa.nulls(n_rows, field.type))
                for field in schema
            ]
            yield pa.record_batch(arrays, schema=schema)


def _index_shard(tokenizers: TokenizerPair, shard: pa.RecordBatch) -> Iterator[dict]:
    """Yield a shard's document columns one part at a time, followed by its posting columns."""
    words, groups = tokenizers.align(shard["text"])
    serialized, (link_pairs, weights, link_bounds) = groups.spelled(), groups.links()
    pairs, link_pair_idx = np.unique(link_pairs, return_inverse=True)
    weights, link_weight_idx = np.unique(weights, return_inverse=True)
    offsets = [
        flat(groups.a)[1][groups.bounds],
        flat(groups.b)[1][groups.bounds],
        groups.bounds,
    ]
    sizes = np.diff(offsets)
    n_links = np.diff(link_bounds)

    doc_bitmaps, planes = [], []
    part_starts = np.flatnonzero(np.diff(words.bounds[:-1] // _PART_WORDS, prepend=-1))
    for start, end in pairwise([*part_starts, len(shard)]):
        codes = words.codes[words.bounds[start] : words.bounds[end]]
        bounds = words.bounds[start : end + 1] - words.bounds[start]
        yield {
            "number": np.arange(start, end),
            "doc_id": shard["doc_id"][start:end],
            **{
                name: np.diff(lengths_to_bounds(size[codes])[bounds])
                for name, size in zip(_SIZES, sizes)
            },
            "groups": pc.binary_join(as_lists(serialized.take(codes), bounds), ";"),
        }
        links = concat_ranges(link_bounds[codes], n_links[codes])
        rows = np.repeat(row_numbers(bounds), n_links[codes])
        keys, counts = _sum_by_key(
            link_pair_idx[links] * (end - start) + rows, link_weight_idx[links], weights
        )
        pair_idx, row = np.divmod(keys, end - start)
        doc_bitmaps.append(Bitmaps.of(pair_idx, start + row))
        planes.append(_bit_planes(pair_idx, start + row, counts - 1))

    doc_bitmaps = Bitmaps.union(doc_bitmaps)
    planes = Bitmaps.union(planes)
    bitmap_ids = doc_bitmaps.numbers()
    yield {
        "a_id": (pairs[bitmap_ids] >> 32).astype(np.int32),
        "b_id": pairs[bitmap_ids].astype(np.int32),
        "holders": doc_bitmaps.to_arrow(bitmap_ids),
        "planes": planes.to_arrow(bitmap_ids),
    }


def _sum_by_key(
    keys: np.ndarray, weight_idx: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct keys and their total weights. A packed sort is faster than an argsort."""
    shift = len(weights).bit_length()
    packed = np.sort(keys << shift | weight_idx)
    key_starts = np.flatnonzero(np.diff(packed >> shift, prepend=-1))
    return packed[key_starts] >> shift, np.add.reduceat(
        weights[packed & (1 << shift) - 1], key_starts
    )


def _bit_planes(
    pair_idx: np.ndarray, doc_idx: np.ndarray, values: np.ndarray
) -> Bitmaps:
    """Encode bit ``k`` of each document's value as bit ``k << 32 | doc_idx`` of its pair's bitmap."""
    planes = []
    for plane in range(int(values.max(initial=1)).bit_length()):
        set_idx = np.flatnonzero(values >> plane & 1)
        planes.append(Bitmaps.of(pair_idx[set_idx], plane << 32 | doc_idx[set_idx]))
    return Bitmaps.union(planes)
