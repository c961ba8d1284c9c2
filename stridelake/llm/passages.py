"""Find and remove exact and near-duplicate passages across documents.

For a given hash function, the Cartesian tree of a text's shingle hashes partitions all its long
subsequences into a few *compact windows* with one min-hash each; see Peng, Wang and Deng,
"Near-duplicate sequence search at scale for large language model memorization evaluation" (2023).

1. Group windows by min-hash. A min-hash shared by several documents is assigned to the *family* of
   its first occurrence, so even a passage in a million documents generates no candidate pairs.
2. Use an interval join to find where a document's shared windows overlap for enough hash functions.
   Extract those regions as excerpts, once per family. All other text needs no further processing.
3. Report an excerpt identical to an earlier one in its family as a passage, skipping verification.
4. Verify the rest against the earlier excerpts in their family, which contain all of their
   min-hashes; see :mod:`stridelake.llm.excerpts` for how this avoids an all-pairs comparison.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stridelake.llm import compact_windows, crowds, excerpts
from stridelake.llm.arrays import split_batches
from stridelake.llm.compact_windows import SimilarityRule, slice_words, word_count
from stridelake.llm.corpus import (
    materialize_ids,
    deduplicate_by_id,
    select_texts,
    exclude_ids,
)
from stridelake.operators.joins import broadcast_if_small
from stridelake.scratch import ScratchDirectory, materialize

# Min-hashes that first occur in the same document and word bucket of this size form a family.
_FAMILY_WORDS = 512
_WORD_PATTERN = re.compile(r"([^\x20\x09-\x0D]+)")


@dataclass(frozen=True)
class PassageSearchConfig:
    """Search settings: two spans of ``min_words`` match if they share ``min_percent`` of shingles.

    With the defaults, two spans exactly at that threshold collide in ``min_votes`` of the hash
    ``functions`` with 99.5% probability, and a longer passage has many such chances to collide.

    Families of up to ``tile_words`` words are searched within one task, and larger ones with joins.
    This setting affects only the execution plan.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_percent: int = 75
    functions: int = 6
    min_votes: int = 2
    tile_words: int = 1 << 20

    def __post_init__(self) -> None:
        if self.min_words <= self.shingle_words:
            raise ValueError("a passage must be longer than one shingle")


def find_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return the passages that duplicate text from a document with a smaller id.

    Each row has ``doc_id``, ``start_word`` (0-based), ``end_word`` (exclusive), ``source_doc_id``,
    ``source_start_word`` and the ``similarity`` of its least similar span. Passages may overlap,
    but none is contained in another. If several sources are found for a passage, the most similar
    is reported, with ties broken by the earliest. Exact duplicates are never missed.

    Words are compared after ASCII lowercasing. Duplicates within a document are ignored, and null
    or short texts yield no passages. For other edge cases see :mod:`stridelake.llm.corpus`.
    """
    texts = select_texts(docs)
    rule = SimilarityRule(config.shingle_words, config.min_words, config.min_percent)
    with ScratchDirectory(docs.sparkSession, "passages") as scratch:
        shared_windows = _shared_windows(texts, rule, config.functions, scratch)
        regions = compact_windows.find_candidate_regions(
            shared_windows, config.min_votes, 2 * config.min_words
        )
        excerpts_df = scratch.materialize(
            _extract_excerpts(texts, scratch.materialize(regions), rule)
        )
        matches = reduce(
            DataFrame.unionByName,
            _verify_excerpts(excerpts_df, rule, config.tile_words, scratch),
        )
        return materialize(_merge_passages(matches, config.min_words))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the words covered by ``passages`` from ``text``, preserving all other columns.

    Documents that lose all their words are dropped. Documents without a passage are unchanged.
    """
    docs = deduplicate_by_id(docs)
    affected_ids = materialize_ids(passages)
    spans = passages.groupBy("doc_id").agg(
        collect_list(array("start_word", "end_word")).alias("spans")
    )
    packed = docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    with_spans = packed.join(affected_ids, "doc_id", "left_semi").join(spans, "doc_id")
    cleaned = with_spans.mapInArrow(
        _remove_spans_in_batches, packed.drop("doc_id").schema
    ).where(col("text") != "")
    return exclude_ids(docs, affected_ids).unionByName(cleaned.select("text", "rest.*"))


def _shared_windows(
    texts: DataFrame, rule: SimilarityRule, n_hashes: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return the windows whose min-hash occurs in multiple documents, each with its ``family``."""
    # Evaluated twice, which is cheaper than materializing the windows.
    windows = compact_windows.compact_windows(texts, rule, n_hashes)
    key_stats = windows.groupBy("key").agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        min_by("anchor", when(col("is_first"), col("doc_id"))).alias("anchor"),
    )
    family = xxhash64("first_id", floor(col("anchor") / _FAMILY_WORDS)).alias("family")
    families = key_stats.where(col("first_id") < col("last_id")).select("key", family)
    return windows.join(scratch.materialize(families), "key")


def _extract_excerpts(
    texts: DataFrame, regions: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Extract each region's ``words``, margins included, with their ``origin`` and a ``digest``."""
    doc_words = compact_windows.word_lists(
        texts.join(materialize_ids(regions), "doc_id", "left_semi")
    )
    origin = greatest(col("first") - rule.margin, lit(0))
    words = slice_words(
        "words", origin, col("last") + rule.min_words + rule.margin - origin
    )
    excerpts_df = regions.join(doc_words, "doc_id").select(
        "doc_id", origin.alias("origin"), "family", words.alias("words")
    )
    return excerpts_df.withColumns(
        {"digest": xxhash64("family", "words"), "size": word_count("words")}
    )


def _verify_excerpts(
    excerpts_df: DataFrame,
    rule: SimilarityRule,
    tile_words: int,
    scratch: ScratchDirectory,
) -> Iterator[DataFrame]:
    """Yield passages from exact-duplicate excerpts, then small families, then large families."""
    variants = scratch.materialize(
        excerpts_df.groupBy("digest", "family", "size").agg(
            F.min(struct("doc_id", "origin")).alias("first"),
            F.max("doc_id").alias("last_id"),
        )
    )
    duplicate_groups = variants.where(col("first.doc_id") < col("last_id"))
    duplicate_groups = duplicate_groups.select(col("digest").alias("repeated"), "first")
    is_duplicate = [
        col("digest") == col("repeated"),
        col("doc_id") > col("first.doc_id"),
    ]
    yield excerpts_df.join(duplicate_groups, is_duplicate).select(
        "doc_id",
        col("origin").alias("start_word"),
        (col("origin") + col("size")).alias("end_word"),
        col("first.doc_id").alias("source_doc_id"),
        col("first.origin").alias("source_start_word"),
        lit(1.0).alias("similarity"),
    )

    deduplicated = excerpts_df.join(duplicate_groups, is_duplicate, "left_anti").drop(
        "digest", "size"
    )
    family_sizes = variants.groupBy("family").agg(F.sum("size").alias("size"))
    large_families = family_sizes.where(col("size") > tile_words).select("family")
    large_families, n_large = scratch.measure(large_families, count("*"))
    large_families = broadcast_if_small(large_families, n_large)
    small_family_excerpts = deduplicated.join(large_families, "family", "left_anti")
    yield scratch.materialize(
        excerpts.find_passages_in_small_families(small_family_excerpts, rule)
    )
    if n_large:
        large_family_excerpts = scratch.materialize(
            deduplicated.join(large_families, "family", "left_semi")
        )
        yield from crowds.find_passages_in_large_families(
            large_family_excerpts, rule, scratch
        )


def _merge_passages(passages: DataFrame, min_words: int) -> DataFrame:
    """Drop passages contained in another, and merge consecutive matches from the same source."""

    def previous_max_end(window: WindowSpec) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return zeroifnull(F.max("end_word").over(preceding_rows))

    def drop_contained(df: DataFrame) -> DataFrame:
        doc_window = Window.partitionBy("doc_id").orderBy(
            start, desc("end_word"), desc("similarity"), "source_doc_id", "shift"
        )
        flagged = df.withColumn(
            "reaches_further", col("end_word") > previous_max_end(doc_window)
        )
        return flagged.where("reaches_further")

    start = col("start_word")
    partition_cols = ["doc_id", "source_doc_id", "shift"]
    source_window = Window.partitionBy(*partition_cols).orderBy(start, "end_word")
    with_shift = passages.withColumn("shift", col("source_start_word") - start)
    merged = (
        drop_contained(with_shift)
        .withColumn("opens", start + min_words > previous_max_end(source_window) + 1)
        .withColumn("number", count_if("opens").over(source_window))
        .groupBy(*partition_cols, "number")
        .agg(
            *(F.min(name).alias(name) for name in ("start_word", "source_start_word")),
            F.max("end_word").alias("end_word"),
            F.min("similarity").alias("similarity"),
        )
    )
    return drop_contained(merged).select(passages.columns)


def _remove_spans_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = map(
            _remove_word_spans, batch["text"].to_pylist(), batch["spans"].to_pylist()
        )
        yield pa.record_batch(
            {"text": pa.array(texts, batch["text"].type), "rest": batch["rest"]}
        )


def _remove_word_spans(text: str, spans: list[list[int]]) -> str:
    """Remove word spans and their trailing whitespace. After splitting, word i is at 2 * i + 1."""
    parts = _WORD_PATTERN.split(text)
    for start, end in spans:
        parts[2 * start + 1 : 2 * end + 1] = [""] * (2 * (end - start))
    return "".join(parts) if parts[-2] else "".join(parts).rstrip(" \t\n\v\f\r")
