"""Join-based version of :mod:`stridelake.llm.excerpts` for families too large for one task.

Postings are counted with partial aggregation and sampled by hash before being joined to probes, so
no step collects a shingle's full posting list, and each round's pair count scales with its quota.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    try_divide,
)

from stridelake.llm import excerpts
from stridelake.llm.compact_windows import (
    SimilarityRule,
    slice_words,
    verify_passages,
    word_count,
)
from stridelake.scratch import ScratchDirectory

_EXCERPT_KEYS = ["doc_id", "origin", "family"]
_SOURCE_KEYS = ["source_doc_id", "source_origin", "family"]
_POSTING_COUNT_COLUMNS = ["n_holders", "n_repetitive"]


def find_passages_in_large_families(
    excerpts_df: DataFrame, rule: SimilarityRule, scratch: ScratchDirectory
) -> Iterator[DataFrame]:
    """Yield the matching passages found in ``excerpts_df``, one DataFrame per round."""
    postings = scratch.materialize(_repeated_shingles(excerpts_df, rule, scratch))
    seen_shingles = (
        postings.where("is_seen")
        .groupBy(_EXCERPT_KEYS)
        .agg(collect_list(struct("place", *_POSTING_COUNT_COLUMNS)).alias("seen"))
    )
    empty_passages = array().cast("array<struct<start_word: long, end_word: long>>")
    queries = excerpts_df.join(seen_shingles, _EXCERPT_KEYS).withColumn(
        "found", empty_passages
    )
    for prev_quota, quota in excerpts.round_quotas():
        queries = scratch.materialize(queries, slot="askers")
        probes = scratch.materialize(
            excerpts.probes(queries, prev_quota, quota, rule), slot="probes"
        )
        if probes.isEmpty():
            return
        pairs = _align_candidates(
            probes, _sample_postings(postings, quota), excerpts_df, rule
        )
        passages = scratch.materialize(
            verify_passages(pairs, rule, carried=["origin", "family"])
        )
        yield passages.drop("origin", "family")

        new_passages = passages.groupBy(_EXCERPT_KEYS).agg(
            collect_set(struct("start_word", "end_word")).alias("new")
        )
        queries = (
            queries.join(probes.select(_EXCERPT_KEYS), _EXCERPT_KEYS, "left_semi")
            .join(new_passages, _EXCERPT_KEYS, "left")
            .withColumn("found", concat("found", coalesce("new", empty_passages)))
            .drop("new")
        )


def _repeated_shingles(
    excerpts_df: DataFrame, rule: SimilarityRule, scratch: ScratchDirectory
) -> DataFrame:
    """Return the postings of shingles shared by multiple documents, with per-shingle counts."""
    # Recomputing this is cheaper than materializing the many shingles that occur only once.
    shingles = excerpts.shingle_postings(excerpts_df, rule)
    shingle_stats = shingles.groupBy("key").agg(
        count("*").alias("n_holders"),
        count_if("is_repetitive").alias("n_repetitive"),
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
    )
    repeated = scratch.materialize(
        shingle_stats.where(col("first_id") < col("last_id"))
    )
    is_seen = (col("first_id") < col("doc_id")).alias("is_seen")
    return shingles.join(repeated, "key").select(
        *shingles.columns, *_POSTING_COUNT_COLUMNS, is_seen
    )


def _sample_postings(postings: DataFrame, quota: int) -> DataFrame:
    """Return the first posting and about ``quota`` sampled postings per ``key`` and ``kind``."""
    posting = struct("doc_id", "origin", "place").alias("holder")
    first_postings = (
        postings.where(~col("is_seen"))
        .groupBy("key")
        .agg(F.min(posting).alias("holder"))
    )
    sampled_postings = first_postings.withColumn("kind", explode(lit([0, 1])))
    for kind, df in enumerate(
        [postings, postings.where("is_repetitive")] if quota else []
    ):
        is_sampled = col("lot") < try_divide(
            lit(quota * 2.0**32), _POSTING_COUNT_COLUMNS[kind]
        )
        sampled_postings = sampled_postings.union(
            df.where(is_sampled).select("key", posting, lit(kind))
        )
    return sampled_postings


def _align_candidates(
    probes: DataFrame,
    sampled_postings: DataFrame,
    excerpts_df: DataFrame,
    rule: SimilarityRule,
) -> DataFrame:
    """Align each probed range's ``words``, starting at ``first``, with an earlier document's."""
    shift = col("shift")
    first = col("first")
    source_origin = col("source_origin")
    pairs = (
        probes.join(sampled_postings, ["key", "kind"])
        .where(col("holder.doc_id") < col("doc_id"))
        .select(
            *_EXCERPT_KEYS,
            "low",
            "high",
            col("holder.doc_id").alias("source_doc_id"),
            col("holder.origin").alias("source_origin"),
            (col("holder.place") - col("place")).alias("shift"),
        )
        .distinct()
    )
    length = word_count("source_words")
    end = least(col("high") + rule.width - 1, source_origin + length - shift)
    aligned_source_words = slice_words(
        "source_words", first + shift - source_origin, end - first
    )
    return (
        pairs.join(
            excerpts_df.select(*_EXCERPT_KEYS, "words").toDF(
                *_SOURCE_KEYS, "source_words"
            ),
            _SOURCE_KEYS,
        )
        .withColumn("first", greatest("low", source_origin - shift))
        .withColumn("source_words", aligned_source_words)
        .where(length >= rule.min_words)
        .join(excerpts_df, _EXCERPT_KEYS)
        .withColumn("words", slice_words("words", first - col("origin"), length))
    )
