"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Candidates are narrowed by text length, then by a prefix hash. Only the remaining candidates are
read again and hashed in full. Each step uses partial aggregation before the shuffle and joins back
to a materialized table, which lets Spark split skewed groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    xxhash64,
)

from stridelake.llm.corpus import (
    materialize_ids,
    deduplicate_by_id,
    select_texts,
    exclude_ids,
)
from stridelake.scratch import ScratchDirectory, materialize

# Matches any whitespace run except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def exact_groups(docs: DataFrame, prefix_chars: int = 128) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every document.

    Documents with equal text after :func:`normalise_whitespace` form a group, and the smallest ID
    is kept. ``prefix_chars`` only affects how many texts are hashed in full. Null and empty texts
    form one group; see :mod:`stridelake.llm.corpus` for other edge cases.
    """
    texts = select_texts(docs).withColumn("text", normalise_whitespace("text"))
    with ScratchDirectory(docs.sparkSession, "exact-groups") as scratch:
        candidates = scratch.materialize(
            texts.select(
                "doc_id",
                octet_length("text").alias("length"),
                xxhash64(substring("text", 1, prefix_chars)).alias("prefix"),
            )
        )
        for keys in (["length"], ["length", "prefix"]):
            duplicate_groups = scratch.materialize(_duplicate_groups(candidates, keys))
            candidates = candidates.join(duplicate_groups, keys, "left_semi")

        candidate_texts = texts.join(materialize_ids(candidates), "doc_id", "left_semi")
        hashed = scratch.materialize(
            candidate_texts.select("doc_id", sha2("text", 256).alias("digest"))
        )
        duplicate_groups = scratch.materialize(_duplicate_groups(hashed, ["digest"]))
        duplicates = materialize(hashed.join(duplicate_groups, "digest").drop("digest"))

    keep_id = coalesce("keep_id", "doc_id")
    return texts.join(duplicates, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents kept by :func:`exact_groups`, with all their columns."""
    return exclude_ids(
        deduplicate_by_id(docs), materialize_ids(exact_groups(docs).where(~col("kept")))
    )


def _duplicate_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    aggregations = F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    return df.groupBy(*keys).agg(*aggregations).where(col("group_size") > 1)
