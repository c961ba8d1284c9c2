"""Document input rules shared by every operator in this package.

* Null text is treated as empty, and text is never truncated.
* Rows with a null ``doc_id`` are dropped, since results cannot reference them.
* Rows are deduplicated by ``doc_id``, keeping the row whose text sorts last.
* Other columns are ignored, regardless of name. Filters pass them through unchanged.
* Empty input produces an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from stridelake.operators.dedup import keep_last
from stridelake.operators.joins import broadcast_if_small
from stridelake.scratch import materialize


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``. Only rows with duplicate IDs are shuffled."""
    docs = docs.where(col("doc_id").isNotNull())
    counts = docs.groupBy("doc_id").agg(count("*").alias("rows"))
    duplicate_ids = materialize_ids(counts.where(col("rows") > 1))
    if duplicate_ids.isEmpty():
        return docs
    duplicates = docs.join(duplicate_ids, "doc_id", "left_semi").select(
        "doc_id", "text", struct("*").alias("row"), to_json(struct("*")).alias("whole")
    )
    deduplicated = keep_last(duplicates, ["doc_id"], ["text", "whole"]).select("row.*")
    return exclude_ids(docs, duplicate_ids).unionByName(deduplicated)


def select_texts(docs: DataFrame) -> DataFrame:
    """Return a non-null ``doc_id`` and ``text`` for each document."""
    return deduplicate_by_id(docs.select(col("doc_id").cast("long"), text_or_empty()))


def materialize_ids(df: DataFrame, column: str = "doc_id") -> DataFrame:
    """Materialize a column's distinct values as ``doc_id``, for use in semi and anti joins."""
    return broadcast_if_small(
        materialize(df.select(col(column).alias("doc_id")).distinct())
    )


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``ids`` from :func:`materialize_ids`, preserving column order."""
    packed = docs.select("doc_id", struct("*").alias("row"))
    return packed.join(ids, "doc_id", "left_anti").select("row.*")


def sample_by_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest ``doc_id`` hash, regardless of partitioning."""
    hash_fraction = pmod(xxhash64("doc_id"), lit(1 << 53)) / (1 << 53)
    # Pre-filter with a generous margin so that each task does not emit ``max_rows`` rows.
    sample_fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(hash_fraction < sample_fraction)
        .orderBy(hash_fraction, "doc_id")
        .limit(max_rows)
    )
