"""Build training sequences from raw documents: filter, deduplicate in three stages, and pack.

Each stage takes the Spark session, the previous stage's output and the dataset directory. All
stages except the last preserve the input columns. Each result is materialized in the shared
checkpoint directory, so losing an executor recomputes at most the current stage. See
:mod:`stridelake.llm.corpus` for how edge-case rows are handled. In addition to ``doc_id`` and
``text``, documents require ``source`` and ``lang`` (used for the quality priors) and ``n_chars``
(updated when the text changes). All three are nullable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length

from stridelake.llm import exact_dedup, near_dedup, packing, passages, quality
from stridelake.llm.queries import load
from stridelake.llm.vocabulary import Vocabulary
from stridelake.scratch import ScratchDirectory


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, using source and language priors."""
    labels = load(spark, sf_dir, "labels")
    return quality.drop_low_quality(docs, labels, host=col("source"), path=col("lang"))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, keeping the first occurrence."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each repeated passage only in its first document and recompute ``n_chars``."""
    deduplicated = passages.remove_passages(docs, passages.find_repeated_passages(docs))
    return deduplicated.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token IDs, checksum and sequence position."""
    pieces = packing.split_into_pieces(docs, Vocabulary())
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("minhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a dataset directory and return the packed pieces."""
    scratch = ScratchDirectory(spark, "corpus")
    df = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = scratch.materialize(stage(spark, df, sf_dir), slot="stage")
    return df
