"""Queries that run the text operators, given a Spark session and a dataset directory.

The directory holds ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``)
and ``labels.parquet`` (``doc_id``, ``quality``, ``toxic``). Large outputs are replaced by digests,
so that two runs are cheap to compare. Where a result can be expressed in SQL, ``sql/`` has a simple
DuckDB reference query that is not designed to scale.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stridelake.llm import (
    alignment,
    bpe,
    chat,
    exact_dedup,
    fingerprints,
    infilling,
    near_dedup,
    packing,
    passages,
    quality,
    toxicity,
)
from stridelake.llm.corpus import select_texts
from stridelake.llm.token_groups import TokenizerPair
from stridelake.llm.vocabulary import Vocabulary
from stridelake.scratch import materialize

EXACT_DUPLICATES_SQL = (files(__package__) / "sql/exact_duplicates.sql").read_text(
    "utf-8"
)
NEAR_DUPLICATES_SQL = (files(__package__) / "sql/near_duplicates.sql").read_text(
    "utf-8"
)
INFILLED_TEXTS_SQL = (files(__package__) / "sql/infilled_texts.sql").read_text("utf-8")
CONVERSATION_DIGESTS_SQL = (
    files(__package__) / "sql/conversation_digests.sql"
).read_text("utf-8")


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table of a text dataset."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token sequences."""
    pieces = packing.split_into_pieces(load(spark, data_dir, "documents"), Vocabulary())
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = Vocabulary()
    encoded = bpe.encode(load(spark, data_dir, "documents"), vocabulary)
    serialized_ids = array_join(col("ids").cast("array<string>"), " ")
    with_stats = encoded.withColumns(
        {"n_tokens": size("ids").cast("long"), "ids_sha256": sha2(serialized_ids, 256)}
    )
    decoded = bpe.decode(with_stats, vocabulary)
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, and whether deduplication retains it."""
    return near_dedup.near_duplicate_groups(load(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, using source as host and language as path since there is no URL."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    return quality.score_quality(docs, labels, host=col("source"), path=col("lang"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity with a classifier chain trained on the spam and toxic labels."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels").withColumn("spam", 1 - col("quality"))
    scores = toxicity.score_chain(
        docs, toxicity.fit_chain(docs, labels, ["spam", "toxic"])
    )
    return scores.select("doc_id", "toxic", "toxic_probability", "spam_probability")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, with the digest of its normalised text."""
    docs = load(spark, data_dir, "documents")
    digest = sha2(exact_dedup.normalise_whitespace("text"), 256).alias("text_sha256")
    return exact_dedup.exact_groups(docs).join(
        select_texts(docs).select("doc_id", digest), "doc_id"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages of 50 or more words that duplicate an earlier document, with sources."""
    return passages.find_repeated_passages(load(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers, and report how frequent its links are."""
    digest = when(col("groups") == "", "").otherwise(sha2("groups", 256))
    aligned = alignment.align_tokenizers(
        load(spark, data_dir, "documents"), TokenizerPair(), digest
    )
    return aligned.documents.withColumnRenamed("groups", "groups_sha256")


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of output and restored text."""
    samples = infilling.fill_in_middle(load(spark, data_dir, "documents"))
    restored = infilling.restore_texts(
        samples.withColumn("output_sha256", sha2("text", 256))
    )
    return restored.withColumn("restored_sha256", sha2("text", 256)).drop("text")


def fingerprint_likeness(
    texts: DataFrame, edited_texts: DataFrame, doc_pairs: DataFrame
) -> DataFrame:
    """Compute each text's fingerprint similarity to its edited version and to another document.

    ``texts`` and ``edited_texts`` have one ``text`` per ``doc_id``. ``doc_pairs`` has each
    document's ``n_chars`` and the other document's id as ``next_id``. Empty input yields no rows.
    """
    edited_texts = edited_texts.withColumn("edited_sha256", sha2("text", 256))
    original_fingerprints = materialize(fingerprints.fingerprint_documents(texts))
    edited_fingerprints = materialize(
        fingerprints.fingerprint_texts(edited_texts, ["doc_id", "edited_sha256"])
    )
    return (
        doc_pairs.join(
            original_fingerprints.toDF("next_id", "next_fingerprint"), "next_id"
        )
        .join(original_fingerprints, "doc_id")
        .join(
            edited_fingerprints.withColumnRenamed("fingerprint", "edited_fingerprint"),
            "doc_id",
        )
        .select(
            "doc_id",
            col("n_chars").cast("long"),
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            fingerprints.fingerprint_similarity(
                "fingerprint", "edited_fingerprint"
            ).alias("near_edited"),
            fingerprints.fingerprint_similarity(
                "fingerprint", "next_fingerprint"
            ).alias("near_next"),
        )
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the resulting turns and masked text.

    SHA-256 is sequential, so unlike formatting, this aggregates each conversation into one row.
    """
    windows = chat.parse_windows(chat.format_windows(turns))

    def serialize_turn(turn: Column) -> Column:
        return concat(turn.role, lit("\n"), turn.text, lit("\n"))

    serialized_windows = windows.select(
        "conv_id",
        "first_turn",
        ((col("first_turn") == 0) & col("is_last")).alias("is_whole"),
        size("turns").alias("n_turns"),
        array_join(transform("turns", serialize_turn), "").alias("turns"),
        array_join("targets", "").alias("loss"),
        length("text").alias("formatted_chars"),
    ).withColumn("loss_chars", length("loss"))

    # Hash single-window conversations before the shuffle, and all others after it.
    def hash_before_shuffle(name: str) -> Column:
        return when(col("is_whole"), sha2(name, 256)).otherwise(col(name))

    def hash_after_shuffle(name: str) -> Column:
        joined = array_join(
            sort_array(collect_list(struct("first_turn", name)))[name], ""
        )
        return when(col("is_whole"), joined).otherwise(sha2(joined, 256))

    return (
        serialized_windows.withColumns(
            {name: hash_before_shuffle(name) for name in ("turns", "loss")}
        )
        .groupBy("conv_id", "is_whole")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            hash_after_shuffle("turns").alias("turns_sha256"),
            F.sum("loss_chars").alias("loss_chars"),
            hash_after_shuffle("loss").alias("loss_sha256"),
            F.sum("formatted_chars").alias("formatted_chars"),
        )
        .drop("is_whole")
    )
