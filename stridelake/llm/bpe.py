"""Encode documents to BPE token IDs and decode them, matching the ``tokenizers`` library.

Spark counts the words in the corpus, and the most frequent are compiled with their token IDs into a
:class:`~stridelake.llm.lexicon.Lexicon`. Tasks memory-map the lexicon, look up each distinct word
in a batch, and fall back to exact BPE merges for missing words. No text is shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, octet_length
from pyspark.sql.types import StructType

from stridelake.llm.arrays import split_batches
from stridelake.llm.corpus import select_texts
from stridelake.llm.lexicon import Lexicon, distribute_lexicon
from stridelake.llm.vocabulary import Vocabulary
from stridelake.llm.words import Words
from stridelake.scratch import ScratchDirectory

_COUNTED_BYTES = 1 << 23
_CANDIDATES_PER_ENTRY = 30


def word_counts(docs: DataFrame) -> DataFrame:
    """Return each distinct ``word`` in the corpus, without normalization, and its ``count``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=_COUNTED_BYTES):
            words = Words.of(batch["text"])
            yield pa.record_batch(
                {"word": words.vocabulary, "count": np.bincount(words.codes)}
            )

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_words, "word string, count long")
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def compile_lexicon(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_words: int = 100_000,
    max_word_bytes: int = 48,
) -> Lexicon:
    """Build a lexicon of the most frequent words. The limits affect speed, never token IDs."""
    count = col("count")
    eligible = word_counts(docs).where(
        (count > 1) & (octet_length("word") <= max_word_bytes)
    )
    with ScratchDirectory(docs.sparkSession, "word-counts") as scratch:
        eligible = scratch.materialize(eligible)
        # A relative frequency threshold caps the number of candidates regardless of corpus size.
        min_count = (eligible.agg(F.sum(count)).first()[0] or 0) / (
            _CANDIDATES_PER_ENTRY * max_words
        )
        top_words = (
            eligible.where(count >= min_count)
            .orderBy(count.desc(), "word")
            .limit(max_words)
        )
        words = top_words.toArrow()["word"].combine_chunks().cast(pa.string())
    return Lexicon.compile(
        dict(zip(words.to_pylist(), vocabulary.encode_words(words).to_pylist()))
    )


def encode_batches(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    lexicon_name: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Encode batches of ``doc_id`` and ``text`` to ``doc_id`` and ``ids`` within a task."""
    lexicon = Lexicon.mapped(lexicon_name) if lexicon_name else Lexicon.compile({})
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        is_cached, cached_ids = lexicon.look_up(words.vocabulary)
        computed_ids = vocabulary.encode_words(words.vocabulary.filter(~is_cached))
        indices = (
            np.where(
                is_cached, np.cumsum(is_cached), len(cached_ids) + np.cumsum(~is_cached)
            )
            - 1
        )
        ids = words.expand(pa.concat_arrays([cached_ids, computed_ids]).take(indices))
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def encode(
    docs: DataFrame, vocabulary: Vocabulary, lexicon: Lexicon | None = None
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, without adding special tokens.

    If ``lexicon`` is omitted, one is compiled from ``docs``. Null, empty or blank texts produce no
    token IDs. See :mod:`stridelake.llm.corpus` for other edge cases.
    """
    lexicon_name = distribute_lexicon(
        lexicon or compile_lexicon(docs, vocabulary), docs.sparkSession
    )
    return select_texts(docs).mapInArrow(
        lambda batches: encode_batches(batches, vocabulary, lexicon_name),
        "doc_id long, ids array<int>",
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each row's ``ids`` with the decoded ``text``, preserving other columns.

    Special tokens are included in the text. A null list is treated as empty, and null or unknown
    IDs are skipped.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids", size=1 << 19):
            yield batch.append_column(
                "text", vocabulary.decode(batch["ids"])
            ).drop_columns("ids")

    ids = coalesce(col("ids").cast("array<int>"), array())
    df = encoded.drop("text").withColumn("ids", ids)
    return df.mapInArrow(
        decode_batches, StructType(list(df.drop("ids").schema)).add("text", "string")
    )
