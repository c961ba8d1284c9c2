"""A document quality classifier with priors based on each document's host and path.

A logistic regression on surface features of the text gives each document its log odds. The rate of
high-quality documents is then estimated per host and per path within a host, using hierarchical
Beta priors: a path shrinks toward its host, and a host toward the corpus. The shrinkage strength is
estimated from the between-group variance (empirical Bayes, by the method of moments), so
uninformative sites have no effect. This uses only grouped aggregations; no text is shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
)

from stridelake.llm.arrays import (
    as_lists,
    lengths_to_bounds,
    flat,
    split_batches,
    row_numbers,
)
from stridelake.llm.corpus import (
    materialize_ids,
    deduplicate_by_id,
    sample_by_id,
    text_or_empty,
    exclude_ids,
)
from stridelake.llm.linear import fit_dense
from stridelake.llm.words import Words, shingle_hashes
from stridelake.scratch import ScratchDirectory, materialize

FEATURES = (
    "irregular_words",
    "upper_case_words",
    "numbers",
    "short_words",
    "sentence_ends",
    "line_breaks",
    "same_as_previous_word",
    "repeated_words",
    "repeated_trigrams",
    "characters_per_word",
    "log_words",
)

# Punctuation that commonly surrounds a word in prose.
_PUNCTUATION = ".,;:?'\"()«»“”„‘’¿¡"
# Smoothing term added to each word count, so one unusual word cannot dominate a very short text.
_EXTRA_WORDS = 5
_MAX_PRIOR_STRENGTH = 1e12


def url_host(url: Column) -> Column:
    """Return the lowercased host of a URL without ``www.``, or null if it has none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Return the first directory in a URL's path, or the empty string."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = 200_000,
) -> DataFrame:
    """Score every document, given ``labels`` with ``doc_id`` and a ``quality`` of 0 or 1.

    Returns ``doc_id``, ``kept``, the combined probability ``quality``, and its components
    ``text_quality``, ``host_quality`` and ``path_quality``. The classifier is trained on at most
    ``max_training_rows`` labelled documents; the priors are estimated from all documents.

    Null labels are ignored and duplicate labels averaged. Without labels, every document is kept. A
    null host or path is treated as empty, and an empty text is scored like a very short one. For
    other edge cases see :mod:`stridelake.llm.corpus`.
    """
    site_docs = docs.select(
        col("doc_id").cast("long"), "text", host.alias("host"), path.alias("path")
    )
    site_docs = deduplicate_by_id(
        site_docs.select("doc_id", *map(text_or_empty, ["host", "path", "text"]))
    )
    with ScratchDirectory(docs.sparkSession, "quality") as scratch:
        schema = "doc_id long, host string, path string, features array<float>"
        features_df = scratch.materialize(
            site_docs.mapInArrow(_featurize_batches, schema)
        )
        log_odds = _fit_classifier(features_df, labels, max_training_rows)
        scored = with_site_priors(features_df.withColumn("evidence", log_odds), scratch)
        return materialize(
            scored.select(
                "doc_id",
                (col("quality") >= threshold).alias("kept"),
                *(f"{prefix}quality" for prefix in ("", "text_", "host_", "path_")),
            )
        )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column
) -> DataFrame:
    """Drop the documents that :func:`score_quality` rejects, preserving all columns."""
    rejected = score_quality(docs, labels, host, path).where(~col("kept"))
    return exclude_ids(deduplicate_by_id(docs), materialize_ids(rejected))


def with_site_priors(df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Combine each row's ``evidence``, in log odds, with its ``host`` and ``path`` posteriors.

    The posteriors are leave-one-out, so a row's own evidence is not double-counted.
    """
    text_prob = _probability(col("evidence"))
    path_stats = scratch.materialize(
        df.groupBy("host", "path").agg(
            F.count("*").alias("path_n"),
            F.sum(text_prob).alias("path_good"),
            F.sum(text_prob * text_prob).alias("squares"),
        )
    )
    host_stats = scratch.materialize(
        path_stats.groupBy("host").agg(
            F.sum("path_n").alias("host_n"), F.sum("path_good").alias("host_good")
        )
    )
    path_stats = scratch.materialize(path_stats.join(host_stats, "host"))
    totals = path_stats.agg(
        F.sum("path_n"), F.sum("path_good"), F.sum("squares")
    ).first()
    count, prob_sum, sum_squares = totals if totals[0] else (1, 0.5, 0.25)
    mean = prob_sum / count
    variance = sum_squares / count - mean**2

    def posterior_mean(level: str, prior: Column, strength: float) -> Column:
        other_prob_sum = col(f"{level}_good") - text_prob
        other_count = col(f"{level}_n") - 1
        return (other_prob_sum + strength * prior) / (other_count + strength)

    strength = _prior_strength(host_stats, "host", lit(count), lit(prob_sum), variance)
    host_posterior = posterior_mean("host", lit(mean), strength)
    strength = _prior_strength(
        path_stats, "path", col("host_n"), col("host_good"), variance
    )
    path_posterior = posterior_mean("path", host_posterior, strength)
    combined_prob = _probability(
        col("evidence") + _log_odds(path_posterior) - _log_odds(lit(mean))
    )
    return df.join(path_stats, ["host", "path"]).select(
        *df.columns,
        text_prob.alias("text_quality"),
        host_posterior.alias("host_quality"),
        path_posterior.alias("path_quality"),
        combined_prob.alias("quality"),
    )


def _prior_strength(
    group_stats: DataFrame,
    level: str,
    parent_n: Column,
    parent_prob_sum: Column,
    variance: float,
) -> float:
    """Estimate the parent prior's pseudo-count from the excess variance between its groups."""
    n = col(f"{level}_n")
    squared_deviation = n * (col(f"{level}_good") / n - parent_prob_sum / parent_n) ** 2
    dof = 1 - n / parent_n
    excess, weight = group_stats.agg(
        F.sum(squared_deviation - variance * dof), F.sum(n * dof)
    ).first()
    if not weight or excess <= 0:
        return _MAX_PRIOR_STRENGTH
    return float(np.clip(variance * weight / excess - 1, 1, _MAX_PRIOR_STRENGTH))


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _log_odds(probability: Column) -> Column:
    return log((probability + 1e-9) / (1 - probability + 1e-9))


def _fit_classifier(features_df: DataFrame, labels: DataFrame, max_rows: int) -> Column:
    """Fit on a sample of the labelled rows, and return a log-odds expression over ``features``."""
    doc_labels = labels.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("label")
    )
    examples = features_df.select("doc_id", "features").join(
        doc_labels.dropna(), "doc_id"
    )
    sample = sample_by_id(examples, max_rows).toArrow()
    features = flat(sample["features"])[0].reshape(-1, len(FEATURES))
    # Add one synthetic positive example with all-zero features, so documents are kept by default.
    features = np.vstack([features, np.zeros(len(FEATURES))])
    bias, weights = fit_dense(features, np.append(sample["label"].to_numpy(), 1))
    terms = (col("features")[i] * weight for i, weight in enumerate(weights.tolist()))
    return sum(terms, lit(bias))


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        features = _extract_features(batch["text"]).astype(np.float32)
        feature_vectors = as_lists(
            features.ravel(), np.arange(len(batch) + 1) * len(FEATURES)
        )
        yield batch.drop_columns("text").append_column("features", feature_vectors)


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Compute the :data:`FEATURES` of each text. None relies on a language-specific vocabulary."""
    words = Words.of(texts)
    stripped = pc.utf8_trim(words.vocabulary, _PUNCTUATION)
    hashes = words.hashes()
    word_counts = np.diff(words.bounds)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return _row_sums(
            vocab_values.to_numpy(zero_copy_only=False)[words.codes], words.bounds
        )

    equals_previous = (
        np.diff(row_numbers(words.bounds) << 32 | words.codes, prepend=-1) == 0
    )
    totals = [
        sum_per_text(pc.invert(pc.utf8_is_alnum(stripped))),
        sum_per_text(
            pc.and_(pc.utf8_is_upper(stripped), pc.greater(pc.utf8_length(stripped), 1))
        ),
        sum_per_text(pc.utf8_is_numeric(stripped)),
        sum_per_text(pc.less_equal(pc.utf8_length(stripped), 3)),
        sum_per_text(pc.ends_with(words.vocabulary, ".")),
        pc.count_substring(texts, "\n").to_numpy(),
        _row_sums(equals_previous, words.bounds),
        _count_duplicates(hashes, words.bounds),
        _count_duplicates(*shingle_hashes(hashes, words.bounds, 3)),
    ]
    ratios = np.minimum(
        np.column_stack(totals) / (word_counts[:, None] + _EXTRA_WORDS), 1
    )
    log_word_length = np.log1p(
        sum_per_text(pc.utf8_length(words.vocabulary)) / (word_counts + _EXTRA_WORDS)
    )
    return np.column_stack([ratios, log_word_length, np.log1p(word_counts)])


def _row_sums(values: Sequence, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_bounds(values)[offsets])


def _count_duplicates(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the hashes in each row that duplicate an earlier one, comparing the top 40 bits."""
    sorted_keys = np.sort(
        row_numbers(offsets) << 40 | (hashes >> np.uint64(24)).astype(np.int64)
    )
    return _row_sums(np.diff(sorted_keys, prepend=-1) == 0, offsets)
