"""Multi-label toxicity classification with a classifier chain.

Each category has a linear model over a text's term frequencies and the probabilities of the
preceding categories; see Read et al., "Classifier chains for multi-label classification" (2011).
Later models are trained on out-of-fold probabilities, so the weight given to an earlier model
reflects its performance on held-out texts.

Every term in the training sample is a candidate feature; :mod:`stridelake.llm.lasso` selects the
predictive ones separately for each fold. Scoring is one pass over the texts without a shuffle.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, listagg, lit, octet_length, pmod, xxhash64

from stridelake.llm.arrays import (
    lengths_to_bounds,
    split_batches,
    pack_binary,
    row_numbers,
)
from stridelake.llm.corpus import materialize_ids, sample_by_id, select_texts
from stridelake.llm.lasso import ENTRY_DTYPE, LassoModels
from stridelake.llm.linear import sigmoid
from stridelake.llm.words import Words
from stridelake.scratch import ScratchDirectory

_STEM_LENGTHS = range(3, 8)
_NGRAM_LENGTH = 4
_CHUNK_BYTES = 1 << 20
# A term's rate is its count per _PER_WORDS words, smoothed for short texts and then capped.
_PER_WORDS = 600
_EXTRA_WORDS = 300
_HIGHEST_RATE = 4


class _TermFrequencies(NamedTuple):
    """Sparse term ``rates`` for a batch of texts; ``numbers`` holds indices into ``names``."""

    names: pa.StringArray
    numbers: np.ndarray
    rates: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class CategoryClassifier:
    """One category's model and its cross-validation metrics.

    ``weights`` has an entry per term of the chain, then one per preceding category's probability.
    """

    category: str
    bias: float
    weights: np.ndarray
    held_out_precision: float
    held_out_recall: float


@dataclass(frozen=True)
class ClassifierChain:
    """The terms that any model uses, and the models in the order in which they are applied."""

    terms: pa.StringArray
    links: Sequence[CategoryClassifier]


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    n_folds: int = 3,
    max_training_rows: int = 20_000,
) -> ClassifierChain:
    """Fit a chain on ``labels``, which has ``doc_id`` and a 0/1 column for each category.

    At most ``max_training_rows`` labelled documents are used, with all their terms. A null label
    excludes the row from that category only, and duplicate labels resolve to their maximum. A
    category without positive examples (for example, with empty input) is never flagged.
    """
    texts = select_texts(docs)
    label_cols = [f"label_{i}" for i in range(len(categories))]
    max_labels = [
        F.max(col(c).cast("int")).alias(name) for c, name in zip(categories, label_cols)
    ]
    doc_labels = (
        labels.groupBy("doc_id").agg(*max_labels).dropna("all", subset=label_cols)
    )
    with ScratchDirectory(docs.sparkSession, "toxicity") as scratch:
        sample = sample_by_id(
            doc_labels.join(texts, "doc_id", "left_semi"), max_training_rows
        )
        fold = pmod(xxhash64("doc_id", lit("fold")), lit(n_folds))
        sample = scratch.materialize(sample.withColumn("fold", fold))
        sample_table = sample.toArrow().sort_by("doc_id")
        examples = texts.join(materialize_ids(sample), "doc_id", "left_semi")
        features = scratch.materialize(
            _build_term_columns(examples, sample_table["doc_id"].to_numpy())
        )

        # Fold ``n_folds`` is empty, so the last model is trained on all rows.
        fold_ids = sample_table["fold"].to_numpy()
        out_of_fold = {}
        fitted = []
        for name in label_cols:
            label = sample_table[name].cast(pa.float64()).to_numpy()
            train_mask = (fold_ids != np.arange(n_folds + 1)[:, None]) & ~np.isnan(
                label
            )
            models = LassoModels(label, train_mask)
            models.fit(features, out_of_fold)
            probability = sigmoid(models.log_odds[fold_ids, np.arange(len(label))])
            out_of_fold[f"probability of {name}"] = probability
            final_weights = {
                key: weight[-1] for key, weight in models.weights.items() if weight[-1]
            }
            fitted.append(
                (
                    models.bias[-1],
                    final_weights,
                    _precision_and_recall(probability, label),
                )
            )

    terms = sorted(
        {term for _, final_weights, _ in fitted for term in final_weights}
        - out_of_fold.keys()
    )
    classifiers = []
    for i, (category, (bias, final_weights, metrics)) in enumerate(
        zip(categories, fitted)
    ):
        weights = np.array(
            [final_weights.get(name, 0.0) for name in [*terms, *list(out_of_fold)[:i]]]
        )
        classifiers.append(CategoryClassifier(category, float(bias), weights, *metrics))
    return ClassifierChain(pa.array(terms, pa.string()), classifiers)


def score_chain(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and, per category, a ``{category}`` flag and ``{category}_probability``.

    A null or empty text has no terms and gets the models' base rates; for other edge cases see
    :mod:`stridelake.llm.corpus`.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=_CHUNK_BYTES):
            _, term_ids, rates, offsets = _extract_terms(batch["text"], chain.terms)
            row_ids = row_numbers(offsets)
            previous_probs = []
            result = {"doc_id": batch["doc_id"]}
            for classifier in chain.links:
                term_log_odds = np.bincount(
                    row_ids, classifier.weights[term_ids] * rates, len(batch)
                )
                chain_log_odds = sum(
                    map(
                        np.multiply,
                        classifier.weights[len(chain.terms) :],
                        previous_probs,
                    )
                )
                probability = sigmoid(classifier.bias + term_log_odds + chain_log_odds)
                previous_probs.append(probability)
                result[classifier.category] = probability >= threshold
                result[f"{classifier.category}_probability"] = probability
            yield pa.record_batch(result)

    fields = [
        f"`{c.category}` boolean, `{c.category}_probability` double"
        for c in chain.links
    ]
    return select_texts(docs).mapInArrow(
        score_batches, ", ".join(["doc_id long", *fields])
    )


def _extract_terms(
    texts: pa.Array, vocabulary: pa.StringArray | None = None
) -> _TermFrequencies:
    """Compute each text's term frequencies, restricted to ``vocabulary`` if given.

    Each word yields its lowercased form without surrounding punctuation, its prefix stems, and its
    last two characters as written. An extra term marks a word repeated several times in a row.
    """
    words = Words.of(texts)
    stripped = pc.utf8_trim(pc.utf8_lower(words.vocabulary), string.punctuation)

    def extract_stems(length: int) -> pa.StringArray:
        longer_words = pc.if_else(
            pc.greater(pc.utf8_length(stripped), length), stripped, None
        )
        return pc.binary_join_element_wise(
            "starts", pc.utf8_slice_codeunits(longer_words, 0, length), " "
        )

    suffixes = pc.binary_join_element_wise(
        "ends", pc.utf8_slice_codeunits(words.vocabulary, -2), " "
    )
    term_arrays = [stripped, *map(extract_stems, _STEM_LENGTHS), suffixes]
    all_terms = pa.concat_arrays([*term_arrays, pa.array(["word in a row"])])
    terms = all_terms.drop_null().unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(all_terms, terms).fill_null(-1).to_numpy()

    row_bits = row_numbers(words.bounds) << 32
    run_lengths = np.diff(
        np.flatnonzero(np.diff(row_bits | words.codes, prepend=-1, append=-1))
    )
    keys = [
        row_bits | word_to_term[words.codes]
        for word_to_term in term_ids[:-1].reshape(len(term_arrays), -1)
    ]
    keys.append(
        row_bits[np.repeat(run_lengths >= _NGRAM_LENGTH, run_lengths)] | term_ids[-1]
    )
    keys = np.sort(np.concatenate([entries[entries >= 0] for entries in keys]))
    key_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    row_ids = keys[key_starts] >> 32
    counts = np.diff(key_starts, append=len(keys))
    rates = counts * _PER_WORDS / (np.diff(words.bounds)[row_ids] + _EXTRA_WORDS)
    return _TermFrequencies(
        terms,
        keys[key_starts] & 0xFFFFFFFF,
        np.minimum(rates, _HIGHEST_RATE).astype(np.float32),
        lengths_to_bounds(np.bincount(row_ids, minlength=len(texts))),
    )


def _build_term_columns(examples: DataFrame, ids: np.ndarray) -> DataFrame:
    """Build a sparse rate column per term found in multiple examples. Rows index into ``ids``."""
    postings = examples.mapInArrow(
        partial(_build_inverted_index, ids), "name string, entries binary"
    )
    term_columns = postings.groupBy("name").agg(listagg("entries").alias("entries"))
    return term_columns.where(octet_length("entries") > ENTRY_DTYPE.itemsize)


def _build_inverted_index(
    ids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, size=_CHUNK_BYTES):
        terms, term_ids, rates, offsets = _extract_terms(batch["text"])
        row_ids = np.searchsorted(ids, batch["doc_id"].to_numpy())[row_numbers(offsets)]
        entries = np.rec.fromarrays([row_ids, rates], ENTRY_DTYPE)[term_ids.argsort()]
        term_offsets = lengths_to_bounds(np.bincount(term_ids, minlength=len(terms)))
        yield pa.record_batch(
            {"name": terms, "entries": pack_binary(entries, term_offsets)}
        )


def _precision_and_recall(
    probability: np.ndarray, label: np.ndarray
) -> tuple[float, float]:
    predicted = (probability >= 0.5) & ~np.isnan(label)
    actual = label == 1
    true_positives = np.count_nonzero(predicted & actual)
    return float(true_positives / max(predicted.sum(), 1)), float(
        true_positives / max(actual.sum(), 1)
    )
