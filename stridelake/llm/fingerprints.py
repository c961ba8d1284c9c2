"""Document fingerprints by consistent weighted sampling, in built-in functions only.

For each sample and term, r and c follow Gamma(2, 1) and β is uniform, all drawn from hashes of the
term. A term of weight w gets the step t = ⌊ln w / r + β⌋ and the score a = c / exp(r (t − β + 1)),
and the sample is the (term, t) with the lowest score. Two documents agree in a sample with a
probability equal to their generalised Jaccard similarity, Σ min(w) / Σ max(w); see Ioffe, "Improved
consistent sampling, weighted minhash and L1 sketching" (2010).

The score itself identifies its term and step, so a sample is a plain ``min``. Terms are counted
within the row and the minima are taken inside the tasks, so only signatures are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from stridelake.llm.corpus import text_or_empty, select_texts
from stridelake.operators.shape import evaluate_once

_HEX_DIGITS = 4
# The lowest score is exponential with the total weight as its rate. It exceeds this many times its
# mean with a probability of 2e-9, so terms that surely score higher need no logarithm.
_SCORE_CUTOFF = 20.0


def fingerprint_documents(docs: DataFrame, samples: int = 64) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each document; see :mod:`stridelake.llm.corpus`."""
    return fingerprint_texts(select_texts(docs), ["doc_id"], samples)


def fingerprint_texts(
    rows: DataFrame, keys: Sequence[str], samples: int = 64
) -> DataFrame:
    """The ``keys`` and the ``fingerprint`` of each ``text``, with four hex digits per sample.

    Terms are the lower-cased words of the whole text, weighted by their counts. Null, empty and
    blank texts share one fingerprint. Repeated rows give one row, and a null key is a key like any
    other. Columns other than the keys and the text are ignored.
    """
    names = [f"key_{place}" for place in range(len(keys))]
    terms = weighted_terms(rows.select(*keys, "text").toDF(*names, "text"))
    lowest = [
        expr(f"min({_score_sql(sample)}) AS sample_{sample}")
        for sample in range(samples)
    ]
    digits = ", ".join(
        f"lpad(hex(pmod(xxhash64(sample_{sample}), {16**_HEX_DIGITS})), {_HEX_DIGITS}, '0')"
        for sample in range(samples)
    )
    signed = (
        terms.groupBy(*names)
        .agg(*lowest)
        .selectExpr(*names, f"lower(concat({digits}))")
    )
    return signed.toDF(*keys, "fingerprint")


def weighted_terms(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by a row per distinct word: its hash ``term``, ``weight`` and the ``total``.

    A text without words has the empty word as its one term.
    """
    words = array_remove(split(lower(text_or_empty()), r"[\x20\x09-\x0D]"), "")
    terms = evaluate_once(rows, "words", words)
    words = when(size("words") > 0, col("words")).otherwise(array(lit("")))
    terms = evaluate_once(
        terms, "hashes", sort_array(transform(words, lambda w: xxhash64(w)))
    )
    run_ends = F.filter(
        sequence(lit(1), size("hashes")),
        lambda end: ~get("hashes", end - 1).eqNullSafe(get("hashes", end)),
    )
    terms = evaluate_once(terms, "ends", run_ends)
    run_start = coalesce(get("ends", col("run") - 1), lit(0))
    return terms.select("*", posexplode("ends").alias("run", "end")).select(
        *(name for name in rows.columns if name != "text"),
        get("hashes", col("end") - 1).alias("term"),
        (col("end") - run_start).cast("double").alias("weight"),
        size("hashes").cast("double").alias("total"),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """The share of samples in which two fingerprints agree, or null if either is null."""
    places = sequence(lit(1), length(left), lit(_HEX_DIGITS))
    agreeing = F.filter(
        places,
        lambda at: substring(left, at, _HEX_DIGITS)
        == substring(right, at, _HEX_DIGITS),
    )
    return when(isnotnull(right), size(agreeing) / size(places))


def _score_sql(sample: int) -> str:
    """SQL for a term's score in one sample; null where a cheap lower bound rules the term out."""

    def uniform(draw: int, shift: int, bits: int) -> str:
        drawn = f"shiftright(xxhash64(term ^ {2 * sample + draw}L), {shift}) & {2**bits - 1}L"
        return f"((double({drawn}) + 0.5D) * {2.0**-bits}D)"

    # A Gamma(2, 1) variable is minus the logarithm of a product of two uniform ones.
    for_r = f"({uniform(0, 0, 32)} * {uniform(0, 32, 32)})"
    for_c = f"({uniform(1, 0, 22)} * {uniform(1, 22, 22)})"
    r = f"(-ln({for_r}))"
    c = f"(-ln({for_c}))"
    beta = uniform(1, 44, 20)
    step = f"if(weight = 1D, 0D, double(floor(ln(weight) / {r} + {beta})))"
    # The score is at least c exp(-r) / w, and -ln x is at least 2 (1 - x) / (1 + x).
    may_win = f"(1D - {for_c}) * {for_r} * total < {_SCORE_CUTOFF / 2}D * weight * (1D + {for_c})"
    return f"CASE WHEN {may_win} THEN {c} * exp({r} * ({beta} - 1D - {step})) END"
