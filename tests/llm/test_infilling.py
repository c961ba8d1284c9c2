import random
import re

import pytest

from stridelake.llm import queries
from stridelake.llm.infilling import Sentinels, fill_in_middle, restore_texts
from tests.builders import make_df
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, sha256

UNIT_PATTERNS = {
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"(?s).",
}


def reference_infill_sample(doc_id, text, percent=50, markers=Sentinels(), unit="word"):
    units = re.findall(UNIT_PATTERNS[unit], text)
    hashes = [int(sha256(f"42:{doc_id}")[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if (
        not text
        or hashes[2] % 100 >= percent
        or any(m in text for m in vars(markers).values())
    ):
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    fim_format = "spm" if hashes[3] % 100 < 80 else "psm"
    segments = dict(
        p=markers.prefix + prefix, m=markers.middle + middle, s=markers.suffix + suffix
    )
    return (
        doc_id,
        len(units),
        fim_format,
        len(prefix),
        len(middle),
        "".join(map(segments.get, fim_format)),
    )


def test_infilled_texts_match_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.infilled_texts(spark, corpus), queries.INFILLED_TEXTS_SQL, corpus
    )


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
@pytest.mark.parametrize(
    "markers", [Sentinels(), Sentinels("⟨pre⟩", "<|middle|>", "<S>")]
)
def test_fuzzed_texts_match_reference_and_round_trip(spark, markers, unit):
    rng = random.Random(1)
    fragments = [*" \t\n\v\xa0\0aé中😀<>PSM", "<P", "<S>", "word "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(4000)]
    samples = fill_in_middle(
        documents(spark, texts), percent=80, markers=markers, unit=unit
    )
    assert_rows(
        samples,
        [reference_infill_sample(*row, 80, markers, unit) for row in enumerate(texts)],
    )
    assert_rows(
        restore_texts(samples, markers).select("doc_id", "text"), enumerate(texts)
    )


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_edge_case_rows(odd_docs, unit):
    samples = fill_in_middle(odd_docs, percent=100, unit=unit)
    assert_rows(
        samples,
        [
            reference_infill_sample(*row, 100, unit=unit)
            for row in EDGE_CASE_TEXTS.items()
        ],
    )
    assert (
        dict(collect_sorted_rows(restore_texts(samples), "doc_id", "text"))
        == EDGE_CASE_TEXTS
    )
    assert restore_texts(fill_in_middle(odd_docs.limit(0))).isEmpty()


def test_restore_returns_null_for_malformed_samples_and_preserves_columns(spark):
    # Synthetic samples, most of them deliberately malformed.
    cases = {
        ("<P>a<S>c<M>b", "psm"): "abc",
        ("<P>a<S>c<M>b", "spm"): None,
        ("<P>a<M>b<S>c", "psm"): None,
        ("<S>c<P>a", "spm"): None,
        ("<S><P><M>", "spm"): "",
        ("abc", None): None,
        (None, "plain"): "",
    }
    samples = make_df(
        spark, "text string, form string, rest int", [(*row, 7) for row in cases] * 2
    )
    expected = [(text, fim_format, 7) for (_, fim_format), text in cases.items()]
    assert_rows(restore_texts(samples), expected * 2)


def test_rejects_sentinels_that_could_overlap():
    with pytest.raises(ValueError, match="mistaken"):
        Sentinels("|p|", "|m|", "|s|")


def test_rejects_unknown_unit(odd_docs):
    with pytest.raises(ValueError, match="unknown unit"):
        fill_in_middle(odd_docs, unit="byte")
