import math
import operator
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql.functions import col

from stridelake.llm.fingerprints import fingerprint_documents, fingerprint_similarity
from stridelake.llm.queries import fingerprint_likeness
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_words, sha256


def reference_minhash_samples(text, num_samples):
    """Return the (term, step) of each weighted MinHash sample by exhaustively scoring all terms."""

    def hash_term(term, salt):
        salted_hash = xxhash.xxh64_intdigest(term.encode(), 42) ^ salt
        return xxhash.xxh64_intdigest(salted_hash.to_bytes(8, "little"), 42)

    def uniform(bits, shift, width):
        return ((bits >> shift) % 2**width + 0.5) / 2**width

    def score_term(term, weight, sample_idx):
        first_hash = hash_term(term, 2 * sample_idx)
        second_hash = hash_term(term, 2 * sample_idx + 1)
        r = -math.log(uniform(first_hash, 0, 32) * uniform(first_hash, 32, 32))
        c = -math.log(uniform(second_hash, 0, 22) * uniform(second_hash, 22, 22))
        beta = uniform(second_hash, 44, 20)
        step = math.floor(math.log(weight) / r + beta)
        return c / (math.exp(r * (step - beta)) * math.exp(r)), term, step

    weights = Counter(text.split()).items()
    return [
        min(score_term(*entry, sample_idx) for entry in weights)[1:]
        for sample_idx in range(num_samples)
    ]


def compare_signatures(left, right):
    return [left[i : i + 4] == right[i : i + 4] for i in range(0, len(left), 4)]


def test_sample_match_rate_estimates_weighted_jaccard(spark, capsys):
    pairs = []
    for seed in range(60):
        words = random_words(seed, 120)
        pairs.append((words * 2, words[: 2 * seed + 1] * (1 + seed % 5) + words[100:]))
    docs = documents(spark, [text for pair in pairs for text in pair])
    fingerprints_df = fingerprint_documents(docs)
    fingerprints_df.explain()
    assert not re.search("Python|InArrow|Pandas", capsys.readouterr().out)

    fingerprints = dict(collect_sorted_rows(fingerprints_df))
    errors = []
    outcomes = Counter()
    for i, pair in enumerate(pairs):
        matches = compare_signatures(fingerprints[2 * i], fingerprints[2 * i + 1])
        reference_samples = [
            reference_minhash_samples(" ".join(words), 64) for words in pair
        ]
        outcomes.update(zip(map(operator.eq, *reference_samples), matches))
        left, right = map(Counter, pair)
        errors.append(
            np.mean(matches) - (left & right).total() / (left | right).total()
        )
    # Distinct samples collide on their four hex digits with probability 1/65,536.
    assert outcomes[True, False] == 0 and outcomes[False, True] <= 1
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.075


def test_fingerprint_similarity(spark):
    pairs = [("aaaabbbb", "aaaabbbc"), ("aaaa", "aaaa"), (None, "aaaa"), ("aaaa", None)]
    similarity_df = make_df(spark, "a string, b string", pairs).select(
        fingerprint_similarity("a", col("b"))
    )
    assert [value for (value,) in similarity_df.collect()] == [0.5, 1.0, None, None]


def test_edge_case_rows(odd_docs):
    actual = dict(collect_sorted_rows(fingerprint_documents(odd_docs, samples=8)))
    assert actual.keys() == EDGE_CASE_TEXTS.keys() and set(
        map(len, actual.values())
    ) == {32}
    assert actual[-5] == actual[1] == actual[2] != actual[3] == actual[5] != actual[4]
    assert fingerprint_documents(odd_docs.limit(0), samples=8).isEmpty()


def test_computes_similarity_to_edited_version_and_next_document(spark):
    texts = [" ".join(random_words(seed, 40)) for seed in (1, 1, 2)]
    edited_texts = [texts[0], texts[1][:100], ""]
    links = [(doc_id, len(text), (doc_id + 1) % 3) for doc_id, text in enumerate(texts)]
    links = make_df(spark, "doc_id long, n_chars int, next_id long", links)
    similarity_df = fingerprint_likeness(
        documents(spark, texts), documents(spark, edited_texts), links
    )
    rows = similarity_df.orderBy("doc_id").collect()
    for row, edited_text, next_row in zip(
        rows, edited_texts, [*rows[1:], rows[0]], strict=True
    ):
        assert row.edited_sha256 == sha256(edited_text)
        assert row.near_edited == np.mean(
            compare_signatures(row.fingerprint, row.edited_fingerprint)
        )
        assert row.near_next == np.mean(
            compare_signatures(row.fingerprint, next_row.fingerprint)
        )
    assert (
        rows[0].near_edited
        == rows[0].near_next
        == 1
        > rows[1].near_edited
        > rows[1].near_next
    )
