import random
from collections import defaultdict
from itertools import combinations, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stridelake.llm import excerpts, queries
from stridelake.llm.compact_windows import SimilarityRule, cartesian_nodes, word_lists
from stridelake.llm.passages import (
    PassageSearchConfig,
    remove_passages,
    find_repeated_passages,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_words,
    make_shingles,
    load_texts,
    split_words,
)


def assert_complete_and_sound(texts, passages):
    """Assert that the passages cover every exact 50-word repeat and are similar to their sources."""
    words = {doc_id: split_words(text) for doc_id, text in texts.items()}
    spans = defaultdict(list)
    for doc_id, start, end, source_id, source_start, _ in collect_sorted_rows(passages):
        spans[doc_id].append((start, end))
        doc_shingles = make_shingles(words[doc_id][start:end])
        source_shingles = make_shingles(
            words[source_id][source_start : source_start + end - start]
        )
        assert (
            source_id < doc_id
            and end - start >= 50
            and len(doc_shingles & source_shingles)
            >= 0.7 * len(doc_shingles | source_shingles)
        )
    first_doc_by_hash = {}
    for doc_id in sorted(words):
        for pos in range(len(words[doc_id]) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[doc_id][pos : pos + 50])), doc_id
                )
                < doc_id
            ):
                assert any(start <= pos <= end - 50 for start, end in spans[doc_id])


def brute_force_near_duplicate_words(texts):
    """Return (doc_id, position) for each word in a repeated passage, comparing all pairs of texts.

    Assumes the texts are aligned word for word.
    """
    shingles = [
        [tuple(text[pos : pos + 5]) for pos in range(len(text) - 4)] for text in texts
    ]
    windows = [
        [set(row[pos : pos + 46]) for pos in range(len(row) - 45)] for row in shingles
    ]
    duplicate_positions = set()
    for source_id, doc_id in combinations(range(len(texts)), 2):
        window_pairs = zip(windows[doc_id], windows[source_id])
        meets_threshold = [
            4 * len(left & right) >= 3 * len(left | right)
            for left, right in window_pairs
        ]
        for is_similar, run in groupby(
            range(len(meets_threshold)), meets_threshold.__getitem__
        ):
            starts = list(run)
            positions = range(starts[0], starts[-1] + 46)
            matches = [
                pos
                for pos in positions
                if shingles[doc_id][pos] == shingles[source_id][pos]
            ]
            if is_similar and matches[-1] + 5 - matches[0] >= 50:
                duplicate_positions |= {
                    (doc_id, pos) for pos in range(matches[0], matches[-1] + 5)
                }
    return duplicate_positions


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 1000), unique=True, max_size=60), st.integers(2, 9))
def test_windows_match_cartesian_subtrees_meeting_minimum_span(values, span):
    def subtrees(low, high):
        if high - low >= span:
            root = min(range(low, high), key=values.__getitem__)
            yield from subtrees(low, root)
            yield root, max(low, root - span + 1), min(root, high - span)
            yield from subtrees(root + 1, high)

    hashes = np.array(values, np.uint64) << np.uint64(32)
    nodes = cartesian_nodes(hashes, np.arange(len(values)) + span <= len(values), span)
    assert list(zip(*nodes)) == list(subtrees(0, len(values)))


def test_corpus_passages_pass_brute_force_check(spark, corpus):
    assert_complete_and_sound(
        load_texts(corpus), queries.repeated_passages(spark, corpus)
    )


def test_finds_and_removes_injected_passages_at_exact_word_offsets(spark, many_tasks):
    exact = random_words(1, 50)
    near = random_words(2, 120)
    fragmented = random_words(3, 60)
    edited = [*near[:40], "other", *near[41:90], "inserted", *near[90:]]

    def pad_passage(seed, passage):
        return random_words(seed, 30) + passage + random_words(seed + 100, 30)

    texts = [
        # Each shingle of the fragmented passage first occurs in a fragment too short to match.
        *(
            pad_passage(10 + start, fragmented[start : start + 20])
            for start in range(0, 50, 10)
        ),
        *(
            pad_passage(seed, passage)
            for seed, passage in [(5, exact), (6, near), (7, fragmented)]
        ),
        pad_passage(8, [word.upper() for word in exact]),
        pad_passage(9, edited),
        pad_passage(11, fragmented),
        pad_passage(12, exact[1:]),
        random_words(13, 60) * 3,
        exact,
    ]
    docs = documents(spark, texts)
    passages = find_repeated_passages(docs)
    expected = [(8, 30, 80, 5), (9, 30, 151, 6), (10, 30, 90, 7), (13, 0, 50, 5)]
    assert_rows(passages.drop("source_start_word", "similarity"), expected)
    assert_complete_and_sound(dict(collect_sorted_rows(docs)), passages)

    expected_texts = {doc_id: " ".join(text) for doc_id, text in enumerate(texts[:13])}
    expected_texts |= {
        doc_id: " ".join(pad_passage(seed, []))
        for doc_id, seed in [(8, 8), (9, 9), (10, 11)]
    }
    assert dict(collect_sorted_rows(remove_passages(docs, passages))) == expected_texts


def test_finds_near_duplicate_when_first_occurrence_does_not_match(spark):
    def replace_word(words, pos):
        return [*words[:pos], f"other{pos}", *words[pos + 1 :]]

    # Synthetic passages. The earliest document contains an edited copy, only fragments, or
    # fragments followed by the full passage.
    texts, expected = [], []
    for seed in range(12):
        original = random_words(seed, 60)
        fragments = [
            word
            for pos in range(40, -1, -10)
            for word in [*original[pos : pos + 20], f"gap{pos}"]
        ]
        source_texts = [
            [replace_word(original, 20), original],
            [fragments, original],
            [fragments + original],
        ][seed % 3]
        texts += [*source_texts, replace_word(original, 40)]
        expected.append(
            (len(texts) - 1, 0, 60, len(texts) - 2, len(source_texts[-1]) - 60, 41 / 51)
        )
    passages = find_repeated_passages(documents(spark, texts))
    assert_rows(
        passages.where(passages.doc_id.isin([row[0] for row in expected])), expected
    )


@pytest.mark.parametrize("tiling", [{}, {"tile_words": 500}])
def test_passages_in_edited_copies_match_brute_force(spark, many_tasks, tiling):
    # Synthetic near-duplicate clusters. The first copy in each has the most edits.
    texts = [
        random_words(f"before {seed}", 20)
        + replace_random_words(
            random_words(seed // 25, 130), seed, 1 + seed % 4 if seed % 25 else 8
        )
        + random_words(f"after {seed}", 20)
        for seed in range(100)
    ]
    docs = documents(spark, texts)
    passages = find_repeated_passages(docs, PassageSearchConfig(**tiling))
    spans = collect_sorted_rows(passages, "doc_id", "start_word", "end_word")
    actual = {
        (doc_id, pos) for doc_id, start, end in spans for pos in range(start, end)
    }
    expected = brute_force_near_duplicate_words(texts)
    assert (len(actual & expected), len(actual - expected)) == (len(expected), 0)
    for doc_id, start, end, source_id, source_start, similarity in collect_sorted_rows(
        passages
    ):
        assert source_id < doc_id and end - start >= 50
        jaccard_scores = []
        for pos in range(end - start - 49):
            doc_shingles = make_shingles(texts[doc_id][start + pos :][:50])
            source_shingles = make_shingles(texts[source_id][source_start + pos :][:50])
            jaccard_scores.append(
                len(doc_shingles & source_shingles)
                / len(doc_shingles | source_shingles)
            )
        assert min(jaccard_scores) == similarity >= 0.75
    if tiling:
        assert_rows(passages, collect_sorted_rows(find_repeated_passages(docs)))


def test_recall_under_insertions_and_deletions(spark):
    rng, texts = random.Random(4), []
    for seed in range(60):
        words = random_words(seed // 6, 130)
        for _ in range(1 + seed % 4):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], [f"x{seed}x{pos}", words[pos]]])
        texts.append(random_words(f"before {seed}", 10) + words)
    windows = [
        (doc_id, pos, make_shingles(text[pos : pos + 50]))
        for doc_id, text in enumerate(texts)
        for pos in range(10, len(text) - 49)
    ]
    expected = {
        (doc_id, word_pos)
        for _, cluster in groupby(windows, lambda window: window[0] // 6)
        for (source_id, _, source_shingles), (
            doc_id,
            pos,
            doc_shingles,
        ) in combinations(cluster, 2)
        if source_id < doc_id
        and 4 * len(doc_shingles & source_shingles)
        >= 3 * len(doc_shingles | source_shingles)
        for word_pos in range(pos, pos + 50)
    }
    spans = collect_sorted_rows(
        find_repeated_passages(documents(spark, texts)),
        "doc_id",
        "start_word",
        "end_word",
    )
    actual = {
        (doc_id, pos) for doc_id, start, end in spans for pos in range(start, end)
    }
    assert len(actual & expected) >= 0.95 * len(expected) and not actual - expected


def test_repetitive_source_matches_with_fewer_shared_shingles(spark):
    # The second text shares 37 of its 46 shingles with the first, which has only those 37.
    cycle = random_words(1, 37) * 2
    ending = random_words(2, 5)
    texts = [
        cycle[:50],
        cycle[:40] + ending + cycle[36:41],
        ["ha"] * 700,
        ["oh"] + ["ha"] * 900,
    ]
    expected = [(1, 0, 50, 0, 37 / 46)]
    passages = find_repeated_passages(documents(spark, texts))
    assert_rows(passages.where("doc_id = 1").drop("source_start_word"), expected)
    assert_complete_and_sound(dict(enumerate(map(" ".join, texts))), passages)


def test_passages_per_copy_stay_bounded_as_cluster_grows(spark):
    def passages_per_copy(num_copies):
        docs = documents(
            spark,
            [
                replace_random_words(random_words(0, 200), seed, 4)
                for seed in range(num_copies)
            ],
        )
        cluster_df = word_lists(docs).withColumns(
            dict.fromkeys(["origin", "family"], lit(1 << 40))
        )
        return (
            excerpts.find_passages_in_small_families(
                cluster_df, SimilarityRule(5, 50, 75)
            ).count()
            / num_copies
        )

    assert passages_per_copy(1600) < 1.1 * passages_per_copy(100)


def test_edge_case_rows(odd_docs):
    passages = find_repeated_passages(odd_docs)
    assert_rows(passages, [(1 << 62, 0, 60_000, 6, 0, 1.0)])
    deduped_df = remove_passages(odd_docs, passages)
    assert deduped_df.columns == odd_docs.columns
    assert dict(
        collect_sorted_rows(deduped_df, "doc_id", "text")
    ) == EDGE_CASE_TEXTS | {-5: None, 1 << 62: "É 😀\0"}
    assert set(collect_sorted_rows(deduped_df, *CONFLICTING_COLUMN_NAMES)) == {
        CONFLICTING_COLUMN_NAMES
    }
