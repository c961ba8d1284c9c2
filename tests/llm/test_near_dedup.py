from itertools import combinations

from stridelake.llm import queries
from stridelake.llm.near_dedup import NearDedupConfig, near_duplicate_groups
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_words,
    make_shingles,
    split_words,
)


def brute_force_near_dedup(texts):
    shingles = {
        doc_id: make_shingles(split_words(text)) for doc_id, text in texts.items()
    }
    component = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return [(i, len(shingles[i]), component[i], i == component[i]) for i in shingles]


def test_near_duplicates_match_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.near_duplicates(spark, corpus), queries.NEAR_DUPLICATES_SQL, corpus
    )


def test_large_clusters_transitive_matches_and_boilerplate_with_small_tiles(
    spark, many_tasks
):
    base = random_words(1, 150)
    chain_words = random_words(2, 900)
    footer = random_words(3, 80)
    boundary_words = random_words(4, 44)
    texts = [
        *(replace_random_words(base, seed, seed % 9) for seed in range(150)),
        *(chain_words[start : start + 100] for start in range(0, 800, 12)),
        *(random_words(100 + seed, seed) + footer for seed in range(1, 60)),
        # Exactly at the Jaccard threshold, and one shingle below it.
        *(boundary_words, boundary_words[:34], boundary_words[11:]),
    ]
    docs = documents(spark, texts)
    groups = near_duplicate_groups(docs, NearDedupConfig(tile_sets=16))
    assert_rows(groups, brute_force_near_dedup(dict(collect_sorted_rows(docs))))


def test_edge_case_rows(odd_docs):
    assert_rows(
        near_duplicate_groups(odd_docs), brute_force_near_dedup(EDGE_CASE_TEXTS)
    )
