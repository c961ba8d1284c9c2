import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stridelake.llm import queries
from stridelake.llm.alignment import (
    align_tokenizers,
    find_documents_by_pairs,
    index_pairs,
    parse_groups,
    score_links,
)
from stridelake.llm.bitmaps import Bitmaps
from stridelake.llm.token_groups import TokenizerPair
from stridelake.llm.vocabulary import resolve_tokenizer_path
from tests.builders import make_df
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    write_dataset,
    documents,
    sha256,
    load_texts,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\0\x1c\x85\xa0 　'é中😀ﬁ́",
    *("  ", " a", "the", "'s", "12", "слово", "—", "<s>", "<|endoftext|>", "<0x41>"),
]


@pytest.fixture(scope="module")
def plain_groups():
    """Return a reference aligner that groups a whole text using only the tokenizer libraries."""
    tokenizer_a = Tokenizer.from_file(
        str(resolve_tokenizer_path(None, "byte_bpe_50k.json"))
    )
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(None, "piece_bpe_32k.model"))
    )

    def piece_to_bytes(piece_id):
        piece = tokenizer_b.id_to_piece(piece_id)
        is_byte = tokenizer_b.is_byte(piece_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )

    def compute_groups(text):
        a_tokens = tokenizer_a.encode(" " + text, add_special_tokens=False)
        b_ids = tokenizer_b.encode(text)
        if not text or b"".join(map(piece_to_bytes, b_ids)) != f" {text}".encode():
            return []
        a_ends = dict(zip(accumulate(map(len, a_tokens.tokens)), a_tokens.ids))
        b_ends = dict(
            zip(accumulate(len(piece_to_bytes(piece_id)) for piece_id in b_ids), b_ids)
        )
        groups = [([], [])]
        for end in sorted(a_ends | b_ends):
            for group_ids, ends in zip(groups[-1], (a_ends, b_ends)):
                group_ids += [ends[end]] if end in ends else []
            groups += [([], [])] * (end in a_ends and end in b_ends)
        return groups[:-1]

    return compute_groups


def brute_force_alignment(groups):
    """Compute the expected document and token pair rows by enumerating every link."""
    links = {
        i: [link for group in doc_groups for link in product(*group)]
        for i, doc_groups in groups.items()
    }
    doc_freqs = Counter(pair for doc_links in links.values() for pair in set(doc_links))
    max_freqs = defaultdict(int)
    for (a_id, _), count in doc_freqs.items():
        max_freqs[a_id] = max(max_freqs[a_id], count)
    rows = []
    for doc_id, doc_groups in groups.items():
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in doc_groups
        )
        token_counts = [
            sum(len(group[side]) for group in doc_groups) for side in (0, 1)
        ]
        n_best = sum(doc_freqs[pair] == max_freqs[pair[0]] for pair in links[doc_id])
        scores = len(links[doc_id]), n_best, sum(map(doc_freqs.get, links[doc_id]))
        rows.append(
            (
                doc_id,
                *token_counts,
                len(doc_groups),
                *scores,
                serialized and sha256(serialized),
            )
        )
    return rows, [
        (*pair, count, count == max_freqs[pair[0]]) for pair, count in doc_freqs.items()
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sets(st.tuples(st.integers(0, 3), st.integers(0, 300))), min_size=1))
def test_bitmap_union_matches_set_union_after_arrow_round_trip(member_sets):
    bitmaps = [
        Bitmaps.of(*np.array(list(members), np.int64).reshape(-1, 2).T)
        for members in member_sets
    ]
    column = pa.chunked_array([Bitmaps.union(bitmaps).to_arrow(np.arange(4))])
    assert list(zip(*Bitmaps.from_arrow(column).members())) == sorted(
        set().union(*member_sets)
    )


def test_corpus_alignment_matches_brute_force(spark, corpus, plain_groups):
    groups = {doc_id: plain_groups(text) for doc_id, text in load_texts(corpus).items()}
    assert_rows(queries.aligned_tokens(spark, corpus), brute_force_alignment(groups)[0])


def test_aligns_edge_case_texts_across_partitions(spark, many_tasks, plain_groups):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 9)))
        for _ in range(3000)
    ]
    texts += ["not▁spelled back", "=" * 3000, "a" * 2001, " " * 500, "x " * 300]
    groups = dict(enumerate(map(plain_groups, texts)))
    rows, pairs = brute_force_alignment(groups)
    aligned = align_tokenizers(documents(spark, texts).repartition(5), TokenizerPair())
    assert_rows(aligned.documents.drop("groups"), [row[:-1] for row in rows])
    assert_rows(aligned.pairs, pairs)
    parsed = collect_sorted_rows(aligned.documents, "doc_id", parse_groups("groups"))
    assert {
        i: [(group["a"], group["b"]) for group in doc_groups]
        for i, doc_groups in parsed
    } == groups
    assert groups[3000] == []


def test_incremental_index_scores_and_lookups_match_brute_force(
    spark, plain_groups, tmp_path
):
    rng = random.Random(2)
    index_path = str(tmp_path / "index")
    index = None
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 9)))
        for _ in range(400)
    ]
    texts += ["x " * 300, "=" * 700]
    for size in (150, len(texts), len(texts)):
        docs_df = documents(spark, texts[:size]).repartition(2)
        index_pairs(docs_df, TokenizerPair(), index).write.mode("append").parquet(
            index_path
        )
        index = spark.read.parquet(index_path)
    groups = dict(enumerate(map(plain_groups, texts)))
    (rows, pairs), scored = brute_force_alignment(groups), score_links(index)
    assert_rows(scored.documents.drop("groups"), [row[:-1] for row in rows])
    assert_rows(scored.pairs, pairs)

    link_counts = Counter(
        (i, *link)
        for i, doc_groups in groups.items()
        for g in doc_groups
        for link in product(*g)
    )
    query_pairs = {pair[:2] for pair in pairs[::2]} | {
        link_counts.most_common(1)[0][0][1:]
    }
    query_df = make_df(
        spark,
        "a_id long, b_id long",
        [*query_pairs, *query_pairs, (None, None), (-1, -1)],
    )
    expected = [
        (*link, count) for link, count in link_counts.items() if link[1:] in query_pairs
    ]
    assert_rows(find_documents_by_pairs(index, query_df), expected)
    assert find_documents_by_pairs(index, query_df.limit(0)).isEmpty()


def test_handles_edge_case_rows(spark, odd_docs, plain_groups, tmp_path):
    rows, _ = brute_force_alignment(
        {doc_id: plain_groups(text) for doc_id, text in EDGE_CASE_TEXTS.items()}
    )
    assert_rows(
        queries.aligned_tokens(spark, write_dataset(tmp_path, documents=odd_docs)), rows
    )
    blank_alignment = align_tokenizers(odd_docs.where("doc_id <= 1"), TokenizerPair())
    assert_rows(
        blank_alignment.documents,
        [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (-5, 1)],
    )
    assert align_tokenizers(odd_docs.limit(0), TokenizerPair()).documents.isEmpty()


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair(resolve_tokenizer_path(None, "word_bpe_49k.json"))
