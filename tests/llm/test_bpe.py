import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stridelake.llm import bpe, queries
from stridelake.llm.lexicon import Lexicon
from stridelake.llm.vocabulary import Vocabulary
from tests.builders import make_df
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, random_words, load_texts

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
EDGE_CASE_FRAGMENTS = [
    *"'sStİΣßǅ1²½.!́ \u0085\x1c\0 \n",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]
texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=12
).map("".join)
words = st.text("abé", min_size=1, max_size=5)


def assert_encodings_match(vocabulary, tokenizer, texts):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    actual = pa.Table.from_batches(bpe.encode_batches([batch], vocabulary))[
        "ids"
    ].combine_chunks()
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert actual.to_pylist() == expected
    decoded = tokenizer.decode_batch(expected, skip_special_tokens=False)
    assert vocabulary.decode(actual).to_pylist() == decoded


@deterministic_settings
@given(st.lists(texts, min_size=1, max_size=20))
def test_encoding_matches_reference_tokenizer(vocabulary, tokenizer, batch):
    assert_encodings_match(vocabulary, tokenizer, batch)


def test_character_classes_and_lowercasing_match_reference_tokenizer(
    vocabulary, tokenizer
):
    assert_encodings_match(
        vocabulary, tokenizer, [f"a{chr(c)} .{chr(c)}1" for c in range(0xA000)]
    )


def test_encodes_very_long_words(vocabulary, tokenizer):
    long_words = [
        "a" * 20_001,
        "!" * 65,
        "".join(random_words(1, 3000)),
        "ha" * 32,
        "é" * 33,
    ]
    assert_encodings_match(vocabulary, tokenizer, long_words)


@deterministic_settings
@given(st.dictionaries(words, st.lists(st.integers(0, 3), max_size=4)), st.lists(words))
def test_lexicon_lookup_finds_exactly_the_compiled_words(entries, extra_words):
    query_words = [*extra_words, *entries]
    is_known, ids = Lexicon.compile(entries).look_up(pa.array(query_words, pa.string()))
    assert is_known.tolist() == [word in entries for word in query_words]
    assert ids.to_pylist() == [entries[word] for word in query_words if word in entries]


def test_lexicon_shares_arcs_for_common_suffixes():
    stems = {"b": 1, "c": 2, "f": 3}
    suffixes = {"all": 7, "alling": 8}
    entries = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    assert Lexicon.compile(entries).arc_count == len("bcf") + len("alling") + len(
        suffixes
    )


def test_rejects_vocabulary_without_end_of_word_suffix():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_corpus_digests_match_reference_tokenizer(spark, corpus, tokenizer):
    def compute_digests(doc_id, text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(part.encode()).hexdigest() for part in hash_inputs),
        )

    expected = [compute_digests(*document) for document in load_texts(corpus).items()]
    assert_rows(queries.token_digests(spark, corpus), expected)


def test_handles_edge_case_rows(spark, odd_docs, vocabulary, tokenizer):
    encoded = dict(collect_sorted_rows(bpe.encode(odd_docs, vocabulary)))
    assert encoded == {
        doc_id: tokenizer.encode(text).ids for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert bpe.decode(bpe.encode(odd_docs.limit(0), vocabulary), vocabulary).isEmpty()
    invalid_ids_df = make_df(
        spark,
        "text string, ids array<long>",
        [("x", None), ("x", [0, None, -1, 10**6, 1])],
    )
    assert collect_sorted_rows(bpe.decode(invalid_ids_df, vocabulary)) == [
        ('! "',),
        ("",),
    ]
