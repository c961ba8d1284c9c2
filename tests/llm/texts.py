"""Synthetic test texts and pure-Python reference implementations of the text operations."""

import hashlib
import random
import re
import string

import pyarrow.parquet as pq

from tests.builders import make_df

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(seed, length):
    """Return a list of random words that is deterministic for the given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeinorstld", k=rng.randint(2, 8))) for _ in range(length)
    ]


def replace_random_words(words, seed, num_edits):
    """Return a copy of `words` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), list(words)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"x{seed}x{pos}"
    return words


def documents(spark, texts):
    """Build a documents DataFrame from strings or word lists, with `doc_id` starting at 0."""
    joined_texts = [
        " ".join(text) if isinstance(text, list) else text for text in texts
    ]
    return make_df(spark, "doc_id long, text string", enumerate(joined_texts))


def load_texts(dataset_dir):
    table = pq.read_table(f"{dataset_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def write_dataset(dataset_dir, **tables):
    """Write each DataFrame as a Parquet table under `dataset_dir` and return that path."""
    for name, df in tables.items():
        df.write.parquet(f"{dataset_dir}/{name}.parquet")
    return str(dataset_dir)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(_TO_LOWER))


def make_shingles(words, width=5):
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + bool(words))
    }


LONG_TEXT = " ".join(random_words("long", 60_000))
EDGE_CASE_ROWS = [
    (None, "no id"),
    (-5, None),
    (1, ""),
    (2, " \t\n"),
    (3, "Twice the same"),
    (3, "Twice the same"),
    (4, "a loser"),
    (4, "Twice  the\nsame"),
    (4, None),
    (5, "Twice  the\nsame"),
    (6, LONG_TEXT),
    (1 << 62, LONG_TEXT + " É 😀\0"),
]
# Expected text for each doc_id in EDGE_CASE_ROWS after resolving nulls and duplicate IDs.
EDGE_CASE_TEXTS = {-5: "", 4: "a loser"} | {
    i: text for i, text in EDGE_CASE_ROWS if i not in (None, -5, 4)
}
CONFLICTING_COLUMN_NAMES = (
    "row",
    "rest",
    "kept",
    "keep_id",
    "length",
    "digest",
    "spans",
    "ids",
    "host",
    "count",
)
