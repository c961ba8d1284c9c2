"""An upper bound on the tokens of a text, in built-in functions only.

No token is shorter than a byte and white space is dropped, so a text has at most as many tokens as
other bytes. A word that the vocabulary encodes as one token saves all of its bytes but one, which a
join of the words with the vocabulary finds. The bound is thus close for ordinary English, and
generous for rare words and other scripts, but never too low.
"""

import unicodedata
from collections.abc import Sequence
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    count_if,
    explode,
    explode_outer,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    split,
)
from tokenizers import Tokenizer

from stridelake.llm.vocabulary import resolve_tokenizer_path

# Letters that the tokenizer surely takes as one word: next to no other script, in no contraction.
_WORD_PATTERN = r"(?<![A-Za-z'\P{ASCII}])[A-Za-z]{2,}+(?!\P{ASCII})"
_END_OF_WORD_SUFFIX = "</w>"
# The most bytes by which one character lengthens a text when that is normalised.
_MAX_EXPANSION_FACTOR = 8


def compute_token_upper_bounds(
    rows: DataFrame,
    keys: Sequence[str],
    text: Column,
    vocabulary: str | Path | None = None,
) -> DataFrame:
    """Each value of ``keys`` with the most ``tokens`` that its text, which is not null, can have.

    Rows with equal keys must have equal texts. ``vocabulary`` is a lower-casing ``tokenizers`` file
    with word ends, by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    listed = lit(
        " ".join(
            [
                "",
                *_load_single_token_words(
                    resolve_tokenizer_path(vocabulary, "word_bpe_49k.json")
                ),
            ]
        )
    )
    known = rows.sparkSession.range(1, numPartitions=1).select(
        explode(split(listed, " "))
    )
    n_bytes = octet_length(regexp_replace("_text", r"\s+", ""))
    growth = _MAX_EXPANSION_FACTOR * regexp_count(
        "_text", lit(_build_expanding_char_class())
    )
    # An empty word stands for the row itself, which keeps texts without known words.
    words = array_append(regexp_extract_all("_text", lit(_WORD_PATTERN), 0), "")
    copies = count_if(col("word") == "")
    saved = (F.sum(length("word") - 1) + copies) / copies
    return (
        rows.select(*keys, text.alias("_text"))
        .select(*keys, (n_bytes + growth).alias("most"), words.alias("words"))
        .select(*keys, "most", explode_outer("words").alias("word"))
        .join(broadcast(known), lower("word") == col("col"), "left_semi")
        .groupBy(*keys)
        .agg((F.max("most") - saved.cast("long")).alias("tokens"))
    )


@cache
def _load_single_token_words(path: Path) -> list[str]:
    """The vocabulary's words of ASCII letters that its merges really turn into one token."""
    tokenizer = Tokenizer.from_file(str(path))
    if tokenizer.model.end_of_word_suffix != _END_OF_WORD_SUFFIX:
        raise ValueError(f"{path} is not a BPE vocabulary with word ends")
    words = sorted(
        {entry.removesuffix(_END_OF_WORD_SUFFIX) for entry in tokenizer.get_vocab()}
    )
    letters = [word for word in words if word.isascii() and word.isalpha()]
    return [word for word in letters if len(tokenizer.model.tokenize(word)) == 1]


@cache
def _build_expanding_char_class() -> str:
    """A class of all marks, and of the characters that NFC or lower case makes longer."""
    others = [
        char
        for char in map(chr, range(0x80, 0x30000))
        if unicodedata.category(char)[0] not in "CM"
        and len(unicodedata.normalize("NFC", char).lower().encode())
        > len(char.encode())
    ]
    return rf"(?=\P{{ASCII}})[\p{{M}}{''.join(others)}]"
