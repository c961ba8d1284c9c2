import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from stridelake.llm.vocabulary import Vocabulary
from tests.builders import make_df
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def corpus(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Build documents with nulls, blank and long texts, ties, duplicates and column conflicts."""
    extra_columns = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    schema = f"doc_id long, text string, lang string, source string, n_chars long, {extra_columns}"
    return make_df(
        spark,
        schema,
        [(*row, None, None, None, *CONFLICTING_COLUMN_NAMES) for row in EDGE_CASE_ROWS],
    )


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
