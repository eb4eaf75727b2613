import os

import pytest

from logtrial.llm.tokens import tokenizer_file


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of (doc_id, text) with the columns that documents usually have."""

    def make(texts, **columns):
        rows = [(i, text, "en", "made up", len(text or "")) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")

    return make


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_file("byte_bpe_50k.json", os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_file("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])
