"""Small document tables with odd rows."""

import os

import pytest

ODD_TEXTS = [None, "", " ", "\n\t ", "one", "one", "Ünï漢字 😀 ok", "a  b\n\n c\r\n", "x" * 50_000, "word " * 20_000]


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """Build a documents table from texts, numbered in order, with a column that operators may also use."""

    def build(texts, first=0):
        rows = [(first + i, text, "en", "s", len(text or ""), "x") for i, text in enumerate(texts)]
        columns = "doc_id long, text string, lang string, source string, n_chars long, key string"
        return spark.createDataFrame(rows, columns)

    return build


@pytest.fixture
def odd_documents(documents):
    return documents(ODD_TEXTS)
