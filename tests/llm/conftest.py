import os

import pytest

#: Odd texts made up for the tests: empty, blank, repeated, signs, other scripts, one very long.
ODD = [
    None, "", " ", "  \n\t ", "a", "a  b\n", " x", "é xé  y  z", "aaaa" * 50, "日本語 テスト 🎉", "it's we'll 'S 12 %%% <s>",
    "the same line\nthe same line\n", "the cat and the dog of the house " * 2000, "A\x00b", "\r\n\r\n);\r\n", "the  the   the",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """One document for each odd text, two of each, with extra columns whose names clash with those of the operators."""
    rows = [(2 * i + j, t, None if i % 3 else "en", None if i % 4 else "s", "x", "y") for i, t in enumerate(ODD) for j in (0, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality string, size string")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
