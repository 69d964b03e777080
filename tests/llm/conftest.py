import os

import pytest

COLUMNS = "doc_id long, text string, lang string, component_id string, kept string, digest string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls in every column, blank, repeated and very long texts,
    a doc_id with two texts, and columns named like those the operators make."""
    prose = " ".join(f"word{i % 97} turns{i % 89}" for i in range(60))
    rows = [
        (1, prose, "en"), (2, prose, None), (3, None, "en"), (4, "", "de"), (5, " \n\t ", None),
        (6, "one", "en"), (6, "one", "en"), (6, "two words", "en"), (None, prose + " end", "fr"), (None, None, None),
        (7, "the " * 3000, "en"), (8, " ".join(f"w{i}" for i in range(30_000)), "en"), (9, "x" * 50_000, None),
        (10, prose.replace(" ", "\n"), "en"), (11, "naïve – 日本語   text\x1c ok", "fr"),
        (-5, 'api_key = "q8Zr5TnW2xLk9PfB" and ' + prose, "en"),
    ]
    return spark.createDataFrame([(*r, "a", "b", "c") for r in rows], COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
