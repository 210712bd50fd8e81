import pytest

LONG = "the quick brown fox jumps over the lazy dog while nobody watches it run. " * 3000


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, empty and very long texts, repeats and clashing columns."""
    rows = [
        (1, "same text here for everyone to read", "x", 5),
        (2, "same text here for everyone to read", None, None),
        (2, "same text here for everyone to read", None, None),
        (3, None, None, 1),
        (4, "", "k", 1),
        (5, LONG, "k", 1),
        (6, LONG + "one more end", "k", 1),
        (7, " \n\t ", "k", 1),
        (None, "a text without an id", "k", 1),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, key int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
