import pytest

TEXT = "the quick brown fox jumps over a lazy dog near the old river bank while seven grey geese watch from their nest "
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, copies int, shard string, size int"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls, empty texts, ties, repeated rows, and columns named like the operators' own."""
    texts = [TEXT * 3, TEXT * 3, TEXT * 3 + "today", None, "", "one two", "one two", "\n \n", "é" * 200 + " " + TEXT, "word " * 5000]
    rows = [(k, t, "en", "ab"[k % 2], 1, 0.5, 7, "x", 9) for k, t in enumerate(texts)]
    rows += [rows[0], (None, TEXT, None, None, None, None, None, None, None), (None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
