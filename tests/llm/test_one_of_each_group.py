"""Of near-duplicate documents one stays, and of its repeated rows one."""

from collections import Counter

from simwatch.llm.near_duplicates import without_near_duplicates

TEXT = "ten made up words that fill one short text here twice "


def test_kept_rows(spark):
    """Made-up rows: copies, a repeated row, one id with two texts, and rows without id."""
    rows = [(5, TEXT, "a"), (7, TEXT, "b"), (5, TEXT, "c"), (8, "alone " * 9, "d"), (9, "alone " * 9 + "not", "e"), (9, TEXT, "f"),
            (None, TEXT, "g"), (None, TEXT, "h"), (10, None, "i"), (11, "", "j"), (11, "", "k")]
    found = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert Counter((r.doc_id, r.text) for r in found.collect()) == Counter(
        {(5, TEXT): 1, (8, "alone " * 9): 1, (9, "alone " * 9 + "not"): 1, (9, TEXT): 1, (None, TEXT): 2, (10, None): 1, (11, ""): 1})
