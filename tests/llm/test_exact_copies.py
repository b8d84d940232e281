"""Exact copies, against a direct count over small made-up texts."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from simwatch.llm.exact_copies import content_hash, exact_copies, without_exact_copies


def direct_answer(rows):
    """``(doc_id, keep_id, group_size, kept, sha256)`` of each row, sorted."""
    spaced = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in rows]
    found = []
    for doc_id, text in spaced:
        ids = [i for i, t in spaced if t == text]
        keep = min((i for i in ids if i is not None), default=None)
        found.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def copied(spark):
    """Made-up texts, a third of them the same one, and some that differ in white space alone."""
    texts = ["a common text"] * 40 + [f"text {k % 50}" for k in range(70)] + ["a b", "a  b", "a\t\n b", "a b", " a b", "", None, "\n", " ", "A b"]
    return spark.createDataFrame([(1000 - 7 * k, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(5)


@pytest.mark.parametrize("hashed", [content_hash, lambda text: F.substring(F.md5(text), 1, 1), lambda text: F.lit("same")],
                         ids=["128 bits", "4 bits", "no bits"])
def test_copies_whatever_the_hashes_collide(copied, hashed):
    assert sorted(map(tuple, exact_copies(copied, hashed).collect()), key=str) == direct_answer(copied.collect())


def test_odd_rows(odd_documents, no_documents):
    assert sorted(map(tuple, exact_copies(odd_documents).collect()), key=str) == direct_answer(odd_documents.collect())
    assert exact_copies(no_documents).collect() == []


def test_one_row_of_each_text_stays_whole(odd_documents, no_documents):
    found = without_exact_copies(odd_documents)
    assert found.columns == odd_documents.columns
    kept = {(keep, digest) for _, keep, _, _, digest in direct_answer(odd_documents.collect())}
    assert sorted((r.doc_id for r in found.collect()), key=str) == sorted((keep for keep, _ in kept), key=str)
    assert {tuple(r) for r in found.collect()} <= {tuple(r) for r in odd_documents.collect()}
    assert without_exact_copies(no_documents).count() == 0
