"""Importance resampling, against a direct version over small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from simwatch.llm.resampling import composed, resampled, scanned

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall((text or "").encode().lower())
    return len(words), words + [a + b" " + b for a, b in zip(words, words[1:])]


def direct_answer(docs, target):
    """``(doc_id, n_features, weight, score, rank)`` of each pair of doc_id and text."""
    corpus, wanted = (Counter(zlib.crc32(f) % 10000 for t in texts for f in features(t)[1]) for texts in ([t for _, t in docs], target))
    all_corpus, all_wanted = corpus.total() + 10000, wanted.total() + 10000
    rows, long_enough = {}, []
    for doc_id, text in docs:
        n_words, found = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted)))
                 for b in (zlib.crc32(f) % 10000 for f in found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
        if n_words >= 20:
            long_enough.append(doc_id)
    order = sorted(long_enough, key=lambda d: (-rows[d][2], d))
    for rank, doc_id in enumerate(order[:25 * len(order) // 100], 1):
        rows[doc_id][3] = rank
    return {(doc_id, *row) for doc_id, row in rows.items()}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts in several scripts, with signs between words, capitals, and empty ones."""
    draw = random.Random(2)
    words = ["Tea", "teapot", "pot", "tea", "été", "ÉTÉ", "x1", "9", "ab", "b", "a", "漢字", "漢", "straße"]
    found = ["".join(draw.choice(words) + draw.choice([" ", ", ", "\n", "-", "\x00", "_", "  "]) for _ in range(draw.randint(0, 60)))
             for _ in range(200)]
    return found + [None, "", " .,", "tea", "tea " * 19, "tea " * 20]


def test_draw_equals_the_direct_version(spark, texts):
    docs, target = list(enumerate(texts, 5)), ["Tea, teapot! straße", "漢字 x1 9", None]
    found = resampled(spark.createDataFrame(docs, "doc_id long, text string").repartition(6),
                      spark.createDataFrame([(1, t) for t in target], "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == direct_answer(docs, target)


def test_scan_of_words_and_pairs(texts):
    for text, (n_words, buckets) in zip(texts, scanned([t and t.encode() for t in texts]), strict=True):
        expected = features(text)
        assert (n_words, buckets.tolist()) == (expected[0], [zlib.crc32(f) % 10000 for f in expected[1]])


def test_checksums_compose_at_any_length():
    strings = [bytes([65 + k % 7]) * n for k, n in enumerate((0, 1, 2, 3, 255, 256, 70_000, 5_000_000))]
    sums, sizes = np.array([zlib.crc32(s) for s in strings], np.uint32), np.array([len(s) for s in strings])
    for first in strings[:6]:
        together = composed(np.full(len(strings), zlib.crc32(first), np.uint32), sums, sizes)
        assert together.tolist() == [zlib.crc32(first + s) for s in strings]


def test_odd_rows(odd_documents, no_documents):
    target = odd_documents.select("text")
    rows = resampled(odd_documents, target).collect()
    assert len(rows) == odd_documents.count()
    enough = sum(features(r.text)[0] >= 20 for r in odd_documents.collect())
    assert sorted(r.rank for r in rows if r.rank) == list(range(1, 25 * enough // 100 + 1))
    assert {(r.n_features, r.weight, r.rank) for r in rows if r.doc_id in (3, 4, 7)} == {(0, 0, None)}
    assert resampled(odd_documents, no_documents).count() == len(rows)
    assert resampled(no_documents, target).collect() == []
