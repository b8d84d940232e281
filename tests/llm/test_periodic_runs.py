"""Periodic runs, against a direct search over small made-up texts."""

import hashlib
import random

import numpy as np

from simwatch.llm import periodic_runs
from simwatch.llm.periodic_runs import collapsed_words, find_runs, numbered_words


def direct_runs(words):
    """Every stretch with its smallest period, by trying all periods at all places."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        end = 0
        for start in range(len(words) - q):
            if start + q < end:
                continue
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end - start), q)
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_words(draw):
    """Words of few kinds, with stretches that repeat one, two or more levels deep."""
    words = []
    for _ in range(draw.randint(0, 6)):
        part = draw.choices("abcdef"[:draw.randint(1, 6)], k=draw.randint(1, 14))
        if draw.random() < 0.5:
            part = part * draw.randint(2, 6) + draw.choices("ab", k=draw.randint(0, 3))
        words += (part * draw.randint(1, 6))[:draw.randint(1, 200)]
    return words


def test_runs_equal_a_direct_search():
    draw = random.Random(11)
    found = 0
    for _ in range(400):
        words = made_up_words(draw)
        runs = find_runs(numbered_words(" ".join(words).encode()))
        assert runs == direct_runs(words), words
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert collapsed_words(" ".join(words).encode(), runs, len(words)) == left.encode()
        found += len(runs)
    assert found > 500


def test_long_texts_are_cut_into_pieces_without_a_trace(monkeypatch):
    text = b" one two\tthree  " * 30 + b"four five " * 50
    words = text.split()
    whole = find_runs(numbered_words(text))
    monkeypatch.setattr(periodic_runs, "PIECE", 10)
    assert np.array_equal(numbered_words(text), [list(dict.fromkeys(words)).index(w) for w in words])
    assert find_runs(numbered_words(text)) == whole == [(0, 90, 3), (90, 100, 2)]
    assert collapsed_words(text, whole, len(words)) == b"one two three four five"


def test_very_long_texts_take_little_time():
    """Made-up: one word a million times, and a long passage of frequent words five times."""
    assert find_runs(np.zeros(10 ** 6, np.int64)) == [(0, 10 ** 6, 1)]
    passage = np.random.default_rng(1).integers(0, 3, 10 ** 5)
    passage[-1] = 3
    assert (0, 5 * 10 ** 5, 10 ** 5) in find_runs(np.tile(passage, 5))


def test_report_of_odd_rows(odd_documents, no_documents):
    rows = {r.doc_id: r for r in periodic_runs.run_report(odd_documents.where("doc_id IS NOT NULL")).collect()}
    none = hashlib.sha256(b"").hexdigest()
    assert periodic_runs.run_report(odd_documents).count() == odd_documents.count()
    assert rows[3][1:] == rows[4][1:] == (0, None, None, None, None, none, none)
    assert rows[9][1:] == (1, 0, 5000, 1, 5000000, hashlib.sha256(b"0,5000,1\n").hexdigest(), hashlib.sha256(b"word").hexdigest())
    assert periodic_runs.run_report(no_documents).count() == 0


def test_strongest_run_compares_exactly(spark):
    """Made-up runs: equal numbers of periods go to the earlier start."""
    runs = [(50, 8, 2), (9, 12, 3), (9, 4 * 10 ** 9 - 1, 10 ** 9)], [(0, 4 * 10 ** 9, 10 ** 9), (3, 4 * 10 ** 9 + 1, 10 ** 9)], []
    df = spark.createDataFrame([(r,) for r in runs], "runs array<struct<start: long, length: long, period: long>>")
    best = [r[0] and tuple(r[0]) for r in df.select(periodic_runs.strongest_run(df.runs)).collect()]
    assert best == [(9, 12, 3), (3, 4 * 10 ** 9 + 1, 10 ** 9), None]
