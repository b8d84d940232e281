"""Operators against direct versions of what they compute, on small made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from simwatch.llm import decontamination, mixing, near_duplicates, quality, repeated_passages, sharding, vectors

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra", "so") for b in ("na", "pe", "ri", "to", "vu", "xen", "zol")]


@pytest.fixture(scope="module")
def texts():
    """Texts with copies, copies with a few words changed, and a shared passage."""
    draw = random.Random(5)
    found = []
    for k in range(120):
        words = draw.choices(WORDS, k=draw.randint(3, 90))
        if k % 3 == 0 and found:
            words = draw.choice(found).split(" ")
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = draw.choice(WORDS)
        found.append(" ".join(words))
    passage = "\n" + " ".join(WORDS[:30]) + "\n"
    return {k: t + passage * (k % 10 == 0) for k, t in enumerate(found)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, f"s{k % 4}") for k, t in texts.items()], "doc_id long, text string, source string")


def test_near_duplicate_groups(docs, texts):
    sets = {k: {tuple(t.split()[i:i + 3]) for i in range(max(1, len(t.split()) - 2))} for k, t in texts.items()}
    group = {k: k for k in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_duplicates.near_duplicate_groups(docs, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), group[k]) for k in sets}


@pytest.mark.parametrize("shared", [repeated_passages.SHARED, 1])
def test_repeated_passages(docs, texts, shared, monkeypatch):
    """Also where names count as crowded as soon as two runs share them."""
    monkeypatch.setattr(repeated_passages, "SHARED", shared)
    seen, expected = set(), {}
    for k, text in texts.items():
        raw = text.encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            gone[at:at + 100] |= raw[at:at + 100] in seen
            seen.add(raw[at:at + 100])
        expected[k] = bytes(b for b, g in zip(raw, gone) if not g)
    assert {r.doc_id: bytes(r.kept) for r in repeated_passages.without_repeated_passages(docs).collect()} == expected


def test_mix_takes_whole_documents_near_the_target(docs, texts):
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    rows = mixing.sampled_copies(sizes, mixing.source_targets(sizes)).collect()
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(len(t.split()) for t in texts.values()))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= max(r.size for r in own)
        assert own[0].target <= 2 * own[0].source_size + 1e-6 and max(r.copies for r in own) <= 2


def test_shards_fit_and_only_full_ones_split(docs):
    limit = 2000
    shards = sharding.with_shards(docs, limit).groupBy("shard").agg(F.sum(F.octet_length("text")).alias("size"), F.first("shard_bytes").alias("told")).collect()
    sizes = {r.shard: r.size for r in shards}
    assert all(r.size == r.told <= limit for r in shards)
    for shard in sizes:
        parent = shard[:-1]
        assert sum(n for s, n in sizes.items() if s.startswith(parent)) > limit


def test_edited_items_are_found(texts):
    draw = random.Random(3)
    items = [(k, " ".join(draw.choices(WORDS, k=35))) for k in range(60)]
    finder = decontamination.ItemFinder(items)
    edited = []
    for _, item in items:
        letters = list(item)
        for _ in range(len(letters) // 20):
            letters[draw.randrange(len(letters))] = draw.choice("aeiou")
        edited.append(texts[1] + " " + "".join(letters) + " " + texts[2])
    found = finder.find(edited)
    assert sum(k in {r["item_id"] for r in f} for k, f in enumerate(found)) >= 0.95 * len(items)
    assert not any(finder.find(list(texts.values())))


def test_unchanged_short_items_are_found():
    """Made-up items of 20 to 60 letters, in documents where they follow any number of words, in quotes or without spaces."""
    draw = random.Random(6)
    items = [" ".join(draw.choices(WORDS, k=k))[:n].strip() for k, n in [(14, n) for n in range(20, 60)] * 3]
    signs = [chr(0x4E00 + k) for k in range(400)]
    joined = ["".join(draw.choices(signs, k=k)) for k in range(8, 24)] + ["".join(draw.choices(WORDS, k=k)) for k in range(9, 16)]
    finder = decontamination.ItemFinder(list(enumerate(items + joined)))
    for words in range(5):
        before = " ".join(draw.choices(WORDS, k=words))
        texts = [form.format(before, item) for form in ("{} {} and more", '{} "{}", and more', "{} \u201c{}\u201d and more") for item in items]
        assert all({"item_id": k % len(items), "edits": 0} in f for k, f in enumerate(finder.find(texts)))
    glued = ["".join(draw.choices(signs, k=11)) + item + "".join(draw.choices(signs, k=30)) for item in joined[:16]]
    glued += ["".join(draw.choices(WORDS, k=5)) + item + " and more" for item in joined[16:]]
    assert all({"item_id": k + len(items), "edits": 0} in f for k, f in enumerate(finder.find(glued)))


def test_classifier_on_texts_it_has_not_seen():
    draw = random.Random(4)
    texts = [" ".join(w + ("$$$" if bad and draw.random() < 0.3 else "") for w in draw.choices(WORDS, k=60)).encode() for bad in (0, 1) * 150]
    labels = np.array([1, 0] * 150, np.float32)
    net = quality.train(texts[:200], labels[:200])
    assert ((net.scores(texts[200:]) >= 0.5) == labels[200:]).mean() > 0.95
    whole = net.scores([b"ab" * 10 ** 6 + texts[1]])
    assert 0 <= whole[0] < 0.5


def test_links_in_a_dense_group(spark):
    """Made-up vectors, a third of them different but near-equal: their links must not be lost between lists."""
    draw = np.random.default_rng(2)
    centre = draw.normal(size=64)
    rows = np.concatenate([draw.normal(size=(2000, 64)), centre / np.linalg.norm(centre) + 0.03 * draw.normal(size=(1000, 64))])
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    expected = (units @ units.T >= vectors.COSINE).sum(1) - 1
    table = spark.createDataFrame([(k, row.tolist(), 1) for k, row in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in vectors.linked_vectors(table).collect()}
    assert expected.sum() > 100000
    assert all(found[k] <= n for k, n in enumerate(expected.tolist()))
    assert sum(found.values()) >= 0.9 * expected.sum()
