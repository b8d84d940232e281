"""Finding benchmark items in documents, also where some letters differ.

The CGK embedding walks through a string and writes out letters, advancing or waiting by a
random rule for each step and letter.  Two strings that differ by few edits soon walk in
step again, so a sample of the letters written is likely to agree.  Samples of windows all
over the documents are looked up among those of the items, and the edit distance between
an item and the item-sized part of the document around a hit decides.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simwatch.llm.tables import read_table

#: An item is found where at most this share of its letters must be edited.
EDITS = 0.2
#: Steps of a walk, letters sampled from it, and walks with rules of their own.
STEPS, SAMPLED, WALKS = 64, 14, 6
#: In words longer than this, as in text without spaces, windows begin at every letter.
LONG_WORD = 20
#: Items are looked for in blocks of at most so many bytes, and texts in pieces of this size.
ITEM_BYTES, PIECE = 8 << 20, 1 << 20
#: Walks taken side by side, few enough for the processor's cache.
TOGETHER = 1 << 13


def normalised(text: str | None) -> bytes:
    """Lower-case words one space apart, with a space around them."""
    words = (text or "").lower().encode("utf-8", "replace").split()
    return b" " + b" ".join(words) + b" " if words else b""


def window_starts(text: bytes) -> np.ndarray:
    """Where an item may begin in a normalised text.

    That is after white space and marks, and at every letter of long words and of scripts
    that can do without spaces, whose letters take three bytes or more.
    """
    letters = np.frombuffer(text, np.uint8)
    spaces = letters == 32
    wide = letters >= 0xE0
    alone = (letters >= 128) | ((letters >= 48) & (letters < 58)) | ((letters >= 97) & (letters < 123))
    begins = wide.copy()
    begins[1:] |= ~alone[:-1]
    begins[3:] |= wide[:-3]
    gaps = np.flatnonzero(spaces)
    for k in np.flatnonzero(np.diff(gaps) > LONG_WORD + 1):
        begins[gaps[k]:gaps[k + 1]] = True
    return np.flatnonzero(begins & ~spaces & ((letters < 128) | (letters >= 0xC0)))


def edit_distance_within(item: bytes, text: bytes) -> int:
    """Fewest edits that turn the item into some part of the text, by bit-parallel rows."""
    masks: dict[int, int] = defaultdict(int)
    for k, letter in enumerate(item):
        masks[letter] |= 1 << k
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, score = full, 0, len(item)
    best = score
    for letter in text:
        match = masks.get(letter, 0)
        diagonal = (((match & plus) + plus) ^ plus) | match | minus
        up, down = minus | (full & ~(diagonal | plus)), plus & diagonal
        score += bool(up & top) - bool(down & top)
        best = min(best, score)
        up, down = (up << 1) & full, (down << 1) & full
        plus, minus = down | (full & ~(diagonal | up)), up & diagonal
    return best


def double_steps(rules: np.ndarray, sampled: set[int]) -> list[tuple[np.ndarray, np.ndarray | None]]:
    """A walk two steps at a time: for each pair of letters ahead, how far both steps lead and the letters sampled on them.

    The first letter of a pair is its lower byte.  Without a sample on either step there is None.
    """
    first, second = np.arange(1 << 16) & 255, np.arange(1 << 16) >> 8
    steps = []
    for step in range(0, len(rules), 2):
        moved = rules[step][first]
        then = np.where(moved == 1, second, first)
        seen = first * (step in sampled) + (then << 8) * (step + 1 in sampled)
        moves = (moved + rules[step + 1][then]).astype(np.uint8)
        steps.append((moves, seen.astype(np.uint16) if sampled & {step, step + 1} else None))
    return steps


class ItemFinder:
    """The items' sampled walks, and the search for items in texts."""

    def __init__(self, items: list[tuple[int, str | None]], seed: int = 0):
        random = np.random.default_rng(seed)
        rules = random.integers(0, 2, (WALKS, STEPS, 256))
        self.walks = [double_steps(own, set(random.choice(STEPS, SAMPLED, replace=False).tolist())) for own in rules]
        wanted = [(k, text) for k, t in items if (text := normalised(t))]
        self.ids, self.items = [k for k, _ in wanted], dict(enumerate(text for _, text in wanted))
        self.places: dict[int, set[tuple[int, int]]] = defaultdict(set)
        self.short: dict[int, re.Pattern[bytes]] = {}
        for item, text in self.items.items():
            letters = np.frombuffer(text + bytes(STEPS), np.uint8)
            starts = np.flatnonzero(letters[:len(text) - 1] == 32) + 1
            whole = False
            for walk in range(WALKS):
                keys, ends = self.walked(letters, starts, walk)
                for key, start, end in zip(keys.tolist(), starts.tolist(), ends.tolist()):
                    if end <= len(text):
                        self.places[key].add((item, start))
                        # Only a walk that ends before the item does is the same whatever follows.
                        whole |= start <= len(text) // 4 and end <= len(text) - 2
            if not whole:  # too short for a walk: found only where it stands unchanged, as whole words
                self.short[item] = re.compile(rb"(?<![0-9a-z])(?<![\xc3-\xdf][\x80-\xbf])" + re.escape(text.strip()) + rb"(?![0-9a-z\xc3-\xdf])")
        self.known = np.zeros(1 << 20, bool)
        self.known[np.array(list(self.places), np.uint64) >> np.uint64(44)] = True

    def walked(self, letters: np.ndarray, starts: np.ndarray, walk: int) -> tuple[np.ndarray, np.ndarray]:
        """A number for the letters sampled on the walk from each start, and where the walks end."""
        pairs = letters.astype(np.uint16)
        pairs[:-1] |= pairs[1:] << 8
        every, ends = np.full(len(starts), walk + 1, np.uint64), starts.astype(np.int64)
        for begin in range(0, len(starts), TOGETHER):
            at, keys = ends[begin:begin + TOGETHER], every[begin:begin + TOGETHER]
            for moves, seen in self.walks[walk]:
                pair = pairs.take(at, mode="clip").astype(np.intp)
                if seen is not None:
                    keys ^= seen.take(pair, mode="clip")
                    keys *= np.uint64(0x9E3779B97F4A7C15)
                    keys ^= keys >> np.uint64(29)
                at += moves.take(pair, mode="clip")
        return every, ends

    def find(self, texts: list[str | None]) -> list[list[dict[str, int]]]:
        """The items in each text, with the fewest edits at which each was found."""
        texts = [normalised(t) for t in texts]
        found = [{item: 0 for item, words in self.short.items() if self.items[item].strip() in t and words.search(t)} for t in texts]
        tried: list[set] = [set() for _ in texts]
        for owners, begins, letters, starts, pieces in self._pieces(texts):
            for walk in range(WALKS):
                keys = self.walked(letters, starts, walk)[0]
                for hit in np.flatnonzero(self.known[keys >> np.uint64(44)]):
                    for item, place in self.places.get(int(keys[hit]), ()):
                        piece = pieces[hit]
                        k = owners[piece]
                        self._compare(texts[k], item, int(starts[hit]) - begins[piece] - place, tried[k], found[k])
        best: list[dict[int, int]] = [{} for _ in texts]
        for own, all_found in zip(best, found):
            for item, edits in all_found.items():
                own[self.ids[item]] = min(edits, own.get(self.ids[item], edits))
        return [[{"item_id": k, "edits": n} for k, n in sorted(own.items())] for own in best]

    @staticmethod
    def _pieces(texts: list[bytes]):
        """Texts joined up to ``PIECE`` bytes, longer ones cut, with the starts of their windows.

        Of each piece: its text, and how far its letters have moved from their places there.
        """
        owners, begins, parts, starts, size = [], [], [], [], 0
        for owner, text in enumerate(texts):
            every = window_starts(text)
            for begin in range(0, len(text), PIECE):
                part = text[begin:begin + PIECE + STEPS]
                own = every[slice(*np.searchsorted(every, [begin, begin + PIECE]))] - begin
                owners.append(owner)
                begins.append(size - begin)
                parts.append(part + bytes(STEPS))
                starts.append(own + size)
                size += len(parts[-1])
                if size >= PIECE:
                    yield _joined(owners, begins, parts, starts)
                    owners, begins, parts, starts, size = [], [], [], [], 0
        if parts:
            yield _joined(owners, begins, parts, starts)

    def _compare(self, text: bytes, item: int, start: int, tried: set, found: dict[int, int]) -> None:
        if found.get(item) == 0 or (item, start) in tried:
            return
        tried.add((item, start))
        wanted = self.items[item].strip()
        slack = int(len(wanted) * EDITS)
        part = text[max(0, start - slack):start + len(wanted) + slack + 2]
        edits = 0 if wanted in part else edit_distance_within(wanted, part)
        if edits <= slack:
            found[item] = min(edits, found.get(item, edits))


def _joined(owners: list[int], begins: list[int], parts: list[bytes], starts: list[np.ndarray]):
    letters = np.frombuffer(b"".join(parts), np.uint8)
    return owners, begins, letters, np.concatenate(starts), np.repeat(np.arange(len(starts)), [len(s) for s in starts])


def with_leaks(docs: DataFrame, items: DataFrame, name: str = "leaks") -> DataFrame:
    """Add the benchmark items found in each text, as an array of ``item_id, edits``.

    Case and white space do not count.  Null and empty texts hold no item, and null or empty
    items are in no text.  Items too short for a walk must stand in the text unchanged.
    """
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_BYTES)
    result = F.array().cast("array<struct<item_id: long, edits: int>>")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        finder = docs.sparkSession.sparkContext.broadcast(ItemFinder([(r.item_id, r.text) for r in rows]))

        @F.pandas_udf("array<struct<item_id: long, edits: int>>")
        def leaks(texts: pd.Series) -> pd.Series:
            return pd.Series(finder.value.find(list(texts)))

        result = F.concat(result, leaks("text"))
    return docs.withColumn(name, result)


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return with_leaks(rows, items).where(F.size("leaks") == 0).select("row.*")


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Every row of ``documents`` that holds an item of ``benchmark``, with the item and its edits."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return with_leaks(docs, read_table(spark, root, "benchmark")).select("doc_id", F.inline("leaks"))
