"""Token counts of texts with very long stretches of white space."""

import base64
import os
import random

import pytest
import tiktoken

from simwatch.llm import token_counts


@pytest.fixture(scope="module")
def encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.read().splitlines())}
    return tiktoken.Encoding("corpus", pat_str=token_counts.PIECES, mergeable_ranks=ranks, special_tokens={})


def test_short_stretches_give_the_same_tokens(encoding, monkeypatch):
    monkeypatch.setattr(token_counts, "LONG", 3)
    draw = random.Random(7)
    for _ in range(500):
        text = "".join(draw.choice(["ab", "C", "7", "'s", "!", "\x1f", "　", " " * draw.randint(1, 9), "\n" * draw.randint(1, 6), " \t"]) for _ in range(12))
        assert token_counts.token_count(encoding, text) == len(encoding.encode_ordinary(text)), repr(text)


def test_two_million_blanks(encoding):
    spaces = " " * 2_000_000
    alone = token_counts.token_count(encoding, spaces)
    assert alone == 2000 * len(encoding.encode_ordinary(" " * 1000))  # equal stretches merge alike
    assert token_counts.token_count(encoding, "word" + spaces + "word\n") <= alone + 10
