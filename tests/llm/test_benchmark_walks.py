"""Walks through texts two letters at a time end and sample as walks letter by letter do."""

import numpy as np

from simwatch.llm.decontamination import STEPS, double_steps


def test_double_steps_follow_the_rules():
    random = np.random.default_rng(5)
    letters = random.integers(0, 256, 2000)
    rules, sampled = random.integers(0, 2, (STEPS, 256)), {0, 3, 4, 5, 18, 63}
    doubled = double_steps(rules, sampled)
    assert len(doubled) == STEPS // 2
    for start in range(0, 1900, 7):
        at, seen = start, []
        for step in range(STEPS):
            if step in sampled:
                seen.append(letters[at])
            at += rules[step][letters[at]]
        end, found = start, []
        for step, (moves, pair_seen) in zip(range(0, STEPS, 2), doubled):
            pair = letters[end] | letters[end + 1] << 8
            found += [pair_seen[pair] >> 8 * k & 255 for k in (0, 1) if step + k in sampled]
            end += int(moves[pair])
        assert (end, found) == (at, seen)
