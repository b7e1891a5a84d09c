"""Parents of quoting messages against a search through all earlier turns."""

from __future__ import annotations

import random
from collections import Counter

from feedreel.llm.quotations import link_quotations

WORDS = ["thanks", "hello", "see below", "I agree", "what about costs", "on Monday", "no idea", "ship it"]


def held(message: list[tuple[int, str]], up: int) -> set:
    """The passages of a message, `up` levels less deep: its lines, and all its lines at one or two levels."""
    kept = [(level - up, text) for level, text in message]
    wholes = {(depth, n, tuple((lev - depth, t) for lev, t in kept if depth <= lev < depth + n)) for depth in (-up, 1 - up) for n in (1, 2)}
    return {x for x in set(kept) | {w for w in wholes if w[2]} if x[0] >= 0}


def parent(turns: list[list[tuple[int, str]]], t: int) -> int | None:
    """By brute force: the earlier turn with most of what turn `t` quotes."""
    quoted = held(turns[t], 1)
    holders = {p: [s for s in range(t) if p in held(turns[s], 0)] for p in quoted}
    votes = Counter(s for turns_of in holders.values() for s in turns_of)
    last = {turns_of[-1] for turns_of in holders.values() if turns_of}
    return max(votes, key=lambda s: (votes[s], s in last, s), default=None)


def test_parents_equal_brute_force(spark):
    # Made-up conversations of a few common lines, quoted in full or in part from any earlier turn.
    rng, rows, want = random.Random(5), [], {}
    for conv in range(60):
        turns: list[list[tuple[int, str]]] = []
        for t in range(14):
            source = rng.choice(turns) if turns and rng.random() < 0.8 else []
            quote = [(level + 1, text) for level, text in source if level == 0 and rng.random() < 0.8]
            turns.append(quote + [(0, rng.choice(WORDS)) for _ in range(rng.randint(1, 4))])
            rows.append((conv, t, "\n".join("> " * level + text for level, text in turns[-1])))
            want[conv, t] = parent(turns, t)
    got = link_quotations(spark.createDataFrame(rows, "conv_id long, turn int, text string")).collect()
    assert {(r.conv_id, r.turn): r.reply_to for r in got} == want


def test_every_holder_counts(spark):
    # Made up: three lines of turn 0 are quoted, each of them was said again later by another turn.
    texts = ["a one\nb two\nc three\nd four", "a one", "b two", "c three", "> a one\n> b two\n> c three\nyes"]
    got = link_quotations(spark.createDataFrame([(1, t, x) for t, x in enumerate(texts)], "conv_id long, turn int, text string")).collect()
    assert {r.turn: r.reply_to for r in got}[4] == 0
