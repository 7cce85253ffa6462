"""Periodic runs, compared with a search of every period. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clickcart.llm.repeats import (LEAST_PERIODS, LEAST_WORDS, Run, collapsed, compress, periodic_runs, run_digests,
                                   strongest, without_repeats)


def every_run(words: list) -> list[tuple[int, int, int]]:
    """Stretches in which words q apart agree, for every q, without those that have a smaller period."""
    numbers, found = np.unique(words, return_inverse=True)[1], []
    for q in range(1, len(words) // LEAST_PERIODS + 1):
        same = np.r_[False, numbers[q:] == numbers[:-q], False]
        for a, b in np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).tolist():
            inside = any(s <= a and a + b - a + q <= s + n for s, n, _ in found)
            if b - a + q >= max(LEAST_WORDS, LEAST_PERIODS * q) and not inside:
                found.append((a, b - a + q, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_text(seed: int) -> list[str]:
    pick = random.Random(seed)
    words: list[str] = []
    variety = pick.choice([1, 2, 3, 5, 50])
    for _ in range(pick.randint(1, 8)):
        part = [str(pick.randrange(variety)) for _ in range(pick.randint(1, 40))]
        kind = pick.choice(["once", "loop", "loop", "copy"])
        if kind == "loop":
            part = (part * 200)[:pick.randint(10, 200)]
        elif kind == "copy" and words:
            start = pick.randrange(len(words))
            part = words[start:start + pick.randint(1, 150)]
        words += part
    return words


@pytest.mark.parametrize("start", range(0, 400, 50))
def test_same_runs_as_a_search_of_every_period(start):
    for seed in range(start, start + 50):
        words = looping_text(seed)
        assert periodic_runs(words) == every_run(words), seed


def test_grammar_spells_the_text():
    words = [int(w) for w in looping_text(7)]
    grammar = compress(words)

    def spelled(symbol: int) -> list[int]:
        if symbol < grammar.terminals:
            return [symbol]
        return [w for s in grammar.pairs[symbol - grammar.terminals] for w in spelled(s)]

    assert [w for _, s in grammar.left for w in spelled(s)] == words
    for k, place in enumerate(grammar.places):
        symbol = grammar.terminals + k
        assert words[place:place + grammar.length(symbol)] == spelled(symbol)
    rest = [s for _, s in grammar.left]
    pairs = list(zip(rest, rest[1:]))
    assert all(a == b for a, b in pairs if pairs.count((a, b)) > 1)


def test_limits_of_runs():
    unit = list("abcdefgh")
    assert periodic_runs(unit * 3) == [Run(0, 24, 8)]
    assert periodic_runs(unit * 2 + unit[:7]) == []
    assert periodic_runs(list("abcdefghi") * 2 + list("abcdefgh")) == []
    assert periodic_runs(["a"] * 23) == []
    assert periodic_runs(["x"] + ["a"] * 24 + ["x"]) == [Run(1, 24, 1)]


def test_strongest_run_and_rest():
    runs = [Run(0, 30, 10), Run(40, 30, 3), Run(90, 30, 3), Run(90, 40, 4)]
    assert strongest(runs) == Run(40, 30, 3)
    assert strongest([]) is None
    assert collapsed(list("xababay"), [Run(1, 5, 2)]) == list("xaby")


def test_very_long_texts():
    loop = [str(i) for i in range(30_000)]
    assert periodic_runs(loop * 4) == [Run(0, 120_000, 30_000)]
    assert periodic_runs(["a"] * 200_000) == [Run(0, 200_000, 1)]
    assert periodic_runs(loop + loop) == []


def test_tables_of_documents(documents):
    loop = "start  " + "go on " * 20 + "end"
    table = documents([(1, None), (2, ""), (3, "a  b\nc"), (4, loop), (4, loop), (None, loop)])
    rows = run_digests(table).collect()
    assert [(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows] == [
        (1, 0, None, None, None, None), (2, 0, None, None, None, None), (3, 0, None, None, None, None),
        *[(i, 1, 1, 40, 2, 20_000) for i in (4, 4, None)]]
    short = without_repeats(table)
    assert short.columns == table.columns
    assert [r.text for r in short.collect()] == [None, "", "a  b\nc", *["start go on end"] * 3]
    assert run_digests(table.limit(0)).collect() == []
