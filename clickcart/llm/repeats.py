"""Passages that repeat themselves: maximal periodic runs of words in a text.

A *run* is a stretch of words in which words ``period`` apart are the same, for
the smallest such period, which holds the period at least three times and which
no neighbouring word continues. Looping crawlers and generators leave such runs.

A text's words are compressed into a grammar: the most frequent pair of
neighbouring symbols becomes a new symbol, until no pair repeats. The passages
that a symbol stands for are equal, so runs across the boundary between its two
parts are searched once and then moved to every place where the symbol occurs.
Every run crosses a boundary of the smallest symbol that spans it, or one between
symbols that are left at the end, and so is found whole; parts of it found in
smaller symbols are merged with it.
"""

from __future__ import annotations

from fractions import Fraction
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.llm.text import text_column

LEAST_WORDS = 24
LEAST_PERIODS = 3
# Every run holds words in this number that occur again at its period.
SEED = 8

RUN = "struct<start: bigint, length: bigint, period: bigint>"
FOUND = f"runs array<{RUN}>, strongest {RUN}, collapsed string"


class Run(NamedTuple):
    start: int
    length: int
    period: int


class Grammar(NamedTuple):
    """Pairs of symbols behind new symbols, with the length and first place of what each stands for.

    Symbols below ``terminals`` are words; ``pairs[k]`` belongs to symbol ``terminals + k``.
    ``left`` holds the symbols of the compressed text as (place, symbol).
    """

    terminals: int
    pairs: list[tuple[int, int]]
    lengths: list[int]
    places: list[int]
    left: list[tuple[int, int]]

    def length(self, symbol: int) -> int:
        return 1 if symbol < self.terminals else self.lengths[symbol - self.terminals]


def compress(words: list[int]) -> Grammar:
    """Replace the most frequent pair of neighbours, the longest known first, until none repeats."""
    n, terminals = len(words), max(words, default=-1) + 1
    symbols, after, before = list(words), list(range(1, n + 1)), list(range(-1, n - 1))
    pairs: list[tuple[int, int]] = []
    lengths, places = [], []
    found: dict[tuple[int, int], list[int]] = {}
    for i in range(n - 1):
        found.setdefault((words[i], words[i + 1]), []).append(i)
    queue = [(-len(at), order, pair) for order, (pair, at) in enumerate(found.items()) if len(at) > 1]
    order = len(found)
    heapify(queue)
    while queue:
        count, _, pair = heappop(queue)
        a, b = pair
        # Places go stale when a neighbour is replaced.
        valid = [i for i in found.pop(pair, ()) if symbols[i] == a and after[i] < n and symbols[after[i]] == b]
        if len(valid) < 2:
            continue
        if len(valid) < -count:
            found[pair] = valid
            heappush(queue, (-len(valid), order, pair))
            order += 1
            continue
        new = terminals + len(pairs)
        changed: dict[tuple[int, int], None] = {}
        for i in sorted(valid):
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:  # overlaps the one replaced before
                continue
            symbols[i], symbols[j] = new, -1
            following = after[i] = after[j]
            if following < n:
                before[following] = i
                pair = (new, symbols[following])
                found.setdefault(pair, []).append(i)
                changed[pair] = None
            if (previous := before[i]) >= 0:
                pair = (symbols[previous], new)
                found.setdefault(pair, []).append(previous)
                changed[pair] = None
        pairs.append((a, b))
        lengths.append(sum(1 if s < terminals else lengths[s - terminals] for s in (a, b)))
        places.append(min(valid))
        for pair in changed:
            if len(found[pair]) > 1:
                heappush(queue, (-len(found[pair]), order, pair))
                order += 1
    left, i = [], 0
    while i < n:
        left.append((i, symbols[i]))
        i = after[i]
    return Grammar(terminals, pairs, lengths, places, left)


class Passages:
    """Compares the passages of a text by numbers that are the same for equal ones.

    ``levels[k]`` numbers the passages of 2**k words by their first place, up to
    the level at which none repeats.
    """

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.levels = [words]

    def repeat(self, length: int) -> bool:
        """Whether two passages of ``length``, a power of two, are equal; adds its level if so."""
        while 1 << len(self.levels) <= length:
            numbers = np.unique(self.pairs(1 << len(self.levels)), return_inverse=True)[1]
            if not len(numbers) or numbers.max() == len(numbers) - 1:
                return False
            self.levels.append(numbers)
        return True

    def pairs(self, length: int) -> np.ndarray:
        """A number for each passage of ``length``, made of the two known ones that cover it."""
        level = min((length - 1).bit_length() - 1, len(self.levels) - 1)
        known, shift = self.levels[level], length - (1 << level)
        return known[:max(len(known) - shift, 0)] * np.int64(self.size + 1) + known[shift:]

    def next_same(self, length: int) -> np.ndarray:
        """For each passage of ``length``, the distance to the next equal one, or 0."""
        numbers = self.pairs(length)
        order = np.argsort(numbers, kind="stable")
        same = numbers[order[1:]] == numbers[order[:-1]]
        distance = np.zeros(len(numbers), dtype=np.int64)
        distance[order[:-1][same]] = (order[1:] - order[:-1])[same]
        return distance

    def common(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many words agree from places ``a`` and ``b`` on (``step`` 1) or before them (-1); a < b."""
        a, b, total = a.copy(), b.copy(), np.zeros(len(a), dtype=np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            numbers, length = self.levels[level], 1 << level
            back = length if step < 0 else 0
            can = np.flatnonzero((a >= back) & (b - back < len(numbers)))
            agree = can[numbers[a[can] - back] == numbers[b[can] - back]]
            for x in (a, b):
                x[agree] += step * length
            total[agree] += length
        return total


def runs_across(passages: Passages, low: np.ndarray, boundary: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Runs across each ``boundary`` within [low, high), as rows (number of boundary, start, end, period).

    A run of period q repeats any passage of at least q words in it q words
    later, and no earlier. So one look at the next equal passage gives the only
    possible period, for lengths that grow by a third or a half and for a few
    places around the boundary, of which one lies in the run.
    """
    found = []
    shorter, length = 0, SEED
    while len(boundary) and passages.repeat(1 << length.bit_length() - 1):
        distance = passages.next_same(length)
        if not distance.any():
            break
        # Only these distances can be periods; shorter ones belong to shorter passages.
        distance[(distance <= shorter) | (distance > length)] = 0
        again = np.flatnonzero(distance)
        back = np.zeros_like(distance)
        back[again + distance[again]] = distance[again]
        for shifts, periods, earlier in ((np.arange(0, 2 * length + 1, length // 3), distance, 0),
                                         (np.array([length]), back, 1)):
            if len(again):
                places = boundary[:, None] - shifts
                rows, looks = np.nonzero((places >= low[:, None]) & (places < len(periods)))
                places = places[rows, looks]
                can = np.flatnonzero(periods[places])
                period = periods[places[can]]
                found.append(np.array([rows[can], places[can] - earlier * period, period]))
        shorter, length = length, length * 3 // 2 if length & (length - 1) == 0 else length * 4 // 3
    if not found:
        return np.zeros((0, 4), dtype=np.int64)
    row, place, period = np.unique(np.concatenate(found, axis=1), axis=1)
    start = np.maximum(place - passages.common(place, place + period, -1), low[row])
    end = np.minimum(place + period + passages.common(place, place + period, 1), high[row])
    whole = (start < boundary[row]) & (boundary[row] < end) & (
        end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
    return np.unique(np.stack([row, start, end, period], axis=1)[whole], axis=0)


def occurrences(grammar: Grammar) -> dict[int, np.ndarray]:
    """All places in the text of each symbol long enough to hold a run."""
    places: dict[int, list] = {}
    for place, symbol in grammar.left:
        places.setdefault(symbol, []).append(np.array([place]))
    result = {}
    for k in range(len(grammar.pairs) - 1, -1, -1):
        symbol = grammar.terminals + k
        if grammar.lengths[k] < LEAST_WORDS or symbol not in places:
            continue
        own = result[symbol] = np.concatenate(places.pop(symbol))
        a, b = grammar.pairs[k]
        places.setdefault(a, []).append(own)
        places.setdefault(b, []).append(own + grammar.length(a))
    return result


def merged(found: np.ndarray) -> list[Run]:
    """Runs by start and period, from rows (start, end, period) that may be parts of each other."""
    runs: list[list[int]] = []
    for start, end, period in found[np.lexsort((found[:, 0], found[:, 2]))].tolist():
        # Two runs of one period share fewer words than that.
        if runs and runs[-1][2] == period and start + period <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end, period])
    return sorted((Run(a, b - a, p) for a, b, p in runs), key=lambda r: (r.start, r.period))


def repeated_stretches(passages: Passages) -> list[tuple[int, int]]:
    """Start and end of the stretches long enough for a run in which all passages of SEED words repeat.

    A run lies in one of them, as its words occur again at its period.
    """
    distance = passages.next_same(SEED)
    again, places = np.zeros(len(distance) + 2, dtype=np.int8), np.flatnonzero(distance)
    again[places + 1] = again[places + distance[places] + 1] = 1
    edges = np.flatnonzero(np.diff(again)).reshape(-1, 2) + (0, SEED - 1)
    return [(a, b) for a, b in edges.tolist() if b - a >= LEAST_WORDS]


def runs_of_stretch(words: np.ndarray) -> np.ndarray:
    """Runs of numbered words as rows (start, end, period), which may be parts of each other."""
    passages = Passages(words)
    if not passages.repeat(SEED):
        return np.zeros((0, 3), dtype=np.int64)
    grammar = compress(words.tolist())
    places = occurrences(grammar)
    symbols = list(places)
    # What is searched: each long symbol at its first place, and the whole text at its last symbols.
    searched = [(grammar.places[s - grammar.terminals],
                 grammar.places[s - grammar.terminals] + grammar.length(grammar.pairs[s - grammar.terminals][0]),
                 grammar.places[s - grammar.terminals] + grammar.length(s)) for s in symbols]
    searched += [(0, place, len(words)) for place, _ in grammar.left[1:]]
    found = [np.zeros((0, 3), dtype=np.int64)]
    limits = np.array(searched, dtype=np.int64).reshape(-1, 3).T
    for row, start, end, period in runs_across(passages, *limits).tolist():
        moved = places[symbols[row]] - searched[row][0] if row < len(symbols) else np.zeros(1, dtype=np.int64)
        found.append(np.stack([start + moved, end + moved, np.full(len(moved), period)], axis=1))
    return np.concatenate(found)


def periodic_runs(words: list) -> list[Run]:
    """All runs of a list of words, by start, then period."""
    if len(words) < LEAST_WORDS:
        return []
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    numbered = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
    passages = Passages(numbered)
    if not passages.repeat(SEED):
        return []
    return merged(np.concatenate([np.zeros((0, 3), dtype=np.int64)] + [
        runs_of_stretch(numbered[a:b]) + (a, a, 0) for a, b in repeated_stretches(passages)]))


def collapsed(words: list, runs: list[Run]) -> list:
    """The words without those that a run repeats, so with the first period of each run."""
    keep = np.ones(len(words), dtype=bool)
    for run in runs:
        keep[run.start + run.period:run.start + run.length] = False
    return [w for w, k in zip(words, keep) if k]


def strongest(runs: list[Run]) -> Run | None:
    """The run that holds its period most often; of equal ones the first, then that of the least period."""
    return min(runs, key=lambda r: (-Fraction(r.length, r.period), r.start, r.period), default=None)


def runs_of(text: str | Column = "text") -> Column:
    """The struct FOUND of each whole text: its runs, the strongest one, and the text without repeats.

    Words stand one space apart in ``collapsed``. Null and empty texts have no
    runs and an empty ``collapsed``, and texts are judged one by one, so repeated
    rows get equal results.
    """
    def find(value: bytes) -> tuple:
        words = value.split()
        runs = periodic_runs(words)
        best = strongest(runs)
        return [r._asdict() for r in runs], best and best._asdict(), b" ".join(collapsed(words, runs)).decode()

    return text_column(lambda: find, FOUND, text)


def without_repeats(documents: DataFrame) -> DataFrame:
    """Documents whose ``text`` keeps the first period of each run; texts without runs stay as they are."""
    found = documents.withColumn("_found", runs_of())
    text = F.when(F.size("_found.runs") > 0, F.col("_found.collapsed")).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*documents.columns)


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of its runs, the strongest one, and digests of all runs and of the rest of its text."""
    found = documents.select("doc_id", runs_of().alias("f")).select("doc_id", "f.*")
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        *(F.col(f"strongest.{c}").alias(c) for c in ("start", "length", "period")),
        F.floor(1000 * F.col("strongest.length") / F.col("strongest.period")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
