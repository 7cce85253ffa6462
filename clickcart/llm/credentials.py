"""Secrets in texts: fixed patterns, and values in credential contexts that are hard to guess.

The fixed patterns find assignments to names such as ``password``, access key
ids and long hexadecimal strings. All values assigned to names of credentials,
such as ``db_pwd`` or ``aws_secret_access_key``, are also judged by how many
guesses an attacker needs: dynamic programming finds the cheapest way to build
the value from common words, dates, repeats, sequences, keyboard walks and
characters tried by brute force. Placeholders like ``changeme`` or
``2020-01-01`` are cheap; generated secrets are not. Nor is code: a path, call or
address made of readable names counts as its hardest name.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from math import inf, log10

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.llm.text import text_column

KINDS = ("assign", "access", "hex", "guess")
FOUND = "array<struct<kind: string, start: int, end: int>>"

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
LEAST_VALUE = 6
# Runs of the whole class: a shorter run holds no match, and a longer one is one match.
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# A whole name with the sign that assigns to it, tried once per name.
ASSIGNED = re.compile(r"""(?<![A-Za-z0-9_-])([A-Za-z0-9_-]++)["']?\x20*+[:=]\x20*+""")
HUMP = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
# What makes a name, in lower case with its humps joined by _, that of a credential.
# Short words count only on their own, so that a compass or an author does not.
CREDENTIAL = re.compile(
    r"(?:(?<![a-z])(?:pwd|pass|auth)|password|passwd|pass[_-]?phrase|secret|token|credential|authorization|"
    r"(?:api|private|access|client|encryption|signing|session)[_-]?key)s?(?![a-z])")
# The value: in quotes all up to the closing one, else up to a character that usually follows a value.
SCHEME = r"(?:(?:bearer|basic)\x20+)?"
VALUE = re.compile(
    rf"""(["']){SCHEME}(?P<quoted>(?:\\[^\x20\x09-\x0D]|(?!\1)[^\\\x20\x09-\x0D]){{6,}}+)\1"""
    rf"""|["']?{SCHEME}["']?(?P<bare>[^\x20\x09-\x0D"'<>,;]{{6,}}+)""", re.IGNORECASE | re.ASCII)

# Guesses (as a power of ten) from which a value counts as a secret.
LEAST_GUESSES = 10.0

# Words common in passwords and placeholders, most frequent first.
COMMON_WORDS = (
    "password", "secret", "admin", "welcome", "login", "letmein", "monkey", "dragon", "master",
    "hello", "freedom", "whatever", "trustno", "sunshine", "princess", "football", "baseball",
    "shadow", "superman", "batman", "summer", "winter", "spring", "autumn", "love", "test", "user",
    "guest", "root", "default", "example", "sample", "change", "me", "my", "your", "the", "key",
    "token", "value", "here", "insert", "placeholder", "none", "null", "true", "false", "redacted",
    "hidden", "pass", "word", "public", "private", "basic", "digest", "required", "optional",
)
RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
# Longer words are built of others.
LONGEST_WORD = 16
LONGEST_DATE = len("2020-01-01")

# Letters that stand for others, and the rows of a keyboard.
PLAIN = str.maketrans("013457@$!", "oleastasi")
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
BESIDE = {a + b for row in KEY_ROWS for a, b in zip(row, row[1:])}
BESIDE |= {a + b for up, low in zip(KEY_ROWS, KEY_ROWS[1:]) for a, b in zip(up, low)}
BESIDE |= {pair[::-1] for pair in BESIDE}

DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")

# Names joined as in a path, a call or an address, which holds no user or password.
JOINED_NAMES = re.compile(r"(?:[A-Za-z]++://)?[A-Za-z_][\w-]*+(?:[./:()\[\]?&=]++[\w-]*+)*+")
NAME = re.compile(r"[\w-]+")

# Guesses, as powers of ten: a date, a start of a keyboard walk, and each new span.
DATE_COST, WALK_COST, SPAN_COST = 4.5, 1.7, 0.3


def character_cost(c: str) -> float:
    """Power of ten of the characters that brute force tries in place of ``c``."""
    if c in "_-. ":
        return 0.5
    if c.isdigit():
        return 1.0
    return log10(26) if c.islower() or c.isupper() else log10(33)


def runs(value: str, related) -> list[int]:
    """For each place, how far back a run of related neighbours begins."""
    begins = [0] * len(value)
    for i in range(1, len(value)):
        begins[i] = begins[i - 1] if related(value[i - 1], value[i]) else i
    return begins


def guess_cost(value: str, enough: float = inf, ranks: dict[str, int] = RANKS) -> float:
    """Power of ten of the guesses for the cheapest segmentation of ``value``.

    The count ends early once the rest cannot bring the cost below ``enough``,
    and then gives a cost that is at least that.

    ``best[i]`` is the cost of the first i characters. A span that ends there is
    one brute-forced character, a word of ``ranks`` (letters may be capitals or
    stand-ins), a date, or the rest of a run: the same character, a sequence
    such as ``abc`` or ``987``, or a walk over neighbouring keys.
    """
    lower = value.lower()
    plain = lower.translate(PLAIN)
    same = runs(lower, lambda a, b: a == b)
    steps = [ord(b) - ord(a) for a, b in zip(lower, lower[1:])]
    walk = runs(lower, lambda a, b: a + b in BESIDE)
    dates: dict[int, list[int]] = {}
    for i in range(len(value)):
        if match := DATE.match(value, i):
            dates.setdefault(match.end(), []).append(i)
    best, sequence = [0.0], 0
    reach = max(LONGEST_WORD, LONGEST_DATE)
    for end in range(1, len(value) + 1):
        last = end - 1
        cost = best[last] + character_cost(value[last])
        for start in range(max(0, end - LONGEST_WORD), end - 1):
            rank = ranks.get(lower[start:end])
            changed = 0.0 if value[start:end] == lower[start:end] else SPAN_COST
            if rank is None and (rank := ranks.get(plain[start:end])):
                changed += SPAN_COST
            if rank:
                cost = min(cost, best[start] + log10(rank + 1) + changed + SPAN_COST)
        for start in dates.get(end, ()):
            cost = min(cost, best[start] + DATE_COST + SPAN_COST)
        if last >= 2 and not (abs(steps[last - 1]) == 1 and steps[last - 1] == steps[last - 2]):
            sequence = last - 1
        for start, first in ((same[last], character_cost(value[same[last]])),
                             (walk[last], WALK_COST),
                             (sequence, WALK_COST if last and abs(steps[last - 1]) == 1 else None)):
            if first is not None and end - start >= 3:
                cost = min(cost, best[start] + first + log10(end - start) + SPAN_COST)
        best.append(cost)
        # All that is still to come starts at one of these places.
        if cost >= enough and min(*best[-reach:], best[same[last]], best[walk[last]], best[sequence]) >= enough:
            return cost
    return best[-1]


def value_cost(value: str, enough: float = inf, ranks: dict[str, int] = RANKS) -> float:
    """The guess_cost of a value, in which readable names that are joined count once, as the hardest."""
    if not JOINED_NAMES.fullmatch(value):
        return guess_cost(value, enough, ranks)
    hardest = others = 0.0
    for name in NAME.findall(value):
        cost = guess_cost(name, enough, ranks)
        if cost < sum(map(character_cost, name)) - SPAN_COST:
            hardest = max(hardest, cost)
        else:
            others += cost
    return hardest + others


def credential_values(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each value assigned to the name of a credential."""
    place = 0
    while name := ASSIGNED.search(text, place):
        place = name.end()
        if CREDENTIAL.search(HUMP.sub("_", name[1]).lower()) and (value := VALUE.match(text, place)):
            yield value.span(value.lastgroup)
            place = value.end()


def find_secrets(text: str, ranks: dict[str, int] = RANKS) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret by start, then in the order of KINDS; ends are exclusive.

    Spans of kind ``guess`` cover the value alone and are only given where the
    fixed patterns leave a part of it uncovered.
    """
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text)
             if m.end() - m.start(2) >= LEAST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    covered: list[list[int]] = []
    for start, _, end in sorted(found):
        if covered and start <= covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], end)
        else:
            covered.append([start, end])
    for start, end in credential_values(text):
        k = bisect_right(covered, start, key=lambda c: c[0]) - 1
        if (k < 0 or covered[k][1] < end) and value_cost(text[start:end], LEAST_GUESSES, ranks) >= LEAST_GUESSES:
            found.append((start, 3, end))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def ranked_words(words: Iterable[str]) -> dict[str, int]:
    """Ranks of words given from the most frequent on, after the ones common in passwords."""
    known = dict.fromkeys(w.lower() for w in words if w.isalpha() and 3 <= len(w) <= LONGEST_WORD)
    return {word: rank for rank, word in enumerate(dict.fromkeys((*COMMON_WORDS, *known)), 1)}


def secrets_found(documents: DataFrame, text: str | Column = "text", ranks: dict[str, int] = RANKS) -> DataFrame:
    """Adds ``secrets``, the spans of each whole text in code points; none for null texts.

    ``ranks`` are the words that an attacker tries first (see ranked_words).

    A column of that name is replaced; all others pass through.
    """
    def find():
        return lambda t: [{"kind": k, "start": a, "end": b}
                          for k, a, b in find_secrets(t.decode("utf-8", "replace"), ranks)]

    return documents.withColumn("secrets", text_column(find, FOUND, text))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
