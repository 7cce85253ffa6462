"""Quality rules: a decision list learned from labelled text statistics.

Sequential covering learns one rule after another. A rule is a conjunction of
thresholds on readable statistics, such as ``symbols_per_word >= 0.4``. It is
grown condition by condition on two thirds of the labelled rows, pruned on the
other third, and the rows it covers are set aside before the next rule is
learned. The list becomes one ordered Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.llm.labels import TRAINING_ROWS, labelled_sample
from clickcart.llm.text import with_text_stats

# A text with fewer words, or with a larger share of repeated words, always fails.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# Limits of the learned list: conditions of a rule, rules, thresholds tried per
# statistic, and the share of bad documents a rule must reach on unseen rows.
MOST_CONDITIONS = 4
MOST_RULES = 12
THRESHOLDS = 32
LEAST_PRECISION = 0.8


@dataclass(frozen=True)
class Condition:
    """``feature >= bound``, or ``feature < bound`` when ``below``."""

    feature: str
    below: bool
    bound: float

    def __str__(self) -> str:
        return f"{self.feature} {'<' if self.below else '>='} {self.bound:.4g}"

    def column(self, features: dict[str, Column]) -> Column:
        value = features[self.feature]
        return value < self.bound if self.below else value >= self.bound

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        value = rows[self.feature]
        return value < self.bound if self.below else value >= self.bound


Rule = tuple[Condition, ...]


def features(stats: str = "stats") -> dict[str, Column]:
    """Readable statistics from the text counts; all are 0 for a text without words."""
    def per(part: str, whole: str) -> Column:
        return F.col(f"{stats}.{part}") / F.greatest(F.col(f"{stats}.{whole}"), F.lit(1))

    return {
        "words": F.col(f"{stats}.n_words").cast("double"),
        "chars_per_word": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "marks_per_word": per("n_marks", "n_words"),
        "repeated_share": per("n_repeat_words", "n_words"),
        "distinct_share": per("n_distinct_words", "n_words"),
        "repeated_line_share": per("n_dup_lines", "n_lines"),
        "capital_share": per("n_upper", "word_chars"),
        "digit_share": per("n_digits", "word_chars"),
    }


def covered(rule: Rule, rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    hits = np.ones(n, dtype=bool)
    for condition in rule:
        hits &= condition.holds(rows)
    return hits


def precision(rule: Rule, rows: dict[str, np.ndarray], bad: np.ndarray) -> float:
    """Share of bad rows among those the rule covers, pulled towards one half."""
    hits = covered(rule, rows, len(bad))
    return (bad[hits].sum() + 1) / (hits.sum() + 2)


def grown(rows: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition of most information gain until only bad rows are covered."""
    rule: list[Condition] = []
    live = np.ones(len(bad), dtype=bool)
    while len(rule) < MOST_CONDITIONS and bad[live].any() and not bad[live].all():
        before = np.log2(bad[live].mean())
        best_gain, best = 1e-9, None
        for name, values in rows.items():
            own = values[live]
            for bound in np.unique(np.quantile(own, np.linspace(0, 1, THRESHOLDS + 1)[1:])):
                for below in (False, True):
                    hits = own < bound if below else own >= bound
                    good_hits = bad[live][hits].sum()
                    if good_hits:
                        gain = good_hits * (np.log2(good_hits / hits.sum()) - before)
                        if gain > best_gain:
                            best_gain, best = gain, Condition(name, below, float(bound))
        if best is None:
            break
        rule.append(best)
        live &= best.holds(rows)
    return tuple(rule)


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """An ordered list of rules that each cover bad documents (see the module)."""
    bad = np.asarray(bad, dtype=bool)
    learned: list[Rule] = []
    left = np.ones(len(bad), dtype=bool)
    while len(learned) < MOST_RULES and bad[left].any():
        place = np.flatnonzero(left)
        grow, prune = place[place % 3 != 0], place[place % 3 == 0]

        def part(index: np.ndarray) -> dict[str, np.ndarray]:
            return {name: values[index] for name, values in rows.items()}

        rule = grown(part(grow), bad[grow])
        shorter = [rule[:k] for k in range(1, len(rule) + 1)]
        if not shorter:
            break
        held = part(prune)
        rule = max(shorter, key=lambda r: precision(r, held, bad[prune]))
        seen, hits = covered(rule, held, len(prune)), covered(rule, rows, len(bad)) & left
        if not seen.any() or bad[prune][seen].mean() < LEAST_PRECISION:
            break
        learned.append(rule)
        left &= ~hits
    return learned


def rule_column(rules: list[Rule], stats: str = "stats") -> Column:
    """The text of the first rule that covers a row, as one conditional; null if none does."""
    values = features(stats)
    result = None
    for rule in rules:
        test = F.lit(True)
        for condition in rule:
            test = test & condition.column(values)
        name = F.lit(" and ".join(map(str, rule)))
        result = F.when(test, name) if result is None else result.when(test, name)
    return F.lit(None).cast("string") if result is None else result.otherwise(F.lit(None))


def learn_quality_rules(documents: DataFrame, labels: DataFrame,
                        max_rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn rules for documents labelled bad, from about ``max_rows`` labelled documents.

    Without labelled rows, or without any bad ones, the list is empty.
    """
    sample = with_text_stats(labelled_sample(documents, labels, "quality", max_rows=max_rows))
    values = features()
    rows = sample.select("label", *(v.alias(k) for k, v in values.items())).collect()
    rows.sort()
    return learn_rules({k: np.array([r[k] for r in rows], dtype=float) for k in values},
                       np.array([r.label == 0 for r in rows]))


def apply_quality_rules(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per document its text counts, the fixed tests' outcome and the learned verdict.

    Returns ``doc_id``, the struct ``stats``, ``base_failed`` (too few words or
    too many repeated ones), ``failed_rule`` (the text of the first learned rule
    that covers the document, or null) and ``kept``. Null and empty texts have
    no words and fail the fixed tests. Repeated rows each give a row.
    """
    words, repeated = F.col("stats.n_words"), F.col("stats.n_repeat_words")
    failed = (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * words)
    return (with_text_stats(documents.select("doc_id", "text"))
            .select("doc_id", "stats", failed.alias("base_failed"),
                    rule_column(rules).alias("failed_rule"))
            .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull()))
