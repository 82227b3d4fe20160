"""Document quality rules learned as an ordered decision list.

Sequential covering: one rule at a time is grown by adding the threshold that
best separates bad documents from good ones, pruned on documents it wasn't
grown on, and kept while it is precise; the documents it covers are then set
aside. The result is a short list anyone can read, applied as an ordinary Spark
``CASE WHEN``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.labelled import labelled_sample
from tillroll.llm.text_stats import STATS, text_stats

#: Measures that rules may test, each computed from the counts of a text.
MEASURES = {
    "words": "n_words",
    "letters_per_word": "(word_chars - n_symbols - n_marks) / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "echo_share": "n_echoes / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / n_lines",
}


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return (table[self.measure] > self.threshold) == self.above

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure]).cast("double")
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(table) for c in rule]) if rule else np.ones(len(next(iter(table.values()))), bool)


def _best_condition(table: dict[str, np.ndarray], bad: np.ndarray, inside: np.ndarray) -> Condition | None:
    """The threshold with the highest information gain over the bad rows still covered."""
    n_bad, n_all = int(bad[inside].sum()), int(inside.sum())
    best, best_gain = None, 1e-9
    for measure, values in table.items():
        order = np.argsort(values[inside], kind="stable")
        x, y = values[inside][order], bad[inside][order]
        cuts = np.flatnonzero(x[1:] > x[:-1])
        bad_below, below = np.cumsum(y)[cuts], cuts + 1
        for above, hits, size in ((False, bad_below, below), (True, n_bad - bad_below, n_all - below)):
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(hits > 0, hits * (np.log2(hits / size) - np.log2(n_bad / n_all)), 0)
            if len(gain) and gain.max() > best_gain:
                k = int(gain.argmax())
                best, best_gain = Condition(measure, above, float((x[cuts[k]] + x[cuts[k] + 1]) / 2)), gain[k]
    return best


def _worth(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> float:
    """Share of right rejections less wrong ones, over the rows a rule covers."""
    inside = _covered(rule, table)
    return (2 * bad[inside].sum() - inside.sum()) / max(1, inside.sum())


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, *, most_rules: int = 12, most_conditions: int = 4,
                least_rows: int = 5, least_precision: float = 0.9, seed: int = 7) -> list[Rule]:
    """Rules that reject bad rows, in the order in which they apply; no rows or no bad rows give none."""
    table = {k: np.asarray(v, float) for k, v in table.items()}
    bad = np.asarray(bad, bool)
    grow = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < most_rules and bad[left & grow].sum() >= least_rows:
        rule: Rule = ()
        inside = left & grow
        while len(rule) < most_conditions and bad[inside].sum() < inside.sum():
            found = _best_condition(table, bad, inside)
            if found is None:
                break
            rule += (found,)
            inside = inside & found.holds(table)
        rest = left & ~grow
        held = {k: v[rest] for k, v in table.items()}
        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=lambda r: _worth(r, held, bad[rest]), default=())
        inside = _covered(rule, table) & left
        if not rule or bad[inside].sum() < max(least_rows, least_precision * inside.sum()):
            break
        rules.append(rule)
        left &= ~inside
    return rules


def rejecting_rule(rules: list[Rule]) -> Column:
    """Number of the first rule that covers a row with the ``STATS`` columns, from 1; null if none does."""
    found = F.lit(None).cast("int")
    for k in range(len(rules), 0, -1):
        condition = F.lit(True)
        for c in rules[k - 1]:
            condition = condition & c.column()
        found = F.when(condition, k).otherwise(found)
    return found


def rule_text(rule: Rule) -> str:
    return " and ".join(f"{c.measure} {'>' if c.above else '<='} {c.threshold:.4g}" for c in rule)


def fit_quality_rules(documents: DataFrame, labels: DataFrame, *, label: str = "quality", per_class: int = 5000) -> list[Rule]:
    """Rules learned from at most ``per_class`` labelled documents of either class; label 0 is bad."""
    sample = labelled_sample(documents, labels, label, per_class).select("label", text_stats("text").alias("s")).select("label", "s.*")
    rows = sample.selectExpr("label", *(f"cast({sql} as double) {name}" for name, sql in MEASURES.items())).toPandas()
    rows = rows.sort_values(list(rows.columns), ignore_index=True)
    return learn_rules({name: rows[name].to_numpy() for name in MEASURES}, rows["label"].to_numpy() == 0)


def apply_quality_rules(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Counts and verdict of every document.

    Returns doc_id, the counts of ``text_stats``, ``base_failed`` (under ten
    words, or over a fifth of the words in repeated runs), ``kept`` (false if
    ``base_failed`` or a rule rejects) and ``rule`` (the first rule that rejects,
    from 1). A null text counts as empty; repeated rows are judged alike; an
    empty table gives an empty result.
    """
    counted = documents.select("doc_id", text_stats("text").alias("s")).select("doc_id", "s.*")
    return (counted.withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
            .withColumn("rule", rejecting_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
            .select("doc_id", *STATS[:5], "base_failed", "kept", "rule", *STATS[5:]))
