"""Quality rules learned from labelled statistics.

Sequential covering learns an ordered list of rules that reject documents.
Each rule is a conjunction of thresholds on text statistics: it grows
condition by condition on one part of the labelled rows, is cut back on the
other part, and takes the rows that it covers out of the search for the next
rule.  The list is readable and becomes one conditional expression.

Every step is one aggregation over the labelled rows that returns a count per
statistic and threshold, so the labelled rows can be any number.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """``statistic`` at least (or below) ``threshold``."""

    statistic: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>=' if self.at_least else '<'} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _all(conditions: Rule) -> Column:
    return reduce(lambda a, b: a & b, [c.column() for c in conditions], F.lit(True))


def first_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that a row meets, NULL if it meets none."""
    chosen = F.lit(None).cast("string")
    for rule in reversed(rules):
        chosen = F.when(_all(rule), " AND ".join(map(str, rule))).otherwise(chosen)
    return chosen


def _passed(name: str, thresholds: list[float]) -> Column:
    """How many of the ascending thresholds the statistic reaches."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: t <= F.col(name)))


def _grow(rows: DataFrame, cuts: dict[str, list[float]], longest: int) -> Rule:
    """Add the condition with the largest gain in information until no good row is covered."""
    rule: Rule = ()
    while len(rule) < longest:
        places = [F.struct(F.lit(name).alias("statistic"), _passed(name, thresholds).alias("bin"))
                  for name, thresholds in cuts.items()]
        counts = (rows.filter(_all(rule)).select("bad", F.explode(F.array(*places)).alias("at"))
                  .groupBy("at.statistic", "at.bin")
                  .agg(F.sum(F.col("bad").cast("int")).alias("bad"), F.count("*").alias("n")).collect())
        by_bin = {(r["statistic"], r["bin"]): (r["bad"], r["n"]) for r in counts}
        first = next(iter(cuts))
        bad = sum(b for (name, _), (b, _) in by_bin.items() if name == first)
        n = sum(k for (name, _), (_, k) in by_bin.items() if name == first)
        if bad == 0 or bad == n:
            return rule
        best, gain = None, 0.0
        for name, thresholds in cuts.items():
            below_bad = below_n = 0
            for k, threshold in enumerate(thresholds):
                b, m = by_bin.get((name, k), (0, 0))
                below_bad, below_n = below_bad + b, below_n + m
                for at_least, p, q in ((False, below_bad, below_n), (True, bad - below_bad, n - below_n)):
                    found = p * (log2(p / q) - log2(bad / n)) if p else 0.0
                    if found > gain:
                        best, gain = Condition(name, at_least, threshold), found
        if best is None:
            return rule
        rule += (best,)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """The start of the rule that does best on rows it was not grown on, with its bad and all rows."""
    sums = []
    for k in range(1, len(rule) + 1):
        met = _all(rule[:k]).cast("int")
        sums += [F.sum(met * F.col("bad").cast("int")), F.sum(met)]
    found = [x or 0 for x in rows.agg(*sums).first()]
    scored = [((2 * found[2 * k] - found[2 * k + 1]) / max(1, found[2 * k + 1]), -k) for k in range(len(rule))]
    k = -max(scored)[1]
    return rule[:k + 1], found[2 * k], found[2 * k + 1]


def learn(labelled: DataFrame, statistics: list[str], max_rules: int = 8, max_conditions: int = 3,
          n_thresholds: int = 24, least_precision: float = 0.8, least_rows: int = 3) -> list[Rule]:
    """Rules that reject rows, most telling first.

    ``labelled`` has the ``statistics`` as numbers, a boolean ``bad`` and a
    ``part``: rows with part 0 prune, all others grow.  Thresholds are
    quantiles over all rows.  Learning ends when a rule is less precise than
    ``least_precision`` or meets fewer than ``least_rows`` pruning rows.  No
    labelled rows give no rules.
    """
    shares = [k / (n_thresholds + 1) for k in range(1, n_thresholds + 1)]
    quantiles = labelled.agg(*[F.percentile_approx(F.when(F.col("bad") == side, F.col(name)), shares, 10000)
                               for name in statistics for side in (True, False)]).first()
    cuts = {name: sorted({float(t) for side in (0, 1) for t in quantiles[2 * k + side] or ()})
            for k, name in enumerate(statistics)}
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = labelled.filter(first_rule(rules).isNull())
        rule = _grow(left.filter("part != 0"), cuts, max_conditions)
        if not rule:
            break
        rule, bad, n = _prune(left.filter("part = 0"), rule)
        if n < least_rows or bad < least_precision * n:
            break
        rules.append(rule)
    return rules
