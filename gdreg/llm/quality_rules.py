"""Quality rules run as a short-circuit cascade, cheapest rejection first.

A document is kept when it passes every rule, so the order of the rules does
not change the verdict, only the work: a rule is not evaluated for documents
that an earlier one has rejected.  ``plan_cascade`` measures each rule on a
sample and puts those first that reject most for their cost.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gdreg.llm.columns import WHITE_SPACE, let, replace_columns, stored

#: Words in a window whose repetition counts.
WINDOW_WORDS = 8


def words(text: Column) -> Column:
    """The words of a text: its runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def word_chars(text: Column) -> Column:
    """Code points that lie in words."""
    return F.coalesce(F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]")), F.lit(0)).cast("long")


def symbol_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long")


def repeated_line_count(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the same text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_word_count(text: Column, size: int = WINDOW_WORDS) -> Column:
    """Words that lie in a window of ``size`` words found twice or more in the text.

    Windows are compared by 64-bit hashes.  A text without a repeated window, the
    usual case, needs one pass over its windows; otherwise sorting the windows
    brings equal ones together and the places they cover are added up.
    """

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(size)), F.lit(size)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated(sorted_windows: Column) -> Column:
        def twice(window: Column, i: Column) -> Column:
            same = [F.get(sorted_windows, j)["hash"] == window["hash"] for j in (i - 1, i + 1)]
            return F.coalesce(same[0], F.lit(False)) | F.coalesce(same[1], F.lit(False))

        return F.sort_array(F.transform(F.filter(sorted_windows, twice), lambda w: w["start"]))

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
        found = let(let(F.sort_array(placed), repeated), covered)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(found)

    def of_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - size)
        windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]))
        return F.when(F.size(hashes) <= size, 0).otherwise(let(windows, count))

    return let(F.transform(words(text), lambda w: F.xxhash64(w)), of_hashes).cast("long")


def capital_count(text: Column) -> Column:
    """Capital letters A to Z."""
    return F.coalesce(F.regexp_count(text, F.lit("[A-Z]")), F.lit(0)).cast("long")


#: What the rules measure of a text, by name.
METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": word_count,
    "word_chars": word_chars,
    "n_symbols": symbol_count,
    "n_capitals": capital_count,
    "n_dup_lines": repeated_line_count,
    "n_repeat_words": repeated_word_count,
}


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` gets the named metrics and is true for texts to drop."""

    name: str
    metrics: tuple[str, ...]
    rejects: Callable[..., Column]

    def of(self, metric: Callable[[str], Column]) -> Column:
        """The test with each metric's column taken from ``metric``; null does not reject."""
        return F.coalesce(self.rejects(*[metric(name) for name in self.metrics]), F.lit(False))


def share_over(percent: int) -> Callable[[Column, Column], Column]:
    """Whether a part is more than ``percent`` hundredths of the whole."""
    return lambda part, whole: part * 100 > whole * percent


#: Hardly any words, and text that mostly repeats itself.
BASE_RULES = (
    Rule("few_words", ("n_words",), lambda n: n < 20),
    Rule("repeated_words", ("n_repeat_words", "n_words"), share_over(30)),
)

#: Also symbols strewn between the words, shouting, and the same line over and over.
RULES = BASE_RULES + (
    Rule("symbols", ("n_symbols", "n_words"), share_over(30)),
    Rule("capitals", ("n_capitals", "word_chars"), share_over(50)),
    Rule("repeated_lines", ("n_dup_lines", "n_words"), share_over(10)),
)


def metrics_of(text: str) -> Callable[[str], Column]:
    """Metrics computed from a text column where a rule asks for them."""
    return lambda name: METRICS[name](F.col(f"`{text}`"))


@dataclass(frozen=True)
class RuleCost:
    name: str
    seconds: float
    rejected: float

    @property
    def rejected_per_second(self) -> float:
        return self.rejected / max(self.seconds, 1e-6)


def measure_rules(docs: DataFrame, rules=RULES, text: str = "text", sample_rows: int = 2000, seed: int = 42) -> list[RuleCost]:
    """Time and rejected share of each rule on about ``sample_rows`` random rows."""
    total = docs.count()
    share = min(1.0, sample_rows / max(total, 1))
    sample = stored(docs.select(F.col(f"`{text}`").alias("text")).sample(share, seed), "rule-sample")
    costs = []
    for rule in rules:
        began = time.monotonic()
        rejected = sample.agg(F.avg(rule.of(metrics_of("text")).cast("int"))).first()[0]
        costs.append(RuleCost(rule.name, time.monotonic() - began, rejected or 0.0))
    return costs


def plan_cascade(docs: DataFrame, rules=RULES, text: str = "text", sample_rows: int = 2000, seed: int = 42) -> list[Rule]:
    """The rules in the order of rejections per second of work, most first."""
    cost = {c.name: c.rejected_per_second for c in measure_rules(docs, rules, text, sample_rows, seed)}
    return sorted(rules, key=lambda rule: -cost[rule.name])


def rejected_by(cascade, metric: Callable[[str], Column]) -> Column:
    """Whether any rule rejects; later rules are not evaluated after the first that does."""
    rejected = F.lit(False)
    for rule in reversed(list(cascade)):
        rejected = F.when(rule.of(metric), True).otherwise(rejected)
    return rejected


def apply_cascade(docs: DataFrame, cascade, text: str = "text") -> DataFrame:
    """Append ``kept``: false as soon as one rule of ``cascade`` rejects the text.

    A null or empty text has no words.  Repeated rows get equal verdicts; an input
    column ``kept`` is replaced.
    """
    return replace_columns(docs, kept=~rejected_by(cascade, metrics_of(text)))


def measure_texts(docs: DataFrame, cascade, text: str = "text") -> DataFrame:
    """Append every metric, and the verdict ``kept`` of ``cascade`` on them.

    For reports: here all metrics are computed, also of rejected texts.  Input
    columns named like a metric, or ``kept``, are replaced.
    """
    measured = replace_columns(docs, **{name: metric(F.col(f"`{text}`")) for name, metric in METRICS.items()})
    return replace_columns(measured, kept=~rejected_by(cascade, F.col))
