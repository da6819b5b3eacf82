"""Heuristic quality rules over whole texts, run as a short-circuit cascade.

A text is kept when no rule rejects it. Rules differ in cost and in how much they reject, so they are
timed on a sample and ordered by rejections per second: cheap, selective rules run first and a text
rejected early never pays for the later rules. The order changes the time, never which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\u000b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """``rejects`` takes the text column (never null) and says whether the rule rejects it."""

    name: str
    rejects: Callable[[Column], Column]


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_characters(text: Column) -> Column:
    """Code points inside words."""
    return F.length(_without(text, BLANKS)).cast("long")


def symbol_count(text: Column) -> Column:
    """Characters that prose rarely holds, as left by markup, tables and templates."""
    return (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, BLANKS) != "")
    return _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(text: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text, the first included."""

    def windows(words: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("h"), i.alias("i")),
        )

    def covered(starts: Column) -> Column:
        """Each window adds the words up to the next repeated window, three at most."""
        gaps = F.transform(
            starts, lambda s, k: F.when(k + 1 < F.size(starts), F.least(starts[k + 1] - s, F.lit(3))).otherwise(3)
        )
        return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

    def repeats(ordered: Column) -> Column:
        hits = F.filter(
            ordered,
            lambda w, k: ((k > 0) & (F.get(ordered, k - 1)["h"] == w["h"]))
            | ((k + 1 < F.size(ordered)) & (F.get(ordered, k + 1)["h"] == w["h"])),
        )
        return _bind(F.sort_array(F.transform(hits, lambda w: w["i"])), covered)

    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return _bind(
        words,
        lambda w: F.when(F.size(w) < 4, 0).otherwise(_bind(F.sort_array(windows(w)), repeats)),
    ).cast("long")


def capital_share(text: Column) -> Column:
    """Share of word characters that are capital letters."""
    capitals = F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))
    return capitals / F.greatest(word_characters(text), F.lit(1))


RULES = (
    Rule("symbols", lambda text: symbol_count(text) * 10 > word_count(text)),
    Rule("shouting", lambda text: capital_share(text) > 0.4),
    Rule("repeated_lines", lambda text: duplicate_lines(text) * 2 > F.size(F.split(text, "\n"))),
    Rule("repeated_words", lambda text: repeated_words(text) * 10 > word_count(text) * 3),
)


def order_rules(sample: DataFrame, text: str, rules: Sequence[Rule]) -> list[Rule]:
    """Rules by rejections per second on ``sample``, the best first."""
    rows = sample.select(F.coalesce(text, F.lit("")).alias("text")).cache()
    rows.count()
    scores = {}
    for rule in rules:
        start = time.perf_counter()
        rejected = rows.agg(F.sum(rule.rejects(F.col("text")).cast("int"))).first()[0] or 0
        scores[rule.name] = rejected / (time.perf_counter() - start)
    rows.unpersist()
    return sorted(rules, key=lambda rule: -scores[rule.name])


def apply_rules(
    docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, sample_rows: int = 1000
) -> DataFrame:
    """All rows with a new column ``failed_rule``: the first rule that rejects the text, null for
    texts to keep.

    ``sample_rows`` rows time the rules. A null text counts as empty, and an empty text passes the
    standard rules. An existing column named ``failed_rule`` is replaced.
    """
    ordered = order_rules(docs.select(text).limit(sample_rows), text, rules)
    whole = F.coalesce(F.col(text), F.lit(""))
    verdict = F.lit(None).cast("string")
    for rule in reversed(ordered):
        verdict = F.when(rule.rejects(whole), F.lit(rule.name)).otherwise(verdict)
    return docs.withColumn("failed_rule", verdict)
