"""Rule-based quality filter over length, symbol, stop-word and line ratios.

The rules are rows of a threshold table.  They are compiled into columns of
one projection, so a scan applies all of them at once without a shuffle and
without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.llm.common import computed_once, unused_name

BLANKS = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is was for that it with as on be at by this are or an "
    "der die das und ist von den mit auf dem ein eine im für des zu sich nicht "
    "le la les de des un une et est dans que pour par sur du en au qui pas "
    "el los las del que una y se por con para es al lo como más su"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes if ``numerator / denominator`` lies within the bounds."""

    name: str
    numerator: str
    denominator: str | None = None
    least: float | None = None
    most: float | None = None

    def broken(self, measure: Column) -> Column:
        value = measure[self.numerator].cast("double")
        if self.denominator:
            value = value / F.greatest(measure[self.denominator], F.lit(1))
        low = value < self.least if self.least is not None else F.lit(False)
        high = value > self.most if self.most is not None else F.lit(False)
        return low | high


#: Base rules: too short, or mostly repeated word windows.
BASE_RULES = (
    Rule("short", "n_words", least=50),
    Rule("repeated_words", "n_repeat_words", "n_words", most=0.5),
)
#: Further rules of the verdict.
RULES = (
    Rule("word_length", "word_chars", "n_words", least=2, most=14),
    Rule("symbols", "n_symbols", "n_words", most=0.2),
    Rule("stop_words", "n_stop_words", "n_words", least=0.04),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.3),
)


def measured(docs: DataFrame, column: str, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``column`` of the counts that the rules use.

    Words are runs of characters other than blanks and control white space.  A
    null or blank text has only zeros.  ``n_repeat_words`` counts the words
    that lie in a window of three words found twice or more in the text;
    windows are told apart by a 64-bit hash.
    """
    kept = docs.columns
    words, lines, windows, twice = (unused_name(docs, f"_{column}_{x}")
                                    for x in ("words", "lines", "windows", "twice"))
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    w = F.col(words)
    window_at = lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
    places = F.sequence(F.lit(0), F.size(w) - 3)
    staged = docs.select(
        *kept,
        F.array_remove(F.split(body, BLANKS), "").alias(words),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias(lines),
    ).select(
        "*", F.when(F.size(w) > 3, F.transform(places, window_at)).alias(windows),
    )
    # Only texts that repeat a window need their places sorted by window.
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    by_window = F.sort_array(F.transform(F.col(windows), lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    staged = staged.select("*", F.when(repeats, by_window).alias(twice))
    t = F.col(twice)
    shared = F.filter(t, lambda x, j: F.get(t, j - 1)["h"].eqNullSafe(x["h"])
                      | F.get(t, j + 1)["h"].eqNullSafe(x["h"]))
    covered = F.aggregate(
        F.array_sort(F.transform(shared, lambda x: x["i"])),
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n")),
        lambda acc: acc["n"],
    )
    stop_words = F.array(*map(F.lit, sorted(set(STOP_WORDS))))
    counts = {
        "n_words": F.size(w),
        "word_chars": F.length(F.array_join(w, "")),
        "n_symbols": F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_stop_words": F.size(F.filter(w, lambda x: F.array_contains(stop_words, F.lower(x)))),
    }
    measure = F.struct(*(c.cast("long").alias(n) for n, c in counts.items()))
    return staged.select(*kept, computed_once(measure).alias(column))


def verdict(measure: Column) -> tuple[Column, Column]:
    """Whether a base rule is broken, and the names of all rules broken."""
    rules = [*BASE_RULES, *RULES]
    names = F.filter(F.array(*(F.when(r.broken(measure), r.name) for r in rules)), lambda x: x.isNotNull())
    base = F.lit(False)
    for rule in BASE_RULES:
        base = base | rule.broken(measure)
    return base, names


def rate_quality(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``kept`` and ``broken_rules`` per document."""
    rated = measured(docs.select("doc_id", "text"), "measure")
    base, names = verdict(F.col("measure"))
    return rated.select("doc_id", "measure.*", base.alias("base_failed"), names.alias("broken_rules")).withColumn(
        "kept", F.size("broken_rules") == 0)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that break no rule, with their own columns."""
    name = unused_name(docs, "_measure")
    _, names = verdict(F.col(name))
    return measured(docs, name).where(F.size(names) == 0).select(docs.columns)
