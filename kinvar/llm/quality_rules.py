"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in expression over one document, so a row is judged where it is
read: no shuffle, no state, and rows of any length or number take the same path.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinvar.llm.common import text_of, words

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from has he in is it not of on or that the this to was were with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une "
    "con del el en es lo los las no por que se su una y"
).split()

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8


class Rule(NamedTuple):
    """A ratio of two measures and the range that a kept document has it in."""

    part: str
    whole: str
    least: float
    most: float


RULES = (
    Rule("word_chars", "n_words", 2.0, 20.0),
    Rule("n_symbols", "n_words", 0.0, 0.2),
    Rule("n_stop_words", "n_words", 0.02, 1.0),
    Rule("n_dup_lines", "n_lines", 0.0, 0.5),
    Rule("n_shouts", "n_words", 0.0, 0.3),
)
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30


def rule_filter(rules: tuple[Rule, ...] = RULES) -> Column:
    """All rules as one boolean expression; a ratio without a whole passes."""
    passes = F.lit(True)
    for rule in rules:
        ratio = F.try_divide(F.col(rule.part), F.col(rule.whole))
        passes = passes & F.coalesce(ratio.between(rule.least, rule.most), F.lit(True))
    return passes


def judged(documents: DataFrame, text_column: str = "text", carry: list[str] | None = None,
           rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure and judge every document.

    The result has the input's columns, or those named by ``carry``, in the struct ``document``,
    so their names never clash, beside the measures and the decisions ``base_failed`` and
    ``kept``.  A NULL text has no words; a text of fewer than 20 words fails.  Repeated rows are
    judged alike.
    """
    text = text_of(text_column)
    split = documents.select(
        F.struct(*(carry or documents.columns)).alias("document"), words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_shouts"))
    # Each step drops what the later ones no longer need: arrays are copied from step to step.
    counted = split.select(
        "document", "n_symbols", "n_shouts",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size(F.filter("words", lambda word: F.lower(word).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _joined("words", 1).alias("hashes"))
    # Hashes of two words on become hashes of four, then of eight.
    scalars = [name for name in counted.columns if name != "hashes"]
    fours = counted.select(*scalars, _joined("hashes", 2).alias("hashes"))
    eights = fours.select(*scalars, _joined("hashes", 4).alias("hashes"))
    windows = eights.select(*scalars, F.slice(
        "hashes", F.lit(1), F.greatest(F.col("n_words").cast("int") - (REPEAT_WINDOW - 1), F.lit(0))).alias("windows"))
    # Most texts repeat no window; only the others are sorted to find which.
    repeating = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = windows.select(*scalars, F.when(repeating, F.array_sort(F.transform(
        "windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))).alias("placed"))
    measured = placed.select(
        *scalars, F.coalesce(_covered_words(F.col("placed")), F.lit(0)).cast("long").alias("n_repeat_words"))
    # A filter on the verdict stops at an observed table.  Pushed further down, it would repeat the
    # measures inside each other so often that planning would not end.
    measured = measured.observe(f"quality-{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("judged"))
    failed = ((F.col("n_words") < FEWEST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & rule_filter(rules))


def _joined(column: str, distance: int) -> Column:
    """A hash of each entry with the one ``distance`` further on."""
    later = F.slice(column, F.lit(distance + 1), F.greatest(F.size(column) - distance, F.lit(0)))
    return F.zip_with(column, later, lambda here, there: F.xxhash64(here, there))


def _covered_words(placed: Column) -> Column:
    """How many words lie in a window that its text holds twice or more.

    ``placed`` has the windows in order, equal ones side by side.
    """
    def twin(entry: Column, i: Column) -> Column:
        return (F.get(placed, i - 1)["window"] == entry["window"]) | (F.get(placed, i + 1)["window"] == entry["window"])

    found = F.filter(placed, lambda entry, i: F.coalesce(twin(entry, i), F.lit(False)))
    starts = F.array_sort(F.transform(found, lambda entry: entry["at"]))
    nothing = F.struct(F.lit(0).alias("covered"), F.lit(-REPEAT_WINDOW).alias("last"))
    return F.aggregate(
        starts, nothing,
        lambda sums, at: F.struct(
            (sums["covered"] + F.least(F.lit(REPEAT_WINDOW), at - sums["last"])).alias("covered"), at.alias("last")),
        lambda sums: sums["covered"])
