"""Counts that tell readable text from junk, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.llm.common import hashed_windows, let, words

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(word_array: Column) -> Column:
    """Words that lie in a five-word window found twice or more in the text.

    Windows are compared by hash.  Most texts repeat none, which the distinct
    hashes tell; only the others are sorted to find which ones repeat.
    """

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p,
                                                                                   F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def places(ordered: Column) -> Column:
        twin = F.transform(ordered, lambda x, k: F.when(
            (F.get(ordered, k - 1)["h"] == x["h"]) | (F.get(ordered, k + 1)["h"] == x["h"]), x["i"]))
        return F.sort_array(F.filter(twin, lambda i: i.isNotNull()))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(let(ordered, places), covered))

    return let(hashed_windows(word_array, WINDOW), count)


def repeated_lines(text: Column) -> Column:
    """Lines that have a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, BLANKS) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def statistics(text: Column) -> Column:
    """A struct of counts over the whole text; all 0 for NULL."""
    text = F.coalesce(text, F.lit(""))
    letters = F.length(_without(text, BLANKS))
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        letters.cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words"),
        F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
        (F.length(text) - F.length(_without(text, CAPITALS))).cast("long").alias("n_capitals")))
