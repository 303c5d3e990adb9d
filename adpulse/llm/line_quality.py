"""Line-first cleaning: bad lines go first, then documents that lost too much text.

A line fails on punctuation (no end of a sentence, or marks and symbols all over),
navigation (short labels between separators) or boilerplate (licence, cookie,
sign-up and script notices).  Everything is built from column expressions, so
no Python runs per row and no rows move between tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

from adpulse.llm.words import having, occurrences, words

#: Phrases of notices that sites repeat, as they stand in lower-case text.
BOILERPLATE = [
    "all rights reserved", "licensed under", "privacy policy", "terms of use", "terms of service", "cookie policy", "use cookies",
    "enable javascript", "sign up for", "subscribe to", "log in to", "share this", "click here", "copyright ©", "creative commons",
]
_SENTENCE_END = r"[.!?…:;。！？।][\"'”’»)\]]*(\s|$)"
_SYMBOLS = "#*$%&|<>"


def measures(text: Column, own: Column) -> dict[str, Column]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a non-null text with the words `own`.

    n_dup_lines counts lines with a word that equal an earlier line.
    n_repeat_words counts the words in any window of three that occurs twice or
    more in the text; windows are told apart by 64-bit hashes.
    """
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\f\r"))) > 0)
    return {
        "n_words": F.size(own).cast("long"),
        "word_chars": F.char_length(F.array_join(own, "")).cast("long"),
        "n_symbols": occurrences(text, _SYMBOLS).cast("long"),
        "n_dup_lines": having(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": having(own, _repeat_words).cast("long"),
    }


def _repeat_words(own: Column) -> Column:
    n = F.size(own) - 2
    windows = F.transform(F.slice(own, 1, F.greatest(n, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(own, i + 1), F.get(own, i + 2)))
    return having(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered(w)))


def _covered(windows: Column) -> Column:
    """Words under windows that occur more than once: sort by window, keep those with an equal neighbour, add up their words."""
    placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        return F.filter(s, lambda x, k: F.get(s, k - 1)["w"].eqNullSafe(x["w"]) | F.get(s, k + 1)["w"].eqNullSafe(x["w"]))

    places = F.sort_array(F.transform(having(placed, repeated), lambda x: x["i"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    return F.aggregate(places, start, lambda a, p: F.struct((a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last")), lambda a: a["n"])


def line_fails(line: Column) -> Column:
    """Whether a line with words breaks a rule; lines without words pass."""
    marks = occurrences(line, _SYMBOLS + "!?=_~^")
    n_words = F.size(F.split(F.btrim(line), " "))
    separators = occurrences(line, "|»›•·>")
    notice = having(F.lower(line), lambda x: reduce(or_, [F.contains(x, F.lit(phrase)) for phrase in BOILERPLATE]))
    return (F.length(F.btrim(line)) > 0) & (
        ~line.rlike(_SENTENCE_END) | (10 * marks > 3 * n_words) & (marks > 2) | (separators >= 2) & (n_words <= 4 * separators) | notice)


def clean_lines(docs: DataFrame, most_lost: float = 0.5, least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """doc_id, the measures, base_failed, kept, lost_share and clean_text of every row of `docs` (doc_id, text).

    base_failed: fewer than `least_words` words, or more than the share
    `most_repeated` of them in repeated windows.  clean_text is the text without
    failing lines.  A document is kept if it passes the base rules and its
    failing lines hold at most `most_lost` of its characters.  Null texts count
    as empty and so fail; repeated rows are judged alike; other columns are
    left out.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text"), words(text).alias("own_words"))
    found = found.withColumns(counts := measures(F.col("text"), F.col("own_words")))
    lines = F.filter(F.split("text", "\n"), lambda x: ~line_fails(x))
    found = found.withColumn("clean_text", F.array_join(lines, "\n"))
    lost = F.when(F.length("text") > 0, 1 - (F.length("clean_text") + 1) / (F.length("text") + 1)).otherwise(0.0)
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return found.select("doc_id", *counts, failed.alias("base_failed"), (~failed & (lost <= most_lost)).alias("kept"),
                        lost.alias("lost_share"), "clean_text")
