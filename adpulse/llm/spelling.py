"""Grouping of spelling variants: rare words that are one edit away from a far more frequent one.

Words are compared through an index of grams of variable length.  The
dictionary of grams begins with all pairs of characters; a gram is extended by
another character only while it is frequent, so that no list in the index gets
long for want of a longer gram.  A word is decomposed into the longest gram at
each of its characters.

One edit spoils only the grams that were chosen by looking at the edited place.
How many that are at most is known for each word, so near words share all
others.  Merging the lists of a word's rarest grams, three at a time and as many
as this bound asks for, finds every near word; an edit distance confirms it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from adpulse.llm.links import stored

# Letters of western European languages, after A-Z were lowered.
LETTERS = r"[a-zÀ-ÿ]+"
SHORTEST_GRAM = 2
LONGEST_GRAM = 4
# A gram is extended while more than this share of the words have it, which bounds the dictionary.
FREQUENT_SHARE = 1 / 2000
# How many lists are merged at a time, at least and at most; near words share the more grams the longer they are.
_LEAST_SHARED, _MOST_SHARED = 2, 3
_LETTER_BITS = 63
_BEGIN, _END = "\x02", "\x03"


def lowered(text: bytes) -> str:
    """A text with A-Z in lower case and all else as it is."""
    return text.lower().decode()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    find = re.compile(LETTERS).findall
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in batch["text"].cast(pa.binary()):
            counts.update(find(lowered(text.as_py() or b"")))
        yield pa.record_batch([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n, its occurrences in all texts of `docs`."""
    return docs.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def gram_dictionary(words: DataFrame) -> dict[str, int]:
    """The grams in use, with the number of places that have them.

    Its size doesn't follow the number of words: at most as many grams as a word
    has places, divided by FREQUENT_SHARE, are extended, each by every letter.
    """
    marked = F.concat(F.lit(_BEGIN), "word", F.lit(_END))
    lengths = range(SHORTEST_GRAM, LONGEST_GRAM + 1)
    places = F.sequence(F.lit(1), F.char_length("word") + 1)
    cut = F.flatten(F.array(*[F.transform(places, lambda i, q=q: F.substring(marked, i, F.lit(q))) for q in lengths]))
    grams = stored(words.select(F.explode(cut).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n")), "grams")
    least = words.count() * FREQUENT_SHARE
    frequent = grams.where(F.col("n") > least).select(F.col("gram").alias("prefix"))
    longer = grams.where(F.char_length("gram") > SHORTEST_GRAM).withColumn("prefix", F.expr("left(gram, char_length(gram) - 1)")).join(frequent, "prefix", "left_semi")
    used = grams.where(F.char_length("gram") == SHORTEST_GRAM).union(longer.select("gram", "n")).toArrow()
    return dict(zip(used["gram"].to_pylist(), used["n"].to_pylist()))


def decomposed(word: str, grams: dict[str, int]) -> tuple[list[str], int]:
    """The grams of a word, repeated ones numbered, rarest first, and how many of them one edit can spoil."""
    text = _BEGIN + word + _END
    seen: Counter[str] = Counter()
    out, looked_at = [], [0] * len(text)
    for begin in range(len(text) - 1):
        size = SHORTEST_GRAM
        last = begin + size - 1
        while size < LONGEST_GRAM and begin + size < len(text):
            # This character decides on the gram, whether it extends it or not.
            last = begin + size
            if text[begin:last + 1] not in grams:
                break
            size += 1
        gram = text[begin:begin + size]
        out.append((grams.get(gram, 0), gram, seen[gram]))
        seen[gram] += 1
        for i in range(begin, last + 1):
            looked_at[i] += 1
    return [f"{gram}{number or ''}" for _, gram, number in sorted(out)], max(looked_at)


def odd_letters(word: str) -> int:
    """A bit for each letter that a word has an odd number of times; one edit turns two of them at most."""
    bits = 0
    for letter in word:
        bits ^= 1 << ord(letter) % _LETTER_BITS
    return bits


def _index(grams: dict[str, int], shared: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_pylist()
            keys = []
            for word in words:
                own, spoilt = decomposed(word, grams)
                keys.append([" ".join(some) for some in combinations(own[:spoilt + shared], shared)])
            yield pa.record_batch([batch["word"], pa.array(map(odd_letters, words), pa.int64()), pa.array(keys, pa.list_(pa.string()))], ["word", "letters", "keys"])
    return index


def near_words(words: DataFrame, shared: int = _LEAST_SHARED) -> DataFrame:
    """Pairs a, b of `words` (word, unique) that are exactly one edit apart, both ways round.

    Words have `shared` + LONGEST_GRAM - 1 letters or more.
    """
    keys = stored(words.select("word").mapInArrow(_index(gram_dictionary(words), shared), "word string, letters long, keys array<string>"), "word-grams")
    listed = keys.select("word", "letters", F.char_length("word").alias("length"), F.explode("keys").alias("key"))
    under = lambda length: listed.select(F.xxhash64("key", length).alias("key"), "letters", "word")
    # Words are listed by their own length, once for both joins; they look there for others as long as they are and one letter longer.
    b = under(F.col("length")).alias("b")
    # Most pairs that meet differ in more letters than an edit changes.
    alike = F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2
    near = F.when(alike, F.levenshtein("a.word", "b.word", 1) == 1)

    def met(a: DataFrame, once: Column) -> DataFrame:
        return a.alias("a").join(b, F.col("a.key") == F.col("b.key")).where(once & near).select(F.col("a.word").alias("a"), F.col("b.word").alias("b"))

    same = met(under(F.col("length")), F.col("a.word") < F.col("b.word"))
    longer = met(under(F.col("length") + 1), F.lit(True))
    pairs = stored(same.union(longer).distinct(), "near-words")
    return pairs.union(pairs.select("b", "a"))


def spelling_variants(docs: DataFrame, least_chars: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Every word of `docs` (text) with the form that it seems to be a variant of.

    Words are runs of letters with A-Z lowered; those with fewer than
    `least_chars` letters or `least_count` occurrences are left out.  Two words
    are near if one inserted, deleted or replaced letter separates them.  A
    word's form is its most frequent near word (ties: the smallest), if that is
    at least `times` as frequent as the word.  Returns word, form, root (where
    following forms ends, the word itself without a form), n, n_near (near words)
    and form_n.  Null and empty texts have no words; repeated rows count each time.
    """
    shared = min(_MOST_SHARED, least_chars + 1 - LONGEST_GRAM)
    if shared < _LEAST_SHARED:
        raise ValueError(f"words of {least_chars} letters share too few grams")
    words = stored(word_counts(docs).where((F.char_length("word") >= least_chars) & (F.col("n") >= least_count)), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("b").alias("word")))
    around = near_words(words, shared).join(words.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b").groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    far_more = -F.col("best.rank") >= times * F.col("n")
    formed = stored(words.join(around, "word", "left").select(
        "word", F.when(far_more, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(far_more, -F.col("best.rank")).alias("form_n")), "word-forms")
    return formed.join(_roots(formed), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(formed: DataFrame) -> DataFrame:
    """word and root of words with a form.

    Each round doubles how far a word has followed its forms.  They become more
    frequent by a factor each time, so a few rounds always suffice.
    """
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        if further.where("next IS NOT NULL").isEmpty():
            return roots
        roots = stored(further.select("word", F.coalesce("next", "root").alias("root")), "word-roots")
