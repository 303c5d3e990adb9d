"""Spelling variants against a comparison of all pairs. All words are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from adpulse.llm.spelling import decomposed, odd_letters, spelling_variants


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[at + (len(a) == len(b)):] == long[at + 1:]


def plainly(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(others, key=lambda v: (-words[v], v)) for w, others in near.items() if others}
    form = {w: v for w, v in best.items() if words[v] >= 5 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_matches_comparison_of_all_pairs(spark):
    chance = random.Random(3)
    stems = ["".join(chance.choices("aaeinrst", k=chance.choice([5, 6, 7, 11]))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "ababab", "überall", "garçon"]
    counts = Counter()
    for stem in stems:
        counts[stem] += chance.choice([30, 200, 900])
        for _ in range(8):
            at = chance.randrange(len(stem) + 1)
            counts[stem[:at] + chance.choice(["", "e", "ß"]) + stem[at + chance.choice([0, 1]):]] += chance.choice([3, 5, 12, 40])
    counts += Counter({"followi": 1000, "followe": 100, "fallowe": 12})
    texts = [((w.upper() if w.isascii() and i % 2 else w) + "-") * n for i, (w, n) in enumerate(counts.items())]
    docs = spark.createDataFrame([(t, "x") for t in [*texts, None, "", "1 2 ×"]], "text string, word string")
    got = {tuple(r) for r in spelling_variants(docs).collect()}
    want = plainly(counts + Counter({"×": 1}))
    assert got ^ want == set()
    assert sum(r[1] is not None for r in want) > 20 and sum(r[1] != r[2] for r in want if r[1]) > 0
    assert spelling_variants(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="too few grams"):
        spelling_variants(docs, least_chars=4)


def test_one_edit_spoils_no_more_grams_than_counted():
    grams = {g: 1 for g in ("\x02ab", "abc", "abcd", "bcd", "cde", "def", "ef\x03")}
    own, spoilt = decomposed("abcdef", grams)
    for at in range(6):
        for edited in ("abcdef"[:at] + "x" + "abcdef"[at + 1:], "abcdef"[:at] + "abcdef"[at + 1:], "abcdef"[:at] + "x" + "abcdef"[at:]):
            assert len(set(own) & set(decomposed(edited, grams)[0])) >= len(own) - spoilt


def test_one_edit_turns_two_letter_bits_at_most():
    for edited in ("abxdef", "abdef", "abcxdef", "abcdefÿ", "ébcdef", "aacdef"):
        assert 0 < (odd_letters("abcdef") ^ odd_letters(edited)).bit_count() <= 2
    assert (odd_letters("abcdef") ^ odd_letters("xyzdef")).bit_count() == 6
