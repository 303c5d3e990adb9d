"""Near-duplicate vectors against a comparison of all pairs. All vectors are made up."""

from __future__ import annotations

import math

import numpy as np

from adpulse.llm.embedding_dedup import near_duplicate_vectors, passes_for


def plainly(rows, limit=0.95):
    links = {i: set() for i, _ in rows}
    for i, a in rows:
        for j, b in rows:
            if i != j and a and b and len(a) == len(b) and None not in a + b and all(map(math.isfinite, a + b)) and any(a) and any(b):
                p, q = np.array(a), np.array(b)
                if p @ q / np.sqrt(p @ p) / np.sqrt(q @ q) >= limit:
                    links[i].add(j)
    label = {i: i for i in links}
    for _ in links:
        label = {i: min([label[i], *(label[j] for j in links[i])]) for i in links}
    return {(i, len(links[i]), label[i], label[i] == i) for i in links}


def test_matches_comparison_of_all_pairs(spark):
    chance = np.random.default_rng(5)
    rows = []
    for _ in range(40):
        centre = chance.standard_normal(16)
        # Cosines on both sides of the limit, many of them close to it.
        rows += [(centre + chance.standard_normal(16) * spread).tolist() for spread in (0, 0, 0.1, 0.2, 0.25)]
    exact = [1.0, 0.0], [0.95, math.sqrt(1 - 0.95**2) * (1 - 1e-9)], [0.95, -math.sqrt(1 - 0.95**2) * (1 + 1e-9)]
    rows += [*exact, [5.0] * 16, [0.5] * 16, [0.0] * 16, [], None, [None] + [1.0] * 15, [math.nan] * 16, [math.inf] * 16, [1.0] * 15]
    rows += [rows[0]] * 100
    numbered = list(enumerate(rows))
    vectors = spark.createDataFrame([(i, v, "x") for i, v in numbered], "vec_id long, embedding array<double>, id string")
    # A window over all vectors leaves nothing to chance.
    got = {tuple(r) for r in near_duplicate_vectors(vectors, window=1000).collect()}
    assert got == plainly(numbered)
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_vectors_without_an_id_stay(spark):
    vectors = spark.createDataFrame([(None, [1.0, 2.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert sorted(map(str, near_duplicate_vectors(vectors).collect())) == sorted([
        "Row(vec_id=None, n_links=0, component_id=None, kept=True)", *["Row(vec_id=1, n_links=1, component_id=1, kept=True)"] * 2])


def test_passes_follow_the_number_of_vectors():
    assert passes_for(10, 0.95) == 1 < passes_for(10_000, 0.95) < passes_for(10**8, 0.95) < 40
