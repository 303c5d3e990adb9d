"""Fill-in-middle examples against a plain version with regular expressions. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from adpulse.llm import infill
from pyspark.sql import functions as F

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_plain_version_and_restores(spark):
    chance = random.Random(1)
    texts = ["".join(chance.choices(["a", "word", "é", "漢字", "😀", " ", "  ", "\n", "\t", "<P", "<", ">", " "], k=chance.choice([1, 5, 50, 3000]))) for _ in range(300)]
    texts += [None, "", " ", "a <M> b", "x" * 50_000, " " * 20_000, "long word " * 100_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (None, "a b c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = infill.fill_in_middle(docs).withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(rows) and {r.form for r in made} == {"plain", "psm", "spm"}
    for r in made:
        text = "a b c" if r.doc_id is None else texts[r.doc_id]
        if r.doc_id is not None:
            assert tuple(r)[1:6] == plainly(r.doc_id, text)
        assert r.back == (text or "")
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_trees_find_every_block():
    counts = [3, 0, 0, 5, 1, 0, 2]
    tree = infill.Fenwick(np.array(counts))
    assert [tree.before(i) for i in range(8)] == [0, 3, 3, 3, 8, 9, 9, 11]
    owners = [i for i, c in enumerate(counts) for _ in range(c)]
    assert [tree.find(k + 1)[0] for k in range(11)] == owners
    assert [tree.find(k)[1] for k in (1, 3, 4, 8, 9, 10)] == [1, 3, 1, 5, 1, 1]
