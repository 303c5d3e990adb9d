"""Near-duplicate documents by min-max hashing of word shingles.

Under each permutation a set of shingles gives two values, its smallest and
its largest hash, so half as many hash evaluations serve a signature of the
same length.  Bands of values that two documents share propose links; every
link counts only once the full sets confirm it.

Large groups of copies never meet pairwise.  Equal sets are one node.  Each
document is first held against one likely partner per round; only documents
that share a band but still belong to different groups are compared one by
one, which settles all links the rounds left open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from adpulse.llm.links import components, maybe_in, parted, stored
from adpulse.llm.textbytes import Block, blocks, releasing, scramble
from adpulse.llm.wordbpe import _power

BAND_VALUES = 6
BANDS = 32
ROUNDS = 2
SKETCH_LONGS = 8
#: Of text hashed at once; each byte takes some 70 more meanwhile, in every task.
BLOCK_BYTES = 1 << 18

_PERMUTATIONS = BAND_VALUES * BANDS // 2
_FACTORS = (scramble(np.arange(1, _PERMUTATIONS + 1)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = (scramble(np.arange(1001, _PERMUTATIONS + 1001)) >> np.uint64(32)).astype(np.uint32)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SKETCH = [f"s{i}" for i in range(SKETCH_LONGS)]
_GAP = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def shingle_sets(block: Block, width: int) -> list[np.ndarray]:
    """The distinct shingles of `width` words of each text, as sorted 64-bit hashes.

    Words are what lies between ASCII white space, with A-Z in lower case.  A
    text with fewer words is one shingle, a text without words has none.
    """
    data = _LOWER[block.data]
    gap = _GAP[data]
    begin = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    end = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    power, inverse = _power(len(data))
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power)
    words = scramble((sums[end - 1] - sums[begin - 1]) * inverse[begin] + (end - begin).astype(np.uint64))
    mixed = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for i in range(width):
        mixed += words[i:i + len(mixed)] * _FACTORS[i].astype(np.uint64) * np.uint64(0x100000001B3)
        mixed ^= mixed >> np.uint64(29)
    mixed = scramble(mixed)
    limits = np.searchsorted(begin, np.append(block.starts, block.data.size))
    out = []
    for a, b in zip(limits[:-1].tolist(), limits[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(mixed[a:b - width + 1]))
        else:
            out.append(np.array([int.from_bytes(hashlib.blake2b(words[a:b].tobytes(), digest_size=8).digest(), "little")] if b > a else [], dtype=np.uint64))
    return out


def _signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band keys (sets x bands) and sketch bits (sets x 8 integers) of non-empty sets.

    Every shingle turns one bit of the sketch over, so two sketches differ in no
    more bits than there are shingles in only one of the sets.
    """
    shingles = np.concatenate(sets)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    starts = np.append(0, np.cumsum([len(s) for s in sets[:-1]])).astype(np.int64)
    signature = np.empty((2, _PERMUTATIONS, len(sets)), dtype=np.uint64)
    for i, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
        permuted = values * factor + offset
        permuted ^= permuted >> np.uint32(15)
        permuted *= np.uint32(0x2C1B3C6D)
        signature[0, i] = np.minimum.reduceat(permuted, starts)
        signature[1, i] = np.maximum.reduceat(permuted, starts)
    size = 64 * SKETCH_LONGS
    own = np.repeat(np.arange(len(sets)), [len(s) for s in sets]) * size + (shingles % np.uint64(size)).astype(np.int64)
    bits = np.packbits(np.bincount(own, minlength=len(sets) * size).reshape(len(sets), size) & 1, axis=1)
    keys = np.zeros((BANDS, len(sets)), dtype=np.uint64)
    for i in range(BAND_VALUES):
        keys = scramble(keys + signature.reshape(BANDS, BAND_VALUES, -1)[:, i] + np.arange(1, BANDS + 1, dtype=np.uint64)[:, None])
    return keys.T.view(np.int64), np.ascontiguousarray(bits).view(np.int64)


def _describe(width: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], BLOCK_BYTES):
                sets = shingle_sets(block, width)
                full = [i for i, s in enumerate(sets) if len(s)]
                keys, sketch = [None] * len(sets), np.zeros((len(sets), SKETCH_LONGS), dtype=np.int64)
                if full:
                    own, sketch[full] = _signatures([sets[i] for i in full])
                    for i, k in zip(full, own):
                        keys[i] = k
                yield pa.record_batch(
                    [batch["doc_id"].take(pa.array(block.rows)), np.array([len(s) for s in sets], dtype=np.int64),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                     pa.array(keys, pa.list_(pa.int64())), *sketch.T.copy()],
                    ["id", "n", "same", "keys", *_SKETCH])
    return describe


def _gather(width: int):
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], BLOCK_BYTES):
                sets = [s.view(np.int64) for s in shingle_sets(block, width)]
                yield pa.record_batch([batch["doc_id"].take(pa.array(block.rows)), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])
    return gather


def _apart(a: str, b: str) -> Column:
    """How many sketch bits differ."""
    return reduce(add, [F.bit_count(F.col(f"{a}s{i}").bitwiseXOR(F.col(f"{b}s{i}"))) for i in range(SKETCH_LONGS)])


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of `docs` (doc_id, text; integer ids).

    Two documents are linked if their sets of `width`-word shingles share at
    least `percent` of all shingles of both.  component_id is the smallest
    doc_id reachable over links; only that document is kept.  Null and empty
    texts link with nothing and stay.  Rows with a null id stay, with a null
    component_id.  Rows that repeat an id share its component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = stored(docs.mapInArrow(releasing(_describe(width)), "id long, n long, same binary, keys array<long>, " + ", ".join(f"{c} long" for c in _SKETCH)), "sketches")
    usable = sketched.where("n > 0 AND id IS NOT NULL")
    first = stored(usable.groupBy("same").agg(F.min("id").alias("node")), "equal-sets")
    nodes = stored(usable.join(first.select(F.col("node").alias("id"), "same"), ["id", "same"]).dropDuplicates(["id", "same"]), "nodes")

    rows = nodes.select("id", F.explode("keys").alias("key"))
    shared = stored(rows.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").select("key"), "shared-keys")
    # Most keys have one member; without the filter all of them would be shuffled and sorted once more.
    members = stored(maybe_in(rows, "key", shared).join(shared, "key").join(nodes.select("id", "n", *_SKETCH), "id"), "band-members")
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = stored(maybe_in(docs, "doc_id", wanted).join(wanted, "doc_id").mapInArrow(releasing(_gather(width)), "id long, shingles array<long>"), "shingle-sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        a, b = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
        both = F.size(F.array_intersect("a_set", "b_set"))
        return pairs.select("a", "b").join(a, "a").join(b, "b").where(
            100 * both >= percent * (F.size("a_set") + F.size("b_set") - both)).select("a", "b")

    # Both hold for every pair that shares enough: few shingles in one set only, and similar sizes.
    close = ((100 + percent) * _apart("", "o") <= (100 - percent) * (F.col("n") + F.col("on"))) & (100 * F.least("n", "on") >= percent * F.greatest("n", "on"))
    info = ["id", "label", "n", *_SKETCH]
    links, labelled = None, members.withColumn("label", F.col("id"))
    for turn in range(ROUNDS):
        chance = F.xxhash64("id", "key", F.lit(turn))
        partner = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), *[F.min_by(c, chance).alias(f"o{c}") for c in info]).where("low < high")
        pairs = labelled.join(partner, "key").where((F.col("label") != F.col("olabel")) & close)
        chosen = pairs.groupBy(F.col("id").alias("a")).agg(F.min_by("oid", _apart("", "o")).alias("b"))
        new = confirmed(chosen)
        links = stored(new if links is None else links.union(new), "confirmed-links")
        labelled = _label(members, links)
    labelled = stored(labelled, "labelled-members")

    # What is left: members of a band outside its largest group, held against all members of other groups.
    sizes = labelled.groupBy("key", "label").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("key").agg(F.max_by("label", F.struct("size", "label")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    outside = labelled.join(largest, "key").where("label != main")
    others = labelled.select("key", *[F.col(c).alias(f"o{c}") for c in info])
    rest = outside.join(others, "key").where((F.col("label") != F.col("olabel")) & close).select(F.least("id", "oid").alias("a"), F.greatest("id", "oid").alias("b")).distinct()
    found = components(links.union(confirmed(rest)))

    groups = first.join(found.withColumnRenamed("id", "node"), "node", "left").select("same", F.coalesce("label", "node").alias("component"))
    # A repeated id may stand for several texts; it belongs to the smallest of their components.
    out = sketched.select("id", "n", "same").join(groups, "same", "left")
    component = F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id"))
    return out.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _label(members: DataFrame, links: DataFrame) -> DataFrame:
    return members.join(components(links), "id", "left").withColumn("label", F.coalesce("label", "id"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """`docs` with one document of each group of near duplicates, the one with the smallest doc_id."""
    gone = stored(near_duplicates(docs, **options).where("NOT kept").select("doc_id").distinct(), "surplus-documents")
    maybe, others = parted(docs, "doc_id", gone)
    left = maybe.join(gone.withColumn("gone", F.lit(True)), "doc_id", "left").where("gone IS NULL")
    return others.union(left.select(*docs.columns))
