"""Near-duplicate embeddings by sorted projection passes.

Each pass hashes vectors by the sides of random planes they lie on, orders them
lexicographically by these bits, and compares every vector with a bounded
window of its neighbours in that order.  Vectors at a small angle share a long
prefix in most passes and so come to lie side by side; what one pass misses,
others find.  A group of near copies, however large, costs each of its members
one window a pass, and the passes link it together.

What is sorted are vectors rounded to one byte a dimension, with a bound on
the error this makes.  Pairs whose cosine is closer to the limit than that are
decided by the full vectors.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from adpulse.llm.links import components, stored
from adpulse.llm.textbytes import scramble

WINDOW = 64
PLANES = 40
ROWS_PER_PART = 50_000
COPY_PARTS = 16
_CHUNK = 256
_SKETCH = "id long, same binary, dims int, rounded binary"
_PLACED = "pass int, dims int, place long, id long, copies long, rounded binary"
_FOUND = "id long, root long, near array<long>, crowds array<struct<id: bigint, copies: bigint>>, unsure array<struct<id: bigint, copies: bigint>>"


def _round(vector: np.ndarray) -> bytes:
    """A unit vector in bytes: a step size, a bound on the error, and a whole number of steps per dimension."""
    step = np.float32(np.abs(vector).max() / 127)
    steps = np.rint(vector / step).astype(np.int8)
    error = np.float32(np.linalg.norm(vector - steps * np.float64(step)) * 1.0001 + 1e-6)
    return np.array([step, error], dtype=np.float32).tobytes() + steps.tobytes()


def _unrounded(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and their error bounds."""
    raw = np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(len(column), 8 + dims)
    scale = np.ascontiguousarray(raw[:, :8]).view(np.float32)
    return np.ascontiguousarray(raw[:, 8:]).view(np.int8) * scale[:, :1], scale[:, 1]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for value in batch["vector"]:
            items = value.as_py()
            vector = np.array([math.nan if x is None else x for x in items or [math.nan]], dtype=np.float64)
            # Scaled first, so that the squares of huge and tiny components stay finite.
            largest = np.abs(vector).max()
            if not np.isfinite(largest) or largest == 0:
                rows.append((None, None, None))
                continue
            rows.append((hashlib.blake2b(vector.tobytes(), digest_size=16).digest(), len(vector), _round(vector / largest / np.linalg.norm(vector / largest))))
        same, dims, rounded = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch([batch["id"], pa.array(same, pa.binary()), pa.array(dims, pa.int32()), pa.array(rounded, pa.binary())], ["id", "same", "dims", "rounded"])


def passes_for(vectors: int, cosine: float, window: int = WINDOW, recall: float = 0.95) -> int:
    """How many passes bring a pair just at the limit into one window with probability `recall`.

    In one pass it takes a common prefix long enough to tell all but a window of the vectors apart.
    """
    bits = math.log2(max(vectors / window, 1))
    once = (1 - math.acos(cosine) / math.pi) ** bits
    return 1 if once >= 1 else max(2, math.ceil(math.log(1 - recall) / math.log(1 - once)))


def _placing(passes: int):
    """Every vector once per pass, with its place in that pass's order."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = (np.int64(1) << np.arange(62, 62 - PLANES, -1)).astype(np.int64)
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            all_dims = batch["dims"].to_numpy()
            for dims in np.unique(all_dims).tolist():
                rows = batch.take(pa.array(np.flatnonzero(all_dims == dims)))
                if dims not in planes:
                    planes[dims] = np.random.default_rng(dims).standard_normal((dims, passes * PLANES)).astype(np.float32)
                sides = (_unrounded(rows["rounded"], dims)[0] @ planes[dims] > 0).reshape(len(rows), passes, PLANES)
                # Equal bits are told apart by chance, so that ranges can split them.
                chance = (scramble(rows["id"].to_numpy()) >> np.uint64(PLANES + 1)).astype(np.int64)
                for i in range(passes):
                    places = sides[:, i].astype(np.int64) @ weights + chance
                    yield pa.record_batch([pa.array(np.full(len(rows), i, np.int32)), rows["dims"], pa.array(places), rows["id"], rows["copies"], rows["rounded"]],
                                          ["pass", "dims", "place", "id", "copies", "rounded"])
    return place


def _comparing(cosine: float, window: int):
    """Links within the window, for sorted rows; a row per vector and chunk that has any."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, at = None, None
        for batch in batches:
            order = np.stack([batch["pass"].to_numpy(), batch["dims"].to_numpy()], axis=1)
            limits = [0, *(np.flatnonzero((order[1:] != order[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
            for begin, end in zip(limits[:-1], limits[1:]):
                if begin == end:
                    continue
                if at != tuple(order[begin]):
                    kept, at = None, tuple(order[begin])
                for first in range(begin, end, _CHUNK):
                    rows = batch.slice(first, min(_CHUNK, end - first))
                    ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
                    vectors, errors = _unrounded(rows["rounded"], int(at[1]))
                    old = 0
                    if kept:
                        old = len(kept[0])
                        ids, copies, vectors, errors = (np.concatenate(pair) for pair in zip(kept, (ids, copies, vectors, errors)))
                    yield _links(ids, copies, vectors, errors, old, cosine, window)
                    kept = ids[-window:], copies[-window:], vectors[-window:], errors[-window:]
    return compare


def _links(ids, copies, vectors, errors, old, cosine, window) -> pa.RecordBatch:
    """Links of the rows from `old` on with those before them."""
    n = len(ids)
    place = np.arange(n)
    apart = place[:, None] - place[None, :]
    new = (apart > 0) & (apart <= window) & (place[:, None] >= old) & (ids[:, None] != ids[None, :])
    found = vectors @ vectors.T
    margin = errors[:, None] + errors[None, :] + errors[:, None] * errors[None, :] + np.float32(1e-5)
    unsure = new & (np.abs(found - cosine) <= margin)
    near = new & (found > cosine) & ~unsure
    near |= near.T
    unsure |= unsure.T
    # The smallest row that each row reaches inside this chunk.
    root = place
    while True:
        lower = np.minimum(root, np.where(near, root[None, :], n).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    rows = np.flatnonzero(near.any(axis=1) | unsure.any(axis=1))
    crowded = near & (copies > 1)
    counted = pa.list_(pa.struct([("id", pa.int64()), ("copies", pa.int64())]))
    listed = lambda flags: pa.array([[{"id": int(ids[j]), "copies": int(copies[j])} for j in np.flatnonzero(flags[i])] if flags[i].any() else [] for i in rows], counted)
    return pa.record_batch([pa.array(ids[rows]), pa.array(ids[root[rows]]), pa.array([ids[near[i]] for i in rows], pa.list_(pa.int64())), listed(crowded), listed(unsure)],
                           ["id", "root", "near", "crowds", "unsure"])


def cosine_of(a: str, b: str) -> Column:
    """The cosine of two vectors of numbers, in double precision."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0), lambda sum_, v: sum_ + v)
    return dot(a, b) / F.sqrt(dot(a, a)) / F.sqrt(dot(b, b))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, window: int = WINDOW, recall: float = 0.95) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of `vectors` (vec_id, embedding; integer ids).

    Two vectors are linked if they were compared and their cosine is at least
    `cosine`; n_links counts the vectors linked with this one, copies included.
    component_id is the smallest vec_id reachable over links, and only that
    vector is kept.  The number of passes follows from the number of vectors so
    that a pair at the limit is compared with probability `recall`.
    Vectors that are null, empty or zero or hold null or non-finite components
    link with nothing, nor do vectors of different lengths.  Repeated rows are
    copies like others; different vectors that share an id share their links.
    Rows with a null id stay, with a null component_id.
    """
    given = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    sketched = stored(given.mapInArrow(_sketch, _SKETCH), "vector-sketches")
    # Equal vectors are one node, so that copies are never held against each other.
    nodes = stored(sketched.where("same IS NOT NULL AND id IS NOT NULL").groupBy("same").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("dims").alias("dims"), F.any_value("rounded").alias("rounded")), "vector-nodes")
    count = nodes.count()
    passes = passes_for(count, cosine, window, recall)
    placed = nodes.mapInArrow(_placing(passes), _PLACED)
    parts = max(1, math.ceil(count * passes / ROWS_PER_PART))
    ordered = placed.repartitionByRange(parts, "pass", "dims", "place").sortWithinPartitions("pass", "dims", "place")
    found = stored(ordered.mapInArrow(_comparing(cosine, window), _FOUND), "vector-links")

    # Pairs too close to the limit for rounded vectors, from both sides.
    a, b = (given.where("id IS NOT NULL").select(F.col("id").alias(x), F.col("vector").alias(f"{x}_vector")) for x in "ab")
    pairs = found.select(F.col("id").alias("a"), F.inline("unsure").alias("b", "copies")).distinct()
    close = pairs.join(a, "a").join(b, "b").where(cosine_of("a_vector", "b_vector") >= cosine).select(
        F.col("a").alias("id"), F.col("b").alias("root"), F.array("b").alias("near"),
        F.when(F.col("copies") > 1, F.array(F.struct(F.col("b").alias("id"), "copies"))).otherwise(F.array()).alias("crowds"))
    links = stored(found.drop("unsure").where("size(near) > 0").union(close), "close-links")
    labels = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))

    # A vector meets at most two windows of others a pass, so these lists are short.
    all_of = lambda c: F.array_distinct(F.flatten(F.collect_list(c)))
    others = F.size(all_of("near")) + F.aggregate(all_of("crowds"), F.lit(0).cast("long"), lambda sum_, other: sum_ + other["copies"] - 1)
    known = nodes.select("same", "id", "copies").join(links.groupBy("id").agg(others.alias("others")), "id", "left").join(labels, "id", "left").select(
        "same", "id", "copies", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("label", "id").alias("component_id"))
    # Only copies look up their node, dealt out so that a very common vector doesn't end up in one task.
    dealt = F.pmod(F.xxhash64("id"), F.lit(COPY_PARTS))
    crowds = known.where("copies > 1").select("same", "n_links", "component_id", F.explode(F.sequence(F.lit(0), F.lit(COPY_PARTS - 1))).alias("part"))
    copied = sketched.where("id IS NOT NULL").select("id", "same", dealt.cast("int").alias("part")).join(crowds, ["same", "part"])
    apart = sketched.where("same IS NULL OR id IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    columns = ["id", "n_links", "component_id"]
    out = known.where("copies = 1").select(columns).union(copied.select(columns)).union(apart)
    return out.select(F.col("id").alias("vec_id"), F.col("n_links").cast("long").alias("n_links"), "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
