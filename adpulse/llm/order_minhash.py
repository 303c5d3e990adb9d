"""Fingerprints that follow edit distance: order min-hashing of byte k-mers.

Every occurrence of a k-mer counts as an item of its own.  For each
permutation the two smallest items are selected and hashed in the order in
which they stand in the text, so moved passages change the fingerprint while
plain min-hashing would not notice them (Marçais et al., 2019).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adpulse.llm.textbytes import MIX, Block, blocks, grams, scramble

K = 8
PERMUTATIONS = 32
_FACTORS = (scramble(np.arange(1, PERMUTATIONS + 1)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_INVERSES = np.array([pow(int(a), -1, 1 << 32) for a in _FACTORS], dtype=np.uint32)
_OFFSETS = (scramble(np.arange(101, PERMUTATIONS + 101)) >> np.uint64(32)).astype(np.uint32)
_LOW = np.uint64(0xFFFFFFFF)


def fingerprints(texts: list[str | None]) -> np.ndarray:
    """One row of 16-bit values per text; texts without a byte get zeros, texts shorter than a k-mer are one k-mer."""
    out = np.zeros((len(texts), PERMUTATIONS), dtype=np.uint16)
    for at in range(0, len(texts), 2_000):
        for block in blocks(pa.array(texts[at:at + 2_000], pa.string()), limit=1 << 19):
            full = block.ends > block.starts
            out[at + block.rows[full]] = _of_block(block, full)
    return out


def _of_block(block: Block, full: np.ndarray) -> np.ndarray:
    n = np.maximum(block.ends - block.starts - K + 1, 1)[full]
    if not len(n):
        return np.zeros((0, PERMUTATIONS), dtype=np.uint16)
    first = np.cumsum(n) - n
    text = np.repeat(np.arange(len(n), dtype=np.uint64), n)
    place = np.arange(n.sum(), dtype=np.uint64)
    items = ((grams(block.data, K)[np.repeat(block.starts[full] - first, n) + place.astype(np.int64)] * MIX) >> np.uint64(32)).astype(np.uint32)
    bits = np.uint64(max(1, int(len(place)).bit_length()))

    def by_text_and_item() -> np.ndarray:
        return np.sort((text << (np.uint64(32) + bits)) | (items.astype(np.uint64) << bits) | place)

    ordered = by_text_and_item()
    groups = ordered >> bits
    new = np.append(True, groups[1:] != groups[:-1])
    if not new.all():  # number the occurrences of repeated k-mers
        begin = np.flatnonzero(new)
        turn = np.arange(len(new)) - np.repeat(begin, np.diff(np.append(begin, len(new))))
        again = turn > 0
        where = (ordered[again] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        items[where] = (scramble(items[where].astype(np.uint64) + (turn[again].astype(np.uint64) << np.uint64(32))) >> np.uint64(32)).astype(np.uint32)
        ordered = by_text_and_item()
    mask = (np.uint64(1) << bits) - np.uint64(1)
    own = np.arange(len(n), dtype=np.uint64) << (np.uint64(32) + bits)

    def position(values: np.ndarray) -> np.ndarray:
        return (ordered[np.searchsorted(ordered, own | (values.astype(np.uint64) << bits))] & mask).astype(np.int64)

    out = np.empty((len(n), PERMUTATIONS), dtype=np.uint16)
    single = n == 1
    for j in range(PERMUTATIONS):
        permuted = items * _FACTORS[j]
        permuted += _OFFSETS[j]
        a = (np.minimum.reduceat(permuted, first) - _OFFSETS[j]) * _INVERSES[j]
        at_a = position(a)
        permuted[at_a] = np.uint32(0xFFFFFFFF)
        b = (np.minimum.reduceat(permuted, first) - _OFFSETS[j]) * _INVERSES[j]
        b[single] = a[single]
        at_b = position(b)
        swap = at_b < at_a
        one, two = np.where(swap, b, a).astype(np.uint64), np.where(swap, a, b).astype(np.uint64)
        out[:, j] = (scramble((one << np.uint64(32)) | two) >> np.uint64(48)).astype(np.uint16)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal values in two fingerprints, 0 to 1, row by row."""
    return (a == b).mean(axis=1)


def _spell(prints: np.ndarray) -> list[str]:
    data = prints.astype(">u2").tobytes().hex()
    return [data[i:i + 4 * PERMUTATIONS] for i in range(0, len(data), 4 * PERMUTATIONS)]


def splice_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of `docs` (doc_id, text), of an edit of it, and how alike they are.

    The edit replaces the last third of a text (floor of its code points) by as
    many from the beginning of the next document in descending doc_id order;
    the last document is followed by the first.  Null texts count as empty;
    null doc_ids come last; rows with equal doc_ids follow by text.

    Documents are dealt out in ranges of ids.  The first document of a range is
    also sent to the range before it, so no task needs more than its own rows.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    ids = docs.select(place.alias("place"))
    # Several ranges per task even out how many a task gets.
    bounds = sorted(set(ids.agg(F.percentile_approx("place", [i / (4 * n) for i in range(1, 4 * n)], 400 * n)).first()[0] or []))
    # Ranges count from the highest ids down.
    rank = F.lit(len(bounds)) - F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < place)) if bounds else F.lit(0)
    heads = {r.range: r.head for r in docs.select(rank.alias("range"), place.alias("place")).groupBy("range").agg(F.max("place").alias("head")).collect()}
    order = sorted(heads)
    before = {heads[r]: order[i - 1] for i, r in enumerate(order)}  # a row per range
    asked = F.create_map(*[F.lit(v) for pair in before.items() for v in pair])[place] if before else F.lit(None).cast("int")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("place"), rank.alias("own"), asked.alias("asked"))
    copies = F.when(F.col("asked").isNull(), F.array(F.struct(F.col("own").alias("range"), F.lit(False).alias("ahead")))).otherwise(
        F.array(F.struct(F.col("own").alias("range"), F.lit(False).alias("ahead")), F.struct(F.col("asked").alias("range"), F.lit(True).alias("ahead"))))
    dealt = rows.select("doc_id", "text", "place", F.explode(copies).alias("to")).select("doc_id", "text", "place", "to.range", "to.ahead")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                held += zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), part["ahead"].to_pylist())
                if len(held) > 1:
                    yield _compare(held)
                    held = held[-1:]

    def _compare(rows: list[tuple]) -> pa.RecordBatch:
        texts = [text for _, text, _ in rows]
        own = [i for i in range(len(rows) - 1) if not rows[i][2]]
        edited = []
        for i in own:
            size = len(texts[i]) // 3
            edited.append(texts[i][:len(texts[i]) - size] + texts[i + 1][:size])
        prints, changed, own_ = fingerprints(texts), fingerprints(edited), np.array(own, dtype=np.int64)
        return pa.record_batch(
            [pa.array([rows[i][0] for i in own], doc_type), pa.array([len(texts[i]) for i in own], pa.int64()),
             pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
             pa.array(_spell(prints[own_]), pa.string()), pa.array(_spell(changed), pa.string()),
             pa.array(likeness(prints[own_], changed), pa.float64()), pa.array(likeness(prints[own_], prints[own_ + 1]), pa.float64())],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    from pyspark.sql.pandas.types import to_arrow_type

    doc_type = to_arrow_type(docs.schema["doc_id"].dataType)
    return (
        dealt.repartition(n, "range").sortWithinPartitions("range", "ahead", F.desc("place"), "text").select("doc_id", "text", "ahead")
        .mapInArrow(compare, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    )
