"""Mixing sources to target weights along a curriculum that changes over time.

A source has a weight schedule: straight lines between (time, weight) knots
from time 0 to 1.  The area under it is the source's share of all words.  The
share reached by a time is the source's demand up to then; inverting it gives
each document, in shuffled order, its place in training.  Sorted by place,
the documents follow every schedule at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from adpulse.llm.links import stored
from adpulse.llm.words import having, words

_BUCKET_BITS = 10
KNOTS = "array<struct<time: double, weight: double>>"


def area(knots: Column) -> Column:
    """The integral of a schedule."""
    return F.aggregate(_stretches(knots), F.lit(0.0), lambda total, s: total + s["width"] * (s["low"] + s["high"]) / 2)


def _stretches(knots: Column) -> Column:
    """The straight pieces of a schedule: begin, width, weight at both ends."""
    return F.transform(F.slice(knots, 2, F.size(knots) - 1), lambda b, i: having(F.get(knots, i), lambda a: F.struct(
        a["time"].alias("begin"), (b["time"] - a["time"]).alias("width"), a["weight"].alias("low"), b["weight"].alias("high"))))


def time_of(share: Column, knots: Column) -> Column:
    """When a schedule has used up `share` (0 to 1) of its area."""
    none = F.struct((share * area(knots)).alias("left"), F.lit(None).cast("double").alias("time"))

    def step(state: Column, s: Column) -> Column:
        piece = s["width"] * (s["low"] + s["high"]) / 2
        slope = (s["high"] - s["low"]) / s["width"]
        root = s["low"] + F.sqrt(F.greatest(F.lit(0.0), s["low"] * s["low"] + 2 * slope * state["left"]))
        here = s["begin"] + F.when(root > 0, 2 * state["left"] / root).otherwise(0.0)
        return F.struct((state["left"] - piece).alias("left"), F.coalesce(state["time"], F.when(state["left"] <= piece, here)).alias("time"))

    return F.coalesce(F.aggregate(_stretches(knots), none, step, lambda state: state["time"]), F.lit(1.0))


def targets(sources: DataFrame, total_share: float, most_repeats: float) -> DataFrame:
    """`sources` (source_size, weight) with target: `total_share` of all sizes dealt out by weight.

    A target stops at `most_repeats` times the source's size; what it leaves is
    dealt to the others by weight until none is above.  Works on one row per
    source.
    """
    cap = F.col("source_size") * F.lit(float(most_repeats))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), "ordinal")
    whole = Window.partitionBy()
    level = (total_share * F.sum("source_size").over(whole) - F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, 0)) + F.col("cap")) / \
        F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    filled = sources.withColumn("cap", cap).withColumn("level", level).withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
    # The level of the first source that does not fill up holds for all that follow.
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(whole)
    return filled.withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(common * F.col("weight"))).drop("cap", "level", "full")


def cycling_schedules(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """`sources` (source) with knots: weights in turn by source name, null last.

    Heavy sources fade from one and a half times their weight to half of it,
    light ones grow likewise, the middle stays.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    tilts = [0.5 - i / max(1, len(weights) - 1) for i in range(len(weights))]
    weight, tilt = (F.array(*map(F.lit, v))[turn] for v in (weights, tilts))
    ends = [F.struct(F.lit(time).alias("time"), (weight * (1 + sign * tilt)).alias("weight")) for time, sign in ((0.0, 1), (1.0, -1))]
    return sources.withColumn("knots", F.array(*ends))


def _measured(docs: DataFrame, *keep: str) -> DataFrame:
    """row_key, source and words of every document, and where the key lies: its bucket, and how far into it (0 to 1)."""
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(*keep, F.xxhash64("doc_id", text).alias("row_key"), F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("unnamed"),
                        F.size(words(text)).cast("long").alias("size"))
    inside = F.shiftrightunsigned(F.shiftleft("row_key", _BUCKET_BITS), 11) / F.lit(float(1 << 53))
    return keyed.withColumns({"bucket": F.shiftrightunsigned("row_key", 64 - _BUCKET_BITS).cast("int"), "inside": inside})


def _planned(rows: DataFrame, schedules, total_share: float, most_repeats: int) -> DataFrame:
    """A row per source and bucket: what lies before it, the source's target, and up to which document the last round goes.

    Only the bucket in which the target is reached is looked at document by
    document, so a large source is never summed in one task.
    """
    source = ["name", "unnamed"]
    buckets = stored(rows.groupBy(*source, "bucket").agg(F.sum("size").alias("bucket_size")), "bucket-sizes")
    sources = buckets.groupBy(*source).agg(F.sum("bucket_size").alias("source_size")).withColumn("source", F.when(~F.col("unnamed"), F.col("name")))
    weighted = schedules(sources).withColumn("weight", area(F.col("knots"))).withColumn("ordinal", F.xxhash64(*source))
    planned = targets(weighted, total_share, most_repeats).select(*source, "source_size", "target", "knots")
    before = F.sum("bucket_size").over(Window.partitionBy(*source).orderBy("bucket")) - F.col("bucket_size")
    rounds = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    placed = buckets.withColumn("before_bucket", before).join(planned, source).withColumn("rounds", rounds).withColumn("rest", F.col("target") - rounds * F.col("source_size"))
    placed = stored(placed, "source-buckets")

    last = placed.where((F.col("before_bucket") <= F.col("rest")) & (F.col("rest") < F.col("before_bucket") + F.col("bucket_size")))
    in_order = Window.partitionBy(*source).orderBy("row_key", "size").rowsBetween(Window.unboundedPreceding, 0)
    met = rows.select(*source, "bucket", "row_key", "size").join(last.select(*source, "bucket", "before_bucket", "rest"), [*source, "bucket"])
    # With more than half of a document below the target, taking it lands nearer.
    middle = F.col("before_bucket") + F.sum("size").over(in_order) - F.col("size") / 2
    cut = met.withColumn("middle", middle).where(F.col("middle") <= F.col("rest")).groupBy(*source).agg(F.max("row_key").alias("last_key"))
    ends = last.select(*source, F.col("bucket").alias("last_bucket")).join(cut, source, "left")
    return placed.drop("rest").join(ends, source, "left")


def _copies(most_repeats: int) -> Column:
    """For each time a document is used, its position in training."""
    in_last = (F.col("bucket") < F.col("last_bucket")) | ((F.col("bucket") == F.col("last_bucket")) & (F.col("row_key") <= F.col("last_key")))
    used = F.col("rounds") + F.coalesce(in_last, F.lit(False)).cast("int")
    # Documents lie in a bucket by their keys, each wholly inside it.
    before = F.col("before_bucket") + F.col("inside") * (F.col("bucket_size") - F.col("size"))
    position = lambda turn: time_of((before + turn * F.col("source_size")) / F.greatest(F.col("target"), F.lit(1.0)), F.col("knots"))
    return F.array_compact(F.array(*[F.when((F.col("size") > 0) & (turn < used), position(F.lit(turn))) for turn in range(most_repeats)]))


def mix(docs: DataFrame, schedules=cycling_schedules, total_share: float = 1.5, most_repeats: int = 2) -> DataFrame:
    """What the mix takes of every row of `docs` (doc_id, text, source), and when.

    Returns doc_id, row_key, size (words), source_size, target (of the source),
    taken (words, repeats counted) and copies: for each time the document is
    used, its position in training (0 to 1).
    Documents of a source come in an order given by a hash of id and text, each
    once before any comes again, up to the target; the last one is taken whole or
    not at all, whichever lands nearer.  `schedules` adds knots to a table of sources.  Null texts
    have size 0 and are never taken; equal rows are interchangeable.
    """
    rows = stored(_measured(docs, "doc_id"), "document-sizes")
    out = rows.join(_planned(rows, schedules, total_share, most_repeats), ["name", "unnamed", "bucket"]).withColumn("copies", _copies(most_repeats))
    return out.select("doc_id", "row_key", "size", "source_size", "target", (F.col("size") * F.size("copies")).alias("taken"), "copies")


def mixed_documents(docs: DataFrame, schedules=cycling_schedules, total_share: float = 1.5, most_repeats: int = 2) -> DataFrame:
    """The documents that `mix` takes, with the columns of `docs` and their position, in training order; repeated ones come repeatedly.

    Documents are range-sorted by position: their files, read in order, are the
    training order.  Texts move once, to their place in it.  A column `position`
    of `docs` gives way to the new one.
    """
    kept = [c for c in docs.columns if c.lower() != "position"]
    rows = _measured(docs.select("doc_id", "text", "source", F.struct(*kept).alias("doc")), "doc")
    plan = stored(_planned(_measured(docs), schedules, total_share, most_repeats), "mix-plan")
    used = rows.join(plan, ["name", "unnamed", "bucket"]).select("doc", "row_key", F.explode(_copies(most_repeats)).alias("position"))
    return used.orderBy("position", "row_key").select(*[F.col("doc").getField(c).alias(c) for c in kept], "position")
