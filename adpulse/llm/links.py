"""Groups of linked ids, found by Spark jobs whose tables stay in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from adpulse.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of `df`, written to the shared scratch folder and read from there, so they are computed once."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def components(links: DataFrame) -> DataFrame:
    """id and label of every id in `links` (a, b): the smallest id that it reaches over links, itself included.

    Ids take the smallest label among their neighbours, then the label of that
    label, until nothing changes; the number of rounds grows with the logarithm
    of the longest way, not with the size of a group.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("id").alias("b"), F.col("label").alias("seen")), "b").groupBy(F.col("a").alias("id")).agg(F.min("seen").alias("seen"))
        lower = labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "seen").alias("label"))
        jump = labels.select(F.col("id").alias("label"), F.col("label").alias("further"))
        new = stored(lower.join(jump, "label", "left").select("id", "old", F.least("label", "further").alias("label")), "labels")
        labels = new.select("id", "label")
        if new.where("old != label").isEmpty():
            return labels


def parted(rows: DataFrame, key: str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(`rows` whose `key` may be in `wanted`, the others), so that only the first have to go through an exact join.

    Every row whose key is in `wanted` (same column) is among the first.  The
    filter has 16 bits or more for every wanted key, up to 2**26 bits, which is
    what every task can hold; where it fills up, more of the others pass too.
    Join the first by an inner or outer join: Spark runs a semi or anti join
    before the filter, on all rows.
    """
    bits = min(26, max(12, (16 * wanted.count()).bit_length()))
    slot = F.pmod(F.xxhash64(key), F.lit(1 << bits))
    word, bit = F.expr("shiftright(slot, 6)"), F.expr("shiftleft(1L, CAST(slot % 64 AS INT))")
    # One row per 64 bits of the filter.
    table = wanted.select(slot.alias("slot")).groupBy(word.alias("word")).agg(F.bit_or(bit).alias("held"))
    marked = rows.withColumn("slot", slot).withColumn("word", word)
    maybe = bit.bitwiseAND(F.col("held")) != 0
    return (marked.join(F.broadcast(table), "word").where(maybe).select(*rows.columns),
            marked.join(F.broadcast(table), "word", "left").where(F.col("held").isNull() | ~maybe).select(*rows.columns))


def maybe_in(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """`rows` without most of those whose `key` is not in `wanted`, for use before an exact join; see `parted`."""
    return parted(rows, key, wanted)[0]
