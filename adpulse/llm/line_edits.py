"""Repeated lines across documents, small edits included, by a segment-partition edit join.

Equal lines of any length meet by their hash.  Edited copies are searched for
among lines long enough to bear an edit.  A line cut into `edits` + 1 segments keeps at least one of them whole under
that many edits.  So the segments of every line are indexed by line length
and segment number, and each line looks up its own substrings where a segment
of an equally long or slightly shorter line could lie.  Lines that meet are
compared by a banded edit distance that handles a column of the band with a
few integer operations.  Linked lines form groups, of which the first line
stays.  All of it is column expressions and joins.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, functions as F

from adpulse.llm.links import components, maybe_in, parted, stored
from adpulse.llm.words import having

_NOT_BLANK = r"\S"
_PARTS = 16
_LONGS = 4


def _piece(line: Column, begin: Column, size: Column) -> Column:
    """Characters of a line in UTF-32, where each takes four bytes and none has to be counted."""
    return F.substring(line, begin * 4 + 1, size * 4)


def sought_places(edits: int, shorter: int) -> list[tuple[int, int, int]]:
    """Where a line looks for the segments of lines that are `shorter` characters shorter: (segment, shorter, how far it has moved).

    Segment i lies at most i places off, seen from the left, and at most
    `edits` - i off, seen from the right; both must hold.  Among equally long
    lines the indexed keys serve for segments in place.  Two edits move the
    middle one to the right in one of the lines if to the left in the other,
    so looking to the right is enough.
    """
    if edits == 1:
        return [(i, shorter, 0) for i in range(4)] if shorter else []
    every = [(i, shorter, shift) for i in range(edits + 1) for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1)]
    return [p for p in every if shorter or p[2] > 0 or edits > 2 and p[2] < 0]


def line_keys(line: Column, length: Column, edits: int, places: list[tuple[int, int, int]], least: int = 0, below: int = 1 << 30) -> Column:
    """A key for each of `places` in a line (in UTF-32); null if the lines sought there don't have `least` to `below` - 1 characters.

    Under one edit a key is what is left of the line without one of four
    segments.  All that is equal, and it tells short lines apart, whose single
    segments are often just an indent.
    """
    count = 4 if edits == 1 else edits + 1

    def key(place: Column) -> Column:
        number, sought = place["number"], length - place["shorter"]
        begin, end = (F.floor(sought * n / count).cast("int") for n in (number, number + 1))
        pieces = [_piece(line, F.lit(0), begin), _piece(line, end + place["shorter"], length)] if edits == 1 else [_piece(line, begin + place["shift"], end - begin)]
        return F.when((sought >= least) & (sought < below), F.xxhash64(sought, number, *pieces))

    # As a function of the place: written out for each of them, the code is too long for the JVM to compile.
    return F.transform(F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(("number", "shorter", "shift"), p)]) for p in places]), key)


def edits_borne(length: Column, edits: int, least_chars: int) -> Column:
    """How many edits a copy of a line may have: `edits` from `least_chars` characters on, fewer in proportion below."""
    return F.least(F.lit(edits), F.floor(length * edits / max(least_chars, 1)), length - 1).cast("int")


def turned_bits(line: Column) -> Column:
    """256 bits of which every three neighbouring characters of a line turn one over, so that an edit changes at most six.

    They tell lines apart that differ in a word or two, as near copies of long lines do.
    """
    run = lambda text: F.when(text["n"] > 2, F.transform(F.sequence(F.lit(0), text["n"] - 3), lambda at: F.pmod(F.xxhash64(_piece(text["wide"], at, F.lit(3))), F.lit(64 * _LONGS)))).otherwise(F.array())
    slots = having(F.struct(F.encode(line, "UTF-32").alias("wide"), F.char_length(line).alias("n")), run)
    flip = lambda i: lambda bits, slot: F.when(F.floor(slot / 64) == i, bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int")))).otherwise(bits)
    return having(slots, lambda s: F.array(*[F.aggregate(s, F.lit(0).cast("long"), flip(i)) for i in range(_LONGS)]))


def _apart(a: str, b: str) -> Column:
    return reduce(add, [F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(_LONGS)])


def _bit(value: Column, place: Column) -> Column:
    return F.call_function("shiftright", value, F.greatest(place, F.lit(0))).bitwiseAND(F.lit(1))


def within_edits(a: Column, b: Column, edits: int, borne: Column | None = None) -> Column:
    """Whether two lines differ by at most `edits` inserted, deleted or replaced characters, or by `borne` if that is less.

    Bits stand for the cells of a band of 2 * edits + 1 diagonals; each
    character of the longer line moves the band by one cell and updates the
    differences between neighbouring cells in all diagonals at once (Hyyrö,
    2003).
    """
    longer = F.char_length(a) >= F.char_length(b)
    pair = F.struct(F.split(F.when(longer, b).otherwise(a), "").alias("s"), F.split(F.when(longer, a).otherwise(b), "").alias("t"),
                    F.least(F.char_length(a), F.char_length(b)).alias("m"), F.greatest(F.char_length(a), F.char_length(b)).alias("n"))
    top = 2 * edits + 1
    every = (1 << (top + 1)) - 1

    def distance(p: Column) -> Column:
        begin = F.struct(F.lit(every & ~((1 << (top - edits)) - 1)).alias("up"), F.lit(0).alias("down"), F.lit(edits).alias("score"))

        def step(state: Column, at: Column) -> Column:
            char = F.get(p["t"], at)
            # Cell `top` of the band holds character at + edits of the shorter line.
            match = sum((F.when(F.get(p["s"], at + d).eqNullSafe(char) & (at + d < p["m"]) & (at + d >= 0), 1 << (top - edits + d)).otherwise(0)
                         for d in range(-edits, edits + 1)), F.lit(0))
            return having(F.struct(match.alias("x"), state.alias("a")), lambda v: _advance(v, at, p))

        def _advance(v: Column, at: Column, p: Column) -> Column:
            x, up, down = v["x"], v["a"]["up"], v["a"]["down"]
            diagonal = ((x.bitwiseAND(up) + up).bitwiseXOR(up)).bitwiseOR(x).bitwiseOR(down).bitwiseAND(F.lit(every))
            return having(F.struct(diagonal.alias("d"), v["a"].alias("a")), lambda w: _close(w, at, p))

        def _close(w: Column, at: Column, p: Column) -> Column:
            d, up, down = w["d"], w["a"]["up"], w["a"]["down"]
            right = down.bitwiseOR(F.lit(every) - d.bitwiseOR(up))
            left = d.bitwiseAND(up)
            moved = F.shiftright(d, 1)
            # First down the lowest diagonal, then along the last row, which climbs through the band.
            row = F.lit(top) - (at - (p["m"] - edits)) - 1
            change = F.when(at < p["m"] - edits, 1 - _bit(d, F.lit(top))).otherwise(_bit(right, row) - _bit(left, row))
            return F.struct(left.bitwiseOR(F.lit(every) - moved.bitwiseOR(right)).alias("up"), moved.bitwiseAND(right).alias("down"), (w["a"]["score"] + change).alias("score"))

        return F.aggregate(F.sequence(F.lit(0), p["n"] - 1), begin, step, lambda state: state["score"])

    near = having(pair, lambda p: F.when(p["n"] - p["m"] > edits, F.lit(edits + 1)).when(p["m"] <= edits, F.levenshtein(a, b)).otherwise(distance(p)))
    return near <= (edits if borne is None else F.least(F.lit(edits), borne))


def _lines(docs: DataFrame) -> DataFrame:
    """id (a hash of the line), place and text of every line that is not blank."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.xxhash64("doc_id", text).alias("row_key"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    place = F.struct("doc_id", (F.col("at") + 1).alias("line_no"), "row_key")
    return split.where(F.col("line").rlike(_NOT_BLANK)).select(F.xxhash64("line").alias("id"), place.alias("place"), "line")


def _keys(lines: DataFrame, edits: int, least_chars: int) -> DataFrame:
    """The keys of every line: those under which it is found, and those under which it looks for others."""
    line, length = F.col("wide"), F.col("length")
    wide = lines.select("id", F.encode("line", "UTF-32").alias("wide"), F.char_length("line").alias("length"))
    # The shortest lines that bear 1, 2, ... edits, as in edits_borne.
    least = [max(e + 1, -(-e * max(least_chars, 1) // edits)) for e in range(1, edits + 1)] + [1 << 30]
    kinds = []
    for e, low, high in zip(range(1, edits + 1), least, least[1:]):
        indexed = [(i, 0, 0) for i in range(4 if e == 1 else e + 1)]
        sought = [p for shorter in range(e + 1) for p in sought_places(e, shorter)]
        kinds.append(wide.where((length >= low) & (length < high + e)).select(
            "id", line_keys(line, length, e, indexed, low, high).alias("index"), line_keys(line, length, e, sought, low, high).alias("probes")))
    return reduce(DataFrame.union, kinds)


def line_groups(lines: DataFrame, edits: int, least_chars: int) -> DataFrame:
    """id and label of lines that are edited copies of others; lines linked with each other, over others too, share a label.

    Lines that share a key are first held against the most frequent of them, and
    only those that then still belong to different groups against each other.  So
    the variants of one line don't meet pairwise, and no group is torn apart.
    """
    known = stored(_keys(lines, edits, least_chars), "line-keys")
    keys = known.select("id", F.lit(True).alias("indexed"), F.explode("index").alias("key")).union(known.select("id", F.lit(False), F.explode("probes"))).where("key IS NOT NULL")
    # Few keys belong to more than one line; only the lines that have them are compared.
    shared = stored(keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.max("indexed").alias("indexed")).where("a != b AND indexed").select("key"), "shared-keys")
    meeting = stored(maybe_in(keys, "key", shared).join(shared, "key").groupBy("id", "key").agg(F.max("indexed").alias("indexed")), "meeting-lines")
    ids = meeting.select("id").distinct()
    # Not a semi join: Spark would run that before the filter and shuffle every line.
    texts = maybe_in(lines.select("id", "line"), "id", ids).join(ids, "id").groupBy("id").agg(F.any_value("line").alias("line"), F.count("*").alias("times"))
    texts = stored(texts.select("id", "line", "times", edits_borne(F.char_length("line"), edits, least_chars).alias("borne"), turned_bits(F.col("line")).alias("bits")), "line-texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        a, b = (texts.select(F.col("id").alias(x), F.col("line").alias(f"{x}_line"), F.col("borne").alias(f"{x}_borne")) for x in "ab")
        # The shorter line of a pair decides how many edits it may have.
        near = within_edits(F.col("a_line"), F.col("b_line"), edits, F.least("a_borne", "b_borne"))
        return stored(pairs.distinct(), "line-pairs").join(a, "a").join(b, "b").where(near).select("a", "b")

    # Variants of a line mostly lie within a few edits of its most frequent form.
    carried = ["id", "bits", "borne", "indexed"]
    close = (_apart("bits", "obits") <= 6 * F.least("borne", "oborne")) & (F.col("indexed") | F.col("oindexed"))
    pair = F.least("id", "oid").alias("a"), F.greatest("id", "oid").alias("b")
    sketched = meeting.join(texts.drop("line"), "id")
    form = sketched.groupBy("key").agg(F.max_by(F.struct(*[F.col(c).alias(f"o{c}") for c in carried]), F.struct("times", "id", "indexed")).alias("form")).select("key", "form.*")
    links = stored(confirmed(sketched.join(form, "key").where((F.col("id") != F.col("oid")) & close).select(*pair)), "line-links")

    # What is left: lines outside the largest group of their key, held against all lines of other groups.
    crowded = meeting.join(meeting.groupBy("key").count().where("count > 2").select("key"), "key", "left_semi")
    labelled = stored(crowded.join(texts.drop("line", "times"), "id").join(components(links), "id", "left").withColumn("label", F.coalesce("label", "id")), "labelled-lines")
    sizes = labelled.groupBy("key", "label").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("key").agg(F.max_by("label", F.struct("size", "label")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    outside = labelled.join(largest, "key").where("label != main")
    others = labelled.select("key", *[F.col(c).alias(f"o{c}") for c in [*carried, "label"]])
    rest = outside.join(others, "key").where((F.col("label") != F.col("olabel")) & close).select(*pair)
    return components(links.union(confirmed(rest)))


def _judged(docs: DataFrame, edits: int, least_chars: int) -> tuple[DataFrame, DataFrame]:
    """(lines that stand alone, lines that belong to a group), each with the first place of its group."""
    lines = _lines(docs)
    distinct = stored(lines.groupBy("id").agg(F.min("place").alias("place"), F.count("*").alias("times")), "distinct-lines")
    labels = line_groups(lines, edits, least_chars)
    known = distinct.join(labels, "id", "left")
    grouped = known.where("label IS NOT NULL")
    first = grouped.groupBy("label").agg(F.min("place").alias("first"))
    many = grouped.join(first, "label").select("id", "first").union(known.where("label IS NULL AND times > 1").select("id", F.col("place").alias("first")))
    many = stored(many, "repeated-lines")
    # Dealt out so that the places of a very common line don't end up in one task.
    part = F.pmod(F.xxhash64("place"), F.lit(_PARTS)).cast("int")
    dealt = many.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))))
    repeats = maybe_in(lines.select("id", "place"), "id", many).withColumn("part", part).join(dealt, ["id", "part"]).select("place", "first")
    return known.where("label IS NULL AND times = 1").select("place", F.col("place").alias("first")), repeats


def repeated_lines(docs: DataFrame, edits: int = 2, least_chars: int = 50) -> DataFrame:
    """A row per line of `docs` (doc_id, text) that is not blank, with the first line of its group.

    Equal lines form a group, and so do lines linked as edited copies, directly or
    over others.  Returns doc_id, row_key (a hash of doc_id and text), line_no
    (from 1), first_doc_id and first_line_no (the group's first line by doc_id and
    line_no), and kept: true for that line only.  Lines of `least_chars`
    characters or more are linked by up to `edits` edits, shorter ones by fewer
    in proportion; the shorter line of a pair decides.  Null ids come first; null
    and empty texts have no lines; rows repeated as a whole are one document.
    Equal lines are told apart from others by 64-bit hashes.
    """
    alone, repeats = _judged(docs, edits, least_chars)
    return alone.union(repeats).select("place.doc_id", "place.row_key", "place.line_no", F.col("first.doc_id").alias("first_doc_id"),
                                       F.col("first.line_no").alias("first_line_no"), (F.col("place") == F.col("first")).alias("kept"))


def drop_repeated_lines(docs: DataFrame, edits: int = 2, least_chars: int = 50) -> DataFrame:
    """`docs` without the lines that repeat an earlier one; documents with nothing else but blank lines go.

    Other columns stay as they are, and so do documents without such lines.
    """
    _, repeats = _judged(docs, edits, least_chars)
    gone = stored(repeats.where("place != first").groupBy("place.row_key").agg(F.collect_set("place.line_no").alias("gone")), "repeated-places")
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", text).alias("row_key"))
    staying = lambda lines: F.transform(F.array_except(F.sequence(F.lit(1), F.size(lines)), "gone"), lambda n: F.get(lines, n - 1))
    left = F.array_join(having(F.split("doc.text", "\n"), staying), "\n")
    maybe, others = parted(keyed, "row_key", gone)
    changed = maybe.join(gone, "row_key", "left").withColumn("left", F.when(F.col("gone").isNotNull(), left)).select("doc", "left")
    return changed.union(others.select("doc", F.lit(None).cast("string"))).where(F.col("left").isNull() | F.col("left").rlike(_NOT_BLANK)).select(
        *[F.coalesce("left", "doc.text").alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])
