"""Fill-in-the-middle training examples: a text cut into prefix, middle and suffix, with the middle moved to the end.

Cuts fall between units, a word with the white space before it.  A text is laid
out in fixed blocks of bytes.  Two Fenwick trees hold how many units end and
how many characters begin in each block; going down a tree by halves finds the
block of a cut, and only that block is searched for its place.  So a cut in a
very long text costs no more than one in a short text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

MARKS = ("<P>", "<S>", "<M>")
BLOCK_BYTES = 4096
_HELD_BYTES = 1 << 23
_SCHEMA = "doc_id {id}, n long, form string, prefix_chars long, middle_chars long, output string"

# White space that separates words: space and the control characters 9 to 13.
_GAP = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
# UTF-8 bytes that begin a character; the others continue one.
_FIRST = (np.arange(256) & 0xC0) != 0x80


class Fenwick:
    """Sums over blocks: of the first k of them, and the block in which a running total is reached."""

    def __init__(self, counts: np.ndarray):
        # Node i sums the last (i & -i) blocks up to i.
        sums = np.append(0, np.cumsum(counts))
        place = np.arange(len(sums))
        self.nodes = (sums - sums[place - (place & -place)]).tolist()
        self.total = int(sums[-1])

    def before(self, block: int) -> int:
        """The sum of all blocks before this one."""
        out = 0
        while block:
            out += self.nodes[block]
            block &= block - 1
        return out

    def find(self, total: int) -> tuple[int, int]:
        """The block in which the sum reaches `total` (1 or more), and what is left to reach inside it."""
        at, step = 0, 1 << (len(self.nodes).bit_length() - 1)
        while step:
            if at + step < len(self.nodes) and self.nodes[at + step] < total:
                at += step
                total -= self.nodes[at]
            step >>= 1
        return at, total


class Units:
    """The units of a text and where they end."""

    def __init__(self, text: bytes):
        self.data = np.frombuffer(text, dtype=np.uint8)
        gap = _GAP[self.data]
        # A word ends where white space follows; the end of the text ends its last unit, be it white space.
        self.ends = np.empty(len(gap), dtype=bool)
        self.ends[:-1] = ~gap[:-1] & gap[1:]
        self.ends[-1:] = True
        self.first = _FIRST[self.data]
        starts = np.arange(0, len(gap), BLOCK_BYTES)
        self.units, self.chars = (Fenwick(np.add.reduceat(flags, starts, dtype=np.int64) if len(gap) else np.zeros(0, np.int64)) for flags in (self.ends, self.first))

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and characters of the first `units` units."""
        if not units:
            return 0, 0
        block, rest = self.units.find(units)
        begin = block * BLOCK_BYTES
        size = int(np.flatnonzero(self.ends[begin:begin + BLOCK_BYTES])[rest - 1]) + 1
        return begin + size, self.chars.before(block) + int(np.count_nonzero(self.first[begin:begin + size]))


def draws(seed: int, doc_id) -> list[int]:
    """Four numbers below 2**32 that follow from the seed and the document's id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def rearranged(text: bytes, doc_id, seed: int = 42, percent: int = 50, suffix_first: int = 80, marks: tuple[str, str, str] = MARKS) -> tuple:
    """(n, form, prefix_chars, middle_chars, output) of a text, see `fill_in_middle`."""
    units = Units(text)
    n = units.units.total
    one, two, three, four = draws(seed, doc_id)
    prefix, suffix, middle = (m.encode() for m in marks)
    if not text or three % 100 >= percent or any(m in text for m in (prefix, suffix, middle)):
        return n, "plain", None, None, text
    cuts = sorted((one % (n + 1), two % (n + 1)))
    (a, a_chars), (b, b_chars) = map(units.cut, cuts)
    if four % 100 < suffix_first:
        return n, "spm", a_chars, b_chars - a_chars, suffix + text[b:] + prefix + text[:a] + middle + text[a:b]
    return n, "psm", a_chars, b_chars - a_chars, prefix + text[:a] + suffix + text[b:] + middle + text[a:b]


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars and output of every row of `docs` (doc_id, text).

    `percent` of the documents are rearranged, of these `suffix_first` percent as
    'spm' (suffix, prefix, middle), the others as 'psm'; each part follows its
    mark.  The rest is 'plain': the text as it is, with NULL sizes.  So are empty
    and null texts, and texts that hold a mark.  Cuts and forms follow from
    `seed` and doc_id alone, so that reruns agree, rows with equal ids are cut
    alike, and null ids count as one id.
    """
    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, held, rows = 0, 0, []
            for i, (doc_id, text) in enumerate(zip(batch["doc_id"], batch["text"].cast(pa.binary()))):
                rows.append(rearranged(text.as_py() or b"", doc_id.as_py(), seed, percent, suffix_first, marks))
                held += len(rows[-1][-1])
                if held > _HELD_BYTES or i == len(batch) - 1:
                    n, form, prefix, middle, output = zip(*rows)
                    counts = [pa.array(c, pa.int64()) for c in (n, prefix, middle)]
                    yield pa.record_batch([batch["doc_id"].slice(begin, len(rows)), counts[0], pa.array(form), *counts[1:], pa.array(output, pa.binary()).cast(pa.string())],
                                          ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
                    begin, held, rows = i + 1, 0, []

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(arrange, _SCHEMA.format(id=kind))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that `fill_in_middle` made an output from.

    No part of a text that was cut holds a mark, so an output splits at the marks.
    """
    part = lambda i: F.get(F.split(output, "|".join(f"\\Q{m}\\E" for m in marks)), F.lit(i))
    moved = F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(form == "spm", F.concat(part(2), part(3), part(1)))
    return F.coalesce(moved, output)
