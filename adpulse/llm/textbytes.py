"""Fast numpy views of the texts in an Arrow column, shared by the operators that run inside tasks.

Texts are handled as UTF-8 bytes, in blocks that fit a processor cache, so
memory stays bounded however many texts a batch holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
PAD = 8
MIX = np.uint64(0x9E3779B97F4A7C15)


def releasing(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """`work` on the batches of a task, after which the system gets back what Arrow keeps of their memory.

    Spark leaves Python workers running for later tasks; without this they hold
    some 100 MB each while the executor joins and sorts.
    """
    @wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
    return run


class Block:
    """Texts joined by single spaces: text i lies at data[starts[i]:ends[i]] and belongs to row rows[i].

    One space comes before the first text and `PAD` spaces after the last, so
    windows of up to eight bytes never run into another text unless they
    include the space between them.
    """

    __slots__ = ("rows", "data", "starts", "ends")

    def __init__(self, rows: list[int], texts: list[bytes]):
        self.rows = np.array(rows, dtype=np.int64)
        self.data = np.frombuffer(b" " + b" ".join(texts) + b" " * PAD, dtype=np.uint8)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.ends = np.cumsum(lengths + 1)
        self.starts = self.ends - lengths


def blocks(column: pa.Array, limit: int = BLOCK_BYTES, cut: bool = False) -> Iterator[Block]:
    """The texts of a column in order, null as empty.

    With `cut`, a text longer than `limit` comes as several pieces, cut at a
    space where there is one; without it, such a text is a block of its own.
    """
    rows: list[int] = []
    texts: list[bytes] = []
    held = 0
    for row, value in enumerate(column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary())):
        rest = value.as_py() or b""
        pieces = []
        while cut and len(rest) > limit:
            at = rest.rfind(b" ", 1, limit)
            at = limit if at < 0 else at
            pieces.append(rest[:at])
            rest = rest[at:]
        for piece in [*pieces, rest]:
            if texts and held + len(piece) > limit:
                yield Block(rows, texts)
                rows, texts, held = [], [], 0
            rows.append(row)
            texts.append(piece)
            held += len(piece) + 1
    if texts:
        yield Block(rows, texts)


def _letter_table() -> np.ndarray:
    table = np.full(256, ord(" "), dtype=np.uint8)
    for upper, lower in zip(range(ord("A"), ord("Z") + 1), range(ord("a"), ord("z") + 1)):
        table[upper] = table[lower] = lower
    table[0x80:] = np.arange(0x80, 0x100)
    return table


_LETTERS = _letter_table()


def letters(data: np.ndarray) -> np.ndarray:
    """Lower-case letters, everything else as spaces; accented Latin capitals are lowered as well."""
    out = _LETTERS[data]
    capitals = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    out[1:][capitals] += 0x20
    return out


def grams(data: np.ndarray, size: int) -> np.ndarray:
    """The `size` bytes (at most 8) from each position on, as one integer per position of the block's texts."""
    windows = np.ndarray((len(data) - PAD + 1,), dtype="<u8", buffer=data, strides=(1,))
    return windows & np.uint64((1 << (8 * size)) - 1) if size < 8 else windows.copy()


def scramble(values: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit integers, after which every bit depends on all input bits."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x
