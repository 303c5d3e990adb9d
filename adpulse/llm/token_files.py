"""Token ids of a corpus as compact files: canonical Huffman codes of limited length, in independent blocks.

Code lengths come from the counts of all ids.  A file set is a folder with
`codes` (the length of every id's code) and `blocks`, both Parquet, so Spark's
writers commit them and its readers split and prune them.  Each block holds
whole documents in ascending doc_id order, its bits, and the bit position of
every 64th id.  A block decodes by itself: from all its checkpoints at once,
one table look-up per id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from adpulse.llm.wordbpe import load
from adpulse.session import scratch_dir

MAX_BITS = 20
CHECKPOINT_IDS = 64
BLOCK_IDS = 1 << 19


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Code length of every id (0 where its count is 0) with the least total of bits, none above `max_bits`.

    The package-merge method: coins of every id at each level are merged in
    pairs with those of the level below; an id's length is how many of its
    coins are among the cheapest 2n - 2 of the top level.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids need codes of more than {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    coins = counts[order].astype(np.float64)
    levels, below = [], np.empty(0)
    for _ in range(max_bits):
        packages = below[: len(below) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([coins, packages])
        rank = np.argsort(both, kind="stable")
        levels.append(rank < len(coins))
        below = both[rank]
    take, sums = 2 * len(coins) - 2, np.zeros(len(coins) + 1, dtype=np.int64)
    for single in reversed(levels):
        n = int(single[:take].sum())
        sums[n] += 1  # the n rarest ids get one more bit
        take = 2 * (take - n)
    lengths[order] = np.cumsum(sums[::-1])[::-1][1:]
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of every id: by length, then by id, counting upwards."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.int64(1) << (MAX_BITS - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), dtype=np.int64)
    codes[order] = (np.cumsum(steps) - steps) >> (MAX_BITS - lengths[order].astype(np.int64))
    return codes


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bits of `ids`, and the bit position of every 64th of them."""
    n = lengths[ids].astype(np.int64)
    at = np.cumsum(n) - n
    size = int((at[-1] + n[-1] + 7) // 8) + 4 if len(ids) else 4
    shifted = codes[ids] << (32 - (at & 7) - n)
    first = at >> 3
    out = np.zeros(size, dtype=np.uint8)
    for lane in range(4):  # the bits of different ids never overlap, so sums join them
        part = (shifted >> (24 - 8 * lane)) & 255
        out += np.bincount(first + lane, part, minlength=size).astype(np.uint8)
    return out.tobytes(), at[::CHECKPOINT_IDS]


def decode_table(lengths: np.ndarray) -> np.ndarray:
    """For any next `MAX_BITS` bits: the id they begin with, times 32, plus its length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    n = lengths[order].astype(np.int64)
    table = np.repeat(order * 32 + n, np.int64(1) << (MAX_BITS - n))
    return np.pad(table, (0, (1 << MAX_BITS) - len(table)), constant_values=1).astype(np.int32)


def unpack(data: bytes, checkpoints: np.ndarray, n: int, table: np.ndarray) -> np.ndarray:
    """The `n` ids of a block."""
    raw = np.frombuffer(data + b"\0" * 8, dtype=np.uint8)
    words = np.ndarray((len(raw) - 3,), dtype=">u4", buffer=raw, strides=(1,))
    at = checkpoints.astype(np.int64)
    out = np.empty((CHECKPOINT_IDS, len(at)), dtype=np.uint32)
    last = len(words) - 1
    for step in range(CHECKPOINT_IDS):
        found = table[((words[np.minimum(at >> 3, last)].astype(np.int64) << (at & 7)) & 0xFFFFFFFF) >> (32 - MAX_BITS)]
        out[step] = found >> 5
        at += found & 31
    return out.T.reshape(-1)[:n]


def tokenize(docs: DataFrame, definition: str, end_id: int, id_bytes: int = 4) -> DataFrame:
    """doc_id and ids (binary, unsigned integers of `id_bytes`) of every row of `docs` (doc_id, text), `end_id` after each; null texts as empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(shared.value)
        kept, size = np.dtype(f"<u{id_bytes}"), id_bytes
        end = kept.type(end_id).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids, limits = tokenizer.encode(part["text"].to_pylist())
                if len(ids) and int(ids.max()) > np.iinfo(kept).max:
                    raise ValueError(f"an id needs more than {id_bytes} bytes")
                data = ids.astype(kept).tobytes()
                rows = [data[size * a:size * b] + end for a, b in zip(limits[:-1].tolist(), limits[1:].tolist())]
                yield pa.record_batch([part["doc_id"], pa.array(rows, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def write_token_files(tokens: DataFrame, path: str, id_bytes: int = 4) -> None:
    """Writes `tokens` (doc_id, ids as unsigned integers of `id_bytes`) to the folder `path`, which must not exist, in ascending doc_id order.

    Null doc_ids come first; rows with equal doc_ids follow each other in the
    order of their ids.
    """
    spark = tokens.sparkSession
    kind = tokens.schema["doc_id"].dataType.simpleString()
    staged = scratch_dir(spark, "token-ids")
    tokens.select("doc_id", "ids").write.parquet(staged)
    tokens = spark.read.parquet(staged)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                own = np.bincount(np.frombuffer(b"".join(batch["ids"].slice(at, 500).to_pylist()), dtype=f"<u{id_bytes}"))
                total = np.pad(total, (0, max(0, len(own) - len(total))))
                total[: len(own)] += own
        seen = np.flatnonzero(total)
        yield pa.record_batch([seen, total[seen]], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()  # a row per id in use
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, dtype=np.int64)
    for r in rows:
        counts[r.id] = r.n
    lengths = code_lengths(counts)
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").coalesce(1).write.parquet(f"{path}/codes")
    shared = spark.sparkContext.broadcast(lengths)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = shared.value
        codes, part = canonical_codes(lengths), TaskContext.get().partitionId()
        owners, held, begin, n_held = [], [], 0, 0

        def block() -> pa.RecordBatch:
            n = np.fromiter((len(v) // id_bytes for v in held), dtype=np.int32, count=len(held))
            bits, marks = pack(np.frombuffer(b"".join(held), dtype=f"<u{id_bytes}"), codes, lengths)
            marks = marks.astype(np.int64)
            return pa.record_batch(
                [pa.array([part], pa.int32()), pa.array([begin]), pa.array([n_held]), pa.array([owners], pa.list_(doc_type)), pa.array([n]),
                 pa.array([marks]), pa.array([bits])], ["part", "begin", "n_ids", "doc_ids", "n", "checkpoints", "bits"])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], batch["ids"]):
                owners.append(doc_id.as_py())
                held.append(ids := ids.as_py())
                n_held += len(ids) // id_bytes
                if n_held >= BLOCK_IDS:
                    yield block()
                    begin += n_held
                    owners, held, n_held = [], [], 0
        if owners:
            yield block()

    from pyspark.sql.pandas.types import to_arrow_type

    doc_type = to_arrow_type(tokens.schema["doc_id"].dataType)
    schema = f"part int, begin long, n_ids long, doc_ids array<{kind}>, n array<int>, checkpoints array<long>, bits binary"
    tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids").mapInArrow(blocks, schema).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (binary, unsigned 32-bit) of every document in the files."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/codes").first().lengths, dtype=np.uint8)
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per written partition, so the running total over all of them is small.
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = sizes.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    kind = blocks.schema["doc_ids"].dataType.elementType
    from pyspark.sql.pandas.types import to_arrow_type

    doc_type = to_arrow_type(kind)
    shared = spark.sparkContext.broadcast(lengths)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decode_table(shared.value)
        for batch in batches:
            for row in range(batch.num_rows):
                one = {c: batch[c][row] for c in batch.schema.names}
                n = one["n"].values.to_numpy()
                data = unpack(one["bits"].as_py(), one["checkpoints"].values.to_numpy(), int(n.sum()), table).tobytes()
                ends = np.cumsum(n, dtype=np.int64)
                ids = [data[4 * (b - a):4 * b] for a, b in zip(n.tolist(), ends.tolist())]
                yield pa.record_batch([pa.array(one["doc_ids"].values, doc_type), pa.array([one["part"].as_py()] * len(n), pa.int32()),
                                       one["begin"].as_py() + ends - n, pa.array(ids, pa.binary())], ["doc_id", "part", "start", "ids"])

    docs = blocks.drop("n_ids").mapInArrow(read, f"doc_id {kind.simpleString()}, part int, start long, ids binary")
    return docs.join(F.broadcast(before), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")
