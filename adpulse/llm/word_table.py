"""Encoding and decoding of whole corpora through a table of distinct words.

Texts are cut into words in blocks.  Each block keeps its words as numbers and
hands its distinct words, grouped by a hash of the word, to the table, where
every distinct word of the corpus is encoded once.  The ids go back to the
blocks and take the place of the word numbers, position by position.  So a
word that occurs a billion times is moved once per block and encoded once.
A block goes on until it has many distinct words, but only those are held
meanwhile; its texts leave a thousand at a time.
"""

from __future__ import annotations

import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from adpulse.llm.textbytes import releasing
from adpulse.llm.wordbpe import load, place
from adpulse.session import scratch_dir


#: Distinct words after which a block ends.
BLOCK_WORDS = 400_000


def _squeeze(data: bytes) -> bytes:
    """`data` compressed, behind its length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unsqueeze(data: bytes) -> bytes:
    return pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def _pack(values: np.ndarray) -> bytes:
    """32-bit integers, compressed byte by byte: all lowest bytes first, then the next ones."""
    return _squeeze(np.ascontiguousarray(values, dtype="<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(_unsqueeze(data), dtype=np.uint8).reshape(4, -1).T).view("<u4")[:, 0]


def _join_pieces(pieces: pa.Array, ids: np.ndarray, limits: np.ndarray) -> pa.Array:
    """The texts of ids: text i joins the pieces of ids[limits[i]:limits[i + 1]] by spaces."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pieces.take(pa.array(ids))), " ")


def encode_texts(docs: DataFrame, definition: str, parts: int = 512, decoded: bool = False) -> DataFrame:
    """doc_id and ids (binary, little-endian unsigned 32-bit integers) of every row of `docs` (doc_id, text).

    `definition` is the text of the tokenizer's JSON file.  Null and empty
    texts have no ids; repeated rows stay; other columns are left out.  A task
    holds the distinct words of one of `parts` parts at a time.  With `decoded`
    comes the column text: what `decode_texts` makes of the ids, without moving
    them to another task or process.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = spark.sparkContext.broadcast(definition)  # a file of a few MB

    @releasing
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a block by `part`: its words from 0 on, then where each word comes among them, then its texts."""
        tokenizer = load(shared.value)
        slices = (b.slice(at, 1_000) for b in batches for at in range(0, b.num_rows, 1_000))
        batch = next(slices, None)
        while batch is not None:
            block, known, turn = uuid.uuid4().hex, {}, parts
            words, hashes, number = [], np.empty(0, np.int32), np.empty(0, np.int32)
            while batch is not None and len(words) < BLOCK_WORDS:
                texts = tokenizer.cut((v.as_py() for v in batch["text"]), known=known)
                new = list(islice(known, len(words), None))
                own = np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) % parts for w in new), dtype=np.int32, count=len(new))
                # Frequent words get small numbers, and equally frequent ones are in the order of their parts: both compress well.
                order = np.lexsort((own, -np.bincount(texts.codes, minlength=len(known))[len(words):]))
                place_of = np.empty(len(new), dtype=np.int32)
                place_of[order] = np.arange(len(words), len(known))
                number, hashes = np.append(number, place_of), np.append(hashes, own[order])
                words += [new[i] for i in order.tolist()]
                turn += 1
                yield _row(block, turn, _pack(number[texts.codes]), batch["doc_id"], np.diff(texts.offsets))
                batch = next(slices, None)
            order = np.argsort(hashes, kind="stable")
            rank = np.empty(len(order), dtype=np.int32)
            rank[order] = np.arange(len(order))
            yield _row(block, parts, _pack(np.diff(rank, prepend=np.int32(0))))
            limits = np.searchsorted(hashes[order], np.arange(parts + 1))
            for part in np.flatnonzero(np.diff(limits)):
                # No word holds a line break.
                own = "\n".join(words[i] for i in order[limits[part]:limits[part + 1]].tolist())
                yield _row(block, int(part), _squeeze(own.encode("utf-8", "surrogatepass")))

    def _row(block, part, data, doc_ids=None, n=None) -> pa.RecordBatch:
        ids = pa.array([None if doc_ids is None else doc_ids.to_pylist()], pa.list_(doc_type))
        return pa.record_batch([pa.array([block]), pa.array([part], pa.int32()), ids, pa.array([n], pa.list_(pa.int32())), pa.array([data], pa.binary())],
                               ["block", "part", "doc_ids", "n", "data"])

    from pyspark.sql.pandas.types import to_arrow_type

    doc_type = to_arrow_type(docs.schema["doc_id"].dataType)
    path = scratch_dir(spark, "word-blocks")
    docs.select("doc_id", "text").mapInArrow(
        cut, f"block string, part int, doc_ids array<{kind}>, n array<int>, data binary").write.parquet(path)
    staged = spark.read.parquet(path)

    @releasing
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, now, table = load(shared.value), None, {}
        for batch in batches:
            ids_of_rows, lengths_of_rows = [], []
            for part, words in zip(batch["part"].to_pylist(), batch["data"].to_pylist()):
                words = _unsqueeze(words).decode("utf-8", "surrogatepass").split("\n")
                if part != now:
                    now, table = part, {}
                for word in words:
                    if word not in table:
                        table[word] = tokenizer.encode_word(word)
                ids = [table[word] for word in words]
                ids_of_rows.append(_pack(np.frombuffer(b"".join(ids), dtype=np.uint32)))
                lengths_of_rows.append(_pack(np.fromiter(map(len, ids), dtype=np.uint32, count=len(ids))))
            yield pa.record_batch([batch["block"], batch["part"], pa.array(ids_of_rows, pa.binary()), pa.array(lengths_of_rows, pa.binary())],
                                  ["block", "part", "data", "lengths"])

    table = (
        staged.where(F.col("part") < parts).select("part", "block", "data").repartition("part").sortWithinPartitions("part")
        .mapInArrow(encode, "block string, part int, data binary, lengths binary")
    )

    @releasing
    def put_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The texts of one block, a few at a time."""
        rows = sorted((r for b in batches for r in zip(*(b[c].to_pylist() for c in ("part", "data", "lengths", "doc_ids", "n")))), key=itemgetter(0))
        first = bisect_left(rows, parts, key=itemgetter(0))
        flat, lengths = (np.concatenate([np.empty(0, np.uint32), *(_unpack(r[c]) for r in rows[:first])]) for c in (1, 2))
        lengths = lengths.astype(np.int64) // 4
        places = np.cumsum(_unpack(rows[first][1]), dtype=np.uint32)
        pieces = load(shared.value).pieces() if decoded else None
        for _, packed, _, owners, n in rows[first + 1:]:
            codes, limits = places[_unpack(packed)], np.append(0, np.cumsum(n, dtype=np.int64))
            for at in range(0, len(n), 200):
                part = limits[at:at + 201]
                own, ends = place(flat, lengths, codes[part[0]:part[-1]], part - part[0])
                ids = pa.Array.from_buffers(pa.binary(), len(part) - 1, [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(own)])
                text = [_join_pieces(pieces, own, ends)] if decoded else []
                yield pa.record_batch([pa.array(owners[at:at + 200], doc_type), ids, *text], schema)

    schema = pa.schema([("doc_id", doc_type), ("ids", pa.binary())] + [("text", pa.string())] * decoded)
    blocks = staged.where(F.col("part") >= parts).unionByName(table, allowMissingColumns=True)
    return blocks.groupBy("block").applyInArrow(put_back, f"doc_id {kind}, ids binary" + ", text string" * decoded)


def decode_texts(encoded: DataFrame, definition: str) -> DataFrame:
    """The rows of `encoded` (doc_id, ids) with the text of their ids, the pieces joined by spaces.

    The ids of each batch are joined with the table of pieces, which is as
    large as the vocabulary and so goes to every task.  Without ids the text is
    empty.
    """
    kind = encoded.schema["doc_id"].dataType.simpleString()
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(shared.value).pieces()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                values = [v or b"" for v in part["ids"].to_pylist()]
                limits = np.append(0, np.cumsum([len(v) // 4 for v in values]))
                texts = _join_pieces(pieces, np.frombuffer(b"".join(values), dtype=np.uint32), limits)
                yield pa.record_batch([part["doc_id"], part["ids"], texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids binary, text string")
