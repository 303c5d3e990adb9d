"""Toxicity scores by non-negative positive-unlabelled learning.

Confirmed toxic examples are few and nobody confirms clean ones, so the
classifiers learn from toxic examples plus unlabelled text.  The unlabelled
text holds toxic texts too; the risk estimator corrects for them with the
class prior, the share of toxic texts (Kiryo et al., 2017).

A text is described by the five-byte pieces of its words, word borders
included, so a toxic stem counts whatever its ending.  Fitting reads a bounded
sample (`max_toxic`, `max_unlabelled`); scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adpulse.llm.textbytes import MIX, blocks, grams, letters
from adpulse.session import scratch_dir

GRAM_BYTES = 5
_TABLE_BITS = 20


@dataclass
class ToxicityModel:
    """Averaged linear classifiers over the presence of `pieces` (sorted integers) in a text."""

    pieces: np.ndarray
    weights: np.ndarray  # classifiers x pieces
    biases: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 of texts given as rows of 0 and 1 per piece."""
        return _sigmoid(present.astype(np.float32) @ self.weights.T + self.biases).mean(axis=1)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


class _Finder:
    """Finds which of a sorted list of pieces occur in texts."""

    def __init__(self, pieces: np.ndarray):
        self.pieces = pieces
        self.table = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.table[self._slots(pieces)] = True

    @staticmethod
    def _slots(values: np.ndarray) -> np.ndarray:
        return (values * MIX) >> np.uint64(64 - _TABLE_BITS)

    def pairs(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (row, piece number) pairs of a column of texts."""
        found = [np.empty(0, dtype=np.int64)]
        n = len(self.pieces)
        for block in blocks(column, cut=True) if n else ():
            seen = grams(letters(block.data), GRAM_BYTES)
            at = np.flatnonzero(self.table[self._slots(seen)])
            hits = seen[at]
            number = np.minimum(np.searchsorted(self.pieces, hits), n - 1)
            real = self.pieces[number] == hits
            rows = block.rows[np.minimum(np.searchsorted(block.ends, at[real], side="right"), len(block.rows) - 1)]
            found.append(np.unique(rows * n + number[real]))
        both = np.unique(np.concatenate(found))
        return both // max(n, 1), both % max(n, 1)


def fit_toxicity(docs: DataFrame, toxic_ids: DataFrame, prior: float, max_toxic: int = 10_000,
                 max_unlabelled: int = 20_000, n_pieces: int = 1_000, n_classifiers: int = 3) -> ToxicityModel:
    """Fit from the texts of `docs` (doc_id, text) whose ids `toxic_ids` (doc_id) confirms, and unlabelled others.

    `prior` is the share of toxic texts among all.  At most `max_toxic`
    confirmed ids are used and about `max_unlabelled` other texts, both picked
    by a hash of the id, so only a bounded sample reaches the driver, as one
    bit per piece and text.  Without confirmed examples every score is 0.
    """
    spark = docs.sparkSession
    order = F.xxhash64("doc_id")
    toxic = toxic_ids.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(order, "doc_id").limit(max_toxic)
    share = max_unlabelled / max(1, docs.count())
    # At most max_toxic ids are sent to every task.
    marked = docs.select("doc_id", "text").join(F.broadcast(toxic.withColumn("toxic", F.lit(True))), "doc_id", "left")
    path = scratch_dir(spark, "toxicity-sample")
    picked = F.pmod(F.xxhash64("doc_id", F.lit("unlabelled")), F.lit(1_000_000)) < int(share * 1_000_000) + 1
    # The unlabelled sample is drawn from all texts, so confirmed ones can be in it as well.
    marked.select(F.coalesce("toxic", F.lit(False)).alias("toxic"), F.coalesce(picked, F.lit(False)).alias("unlabelled"), "text").where("toxic OR unlabelled").write.parquet(path)
    sample = spark.read.parquet(path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = [batch[c].to_numpy(zero_copy_only=False) for c in ("toxic", "unlabelled")]
            kinds: tuple[list, list] = ([], [])
            for block in blocks(batch["text"]):
                seen = grams(letters(block.data), GRAM_BYTES)
                for row, start, end in zip(block.rows, block.starts, block.ends):
                    own = np.unique(seen[start - 1:end])
                    for kind, flag in zip(kinds, flags):
                        if flag[row]:
                            kind.append(own)
            for i, lists in enumerate(kinds):
                if lists:
                    piece, n = np.unique(np.concatenate(lists), return_counts=True)
                    yield pa.record_batch([piece.astype(np.int64), n * (1 - i), n * i], ["piece", "in_toxic", "in_other"])

    totals = sample.agg(F.count_if("toxic").alias("toxic"), F.count_if("unlabelled").alias("unlabelled")).first()
    n_toxic, n_other = totals.toxic, max(1, totals.unlabelled)
    if not n_toxic:
        return ToxicityModel(np.empty(0, np.uint64), np.zeros((1, 0), np.float32), np.array([-60.0], np.float32))
    p, u = F.col("in_toxic") / n_toxic, F.col("in_other") / n_other
    telling = (
        sample.mapInArrow(count, "piece long, in_toxic long, in_other long")
        .groupBy("piece").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_other").alias("in_other"))
        .where((F.col("in_toxic") >= 3) & (p > 1.5 * u))
        .orderBy(((p - u) / F.sqrt(u + 0.01)).desc(), "piece").limit(n_pieces)
    )
    pieces = np.sort(np.array([r.piece for r in telling.select("piece").collect()], dtype=np.uint64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _Finder(pieces)
        for batch in batches:
            bits = np.zeros((batch.num_rows, len(pieces)), dtype=bool)
            bits[finder.pairs(batch["text"])] = True
            yield pa.record_batch([batch["toxic"], batch["unlabelled"], pa.array([x.tobytes() for x in np.packbits(bits, axis=1)], pa.binary())], ["toxic", "unlabelled", "bits"])

    rows = sample.mapInArrow(describe, "toxic boolean, unlabelled boolean, bits binary").collect()
    known = _unpack([r.bits for r in rows if r.toxic], len(pieces))
    other = _unpack([r.bits for r in rows if r.unlabelled], len(pieces))
    fits = [_fit_one(known, other, prior, seed) for seed in range(n_classifiers)]
    return ToxicityModel(pieces, np.stack([w for w, _ in fits]), np.array([b for _, b in fits], dtype=np.float32))


def _unpack(rows: list[bytes], n: int) -> np.ndarray:
    rows = sorted(rows)  # the order in which tasks end does not matter
    packed = np.frombuffer(b"".join(rows), dtype=np.uint8).reshape(len(rows), (n + 7) // 8)
    return np.unpackbits(packed, axis=1)[:, :n]


def _fit_one(known: np.ndarray, other: np.ndarray, prior: float, seed: int, steps: int = 600, batch: int = 512,
             rate: float = 0.02, decay: float = 1e-4, tolerance: float = 0.5) -> tuple[np.ndarray, float]:
    """One linear classifier that minimises the non-negative risk with the sigmoid loss, by Adam.

    The risk of the clean class is estimated as that of all texts less that of
    toxic ones.  On a batch it may fall below zero by chance, so a fit counts as
    overfitted only beyond `tolerance` times the prior.
    """
    rng = np.random.default_rng(seed)
    usual = other.mean(axis=0, dtype=np.float32) if len(other) else np.zeros(known.shape[1], np.float32)
    n = known.shape[1]
    theta, m, v = np.zeros((3, n + 1), dtype=np.float32)
    theta[-1] = -0.5
    for step in range(1, steps + 1):
        xp = known[rng.integers(0, len(known), batch)] - usual
        xu = other[rng.integers(0, len(other), 2 * batch)] - usual if len(other) else xp[:0]
        sp, su = _sigmoid(xp @ theta[:-1] + theta[-1]), _sigmoid(xu @ theta[:-1] + theta[-1])
        slope_p, slope_u = sp * (1 - sp), su * (1 - su)
        # The loss of calling a text clean is 1 minus its score, of calling it toxic its score.
        negative_risk = (su.mean() if len(su) else 0.0) - prior * sp.mean()
        gp, gu, sign = -prior * slope_p / len(xp), slope_u / max(1, len(xu)), 1
        if negative_risk >= -tolerance * prior:
            gp = 2 * gp
        else:  # overfitted: step back from the negative part alone
            sign = -1
        grad = sign * np.append(gp @ xp + gu @ xu, gp.sum() + gu.sum())
        grad[:-1] += decay * theta[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        theta -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1] - theta[:-1] @ usual)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row of `docs` (doc_id, text); null and empty texts score as texts without words.

    Other columns are left out; repeated rows are scored alike.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # n_pieces weights per classifier

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        finder = _Finder(model.pieces)
        for batch in batches:
            rows, pieces = finder.pairs(batch["text"])
            z = np.stack([np.bincount(rows, w[pieces], minlength=batch.num_rows) + b for w, b in zip(model.weights, model.biases)])
            yield pa.record_batch([batch["doc_id"], _sigmoid(z).mean(axis=0)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
