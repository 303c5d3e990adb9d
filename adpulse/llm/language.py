"""Language identification in two steps: the language family first, then the language within it.

One linear support vector machine per family tells it from all others.
Within the winning family, one machine per pair of languages votes, so
closely related languages are separated by features that tell just those two
apart.  Features are hashed three-byte pieces of the lower-cased words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from adpulse.llm.textbytes import MIX, blocks, grams, letters, releasing

UNDETERMINED = "und"
#: Families of ISO 639-1 languages; a language in none of them is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "semitic": "am ar he mt",
    "austronesian": "id jv ms tl",
    "dravidian": "kn ml ta te",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
}
_BITS = 12


def family_of(lang: str) -> str:
    return next((name for name, members in FAMILIES.items() if lang in members.split()), lang)


@dataclass
class LanguageModel:
    """Weight columns: one per family (if several), then one per pair of languages of a family."""

    languages: list[str]
    families: list[str]
    pairs: list[tuple[str, str]]
    weights: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each row's language in `languages`, and how sure both steps are together (0 to 1)."""
        margins = features @ self.weights
        n = len(self.families) if len(self.families) > 1 else 0
        family = margins[:, :n].argmax(axis=1) if n else np.zeros(len(features), dtype=np.int64)
        sure = 1 / (1 + np.exp(-6 * margins[:, :n].max(axis=1))) if n else np.ones(len(features))
        votes = np.zeros((len(features), len(self.languages)))
        for i, lang in enumerate(self.languages):
            votes[:, i] = np.where(family == self.families.index(family_of(lang)), 0.0, -np.inf)
        strength = np.zeros_like(votes)
        for j, (a, b) in enumerate(self.pairs):
            p = 1 / (1 + np.exp(-6 * margins[:, n + j]))
            for lang, q in ((a, p), (b, 1 - p)):
                i = self.languages.index(lang)
                votes[:, i] += (q > 0.5) + q / 1000  # the margin settles equal votes
                strength[:, i] += q
        best = votes.argmax(axis=1)
        rivals = np.array([sum(lang in pair for pair in self.pairs) for lang in self.languages])[best]
        within = np.where(rivals > 0, strength[np.arange(len(best)), best] / np.maximum(rivals, 1), 1.0)
        return best, np.clip(sure * within, 0, 1)


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of the square roots of piece counts, and whether each text has a letter at all."""
    counts = np.zeros((len(column), 1 << _BITS), dtype=np.float32)
    for block in blocks(column, cut=True):
        seen = grams(letters(block.data), 3)
        slots = ((seen * MIX) >> np.uint64(64 - _BITS)).astype(np.int64)
        slots[seen & np.uint64(0xFFFF) == 0x2020] = -1  # between words
        for row, start, end in zip(block.rows, block.starts, block.ends):
            own = slots[start - 1:end - 1]
            counts[row] += np.bincount(own[own >= 0], minlength=1 << _BITS)
    roots = np.sqrt(counts)
    norms = np.linalg.norm(roots, axis=1, keepdims=True)
    return roots / np.maximum(norms, 1e-9), norms[:, 0] > 0


def _packed(row: np.ndarray) -> bytes:
    """The slots and values of a row of half floats that aren't 0; packed rows sort as the bytes of whole ones do."""
    slots = np.flatnonzero(row)
    return np.stack([(0xFFFF - slots).astype(">u2").view("<u2"), row[slots].view("<u2")], axis=1).tobytes()


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.frombuffer(data, dtype="<u2").reshape(-1, 2)
    return 0xFFFF - np.ascontiguousarray(pairs[:, 0]).view(">u2").astype(np.int64), np.ascontiguousarray(pairs[:, 1]).view("<f2")


def _svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, steps: int = 150) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge, classes weighed alike), by accelerated descent."""
    c = np.where(y > 0, cost / max(1, (y > 0).sum()), cost / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    step = 1 / (0.01 + 4 * cost)
    for t in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        grad = 0.01 * ahead - 2 * (x.T @ (c * y * slack))  # without the brackets all of x is copied
        new = ahead - step * grad
        ahead = new + t / (t + 3) * (new - w)
        w = new
    return w


def fit_language(docs: DataFrame, max_texts: int = 6_000) -> LanguageModel:
    """Fit from `docs` (doc_id, text, lang); rows without text or lang are left out.

    About `max_texts` texts, the same number for each language and picked by a
    hash of the id, are used; they reach the driver as the counts of the pieces
    they have, of which there are at most 4,096.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [], [], np.zeros((1 << _BITS, 0), np.float32))
    each = max_texts / len(sizes)
    shares = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, int(1_000_000 * each / n) + 1)])
    sample = known.where(F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) < shares[F.col("lang")])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                x, some = _features(part["text"])
                rows = [_packed(r) if ok else None for r, ok in zip(x.astype(np.float16), some)]
                yield pa.record_batch([part["lang"], pa.array(rows, pa.binary())], ["lang", "x"])

    rows = sample.mapInArrow(releasing(describe), "lang string, x binary").where("x IS NOT NULL").toArrow()
    if not rows.num_rows:
        return LanguageModel([], [], [], np.zeros((1 << _BITS, 0), np.float32))
    # Sorted, so that rows that arrive in another order give the same model.
    order = pc.sort_indices(rows, [("lang", "ascending"), ("x", "ascending")]).to_numpy()
    langs = np.array(rows["lang"].to_pylist())[order]
    languages = sorted(set(langs.tolist()))
    x = np.zeros((rows.num_rows, 1 << _BITS), dtype=np.float32)
    for place, value in zip(np.argsort(order), rows["x"]):
        slots, values = _unpacked(value.as_buffer())
        x[place, slots] = values
    del rows
    kinds = np.array([family_of(lang) for lang in langs])
    families = sorted(set(kinds))
    pairs = [(a, b) for f in families for a, b in combinations([v for v in languages if family_of(v) == f], 2)]
    columns = [_svm(x, np.where(kinds == f, 1, -1).astype(np.float32)) for f in families] if len(families) > 1 else []
    for a, b in pairs:
        own = np.flatnonzero((langs == a) | (langs == b))
        if own[-1] - own[0] < len(own):
            own = slice(own[0], own[-1] + 1)  # neighbours need no copy
        columns.append(_svm(x[own], np.where(langs[own] == a, 1, -1).astype(np.float32)))
    return LanguageModel(languages, families, pairs, np.stack(columns, axis=1) if columns else np.zeros((x.shape[1], 0), np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` (doc_id if not given) of every row of `docs` with lang_pred and score.

    Null texts and texts without a letter get `und` and score 0, as does every
    text under a model without languages.  An own column named lang_pred or
    score is replaced.
    """
    keep = [c for c in (keep or ["doc_id"]) if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                x, some = _features(part["text"])
                some &= part["_lettered"].to_numpy(zero_copy_only=False) & (len(model.languages) > 0)
                best, score = model.predict(x) if model.languages else (np.zeros(len(x), np.int64), np.zeros(len(x)))
                yield pa.record_batch(
                    [*(part[c] for c in keep), pa.array(names[np.where(some, best, -1)], pa.string()), np.where(some, score, 0.0)],
                    [*keep, "lang_pred", "score"])

    # Features count every character beyond ASCII as a letter, so whether a text has one is asked here.
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_lettered")
    source = docs.select(*dict.fromkeys([*keep, "text"]), lettered)
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return source.mapInArrow(releasing(identify), f"{schema}, lang_pred string, score double")
