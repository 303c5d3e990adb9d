"""Byte-pair encoding of texts word by word, for tokenizers that lower-case and mark word ends.

Such a tokenizer cuts a text into words first and never merges across them, so
the ids of a text are the ids of its words.  `Words` cuts whole columns at
once with numpy; texts beyond Latin-1 or with special tokens go through the
tokenizer's own steps.  The words of a text, encoded one by one, give exactly
what the tokenizers library gives for the whole text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from adpulse.llm.textbytes import scramble

_SPACE, _LETTER, _DIGIT, _OTHER = range(4)
_CLASSES = np.array([
    _SPACE if c in b"\t\n\v\f\r \x85\xa0" else
    _LETTER if chr(c).isalpha() else
    _DIGIT if chr(c).isnumeric() else _OTHER for c in range(256)], dtype=np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_CACHED_WORDS = 400_000


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


@dataclass
class CutTexts:
    """The words of a column of texts: text i has the distinct words numbered codes[offsets[i]:offsets[i + 1]]."""

    distinct: list[str]
    codes: np.ndarray
    offsets: np.ndarray


class WordTokenizer:
    """A tokenizer given as the text of its JSON file."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else re.compile("(?!)")
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._as_bytes = byte_level.pre_tokenize_str
        self._latin = str.maketrans({chr(c): self._as_bytes(chr(c))[0][0] for c in range(256)})
        self._known: dict[str, bytes] = {}

    def pieces(self) -> pa.Array:
        """The text of every id, by id."""
        return pa.array([self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size(with_added_tokens=True))], pa.string())

    def encode_word(self, word: str) -> bytes:
        """The ids of a word, as unsigned 32-bit integers."""
        if word in self.special:
            return np.uint32(self.special[word]).tobytes()
        mapped = word.translate(self._latin) if max(word) < "Ā" else self._as_bytes(word)[0][0]
        return array("I", [t.id for t in self.tokenizer.model.tokenize(mapped)]).tobytes()

    def _words_of(self, text: str) -> list[str]:
        """The words of any text, by the tokenizer's own steps."""
        out = []
        for i, part in enumerate(self._special.split(text)):
            if i % 2:
                out.append(part)
            elif part:
                plain = self.tokenizer.normalizer.normalize_str(part)
                out += [plain[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)]
        return out

    def cut(self, texts: Iterable[str | None], block_chars: int = 1 << 18, known: dict[str, int] | None = None) -> CutTexts:
        """The words of `texts`, null as empty.  Each text is let go once its block is cut; each byte of a block takes some 70 more meanwhile.

        `known` has the numbers of words of earlier texts and gets those of new words.
        """
        numbers = {} if known is None else known
        codes: list[np.ndarray] = []
        counts = array("q")
        plain: list[bytes] = []
        rows: list[int] = []
        held = 0

        def number(words: list[str]) -> np.ndarray:
            out = np.empty(len(words), dtype=np.int32)
            for i, word in enumerate(words):
                at = numbers.get(word)
                if at is None:
                    at = numbers[word] = len(numbers)
                out[i] = at
            return out

        def flush() -> None:
            nonlocal held
            if plain:
                words, own, n = _cut_latin(plain)
                codes.append(number(words)[own])
                for row, own in zip(rows, n.tolist()):
                    counts[row] = own
                plain.clear()
                rows.clear()
                held = 0

        for row, text in enumerate(texts):
            counts.append(0)
            if not text:
                continue
            try:
                data = text.lower().encode("latin-1")
                simple = "<|" not in text or not self._special.search(text)
            except UnicodeEncodeError:
                simple = False
            if simple:
                plain.append(data)
                rows.append(row)
                held += len(data)
                if held >= block_chars:
                    flush()
            else:
                flush()
                own = number(self._words_of(text))
                codes.append(own)
                counts[row] = len(own)
        flush()
        return CutTexts(list(numbers), np.concatenate([np.empty(0, np.int32), *codes]), np.append(0, np.cumsum(counts)))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin (one more offset at the end)."""
        cut = self.cut(texts)
        if len(self._known) > _CACHED_WORDS:
            self._known.clear()
        known = self._known
        ids = []
        for word in cut.distinct:
            own = known.get(word)
            if own is None:
                own = known[word] = self.encode_word(word)
            ids.append(own)
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        return place(np.frombuffer(b"".join(ids), dtype=np.uint32), lengths, cut.codes, cut.offsets)


def place(flat: np.ndarray, lengths: np.ndarray, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Puts the ids of distinct words where `codes` names them; gives all ids and each text's first position.

    `flat` holds the ids of the distinct words in a row, `lengths` how many each has.
    """
    n = lengths[codes]
    ends = np.append(0, np.cumsum(n))
    first = (np.cumsum(lengths) - lengths)[codes]
    at = np.repeat(first - ends[:-1], n) + np.arange(ends[-1])
    return flat[at], ends[offsets]


def _cut_latin(texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words of lower-case Latin-1 texts, the number of each word in order, and the words per text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n\n\n\n", dtype=np.uint8)
    kind = _CLASSES[data]
    start = np.empty(len(data), dtype=bool)
    start[0] = True
    np.not_equal(kind[1:], kind[:-1], out=start[1:])
    start |= kind == _DIGIT
    # 's 't 'm 'd 're 've 'll are words of their own where a word begins with the apostrophe.
    quote = np.flatnonzero((data == ord("'")) & start)
    if len(quote):
        a, b = data[quote + 1], data[quote + 2]
        one = np.isin(a, np.frombuffer(b"stmd", np.uint8))
        two = ((a == ord("r")) | (a == ord("v"))) & (b == ord("e")) | (a == ord("l")) & (b == ord("l"))
        quote, length = quote[one | two], np.where(one, 2, 3)[one | two]
        start[quote + 1] = False
        after = quote + length
        start[after] |= kind[after] == _LETTER
    borders = np.flatnonzero(start)
    word = np.flatnonzero(kind[borders[:-1]] != _SPACE)
    begin, end = borders[word], borders[word + 1]
    power, inverse = _power(len(data))
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power)
    before = np.where(begin > 0, sums[begin - 1], np.uint64(0))
    keys = scramble((sums[end - 1] - before) * inverse[begin] + (end - begin).astype(np.uint64))
    _, first, own = np.unique(keys, return_index=True, return_inverse=True)
    joined = data.tobytes().decode("latin-1")
    words = [joined[a:b] for a, b in zip(begin[first].tolist(), end[first].tolist())]
    limits = np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1)
    return words, own, np.diff(np.searchsorted(begin, limits), prepend=0)


_loaded: dict[int, WordTokenizer] = {}


def load(definition: str) -> WordTokenizer:
    """The tokenizer of a definition, made once per worker process."""
    key = hash(definition)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = WordTokenizer(definition)
    return _loaded[key]
