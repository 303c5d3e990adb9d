"""Corpus operators against brute-force versions on small tables with odd rows. All texts are made up."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from adpulse.llm import curriculum, language, line_edits, line_quality, minmax_dedup, order_minhash, token_files, toxicity, warc, word_table, wordbpe

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, label string"
WORDS = "the of and ring stone river cloud light under over paper green house seven table winter".split()


def _prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base = _prose(rng, 90).split()
    texts = [None, "", " \n\t", "word", "Zwei Wörter", "日本語 の 文", "a " * 4_000, "<|endoftext|> it's ''s 12½"]
    texts += ["\n".join(_prose(rng, rng.randint(8, 40)) for _ in range(rng.randint(1, 4))) for _ in range(40)]
    for _ in range(25):
        copy = list(base)
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(len(copy))] = rng.choice("abcdefgh") * 3
        texts.append(" ".join(copy))
    texts += texts[10:14]
    return [(i, t, "en" if i % 7 else None, None if i % 11 == 0 else f"s{i % 4}", 0, 0.0, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in _words(text)]
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    found = minmax_dedup.near_duplicates(docs, width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_sketching_documents_takes_little_memory():
    rng = random.Random(11)
    batch = pa.record_batch([pa.array(range(1_000)), pa.array([_prose(rng, 400) for _ in range(1_000)])], ["doc_id", "text"])
    for sketch in (minmax_dedup._describe(5), minmax_dedup._gather(5)):
        tracemalloc.start()
        assert sum(out.num_rows for out in sketch(iter([batch]))) == 1_000
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 32 << 20


def test_cutting_texts_takes_little_memory(definition):
    rng = random.Random(12)
    texts, tokenizer = [_prose(rng, 400) for _ in range(1_000)], wordbpe.load(definition)
    tracemalloc.start()
    assert len(tokenizer.cut(texts).offsets) == 1_001
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32 << 20


def test_encoding_matches_the_library(docs, rows, definition):
    library = Tokenizer.from_str(definition)
    encoded = word_table.encode_texts(docs, definition, parts=8, decoded=True)
    decoded = word_table.decode_texts(encoded, definition).collect()
    assert len(decoded) == len(rows)
    assert {r.doc_id: r.text for r in encoded.collect()} == {r.doc_id: r.text for r in decoded}
    for r in decoded:
        ids = library.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.text == library.decode(ids, skip_special_tokens=False)


def test_thousands_of_texts_list_a_word_once(spark, definition, tmp_path, monkeypatch):
    monkeypatch.setattr(word_table, "scratch_dir", lambda *_: str(tmp_path / "blocks"))
    docs = spark.range(0, 6_000, 1, 1).selectExpr("id AS doc_id", "concat('stone river ', id % 50) AS text")
    encoded = word_table.encode_texts(docs, definition, parts=1)
    assert spark.read.parquet(str(tmp_path / "blocks")).where("part = 0").count() == 1
    library, found = Tokenizer.from_str(definition), {r.doc_id: r.ids for r in encoded.collect()}
    assert len(found) == 6_000
    for i in (0, 999, 1_000, 5_999):
        assert np.frombuffer(found[i], "<u4").tolist() == library.encode(f"stone river {i % 50}", add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, rows, definition, tmp_path):
    library = Tokenizer.from_str(definition)
    token_files.write_token_files(token_files.tokenize(docs, definition, end_id=1), str(tmp_path / "tokens"))
    found, start = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "tokens")).collect()}, 0
    for i, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[i].start, np.frombuffer(found[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_code_lengths_are_complete_and_limited():
    counts = np.array([2**i for i in range(30)] + [0])
    lengths = token_files.code_lengths(counts, max_bits=8)
    assert lengths[-1] == 0 and lengths.max() == 8 and (2.0 ** -lengths[:-1].astype(float)).sum() == 1


def test_line_measures_match_plain_python(docs, rows):
    for r in line_quality.clean_lines(docs).collect():
        text = rows[r.doc_id][1] or ""
        w, lines = _words(text), [x for x in text.split("\n") if _words(x)]
        windows = Counter(zip(w, w[1:], w[2:]))
        under = {j for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(under))


def test_bad_lines_go(spark):
    text = "A river ran under the old stone house.\nHome | News | Sport | About\nAll rights reserved."
    row = line_quality.clean_lines(spark.createDataFrame([(1, text)], "doc_id long, text string"), least_words=1).first()
    assert row.clean_text == "A river ran under the old stone house."


def test_edit_distance_matches_levenshtein(spark):
    rng = random.Random(2)
    pairs = []
    for _ in range(400):
        a = [rng.choice("abc") for _ in range(rng.randint(0, 20))]
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            b[rng.randint(0, len(b)):rng.randint(0, len(b))] = rng.choice("abc")
        pairs.append(("".join(a), "".join(b)))
    df = spark.createDataFrame(pairs, "a string, b string")
    assert df.where(line_edits.within_edits(F.col("a"), F.col("b"), 2) != (F.levenshtein("a", "b") <= 2)).count() == 0


def test_lines_with_small_edits_are_repeats(spark):
    line = "the river ran under the old stone house in winter and over the paper green table"
    texts = [line, line.replace("old", "odd"), f"new words here\n{line}", line[:-10] + "something else", None, ""]
    found = line_edits.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line_no): (r.first_doc_id, r.first_line_no, r.kept) for r in found} == {
        (0, 1): (0, 1, True), (1, 1): (0, 1, False), (2, 1): (2, 1, True), (2, 2): (0, 1, False), (3, 1): (3, 1, True)}


def test_short_lines_repeat_too(spark):
    # Made-up page footers.
    texts = ["All rights reserved.\n\nfirst", "All rights reserved.\n \n", "second\nAll rights reserved!", "Released under the MIT License.", "Released under the MIT Licence.\nx\nx",
             "Released under the MTI License."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.line_no): (r.first_doc_id, r.kept) for r in line_edits.repeated_lines(docs).collect()}
    assert found == {(0, 1): (0, True), (0, 3): (0, True), (1, 1): (0, False), (2, 1): (2, True), (2, 2): (2, True), (3, 1): (3, True),
                     (4, 1): (3, False), (4, 2): (4, True), (4, 3): (4, False), (5, 1): (5, True)}
    assert {r.doc_id: r.text for r in line_edits.drop_repeated_lines(docs).collect()} == {0: texts[0], 2: texts[2], 3: texts[3], 4: "x", 5: texts[5]}


def test_edited_lines_match_all_pairs(spark):
    rng = random.Random(3)
    lines = []
    for size in (20, 24, 25, 26, 48, 49, 50, 51, 52, 70):
        base = [rng.choice("abcdefghij é") for _ in range(size - 2)]
        for _ in range(12):
            copy = ["x", *base, "y"]
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randint(0, 1)] = rng.choice(["", "k", "l"])
            lines.append("".join(copy))
    distinct = sorted(set(lines))
    pairs = spark.createDataFrame([(a, b) for a in distinct for b in distinct if a != b], "a string, b string")
    shorter = F.least(F.char_length("a"), F.char_length("b"))
    near = pairs.where(F.levenshtein("a", "b") <= F.when(shorter >= 50, 2).when(shorter >= 25, 1).otherwise(0))
    # A group is named by its first line; a lost link between groups would leave one of them with another name.
    first = {x: lines.index(x) for x in distinct}
    links = [(r.a, r.b) for r in near.collect()]
    for _ in distinct:
        for a, b in links:
            first[a] = min(first[a], first[b])
    found = line_edits.repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.first_doc_id, r.kept) for r in found} == {i: (first[x], i == first[x]) for i, x in enumerate(lines)}
    assert len(found) == len(lines) and 20 < len(set(first.values())) < len(distinct)


def test_lines_two_edits_apart_share_a_key_and_list_none_twice(spark):
    rng = random.Random(4)
    lines = []
    for size in (50, 51, 52, 53, 75):
        for _ in range(60):
            base = [rng.choice("abc") for _ in range(size)]
            copy = list(base)
            for _ in range(2):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "k"])
            pair = len(lines) // 2
            lines += [("".join(base), pair, 0), ("".join(copy), pair, 1)]
    made = spark.createDataFrame(lines, "line string, pair long, side int").withColumn("id", F.col("pair") * 2 + F.col("side"))
    keys = {r.id: ({*r["index"]} - {None}, {*r.probes} - {None}) for r in line_edits._keys(made, 2, 50).groupBy("id").agg(
        F.flatten(F.collect_list("index")).alias("index"), F.flatten(F.collect_list("probes")).alias("probes")).collect()}
    assert all(not index & probes for index, probes in keys.values())
    for (a, pair, _), (b, _, _) in zip(lines[::2], lines[1::2]):
        if min(len(a), len(b)) >= 50:
            (index, probes), (other_index, other_probes) = keys[2 * pair], keys[2 * pair + 1]
            assert index & (other_index | other_probes) or probes & other_index, (a, b)


def test_fitting_languages_copies_no_features():
    x = np.random.default_rng(1).random((1_000, 4_096), dtype=np.float32)
    tracemalloc.start()
    language._svm(x, np.where(x[:, 0] > 0.5, 1, -1).astype(np.float32), steps=2)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < x.nbytes / 4


def test_packed_features_are_small_whole_and_sort_as_before():
    rng = np.random.default_rng(2)
    rows = [np.where(rng.random(4_096) < 0.1, rng.random(4_096) + 0.01, 0).astype(np.float16) for _ in range(50)]
    rows += [np.where(np.arange(4_096) < n, row, 0).astype(np.float16) for row in rows[:10] for n in (1_000, 3_000)]
    packed = [language._packed(row) for row in rows]
    for row, data in zip(rows, packed):
        slots, values = language._unpacked(data)
        again = np.zeros_like(row)
        again[slots] = values
        assert (again == row).all() and len(data) < row.nbytes / 3
    assert sorted(range(len(rows)), key=lambda i: packed[i]) == sorted(range(len(rows)), key=lambda i: rows[i].tobytes())


def test_mix_meets_its_targets(docs, rows):
    sizes, taken, targets, largest = Counter(), Counter(), {}, Counter()
    for r in curriculum.mix(docs).collect():
        source = rows[r.doc_id][3]
        assert r.size == len(_words(rows[r.doc_id][1])) and r.taken in (0, r.size, 2 * r.size)
        largest[source] = max(largest[source], r.size)
        sizes[source] += r.size
        taken[source] += r.taken
        targets[source] = r.target
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1e-6 * sum(sizes.values())
    assert all(abs(taken[s] - targets[s]) <= largest[s] / 2 and targets[s] <= 2 * sizes[s] + 1e-6 for s in sizes)


def test_mixed_documents_are_whole(docs, rows):
    found = curriculum.mixed_documents(docs).collect()
    assert found and all(r.text == rows[r.doc_id][1] for r in found)


def test_token_ids_keep_the_training_order(spark, docs, definition, tmp_path):
    path, size = str(tmp_path / "mixed"), "spark.sql.execution.arrow.maxRecordsPerBatch"
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(path)
    mixed = spark.read.parquet(path)
    before = spark.conf.get(size)
    spark.conf.set(size, 7)
    try:
        encoded = corpus_pipeline.encode(spark, mixed, "").collect()
    finally:
        spark.conf.set(size, before)
    order = [(r.position, r.doc_id) for r in curriculum.mixed_documents(docs).collect()]
    assert [p for p, _ in order] == sorted(p for p, _ in order) and len({p for p, _ in order}) > 20
    assert sorted((r.position, r.doc_id) for r in encoded) == sorted(order)
    ids = spark.createDataFrame([(r.doc_id, r.ids) for r in encoded], "doc_id long, ids binary")
    texts = {r.doc_id: r.text for r in word_table.decode_texts(ids, definition).collect()}
    assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in encoded)


def test_archives_round_trip_and_salvage(spark, tmp_path):
    pages = [(1, "http://a.example/", "<p>x</p>" * 30), (2, None, "<p>x</p>" * 30), (3, "http://b.example/ c", None), (4, "u", "short")]
    path = str(tmp_path / "warc")
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    found = {r.record_id: r for r in warc.read_warc(spark, path).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in found.items()} == {
        "<urn:page:1>": ("response", None, 240), "<urn:page:2>": ("revisit", "<urn:page:1>", 240),
        "<urn:page:3>": ("response", None, 0), "<urn:page:4>": ("response", None, 5)}
    for archive in (tmp_path / "warc").glob("part-*"):
        data = bytearray(archive.read_bytes())
        sound = [x for x in warc.salvage(bytes(data)) if x.reason is None]
        if len(sound) > 2:  # damage made for the test
            data[sound[1].offset + 30] ^= 255
            after = list(warc.salvage(bytes(data)))
            assert [x.offset for x in after if x.reason is None] == [x.offset for x in sound if x is not sound[1]]
            assert [(x.offset, x.length) for x in after if x.reason] == [(sound[1].offset, sound[1].length)]


def test_members_with_several_records_are_read_in_full():
    record = lambda block: b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
    # Made up for the test: the middle record of the member says that it is longer than it is.
    damaged = record(b"two").replace(b"Length: 3", b"Length: 9")
    whole, torn = gzip.compress(record(b"one") + record(b"two")), gzip.compress(record(b"one") + damaged + record(b"three"))
    found = list(warc.salvage(whole + torn))
    assert [x.block for x in found if not x.reason] == [b"one", b"two", b"one", b"three"]
    assert [(x.offset, x.length) for x in found if x.reason] == [(len(whole), len(torn))]
    assert [x.reason is None for x in warc.salvage(gzip.compress(b"no record"))] == [False]


def test_fingerprints_follow_edits(docs, rows):
    order = sorted(((i, t or "") for i, t, *_ in rows), reverse=True)
    found = {r.doc_id: r for r in order_minhash.splice_with_next(docs).collect()}
    for at, (i, text) in enumerate(order):
        following, n = order[(at + 1) % len(order)][1], len(text) // 3
        edited = text[:len(text) - n] + following[:n]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].fingerprint == found[min(j for j, t in order if t == text)].fingerprint
    long = _prose(random.Random(1), 300)
    prints = order_minhash.fingerprints([long, long[:-30] + "x" * 30, long[::-1]])
    near, far = order_minhash.likeness(prints[[0, 0]], prints[[1, 2]])
    assert near > 0.5 > far


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    kinds = {"en": "the and of with from this", "de": "der und mit von das nicht", "fr": "le et avec dans pour une", "es": "el y con para una los"}
    texts = [(i, " ".join(rng.choice(kinds[k].split()) for _ in range(30)), k) for i, k in enumerate(list(kinds) * 40)]
    docs = spark.createDataFrame([*texts, (900, None, "en"), (901, "12 !?", "en")], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify_language(docs, language.fit_language(docs.where("doc_id % 3 != 1"))).collect()}
    assert found[900] == found[901] == "und"
    assert sum(found[i] == k for i, _, k in texts if i % 3 == 1) >= 0.98 * len([i for i, *_ in texts if i % 3 == 1])


def test_toxic_stems_are_learned_from_positives_alone(spark):
    rng = random.Random(6)
    toxic = [rng.random() < 0.15 for _ in range(900)]
    texts = [(i, _prose(rng, 40) + (" grobbel" + rng.choice(["s", "ing", "ed"])) * bad) for i, bad in enumerate(toxic)]  # a made-up insult
    docs = spark.createDataFrame([*texts, (5_000, None)], "doc_id long, text string")
    known = docs.where(F.col("text").contains("grobbel") & (F.col("doc_id") < 600)).select("doc_id")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs.where("doc_id < 600"), known, 0.15)).collect()}
    assert scores[5_000] < 0.5
    assert sum((scores[i] >= 0.5) == toxic[i] for i in range(600, 900)) >= 290


def test_empty_tables(spark, definition, tmp_path):
    none = spark.createDataFrame([], COLUMNS)
    assert minmax_dedup.near_duplicates(none).count() == 0
    assert line_edits.repeated_lines(none).count() == 0
    assert line_quality.clean_lines(none).count() == 0
    assert curriculum.mix(none).count() == 0
    assert order_minhash.splice_with_next(none).count() == 0
    assert word_table.encode_texts(none, definition).count() == 0
    assert language.identify_language(none, language.fit_language(none)).count() == 0
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity(none, none, 0.1)).count() == 0
    token_files.write_token_files(token_files.tokenize(none, definition, end_id=1), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_texts_without_a_letter_have_no_language(spark):
    learned = [(i, *x) for i, x in enumerate([("the house and the river", "en"), ("das Haus und der Fluss", "de")] * 5)]
    known = spark.createDataFrame(learned, "doc_id long, text string, lang string")
    odd = ["12 — …", "€ 50", "。。", "😀", "", None]
    docs = spark.createDataFrame(list(enumerate([*odd, "é"])), "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify_language(docs, language.fit_language(known)).collect()}
    assert all(found[i] == language.UNDETERMINED for i in range(len(odd))) and found[len(odd)] != language.UNDETERMINED
