"""Corpus jobs over a tables folder: each function takes (spark, tables_dir) and returns its whole result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from adpulse.llm import curriculum, embedding_dedup, infill, language, line_edits, line_quality, minmax_dedup, order_minhash, token_files, toxicity, warc, word_table
from adpulse.session import scratch_dir
from adpulse.sources.tables import read_table


def _fold(n: int) -> Column:
    """The fold of a document, 0 to n - 1, by its id; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % n


def _tokenizer(folder: str | None) -> str:
    """The definition of the tokenizer of lower-case words in a folder of tokenizer files."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the confirmed toxic ones in four of five folds."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where((_fold(5) != 0) & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg("toxic").alias("share")).first().share or 0.0
    model = toxicity.fit_toxicity(docs.where(_fold(5) != 0), labels.where("toxic = 1"), prior)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the texts and languages of two of three folds."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit_language(docs.where(_fold(3) != 1))
    found = language.identify_language(docs, model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def encoded_and_decoded(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    definition = _tokenizer(tokenizer_dir)
    return word_table.encode_texts(read_table(spark, tables_dir, "documents"), definition, decoded=True).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def token_file_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, end_id: int = 1) -> DataFrame:
    """Writes every document's token ids to compressed files and returns what they hold, by document."""
    path = scratch_dir(spark, "token-files")
    docs = read_table(spark, tables_dir, "documents")
    # The vocabulary has fewer than 65,536 ids.
    token_files.write_token_files(token_files.tokenize(docs, _tokenizer(tokenizer_dir), end_id, id_bytes=2), path, id_bytes=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles, and which one of each stays."""
    return minmax_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), width=2)


def spliced_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the fingerprint of every document follows an edit of its last third."""
    return order_minhash.splice_with_next(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every web page, repeated payloads only once, and returns what the archives hold."""
    path = scratch_dir(spark, "warc")
    pages = read_table(spark, tables_dir, "pages")
    warc.write_warc(pages, path)
    kind = pages.schema["page_id"].dataType
    page = lambda c: F.nullif(F.regexp_extract(c, "^<urn:page:(.*)>$", 1), F.lit("")).cast(kind)
    return warc.read_warc(spark, path).where("reason IS NULL").select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.when(F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line measures of every document, and whether it stays after line cleaning."""
    return line_quality.clean_lines(read_table(spark, tables_dir, "documents")).drop("clean_text")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the training mix takes, in training order."""
    plan = curriculum.mix(read_table(spark, tables_dir, "documents"))
    position = F.get("copies", F.lit(0))
    return plan.select("doc_id", "size", "source_size", "target", "taken", position.alias("position")).orderBy(F.asc_nulls_last("position"), "doc_id")


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the documents with the first line of its group: equal ones, and longer ones up to two edits apart."""
    return line_edits.repeated_lines(read_table(spark, tables_dir, "documents")).drop("row_key")


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-middle example, and digests of the example and of the text restored from it."""
    made = infill.fill_in_middle(read_table(spark, tables_dir, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                       digest(infill.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95, and which one of each stays."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
