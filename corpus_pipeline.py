"""From raw documents to token ids: languages, repeated lines, near duplicates, source mix, encoding.

    run(spark, tables_dir)

applies the stages to the documents of a tables folder.  Each stage writes its
result to the shared scratch folder, where the next one reads it, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from adpulse.llm.curriculum import mixed_documents
from adpulse.llm.language import UNDETERMINED, fit_language, identify_language
from adpulse.llm.line_edits import drop_repeated_lines
from adpulse.llm.links import stored
from adpulse.llm.minmax_dedup import drop_near_duplicates
from adpulse.llm.word_table import encode_texts
from adpulse.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.3


def _measured(docs: DataFrame) -> DataFrame:
    """`docs` with n_chars as its texts now are."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; a missing lang is filled in."""
    found = identify_language(docs, fit_language(docs), keep=docs.columns)
    sure = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return sure.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_first_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that an earlier document or line already has."""
    return _measured(drop_repeated_lines(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in training order, as often as their source's target asks for."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, a digest of the text they decode to and its position in training, with the tokenizer in the folder that TOKENIZER_DIR names.

    Encoding deals documents out anew, so the position travels with the id.
    """
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    encoded = encode_texts(docs.select(F.struct("doc_id", "position").alias("doc_id"), "text"), definition, decoded=True)
    return encoded.select("doc_id.doc_id", "doc_id.position", "ids", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", keep_first_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("source mix", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
