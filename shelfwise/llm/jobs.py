"""Entry points: each applies one text operator to a whole table of a folder.

Every job takes (spark, folder) and reads ``<folder>/<table>.parquet``. Jobs
that encode text take the folder of tokenizer files from TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (alignment, embedding_dedup, exact_dedup, html_text, language, mixing, packing, periodic,
                           simhash, substring_dedup, suffix_dedup, token_files, toxicity)
from shelfwise.llm.shared import one_space
from shelfwise.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A stable fold of every document, from the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, without site templates."""
    return html_text.extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the
    fold with remainder 2 is held out to measure accuracy."""
    docs, held_out = _table(spark, folder, "documents"), _fold(4) == 2
    profiles = language.language_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify_language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, reach=2)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with the same label and a cosine of 0.98 or more."""
    return embedding_dedup.near_vectors(_table(spark, folder, "embeddings"), threshold=0.98)


def _pieces(docs: DataFrame) -> DataFrame:
    return packing.token_pieces(docs, _tokenizer("byte_bpe_50k.json"), capacity=1024, end_id=0)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Training sequences of 1024 tokens: every piece of every document with its
    token ids, its sequence and its offset there."""
    return packing.pack(_pieces(docs), capacity=1024, nth="nth")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in a training sequence. Only a
    checksum of each piece's ids travels on; the piece says where its ids are."""
    pieces = _pieces(_table(spark, folder, "documents"))
    marked = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "nth")
    return packing.pack(marked, capacity=1024, nth="nth")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    return mixing.mix_sources(_table(spark, folder, "documents"))[1]


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels of four fifths of them."""
    docs, held_out = _table(spark, folder, "documents"), _fold(5) == 0
    model = toxicity.learn_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because 20 in a row repeat earlier text."""
    kept = substring_dedup.remove_repeats(_table(spark, folder, "documents"), width=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates: which row of each group of equal texts stays."""
    docs = _table(spark, folder, "documents").withColumn("text_sha256", F.sha2(one_space(F.col("text")), 256))
    return exact_dedup.duplicate_groups(docs, carry=["text_sha256"])


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files with a key index and read them back."""
    docs = _table(spark, folder, "documents")
    shards = token_files.write_token_files(docs, _tokenizer("word_bpe_49k.json"), run_folder(spark, "token-files"), end_id=1)
    return token_files.read_token_files(shards, docs.schema["doc_id"].dataType.simpleString())


def copied_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document because 50 in a row also start in an earlier one."""
    kept = suffix_dedup.remove_copied_bytes(_table(spark, folder, "documents"), width=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def periodic_passages(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: how many, the strongest one, and
    checksums of all runs and of the text without the repetitions."""
    found = periodic.collapse_runs(docs, least=24, times=3)
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    aligned = alignment.align_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"),
                                     _tokenizer("piece_bpe_32k.model"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
