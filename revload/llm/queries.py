"""The text operators applied to the tables of a folder with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revload.llm import (decontamination, licenses, mixing, near_duplicates, neighbours, pages, passages, quality, resampling,
                         sharding, vector_codes, wordpiece)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in a uniform random order over 16 shards whose row counts differ by one at most."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return sharding.shuffle_into_shards(docs, shards=16, at_rest=True).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


#: Share of the mix by length of the documents and, within it, by language.
FORM_WEIGHTS = {"short": 0.6, "long": 0.4}
#: Documents in any other language, or in none that is known, share the weight of "other".
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15, "other": 0.02}


def mixture_tree() -> dict:
    """Form (long from 1,000 words on), language, then sources by flattened size."""
    form = F.when(mixing.word_count(F.col("text")) >= 1000, "long").otherwise("short")
    language = F.when(F.col("lang").isin(*LANGUAGE_WEIGHTS), F.col("lang")).otherwise("other")
    return {"form": (form, FORM_WEIGHTS), "language": (language, LANGUAGE_WEIGHTS), "origin": (F.col("source"), None)}


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix: a row for each document and epoch, as many words in all as the corpus has."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mixing.mix_to_weights(docs, mixture_tree()).select(
        "doc_id", "form", "language", "origin", "tokens", "epoch")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document repeats ten-word passages of benchmark items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of each document for the vocabulary file in the folder ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    vocabulary = wordpiece.sentencepiece_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return wordpiece.count_tokens(docs, vocabulary)


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return quality.judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, and the one of each class to keep."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates.near_duplicates(docs).select("doc_id", "class_id", "kept")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents state, with the place of the notice."""
    return licenses.find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_text(spark.read.parquet(f"{folder}/pages.parquet"), pages.train(spark))


def find_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share, and which copies to remove."""
    return passages.shared_passages(spark.read.parquet(f"{folder}/documents.parquet"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one by inner product."""
    return neighbours.nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), every=20, k=20)


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """An eight-byte code for every vector, and how far it is from the vector."""
    return vector_codes.compress(spark.read.parquet(f"{folder}/embeddings.parquet")).drop("label")


def draw_benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words and word pairs resemble benchmark texts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return resampling.resample(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).drop("n_words")
