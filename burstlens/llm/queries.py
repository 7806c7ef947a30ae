"""Corpus jobs over a folder of landed tables (documents, benchmark, pages, embeddings)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.llm import decontamination, extraction, languages, licences, mixing, neardup, scoring, sharding, tokens, vectors, warc
from burstlens.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words a mix of the sources weighted 5, 2, 1 takes."""
    sizes = mixing.document_sizes(_table(spark, folder, "documents"))
    return mixing.mixed_sizes(sizes, mixing.source_plan(sizes))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its SimHash fingerprint and its group of near-duplicates."""
    found = neardup.near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words and items of the benchmark that it contains."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its language, learned from the labels of two thirds of the documents."""
    docs = _table(spark, folder, "documents")
    model = languages.train(docs.where(_fold(3) != 1))
    return languages.identify(docs, model).withColumn("held_out", _fold(3) == 1)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its log10 probability under a language model of six sevenths of the documents."""
    found = scoring.score(_table(spark, folder, "documents"), _fold(7) != 2)
    return found.withColumn("held_out", ~F.col("trained")).drop("trained")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, the text of its article."""
    found = extraction.main_text(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to compressed web archives and report every record read back."""
    pages = _table(spark, folder, "pages")
    records = pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    path = run_folder(spark, "page-archives")
    warc.write_archives(warc.mark_revisits(records), path)
    return warc.read_archives(spark, path, payloads=False).select(
        F.col("record_id").try_cast("long").alias("page_id"),  # a page without an id has a made-up record id
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "error",
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding, how many others are near it, its group, and whether it is the one to keep."""
    found = vectors.near_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licence sentences it holds and the licences they show."""
    return licences.find_licences(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Per document, its tokens under a unigram tokenizer.

    ``vocabulary`` is a SentencePiece file; by default the 32,000 pieces in the
    folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokens.count_tokens(_table(spark, folder, "documents"), tokens.read_pieces(path))


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Per document, its place in one of eight shards of nearly equal size.

    ``law`` names what the shards have in common, their bytes; ``grown_shard``
    belongs to another law and is null.
    """
    points = sharding.document_points(_table(spark, folder, "documents"))
    placed = sharding.assign_shards(points, max(1, sharding.total_bytes(points)) / shards)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
