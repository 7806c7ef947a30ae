"""The corpus pipeline: from raw documents to a training mix.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.llm import decontamination, languages, mixing, neardup
from burstlens.llm.common import stored


def _numbered(docs: DataFrame, name: str) -> DataFrame:
    """Every row of ``docs`` as a struct ``doc`` with a number of its own, ``row``,
    stored so that the numbers stay.  Inside the struct no column can clash."""
    return stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), name)


def _by_row(rows: DataFrame, *columns: str) -> DataFrame:
    """Columns of numbered rows whose number stands in for their id, so that an operator judges each row."""
    return rows.select(F.col("row").alias("doc_id"), *(f"doc.{name}" for name in columns))


def _without(rows: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """The documents of numbered rows but for the rejected ``row`` numbers.  Those are
    stored first, so that Spark knows how many there are when it chooses the join."""
    return rows.join(stored(rejected, name), "row", "left_anti").select("doc.*")


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Name the language of documents that don't say theirs, and drop those without any.

    The languages are learned from the documents whose ``lang`` is known, which
    they keep.  Null texts and texts without letters go.  Where no document has
    a ``lang`` to learn from, the others stay as they are.
    """
    model = languages.train(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = _numbered(docs, "language-rows")
    nameless = F.col("doc.lang").isNull().alias("nameless")
    asked = rows.select(F.struct("row", nameless).alias("doc_id"), "doc.text")
    found = languages.identify(asked, model).where((F.col("lang_pred") == languages.UNKNOWN) | F.col("doc_id.nameless"))
    found = stored(found.select("doc_id.row", F.col("lang_pred").alias("found")), "found-languages")
    kept = rows.join(found, "row", "left").where(F.coalesce("found", F.lit("")) != languages.UNKNOWN)
    lang = F.coalesce("doc.lang", "found").alias("lang")
    return kept.select(*(lang if name == "lang" else F.col(f"doc.`{name}`") for name in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every group of near-duplicates: one with the smallest id, or any if none has an id."""
    rows = _numbered(docs, "near-duplicate-rows")
    rank = F.struct(F.col("doc.doc_id").isNull().alias("nameless"), "doc.doc_id", "row").alias("doc_id")
    found = neardup.near_duplicates(rows.select(rank, "doc.text"))
    return _without(rows, found.where("doc_id.row != component_id.row").select("doc_id.row"), "near-duplicates")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows = _numbered(docs, "benchmark-rows")
    found = decontamination.contamination(_by_row(rows, "text"), benchmark).where("contaminated")
    return _without(rows, found.select(F.col("doc_id").alias("row")), "contaminated")


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin out documents until each source has its share of the words.

    Chance goes by a document's id, or by its text where it has none; otherwise
    all documents without an id would come or go together.
    """
    text = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text")
    mixed = mixing.mix_sources(docs.withColumn("doc_id", F.struct("doc_id", text)))
    return mixed.withColumn("doc_id", F.col("doc_id.doc_id"))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_targets),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
