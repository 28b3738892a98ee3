"""From raw documents to packed training sequences.

Five stages, each a function of (spark, docs, tables folder): drop texts in no
known language, drop lines that many documents repeat, keep one of each group of
near duplicates, take documents so that the sources have their target weights,
and pack the result into sequences. Each stage is written as Parquet before the
next one starts, so a lost executor costs no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach.llm.language_id import with_language
from blockreach.llm.line_dedup import drop_repeated_lines
from blockreach.llm.minhash import without_near_duplicates
from blockreach.llm.mixing import mixed
from blockreach.llm.packing import packed_documents
from blockreach.llm.tables import stored
from blockreach.session import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the corpus names; a missing ``lang`` is filled in."""
    found = with_language(docs.select(COLUMNS), docs).where("not rejected")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def own_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them hold."""
    return drop_repeated_lines(docs.select(COLUMNS)).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs.select(COLUMNS))


def weighted_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    found = mixed(docs.select(COLUMNS)).where("copies > 0")
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(COLUMNS)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents as pieces of sequences of 2048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("language ID", known_languages),
    ("line dedup", own_lines),
    ("near-duplicate removal", distinct_documents),
    ("source mixing", weighted_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
