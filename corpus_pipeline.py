"""Turns a table of documents into packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the next stage's
documents, with the columns they came with; the last one returns the pieces of
the packed sequences. Every stage's result is written before the next one
reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.benchmark_passages import without_passages
from erario.llm.curve_packing import pack_documents
from erario.llm.language_id import with_known_language
from erario.llm.line_spread import without_boilerplate
from erario.llm.near_duplicates import without_near_duplicates
from erario.llm.tables import written
from erario.sources.tables import Tables


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or with no telling language."""
    return with_known_language(docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that stand on many sites; every document stays."""
    cleaned = without_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cleaned


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_passages(docs, Tables(spark, tables_dir).read("benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences, like documents side by side."""
    return pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_boilerplate_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the packed pieces."""
    docs = Tables(spark, tables_dir).read("documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
