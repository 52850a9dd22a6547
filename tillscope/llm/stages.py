"""Stages of the corpus pipeline: operators whose decisions take effect on the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import keep_table
from .decontamination import find_benchmark_passages
from .golay_dedup import near_duplicates
from .language_id import UNKNOWN, identify_languages
from .line_dedup import drop_repeated_lines
from .packing import pack_documents
from .queries import learned_languages, word_tokenizer


def with_a_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents in no language: those without text or without a letter."""
    tagged = identify_languages(docs, learned_languages(docs))
    return tagged.where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that several documents share, and count characters anew."""
    cut = drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return cut.select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    groups = near_duplicates(docs, shingle_words=3, max_distance=3)
    copies = keep_table(groups.where("doc_id <> component_id").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that quote an item of the benchmark."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    quoting = keep_table(find_benchmark_passages(docs, items).select("doc_id").distinct(), "quoting")
    return docs.join(quoting, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of at most 4,096 tokens."""
    return pack_documents(docs, word_tokenizer(), end_id=2)
