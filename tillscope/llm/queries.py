"""The corpus operators over whole tables, each a function of (spark, folder).

The folder holds ``documents.parquet``, ``pages.parquet``,
``embeddings.parquet`` and ``benchmark.parquet``. Each function applies one
operator to the whole of its table and returns one digest row per input row or
result; the operators themselves return texts and spans.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    automaton_dedup,
    decontamination,
    filter_audit,
    golay_dedup,
    html_text,
    inner_products,
    language_id,
    lexical_search,
    line_dedup,
    packing,
    suffix_array_dedup,
    token_files,
    url_rules,
)

#: Host, path and verdict of the example rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_dedup_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and dropped, and a digest of the kept text, for every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = _table(spark, folder, "documents")
    return golay_dedup.near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that quote a benchmark item, with the item and their similarity."""
    return decontamination.find_benchmark_passages(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    )


def word_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), word_tokenizer(), end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def held_out() -> Column:
    """Whether a document is in the fifth that no language is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def learned_languages(docs: DataFrame) -> language_id.ByteTagger:
    """A language tagger trained on documents that are not held out."""
    return language_id.learn_languages(docs.where(~held_out()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out from learning."""
    docs = _table(spark, folder, "documents")
    tagged = language_id.identify_languages(docs.select("doc_id", "text"), learned_languages(docs))
    return tagged.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = _table(spark, folder, "pages")
    texts = html_text.extract_text(pages, html_text.learn_blocks(pages))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth embedding, in units of 1/256 for each component."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vectors = _table(spark, folder, "embeddings").where(F.forall("embedding", finite))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return inner_products.top_inner_products(
        vectors.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 50 == 0, k=5
    )


def repeated_string_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document because 400 in a row occur elsewhere, the first copy included."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return suffix_array_dedup.drop_repeated_strings(docs, length=400, keep_first=False).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def copied_passage_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because 20 in a row occurred before."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return automaton_dedup.drop_copied_passages(docs, window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Where the ids of every document start in the corpus's token files, how many they are, and a checksum."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    files = token_files.write_token_files(_table(spark, folder, "documents"), tokenizer, end_id=0)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=50)


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language at each step of all 120 orders."""
    judged = filter_audit.judge_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return filter_audit.audit_filters(judged, "ABCDE")
