"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, folder) and returns the documents that it keeps
or changes, with the same columns; the last returns the packed pieces. ``run``
writes the result of every stage as Parquet to the shared checkpoint folder and
hands what it reads back to the next one, so a lost executor costs at most one
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.llm import stages
from tillscope.llm.common import keep_table

STAGES = [
    ("language identification", stages.with_a_language),
    ("line dedup", stages.without_repeated_lines),
    ("near dedup", stages.one_of_each_group),
    ("benchmark decontamination", stages.without_benchmark_passages),
    ("packing", stages.packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = keep_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
