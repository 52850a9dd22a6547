"""Intermediate results kept as Parquet, which later reads can prune by column."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ..settings import checkpoint_root


def keep_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later jobs read the files instead of repeating the work, also when an
    executor is lost, and Spark knows their size when it plans joins. The
    folder is new for each call and goes when the session ends.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
