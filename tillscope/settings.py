"""Locations and sizes the library takes from the Spark session.

Nothing here names a data folder: tables go under the session's warehouse
directory, lineage cuts and streaming state under ``spark.checkpoint.dir``
(a folder every executor can reach), and CSV exports under a folder the
caller passes or the ``spark.tillscope.export.dir`` setting names.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

EXPORT_DIR_KEY = "spark.tillscope.export.dir"
TABLE_DIR_KEY = "spark.tillscope.table.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that all executors share"
        )
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Where written tables live: a setting of their own, else the warehouse dir."""
    root = spark.conf.get(TABLE_DIR_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/tillscope"


def export_root(spark: SparkSession) -> str:
    """Where CSV exports go unless the caller names a folder."""
    root = spark.conf.get(EXPORT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    return warehouse_root(spark) + "_exports"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, as a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200
