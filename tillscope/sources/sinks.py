"""Writing results: tables, views and CSV exports.

Each write of a table goes to a new folder. Only when all its files are there
does the catalog entry move to it, so a failed write leaves the old rows
readable, and a reader keeps the version it started with. Old folders are left
to the storage's own retention rules. A name may start with a namespace
(``then.fact_sales``), which is made on first use.

CSV exports keep every text value exactly: no trimming of leading or trailing
spaces, quotes doubled, a null as an empty unquoted field and an empty string
as ``""``.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..settings import export_root, warehouse_root

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    # Only an empty field without quotes is null; the reader gives it this text.
    "nullValue": "\x00",
    "mode": "FAILFAST",
}


def _folder(spark: SparkSession, name: str) -> str:
    return f"{warehouse_root(spark)}/{name.replace('.', '/')}"


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _ensure_namespace(spark: SparkSession, name: str) -> None:
    if "." in name:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quoted(name.rpartition('.')[0])}")


def _point_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Let table ``name`` show the Parquet files at ``path``: in one step if its columns stay the same."""
    _ensure_namespace(spark, name)
    shape = lambda df: [(f.name, f.dataType) for f in df.schema.fields]
    if spark.catalog.tableExists(name) and shape(spark.table(name)) == shape(spark.read.parquet(path)):
        spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {_quoted(name)}")
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Replace table ``name`` (data and columns) by ``df`` and return it read back."""
    path = f"{_folder(df.sparkSession, name)}/version-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return _point_table(df.sparkSession, name, path)


def append_table(df: DataFrame, name: str, load: str) -> DataFrame:
    """Add the rows of one ``load`` to table ``name``, which gets a column of that name.

    The table is made when it is missing. Appending a load again replaces its
    rows, so a rerun duplicates nothing. A table is either appended to or replaced.
    """
    spark, path = df.sparkSession, f"{_folder(df.sparkSession, name)}/loads"
    df.write.mode("overwrite").parquet(f"{path}/load={load}")
    if not spark.catalog.tableExists(name):
        _ensure_namespace(spark, name)
        spark.catalog.createTable(name, path=path, source="parquet")
    else:
        spark.catalog.refreshTable(name)
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def save_model(model: PipelineModel, name: str, as_of: date) -> DataFrame:
    """Save a fitted model to a new folder; table ``name`` (``as_of``, ``path``) then shows this one.

    ``PipelineModel.load(path)`` brings it back for later scoring.
    """
    spark = SparkSession.active()
    path = f"{_folder(spark, name)}/model-{uuid.uuid4().hex}"
    model.save(path)
    return replace_table(spark.createDataFrame([(as_of, path)], "as_of date, path string"), name)


def publish_table_view(spark: SparkSession, table: str, view: str) -> DataFrame:
    """Create or replace ``view``, which every session of the catalog can read, over a written table."""
    _ensure_namespace(spark, view)
    spark.sql(f"CREATE OR REPLACE VIEW {_quoted(view)} AS SELECT * FROM {_quoted(table)}")
    return spark.table(view)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """The same over the rows of ``df``, which are written as table ``<name>_rows``."""
    replace_table(df, f"{name}_rows")
    return publish_table_view(df.sparkSession, f"{name}_rows", name)


def drop_view(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP VIEW IF EXISTS {_quoted(name)}")


def export_path(spark: SparkSession, dataset: str, export_dir: str | None = None) -> str:
    return f"{(export_dir or export_root(spark)).rstrip('/')}/{dataset}"


def export_csv(df: DataFrame, dataset: str, export_dir: str | None = None) -> str:
    """Overwrite the CSV export folder of ``dataset``; returns its path.

    Array columns are written as compact JSON text first, since CSV holds
    only scalars.
    """
    from pyspark.sql import functions as F

    cols = [
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    path = export_path(df.sparkSession, dataset, export_dir)
    df.select(cols).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its dataset's schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
