"""Loading staging CSV files by column position.

Loaders deliver comma-separated text with double-quote quoting (inner
quotes doubled), one header row whose names need not match the staging
schema, CRLF or LF line ends, and nulls as empty unquoted fields. Columns are
bound by position, so the header is skipped, never trusted. A malformed line
fails the whole load rather than turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .raw import RAW_SCHEMAS

STAGING_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    # Only an empty field without quotes is null; the reader gives it this text.
    "nullValue": "\x00",
    "emptyValue": "",
    "mode": "FAILFAST",
}

STAGING_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\r\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def staging_schema(name: str) -> T.StructType:
    """The staging columns of raw table ``name`` (``loaded_at`` is not part of a file)."""
    return T.StructType([f for f in RAW_SCHEMAS[name].fields if f.name != "loaded_at"])


def load_staging_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV at ``path``, binding fields to ``schema`` by position.

    The typed values are parsed from text in Spark's CSV reader, so a field
    that does not fit its type is an error (FAILFAST), not a silent null.
    """
    return spark.read.options(**STAGING_READ_OPTIONS).schema(schema).csv(path)


def write_staging_csv(df: DataFrame, path: str, header_names: list[str] | None = None) -> str:
    """Write ``df`` in the loaders' layout (CRLF, quoted, a header of the given names)."""
    out = df
    if header_names:
        out = df.select([F.col(c).alias(h) for c, h in zip(df.columns, header_names)])
    out.write.mode("overwrite").options(**STAGING_WRITE_OPTIONS).csv(path)
    return path
