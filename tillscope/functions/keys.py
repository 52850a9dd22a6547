"""Dense surrogate keys without a single-task global sort.

``row_number() OVER (ORDER BY id)`` runs in one task. Instead the ids are
range-partitioned and sorted within partitions; a row's key is the number of
rows in earlier partitions plus its position in its own partition. The
partitioning depends on sampled range bounds, so partition and position are kept
in a table before the counts are taken: every later read sees the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.kept import keep_table

_PID = "__pid"
_MID = "__mid"


def dense_keys(
    df: DataFrame,
    id_col: str,
    key_col: str,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` = rank of ``id_col`` in ascending binary order, from ``start``.

    ``id_col`` must be unique and non-null in ``df``. The key column comes first.
    """
    # Without a number, adaptive execution makes few partitions of a small table.
    ranges = df.repartitionByRange(*([partitions] if partitions else []), F.col(id_col))
    placed = keep_table(
        ranges.sortWithinPartitions(F.col(id_col))
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id()),
        key_col,
    )
    # One row per partition: bounded by the partition count, not the data.
    counts = dict(
        (r[0], r[1]) for r in placed.groupBy(_PID).count().collect()
    )
    offsets, running = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        offsets = [0]
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col(_PID) + 1)
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    keyed = placed.withColumn(key_col, (offset + local + F.lit(start)).cast("bigint"))
    return keyed.select(key_col, *[c for c in df.columns])


def extend_keys(
    existing: DataFrame,
    new_rows: DataFrame,
    id_col: str,
    key_col: str,
) -> DataFrame:
    """Append ``new_rows`` (ids not in ``existing``) with keys after the current maximum.

    Existing rows keep their keys; new ids get max+1, max+2, ... in ascending id order.
    """
    fresh = new_rows.join(existing.select(id_col), id_col, "left_anti")
    top = existing.agg(F.max(key_col)).first()[0] or 0
    added = dense_keys(fresh, id_col, key_col, start=int(top) + 1)
    return existing.select(added.columns).unionByName(added)
