"""The star schema of one set of raw tables, built once per session.

``load_star(spark, raw_dir)`` reads the six staging tables. On first use it
builds the five dimensions (kept as tables, since their keys come from sampled
range bounds) and judges every sale row; the judged rows are kept as Parquet in
the shared checkpoint folder so that every later analysis starts from them
instead of redoing the redelivery window and the dimension joins. Frames
derived from it (customer regions, RFM metrics, ...) are kept on the
``Star`` the same way through ``Star.derived``.
"""

from __future__ import annotations

import datetime as _dt
import threading
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import local_time
from ..operators import flat, warehouse
from ..sources.kept import keep_table
from ..sources.raw import RAW_SCHEMAS, read_all_raw, read_raw

_LOCK = threading.RLock()
_STARS: dict[tuple[str, str], "Star"] = {}


@dataclass
class Star:
    spark: SparkSession
    raw_dir: str
    raw: dict[str, DataFrame]
    version: tuple = ()
    _derived: dict[str, DataFrame] = field(default_factory=dict)
    _values: dict[str, object] = field(default_factory=dict)

    @property
    def dims(self) -> dict[str, DataFrame]:
        """The five dimensions by name."""
        return self.value("dims", lambda: build_dimensions(self.raw))

    @property
    def judged(self) -> DataFrame:
        """Every raw sale row with its keys and the reason why it is left out, if any."""
        return self.derived("judged-sales", lambda: warehouse.judge_sales(self.raw["raw_sales"], self.dims))

    @property
    def valid(self) -> DataFrame:
        """Valid sales in wide form (natural ids, keys, order_date, region, item, ...)."""
        return self.derived("valid", lambda: warehouse.valid_sales(self.judged), checkpoint=False)

    @property
    def fact(self) -> DataFrame:
        return warehouse.fact_sales(self.judged)

    @property
    def regions(self) -> DataFrame:
        """customer_id, region of each purchasing customer's latest sale."""
        return self.derived("regions", lambda: flat.customer_region(self.valid))

    @property
    def dim_customer_region(self) -> DataFrame:
        return flat.dim_customer_region(self.dims["dim_customer"], self.regions)

    def grants(self) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, "report_grants")

    def derived(self, name: str, build: Callable[[], DataFrame], checkpoint: bool = True) -> DataFrame:
        """Build ``name`` once; kept tables survive executor loss and cut lineage."""
        with _LOCK:
            if name not in self._derived:
                df = build()
                self._derived[name] = keep_table(df, name) if checkpoint else df
            return self._derived[name]

    def value(self, name: str, compute: Callable[[], object]) -> object:
        """A scalar computed once (for example a basket count)."""
        with _LOCK:
            if name not in self._values:
                self._values[name] = compute()
            return self._values[name]


def build_dimensions(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "dim_customer": warehouse.dim_customer(raw["raw_customer"]),
        "dim_time": warehouse.dim_time(raw["raw_time"]),
        "dim_item": warehouse.dim_item(raw["raw_item"]),
        "dim_store": warehouse.dim_store(raw["raw_store"]),
        "dim_payments": warehouse.dim_payments(raw["raw_payment"]),
    }


def _key(spark: SparkSession, raw_dir: str) -> tuple[str, str]:
    return (spark.sparkContext.applicationId, raw_dir.rstrip("/"))


def _version(spark: SparkSession, raw_dir: str) -> tuple:
    """Names, sizes and times of the raw files, which change when rows arrive."""
    found = []
    for name in sorted(RAW_SCHEMAS):
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{raw_dir}/{name}.parquet")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(path):
            found += [(str(f.getPath()), f.getLen(), f.getModificationTime()) for f in files.listStatus(path)]
    return tuple(sorted(found))


def load_star(spark: SparkSession, raw_dir: str) -> Star:
    """The star of ``raw_dir`` for this session, begun anew when the raw files change."""
    key, version = _key(spark, raw_dir), _version(spark, raw_dir)
    with _LOCK:
        star = _STARS.get(key)
        if star is None or star.version != version:
            star = Star(spark, raw_dir, read_all_raw(spark, raw_dir), version)
            _STARS[key] = star
        return star


def star_as_of(star: Star, as_of: _dt.datetime) -> Star:
    """The star from the loads that had arrived before ``as_of``; master tables as they are today.

    Sales are judged by the master tables and by earlier loads alone, so later
    loads change nothing about them.
    """
    arrived = F.col("loaded_at") < local_time(as_of)
    then = Star(star.spark, star.raw_dir, star.raw | {"raw_sales": star.raw["raw_sales"].where(arrived)})
    then._values["dims"] = star.dims
    then._derived["judged-sales"] = star.judged.where(arrived)
    return then


def forget_star(spark: SparkSession, raw_dir: str) -> None:
    """Drop the session's star of ``raw_dir`` so the next use rebuilds it from the files."""
    with _LOCK:
        _STARS.pop(_key(spark, raw_dir), None)
