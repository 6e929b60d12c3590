"""Building the star schema from bronze tables, one written table at a time.

Each table is written as Parquet and read back before the next one is built
from it, so every step reads a short, stored lineage: a lost executor
recomputes at most one step, and no step recomputes the cleaning.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import clean, star
from vitrine.operators.joins import is_small
from vitrine.session import scratch_path
from vitrine.sources.files import folder_state, latest_version, write_version
from vitrine.sources.landing import read_bronze_businesses, read_bronze_sales, table_path

STAR_TABLES = [
    "clean_businesses", "clean_transactions", "dim_category", "dim_time",
    "dim_business", "fact_sales", "business_metrics",
]


@dataclass
class Star:
    """The written star: table name to DataFrame read back from its folder.

    ``removed`` has the number of raw rows that cleaning dropped, by cleaned table.
    """

    root: str
    tables: dict
    removed: dict

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def _write(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.parquet(write_version(df, path))


def build_star(spark: SparkSession, bronze_biz: DataFrame, bronze_txn: DataFrame, root: str,
               batch_id: str | None = None) -> Star:
    """Clean, model and write the seven star tables below ``root``."""
    batch_id = batch_id or star.batch_stamp()
    t = {}

    def path(name: str) -> str:
        return os.path.join(root, name)

    biz_rows, txn_rows = clean.RowCounts(), clean.RowCounts()
    t["clean_businesses"] = _write(biz_rows.leaving(clean.clean_businesses(biz_rows.entering(bronze_biz))),
                                   path("clean_businesses"))
    # Dealt by id first, so that each task sorts a share of the rows sized by the session, not a whole input split.
    valid = clean.clean_transactions(txn_rows.entering(bronze_txn.repartition("transaction_id")))
    if not is_small(t["clean_businesses"]):
        # The orphan check then reads the sales several times; it shouldn't clean them each time.
        valid = _write(valid, path("valid_transactions"))
    t["clean_transactions"] = _write(txn_rows.leaving(clean.drop_orphans(valid, t["clean_businesses"])),
                                     path("clean_transactions"))
    t["dim_category"] = _write(star.dim_category(t["clean_businesses"]), path("dim_category"))
    t["dim_time"] = _write(star.dim_time(t["clean_transactions"]), path("dim_time"))
    t["dim_business"] = _write(star.dim_business(t["clean_businesses"], t["dim_category"]), path("dim_business"))
    t["fact_sales"] = _write(star.fact_sales(t["clean_transactions"], t["dim_business"], batch_id),
                             path("fact_sales"))
    t["business_metrics"] = _write(star.business_metrics(t["fact_sales"], t["dim_business"]),
                                   path("business_metrics"))
    return Star(root, t, {"clean_businesses": biz_rows.removed, "clean_transactions": txn_rows.removed})


_STARS: dict = {}


def star_for(spark: SparkSession, data_dir: str, source: str = "csv") -> Star:
    """The star built from the landing tables in ``data_dir``, built once per session.

    Later calls in the same session read the written tables instead of
    cleaning the raw tables again, as a gold layer is meant to be used. New or
    changed landing files lead to a new star.
    """
    tables = ["api_pages"] if source == "api" else ["biz_raw", "txn_raw"]
    key = (spark.sparkContext.applicationId, source, *[folder_state(spark, table_path(data_dir, t)) for t in tables])
    cached = _STARS.get(key)
    if cached is None or not latest_version(spark, os.path.join(cached.root, "business_metrics")):
        if source == "api":
            from vitrine.sources.api import read_api_bronze
            biz, txn = read_api_bronze(spark, data_dir)
        else:
            biz, txn = read_bronze_businesses(spark, data_dir), read_bronze_sales(spark, data_dir)
        _STARS[key] = build_star(spark, biz, txn, scratch_path(spark, f"star-{source}"))
    return _STARS[key]
