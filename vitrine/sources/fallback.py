"""Loading the gold tables from the first source that has them.

Sources are tried in order: a configured database, the Parquet folders, a
default database, then the CSV folders. A source that is absent,
unreachable or lacks a table is skipped without error.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vitrine.schemas import SAVED_TABLES
from vitrine.sources.delimited import read_typed_csv
from vitrine.sources.files import path_exists
from vitrine.sources.jdbc import read_jdbc
from vitrine.sources.parquet_gold import GOLD_TABLES, has_gold, read_gold


def _from_database(spark: SparkSession, url: str | None, properties: dict | None) -> dict | None:
    if not url:
        return None
    try:
        tables = {n: read_jdbc(spark, url, n, properties=properties) for n in GOLD_TABLES}
        for df in tables.values():
            _ = df.schema  # resolving the schema reaches the database
        return tables
    except Exception:
        return None


def _from_parquet(spark: SparkSession, root: str | None) -> dict | None:
    if not root or not has_gold(spark, root):
        return None
    return read_gold(spark, root)


def _from_csv(spark: SparkSession, root: str | None) -> dict | None:
    if not root or not all(path_exists(spark, os.path.join(root, n)) for n in GOLD_TABLES):
        return None
    return {n: read_typed_csv(spark, os.path.join(root, n), SAVED_TABLES[n]) for n in GOLD_TABLES}


def load_gold(spark: SparkSession, database_url: str | None = None, parquet_root: str | None = None,
              default_database_url: str | None = None, csv_root: str | None = None,
              properties: dict | None = None) -> tuple[dict, str | None]:
    """The gold tables and the origin that served them ('banco', 'parquet', 'csv'), or ({}, None)."""
    attempts = [
        ("banco", lambda: _from_database(spark, database_url, properties)),
        ("parquet", lambda: _from_parquet(spark, parquet_root)),
        ("banco", lambda: _from_database(spark, default_database_url, properties)),
        ("csv", lambda: _from_csv(spark, csv_root)),
    ]
    for origin, attempt in attempts:
        tables = attempt()
        if tables:
            return tables, origin
    return {}, None


def gold_origin_report(spark: SparkSession, tables: dict, origin: str | None) -> DataFrame:
    """One row per loaded gold table with its origin and row count (empty when nothing loaded)."""
    rows = [(n, origin, tables[n].count()) for n in GOLD_TABLES if n in tables]
    return spark.createDataFrame(rows, "tabela string, origem string, registros bigint")
