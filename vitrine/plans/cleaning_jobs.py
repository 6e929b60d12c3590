"""Cleaning jobs over the landing tables: null keys, first-row deduplication,
validity filtering, orphan removal, the two cleaning jobs and key numbering."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import clean
from vitrine.plans import reference_sql as ref
from vitrine.operators.ordering import surrogate_keys as number_rows
from vitrine.plans.gold import star_for
from vitrine.session import scratch_path
from vitrine.sources.files import write_version
from vitrine.sources.landing import read_bronze_businesses, read_bronze_sales

log = logging.getLogger(__name__)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales rows with a transaction id, untouched."""
    return clean.drop_null_keys(read_bronze_sales(spark, data_dir), "transaction_id").select(
        "transaction_id", "ingest_order")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First row in load order per transaction id, with its raw amount and channel."""
    rows = clean.drop_null_keys(read_bronze_sales(spark, data_dir), "transaction_id")
    return clean.keep_first(rows, "transaction_id").select("transaction_id", "ingest_order", "valor", "canal")


def filter_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw sale with a parseable date and a positive parsed amount."""
    return clean.filter_valid_sales(read_bronze_sales(spark, data_dir)).select(
        "ingest_order", "transaction_id", "data_venda", "valor")


def drop_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales whose business is in the cleaned register."""
    return star_for(spark, data_dir)["clean_transactions"].select("transaction_id", "business_id")


def _stored(spark: SparkSession, name: str, bronze: DataFrame, cleaning: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write a cleaned table and report how many rows the cleaning removed."""
    rows = clean.RowCounts()
    version = write_version(rows.leaving(cleaning(rows.entering(bronze))), scratch_path(spark, name))
    log.info("%s: %d rows removed", name, rows.removed)
    return spark.read.parquet(version)


def clean_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned business register, one row per business id; logs the number of removed rows."""
    return _stored(spark, "clean_businesses", read_bronze_businesses(spark, data_dir), clean.clean_businesses)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned sales, one row per kept transaction id (orphans included); logs the number of removed rows."""
    return _stored(spark, "clean_transactions", read_bronze_sales(spark, data_dir), clean.clean_transactions)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free sale keys from 1 in load order over the kept sales."""
    kept = star_for(spark, data_dir)["clean_transactions"]
    return number_rows(kept.select("transaction_id", "ingest_order"), "ingest_order", "sale_key", start=1)


# Reference SQL (DuckDB, over the landing tables as views) stating what each job returns.
DROP_NULL_KEYS_SQL = "WITH " + ref.BRONZE_CTE + " SELECT transaction_id, ingest_order FROM bronze_txn WHERE transaction_id IS NOT NULL"
DEDUP_KEEP_FIRST_SQL = ("WITH " + ref.BRONZE_CTE + " SELECT transaction_id, ingest_order, valor, canal FROM bronze_txn "
                        "WHERE transaction_id IS NOT NULL "
                        "QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_order) = 1")
FILTER_VALID_SALES_SQL = ("WITH " + ref.BRONZE_CTE + ", p AS (SELECT ingest_order, transaction_id, "
                          + ref.date("data_venda") + " AS data_venda, " + ref.money("valor") + " AS valor FROM bronze_txn) "
                          "SELECT * FROM p WHERE data_venda IS NOT NULL AND valor > 0")
CLEAN_TRANSACTIONS_SQL = "WITH " + ref.CLEAN_CTE + " SELECT * FROM clean_txn"
CLEAN_BUSINESSES_SQL = "WITH " + ref.CLEAN_CTE + " SELECT * FROM clean_biz"
DROP_ORPHANS_SQL = "WITH " + ref.STAR_CTE + " SELECT transaction_id, business_id FROM kept"
SURROGATE_KEYS_SQL = ("WITH " + ref.STAR_CTE + " SELECT transaction_id, ingest_order, "
                      "row_number() OVER (ORDER BY ingest_order) AS sale_key FROM kept")
