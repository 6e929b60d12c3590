"""Reading the landing tables (Parquet) into the bronze shape.

Landing tables hold every delivered field as text plus ``data_ingestao`` and
``ingest_order``. The bronze reading nulls the missing-value tokens that
delimited-text readers treat as missing, so that downstream jobs see the same
values whether the rows came from Parquet, CSV or the paged API.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vitrine.functions.text import null_missing_tokens
from vitrine.schemas import BUSINESS_RAW_FIELDS, SALES_RAW_FIELDS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landing table as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def with_missing_as_null(df: DataFrame, fields: list[str]) -> DataFrame:
    """Null the missing-value tokens in the given text columns; other columns unchanged."""
    present = set(df.columns)
    return df.select(*[null_missing_tokens(c).alias(c) if c in fields else c for c in df.columns if c in present])


def spread(df: DataFrame, key: str) -> DataFrame:
    """Spread rows over the cluster when the scan yields fewer splits than cores.

    Parsing delivered text is CPU-bound work done before the first shuffle; a
    file written as a single row group would otherwise be parsed by one task.
    Rows are hash-partitioned by ``key`` (the key the cleaning later groups
    by, so that grouping needs no second exchange). The number of partitions is
    left to the session, which sizes them by their bytes: one per core would make
    the later sorts spill where a few splits hold many rows. Large inputs already
    have many splits and pass through unchanged.
    """
    if df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(key)
    return df


def read_bronze_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business register as delivered, missing tokens null, load columns kept."""
    return spread(with_missing_as_null(read_table(spark, data_dir, "biz_raw"), BUSINESS_RAW_FIELDS), "business_id")


def read_bronze_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales as delivered, missing tokens null, load columns kept."""
    return spread(with_missing_as_null(read_table(spark, data_dir, "txn_raw"), SALES_RAW_FIELDS), "transaction_id")
