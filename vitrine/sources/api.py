"""Paged JSON API source, read from its fetch log.

The log holds one row per page request (extraction, endpoint, offset, page
size, HTTP status, time and JSON body). Reading an endpoint keeps, per
extraction, the earliest successful fetch of each offset, follows offsets
0, L, 2L, ... and stops after the first page shorter than L (an empty page
included) or at the first missing offset. Page selection runs on page
metadata only; bodies are parsed once, with a declared all-text schema, and
exploded into one row per record with its position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.text import null_missing_tokens
from vitrine.operators.ordering import surrogate_keys
from vitrine.schemas import BUSINESS_RAW_FIELDS, ORDER, SALES_RAW_FIELDS
from vitrine.sources.landing import read_table

RECORDS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))
ENDPOINT_FIELDS = {"businesses": BUSINESS_RAW_FIELDS, "transactions": SALES_RAW_FIELDS}

# Positions within an extraction stay below this bound when combined into one sortable long.
_POS_SPAN = 1 << 40


def selected_pages(pages: DataFrame, endpoint: str) -> DataFrame:
    """(extract_id, page_offset, fetched_at) of the pages that make up each extraction."""
    ok = pages.where((F.col("endpoint") == endpoint) & (F.col("http_status") == 200))
    first = Window.partitionBy("extract_id", "page_offset").orderBy("fetched_at")
    fetches = (
        ok.select("extract_id", "page_offset", "page_limit", "fetched_at",
                  F.coalesce(F.json_array_length("body"), F.lit(-1)).alias("_n"))
        .withColumn("_first", F.row_number().over(first))
        .where(F.col("_first") == 1)
    )
    by_offset = Window.partitionBy("extract_id").orderBy("page_offset")
    earlier = by_offset.rowsBetween(Window.unboundedPreceding, -1)
    walk = fetches.select(
        "*",
        (F.row_number().over(by_offset) - 1).alias("_idx"),
        F.coalesce(F.sum(F.when(F.col("_n") < F.col("page_limit"), 1).otherwise(0)).over(earlier),
                   F.lit(0)).alias("_short_before"),
    )
    in_sequence = F.col("page_offset") == F.col("_idx") * F.col("page_limit")
    gaps = walk.select("*", F.sum(F.when(in_sequence, 0).otherwise(1)).over(
        by_offset.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_gaps"))
    return gaps.where((F.col("_gaps") == 0) & (F.col("_short_before") == 0) & (F.col("_n") >= 0)).select(
        "extract_id", "page_offset", "fetched_at")


def paged_records(pages: DataFrame, endpoint: str, fields: list[str] | None = None) -> DataFrame:
    """One row per record of the selected pages: extract_id, pos and the raw fields as text."""
    fields = fields or ENDPOINT_FIELDS[endpoint]
    keep = selected_pages(pages, endpoint)
    bodies = pages.where(F.col("endpoint") == endpoint).join(keep, ["extract_id", "page_offset", "fetched_at"],
                                                              "left_semi")
    parsed = bodies.select("extract_id", "page_offset", "fetched_at",
                           F.posexplode(F.from_json("body", RECORDS)).alias("_i", "_rec"))
    return parsed.select(
        "extract_id",
        (F.col("page_offset") + F.col("_i")).cast("long").alias("pos"),
        *[F.col("_rec").getItem(f).alias(f) for f in fields],
        F.col("fetched_at").alias("data_ingestao"),
    )


def api_bronze(records: DataFrame, fields: list[str]) -> DataFrame:
    """API records in the bronze shape: tokens null, ``ingest_order`` the rank by (extract_id, pos)."""
    keyed = records.withColumn("_seq", F.col("extract_id") * F.lit(_POS_SPAN) + F.col("pos"))
    ranked = surrogate_keys(keyed, "_seq", ORDER, start=1)
    return ranked.select(*[null_missing_tokens(f).alias(f) for f in fields], "data_ingestao", ORDER)


def read_api_bronze(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Businesses and sales of the paged API log, in the bronze shape."""
    pages = read_table(spark, data_dir, "api_pages")
    biz = api_bronze(paged_records(pages, "businesses"), BUSINESS_RAW_FIELDS)
    txn = api_bronze(paged_records(pages, "transactions"), SALES_RAW_FIELDS)
    return biz, txn

