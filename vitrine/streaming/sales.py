"""Streaming ingestion of sales in load order.

Each micro-batch keeps the first row, by load order, of every transaction id it
brings and compares it with what earlier batches stored for that id. An id
that is new, or whose new row comes before the stored one, is stored with its
cleaned sale or as invalid; other rows are re-sends and go. So files may cut a
load anywhere and arrive in any order. The per-day counts and revenue take in
each batch's new sales and take back the sales they replace.

A micro-batch writes versions of folders named after its batch id, computed
from earlier batches only. A batch that was stopped is computed again into a
new version, and only complete versions are read: no row is lost or counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.dates import parse_trimmed_dates
from vitrine.functions.numeric import coerce_numeric, null_out_of_range, parse_compact_money, strip_money_noise
from vitrine.functions.text import normalize_label, strip_whitespace
from vitrine.operators.clean import keep_first
from vitrine.operators.joins import lookup_join
from vitrine.schemas import ORDER, SALES_RAW_FIELDS
from vitrine.session import scratch_path
from vitrine.sources.files import latest_version, list_dirs, write_version
from vitrine.sources.landing import with_missing_as_null

SALES = "clean_sales"
DAILY = "daily_kpis"
DAILY_SCHEMA = "dia date, qtd_vendas bigint, receita double"


def first_rows(rows: DataFrame) -> DataFrame:
    """Per transaction_id, the first row by load order."""
    known = with_missing_as_null(rows, SALES_RAW_FIELDS).where(F.col("transaction_id").isNotNull())
    return keep_first(known.select(*SALES_RAW_FIELDS, "data_ingestao", ORDER).repartition("transaction_id"), "transaction_id")


def clean_first_rows(rows: DataFrame) -> DataFrame:
    """Clean first rows as the batch cleaning does; ``valida`` says whether the sale counts."""
    staged = rows.select(
        "transaction_id", "business_id",
        strip_whitespace("data_venda").alias("_d"), strip_money_noise("valor").alias("_v"),
        "quantidade", "forma_pagamento", "canal", coerce_numeric("avaliacao").alias("_a"),
        "data_ingestao", ORDER,
    )
    parsed = staged.select(
        "transaction_id", "business_id",
        parse_trimmed_dates("_d").alias("data_venda"), parse_compact_money("_v").alias("valor"),
        coerce_numeric("quantidade").alias("quantidade"),
        normalize_label("forma_pagamento").alias("forma_pagamento"), normalize_label("canal").alias("canal"),
        null_out_of_range("_a", 1.0, 5.0).alias("avaliacao"), "data_ingestao", ORDER,
    )
    return parsed.withColumn("valida", F.coalesce(F.col("data_venda").isNotNull() & (F.col("valor") > 0), F.lit(False)))


def _versions(spark: SparkSession, folder: str, before: int | None = None) -> list[str]:
    """Complete versions of the batches stored in a folder, oldest batch first."""
    batches = sorted(int(n.split("=")[1]) for n in list_dirs(spark, folder) if n.startswith("batch="))
    found = [latest_version(spark, os.path.join(folder, f"batch={b}")) for b in batches if before is None or b < before]
    return [v for v in found if v]


def _stored_apart(keys: DataFrame) -> DataFrame:
    """Write the few keys of a search, so that their size is known and joins can broadcast them."""
    path = scratch_path(keys.sparkSession, "stream-keys")
    keys.write.parquet(path)
    return keys.sparkSession.read.parquet(path)


def _with_key(rows: DataFrame) -> DataFrame:
    """Add a short hash of the transaction id. Searches move only hashes; ids that share one are told apart afterwards."""
    return rows.withColumn("_key", F.xxhash64("transaction_id"))


def _current(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The stored row of each transaction id: the one that comes first in load order.

    Only ids that several batches stored are compared, all other rows are read as they are.
    """
    rows = _with_key(spark.read.parquet(*paths))
    several = _stored_apart(rows.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_key"))
    return lookup_join(rows, several, "_key", "left_anti").unionByName(
        keep_first(lookup_join(rows, several, "_key", "left_semi"), "transaction_id")).drop("_key")


def _stored_before(spark: SparkSession, paths: list[str], batch: DataFrame) -> DataFrame:
    """The stored row of each transaction id of ``batch`` that earlier batches brought too."""
    rows = _with_key(spark.read.parquet(*paths))
    again = _stored_apart(_with_key(batch).select("_key").join(rows.select("_key"), "_key", "left_semi").distinct())
    return keep_first(lookup_join(rows, again, "_key", "left_semi"), "transaction_id").drop("_key")


def process_batch(spark: SparkSession, root: str, rows: DataFrame, batch_id: int) -> None:
    """Handle one micro-batch of raw sales (idempotent for a given batch id)."""
    cleaned = clean_first_rows(first_rows(rows))
    earlier = _versions(spark, os.path.join(root, SALES), batch_id)
    if earlier:
        stored = _stored_before(spark, earlier, rows.where(F.col("transaction_id").isNotNull())).select("transaction_id", F.col(ORDER).alias("_order"), F.when(
            F.col("valida"), F.struct(F.to_date("data_venda").alias("dia"), "valor")).alias("substitui"))
        cleaned = (cleaned.join(stored, "transaction_id", "left")
                   .where(F.col("_order").isNull() | (F.col(ORDER) < F.col("_order"))).drop("_order"))
    else:
        cleaned = cleaned.withColumn("substitui", F.lit(None).cast("struct<dia:date,valor:double>"))
    written = spark.read.schema(cleaned.schema).parquet(
        write_version(cleaned, os.path.join(root, SALES, f"batch={batch_id}")))
    change = lambda dia, sign, valor: (F.col(dia).alias("dia"), F.lit(sign).cast("long").alias("qtd_vendas"), (sign * F.col(valor)).alias("receita"))
    changes = (written.where("valida").withColumn("dia", F.to_date("data_venda")).select(*change("dia", 1, "valor"))
               .unionByName(written.where("substitui is not null").select(*change("substitui.dia", -1, "substitui.valor"))))
    before = _versions(spark, os.path.join(root, DAILY), batch_id)
    if before:
        changes = changes.unionByName(spark.read.schema(DAILY_SCHEMA).parquet(before[-1]))
    merged = changes.groupBy("dia").agg(F.sum("qtd_vendas").alias("qtd_vendas"), F.sum("receita").alias("receita"))
    write_version(merged.where("qtd_vendas > 0"), os.path.join(root, DAILY, f"batch={batch_id}"))


def run_sales_stream(spark: SparkSession, source: str, schema: T.StructType, root: str, checkpoint: str,
                     files_per_trigger: int = 1) -> None:
    """Process every file now in ``source``, oldest first, one group of files per micro-batch.

    A later call with the same checkpoint resumes after the last committed
    micro-batch and picks up only files that arrived since.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source)

    (stream.writeStream.foreachBatch(lambda batch, batch_id: process_batch(spark, root, batch, batch_id))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def clean_sales_table(spark: SparkSession, root: str) -> DataFrame:
    """The clean-sales table after every complete micro-batch: each kept sale once."""
    stored = _versions(spark, os.path.join(root, SALES))
    if not stored:
        return spark.createDataFrame([], "transaction_id string")
    return _current(spark, stored).where("valida").drop("valida", "substitui")


def daily_kpis_table(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of the per-day counts and revenue."""
    stored = _versions(spark, os.path.join(root, DAILY))
    return spark.read.schema(DAILY_SCHEMA).parquet(stored[-1]) if stored else spark.createDataFrame([], DAILY_SCHEMA)
