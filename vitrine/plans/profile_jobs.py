"""Profiling jobs over the sales as delivered (missing tokens read as null)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import profiling as p
from vitrine.sources.landing import read_bronze_sales


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered fields; the load stamp is not part of them."""
    return read_bronze_sales(spark, data_dir).drop("data_ingestao")


def profile_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    kinds = p.kinds_of(_sales(spark, data_dir))
    return spark.createDataFrame(list(kinds.items()), "coluna string, tipo string")


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.summary(_sales(spark, data_dir))


def profile_numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _sales(spark, data_dir)
    return p.numeric_stats(df, p.kinds_of(df))


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _sales(spark, data_dir)
    return p.top_values(df, p.kinds_of(df))


def profile_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _sales(spark, data_dir)
    return p.time_series(df, p.kinds_of(df))


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _sales(spark, data_dir)
    return p.correlations(df, p.kinds_of(df))


def profile_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _sales(spark, data_dir)
    kinds = p.kinds_of(df)
    return p.insights(p.summary(df), p.top_values(df, kinds), p.correlations(df, kinds))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.profile_long(p.profile(_sales(spark, data_dir)))


def profile_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _sales(spark, data_dir)
    return p.approx_medians(df, p.kinds_of(df))


def profile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _sales(spark, data_dir)
    return p.histogram(df, p.kinds_of(df))
