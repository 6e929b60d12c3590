"""The operators of this subpackage applied to whole tables: functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (
    chat, decontaminate, html_text, line_dedup, merkle, near_dedup, pii, quality, segmentation, shards, token_files, toxicity,
    whitening,
)
from vitrine.session import scratch_path
from vitrine.sources.landing import read_table

#: Scores from here on count as toxic.
TOXIC = 0.3


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on sets of two-word shingles."""
    groups = near_dedup.near_duplicate_groups(read_table(spark, data_dir, "documents"), words=2)
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, by the thresholds of its language and source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    return quality.judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "base_failed", "kept")


def _held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels are left for measuring the classifier."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Toxicity classifier fitted without the held-out quarter."""
    return toxicity.train(documents, labels, ~_held_out(F.col("doc_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored = toxicity.score(docs.select("doc_id", "text"), model, to="score")
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that many sources share, and how many lines each one lost."""
    docs = read_table(spark, data_dir, "documents")
    return line_dedup.drop_boilerplate_lines(docs, removed_col="lines_removed").select("doc_id", "text", "lines_removed")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, one row for each document and item."""
    found = decontaminate.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "equal_words")


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in 40 shards with equal row counts and the same mixture of sources."""
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shards.assign_shards(rows, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and describe them by what reading the result back gives."""
    out = chat.format_chats(conversations).withColumn("turns", chat.read_turns(F.col("formatted"))).withColumn(
        "loss", chat.trained_text(F.col("segments")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                      F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                      F.length("formatted").cast("long").alias("formatted_chars"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document: counts by kind and all spans."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [pii.count_spans(F.col("base"), kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.spans_text(F.col("base")), 256).alias("base_sha256"),
                        pii.spans_text(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document into subword pieces."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return segmentation.sample_segmentations(docs, segmentation.load_vocabulary())


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, and whether the documents still match it after some lost their line feeds."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"))).otherwise(F.col("text"))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", merkle.record_digest(*map(F.col, [*fields, "text"])).alias("leaf"),
        merkle.record_digest(*map(F.col, fields), tampered).alias("found"))
    proven = merkle.merkle_manifest(records, "leaf", "source", "doc_id")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings_text(F.col("path")), 256).alias("proof_sha256"),
                         merkle.folded_root(F.col("found"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids in files of equal-length sequences; what reading the files back gives."""
    docs = read_table(spark, data_dir, "documents")
    files = token_files.write_sequences(docs, scratch_path(spark, "sequences"), token_files.tokenizer_path(), end_id=2)
    return token_files.read_documents(files).select("doc_id", "start", "n_tokens", "ids_crc32")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen whitened components of every usable embedding, one row each, with figures on the fit."""
    fit = whitening.whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), components=16)
    explained = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances]).cast("array<double>")
    return fit.rows.select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", F.col("col").alias("whitened"),
        F.get(explained, F.col("pos")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
