"""The documents table turned into training text, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps.
All but the last return the columns of ``documents``; the last adds the sampled
pieces of every text. ``run`` writes every stage's result to the shared scratch
folder, so a lost executor never sets the work back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import decontaminate, jobs, line_dedup, near_dedup, segmentation, toxicity
from vitrine.llm.staging import staged
from vitrine.sources.landing import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the classifier finds toxic."""
    model = jobs.toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).where(F.col("toxicity") < jobs.TOXIC).select(docs.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that many sources share; ``n_chars`` follows the text."""
    return line_dedup.drop_boilerplate_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def sample_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sampled segmentations of every text into subword pieces."""
    return segmentation.sample_segmentations(docs, segmentation.load_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", clean_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("subword pieces", sample_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
