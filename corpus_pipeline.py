"""From raw documents to a training mix: filter, deduplicate, decontaminate, then weigh the sources.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps; the last returns the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwell.llm import decontamination, lines, mixing, simhash, toxicity
from starwell.session import new_run_folder


def toxicity_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the learned lexicon does not find toxic."""
    return toxicity.drop_toxic(docs, toxicity.learn_from(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def line_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that stand on many sources; n_chars follows the text."""
    cut = lines.drop_spread_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def benchmark_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mixing.words_taken(docs)


STAGES = [
    ("toxicity", toxicity_stage),
    ("line_dedup", line_stage),
    ("simhash_near_dedup", near_duplicate_stage),
    ("benchmark_decontamination", benchmark_stage),
    ("source_mixing", mixing_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table. Each result is written to the shared folder and read back."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
