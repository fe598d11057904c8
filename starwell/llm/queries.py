"""The corpus operators as ready-made queries over the tables documents, pages, benchmark and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwell.llm import clustering, decontamination, infilling, lines, minhash, mixing, pseudonyms, quality, simhash, substrings, toxicity, urls

PSEUDONYM_KEY_SETTING = "spark.starwell.pseudonymKey"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge_urls(_table(spark, tables_dir, "pages"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def personal_data_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data.

    The key comes from the session setting ``spark.starwell.pseudonymKey``. Without one a fixed key is used,
    which keeps runs comparable but hides nothing from a reader of this file.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, "no secret")
    return pseudonyms.pseudonymise(_table(spark, tables_dir, "documents"), key)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once."""
    cut = substrings.remove_repeats(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", "kept_sha256")


def boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that stand on many sources."""
    return lines.line_report(_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items every document contains."""
    return decontamination.contamination_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    return toxicity.score_documents(docs, toxicity.learn_from(docs, _table(spark, tables_dir, "labels")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.words_taken(_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept."""
    judged = quality.judge(_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "character_distance", "word_distance")


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document as a fill-in-the-middle example, and of the text restored from it."""
    made = infilling.fill_in_middle(_table(spark, tables_dir, "documents"), unit="line", seed=7)
    digest = lambda text: F.sha2(text, 256)
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                       digest(infilling.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of 40 centroids for every embedding, with the inertia and a digest of the centroid."""
    assigned, centroids = clustering.cluster_vectors(_table(spark, tables_dir, "embeddings"), k=40, dimensions=64, rounds=5, seed=2)
    texts = [(i, ",".join(map(str, c))) for i, c in enumerate(centroids)]
    digests = spark.createDataFrame(texts, "cluster int, components string").select("cluster", F.sha2("components", 256).alias("centroid_sha256"))
    return clustering.with_inertia(assigned).join(F.broadcast(digests), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def minhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document by its pairs of words."""
    return minhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=2)
