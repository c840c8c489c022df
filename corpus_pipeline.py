"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept, applies its
decisions and returns documents with their columns unchanged; the last one
returns the mix.  Every stage's result is written as Parquet and read back, so
a lost executor repeats at most one stage.

    from corpus_pipeline import run
    spark.conf.set("candela.pseudonym.key", secret)
    run(spark, "/data/corpus").write.parquet("/data/mix")

Without a secret key of your own, whoever has this code can turn pseudonyms back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import decontaminate, mixing, pii, quality, simhash
from candela.llm.queries import PSEUDONYM_KEY, table
from candela.llm.staging import staged


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good."""
    ratings = table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("grade"))
    return quality.select_good(docs, ratings, good=1, least=0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that of the smallest id."""
    return simhash.first_of_each_group(docs, shingle=4, max_distance=4)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_benchmark_items(docs, table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data and secrets, made with the key that the session's setting names."""
    return pii.replace_personal_data(docs, spark.conf.get("candela.pseudonym.key", PSEUDONYM_KEY))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by source weight, some of them more than once."""
    return mixing.mixed_documents(docs, weights=(5.0, 2.0, 1.0), max_epochs=3)


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("PII pseudonyms", hide_personal_data),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "documents")
    return docs
