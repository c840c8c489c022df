"""Jobs over a folder of tables, one function of (spark, folder) per query."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import (
    decontaminate, jaccard, licenses, mixing, pii, quality, repetition, simhash, substrings, token_counts, toxicity, vector_codes, vector_search,
)
from candela.llm.staging import staged

# A fixed key makes runs repeatable; pass a secret one for data that leaves the house.
PSEUDONYM_KEY = "candela"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the folder, whichever of its rows and columns it holds."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def mix_to_weights(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all documents takes from each, with source weights 5, 2, 1 in turn."""
    return mixing.mix_sources(table(spark, root, "documents"), (5.0, 2.0, 1.0), max_epochs=3).drop("copies")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth vector."""
    vectors = table(spark, root, "embeddings")
    return vector_search.search(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def known_licenses_found(spark: SparkSession, root: str) -> DataFrame:
    """Known licence texts and notices in all documents."""
    return licenses.scan_licenses(table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees the labels of the held-out third."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "hits"
    )


def token_counts_of_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document in a byte-level vocabulary of 50,000 pairs; the folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = Path(folder, "byte_bpe_50k.json").read_text(encoding="utf-8")
    return token_counts.count_tokens(table(spark, root, "documents"), vocabulary, limit=1024)


def documents_with_pseudonyms(spark: SparkSession, root: str, key: str = PSEUDONYM_KEY) -> DataFrame:
    """Every document with pseudonyms for personal data and secrets, and the kinds replaced."""
    docs = table(spark, root, "documents").select("doc_id", pii.pseudonyms(F.col("text"), key).alias("p"))
    return docs.select("doc_id", "p.text", F.array_sort("p.kinds").alias("kinds"))


def benchmark_items_found(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold, with up to a fifth of their words edited."""
    return decontaminate.find_benchmark_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected quality grade of every document, the chance that it is good, and whether to keep it."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = quality.fit(docs, labels.select("doc_id", F.col("quality").alias("grade")))
    graded = quality.grade(docs.select("doc_id", "text"), model, good=1)
    return graded.select("doc_id", "expected_grade", "p_good", (F.col("p_good") >= 0.5).alias("keep"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    return simhash.near_duplicates(table(spark, root, "documents"), shingle=4, max_distance=4)


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Words left in every document once passages of 20 words or more that occur earlier are removed."""
    return substrings.remove_repeats(table(spark, root, "documents"), window=20)


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte codes of all embeddings, with the error of each, of its label and a digest of the codebooks."""
    codes, books = vector_codes.compress(table(spark, root, "embeddings"))
    codes = staged(codes, "vector_codes")
    numbers = ",".join(map(str, books.entries.ravel().tolist())) if books else ""
    of_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256")
    )


def repetition_report(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each document: their number, the one of most periods, and digests of all runs and of the rest.

    Of equally many periods, the run that starts first counts, then that of the smaller period.
    """
    found = repetition.find_runs(docs, least=24, times=3)
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("periods"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length")
    )))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.start")).alias("start"),
        "most.length",
        (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their 5-word shingles, over any number of steps."""
    return jaccard.similar_documents(table(spark, root, "documents"), size=5, percent=80)
