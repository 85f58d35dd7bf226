"""Cleaning of a document table in five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import decontamination, jaccard, personal_data, quality, queries, sentencepiece_sampling
from roadcounts.session import new_work_dir, shared_dir


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.with_quality(docs, output="_quality").where("_quality.kept").drop("_quality")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, or any if none has an id.

    Rows are told apart by a digest of all their columns, as ids may be missing
    or repeated.  Texts without words are no copies and all stay.
    """
    shared_dir(spark)
    columns = ["text", *[c for c in docs.columns if c != "text"]]
    digests = {"_one": F.xxhash64(*columns), "_two": F.xxhash64(F.lit(1), *columns)}
    has_words = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    rows = docs.where(has_words).withColumns(digests)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *digests)
    groups = jaccard.with_groups(rows.select(order.alias("row"), "text"), key="row", width=5, percent=80)
    kept = groups.select("component_id._one", "component_id._two").distinct()
    first = rows.join(kept, [*digests], "left_semi").dropDuplicates([*digests]).drop(*digests)
    return first.select(docs.columns).unionByName(docs.where(~has_words))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.with_leaks(docs, benchmark, output="_leaks")
    return found.where(F.size("_leaks") == 0).drop("_leaks")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in every text by its kind."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's sampled SentencePiece pieces."""
    encoded = sentencepiece_sampling.with_pieces(docs, queries.tokenizer_model())
    return encoded.select("doc_id", "lang", "source", "encoded.*")


STAGES = [
    ("quality rules", keep_quality),
    ("near copies", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents, written to the shared folder in between."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
