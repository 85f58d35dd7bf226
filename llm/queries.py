"""The operators applied to whole tables: each job takes a session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcounts.session import shared_dir
from llm import byte_pairs, chat, credentials, decontamination, jaccard, licences, personal_data, prefix_tree, quality, sentencepiece_sampling, spans, toxicity, turn_repair


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licence sentences and licences that each document names."""
    found = licences.with_licences(_table(spark, tables, "documents").select("doc_id", "text"))
    return found.select("doc_id", "sentence_ids", "licences")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The measures of each document, and whether rules and perplexity keep it."""
    judged = quality.with_quality(_table(spark, tables, "documents").select("doc_id", "text", "lang"))
    return judged.select("doc_id", "quality.*")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, digest and positions of the personal data in each document."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(documents)
    base = spans.of_kinds(F.col("spans"), personal_data.BASE_KINDS)
    return found.select(
        "doc_id",
        *[spans.count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS],
        spans.digest(spans.listed(base)).alias("base_sha256"),
        spans.listed(F.col("spans")).alias("spans"),
    )


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, digest and positions of the secrets in each document."""
    found = credentials.with_secrets(_table(spark, tables, "documents").select("doc_id", "text"))
    base = spans.of_kinds(F.col("spans"), credentials.BASE_KINDS)
    return found.select(
        "doc_id",
        *[spans.count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in credentials.BASE_KINDS],
        spans.digest(spans.listed(base)).alias("base_sha256"),
        spans.listed(F.col("spans")).alias("spans"),
        F.array_max(F.transform("spans", lambda s: s["score"])).alias("max_guess_cost"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of every conversation, read back from its formatted text.

    ``conversations`` has one row for each turn.  Turns with the same number
    are ordered by role and text.
    """
    turn = F.struct("turn", "role", "text")
    records = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("messages"))
    records = records.withColumn("messages", F.transform("messages", lambda m: F.struct(m["role"], m["text"])))
    formatted = chat.turns_of_table(records, ["messages"]).select(
        "conv_id", chat.format_turns(F.col("turns")).alias("blocks")
    )
    formatted = formatted.withColumn("formatted", chat.joined(F.col("blocks")))
    read = formatted.withColumns(
        {"turns": chat.read_turns(F.col("formatted")), "loss": chat.loss_text(F.col("blocks"))}
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        spans.digest(lines).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        spans.digest(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of every ``conv_id`` of ``conversations``.

    Those without a row in ``turns`` have no faults and an empty repair.
    """
    shared_dir(turns.sparkSession)
    faults = turn_repair.with_faults(turns).checkpoint()
    found = turn_repair.repairs(faults).checkpoint()
    line = F.struct("turn", F.concat("role", F.lit(":"), "text").alias("line"))
    whole = turn_repair.repaired_turns(faults, found).groupBy("conv_id").agg(F.sort_array(F.collect_list(line)).alias("lines"))
    whole = whole.select("conv_id", F.array_join("lines.line", "\n").alias("whole"))
    joined = conversations.select("conv_id").distinct().join(found, "conv_id", "left").join(whole, "conv_id", "left")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return joined.select(
        "conv_id",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        spans.digest(F.coalesce("whole", F.lit(""))).alias("repaired_sha256"),
    )


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree of conversation openings, with a digest of the conversations that end at each node."""
    tree = prefix_tree.prefix_tree(turns, conversations)
    ends = F.array_join(F.col("ends").cast("array<string>"), ",")
    return tree.withColumn("ends_sha256", spans.digest(ends)).drop("ends")


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    shared_dir(spark)
    return jaccard.with_groups(_table(spark, tables, "documents").select("doc_id", "text"))


def tokenizer_file(name: str) -> bytes:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenizer_model() -> bytes:
    """The SentencePiece model."""
    return tokenizer_file("piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """A sampled segmentation of each document into SentencePiece pieces."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    encoded = sentencepiece_sampling.with_pieces(documents, tokenizer_model())
    return encoded.select("doc_id", F.size("encoded.pieces").alias("n_pieces"), "encoded.*")


def document_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """The number and digest of each document's byte-pair tokens, and the digest of the bytes they stand for."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.with_token_ids(_table(spark, tables, "documents").select("doc_id", "text"), ranks)
    return byte_pairs.with_decoded(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        spans.digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Each benchmark item that a document holds, with their similarity."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    found = decontamination.with_leaks(documents, _table(spark, tables, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def _fold(folds: int) -> Column:
    """The part of the documents that a document belongs to; those without an id are in part 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's toxicity, learnt from two thirds of the labelled documents."""
    documents = _table(spark, tables, "documents").select("doc_id", "text", (_fold(3) == 1).alias("held_out"))
    labels = _table(spark, tables, "labels").select("doc_id", "toxic")
    sample = toxicity.labelled_sample(documents.where(~F.col("held_out")), labels)
    scored = toxicity.with_toxicity(documents, sample)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
