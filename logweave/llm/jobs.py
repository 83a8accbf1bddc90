"""The corpus operators applied to landed tables: job(spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import balanced_mix as mixing
from logweave.llm import decontaminate, divergence, jaccard_join, ordinal_quality, personal_data, perspectives, quality_rules, secret_scan, shuffled_shards, suffix_dedup, token_counts
from logweave.llm.spans import joined
from logweave.sources.tables import read_table


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return token_counts.count_tokens(
        read_table(spark, folder, "documents"), token_counts.tokenizer_path("word_bpe_49k.json"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into 24 written shards; where each document went."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    written = shuffled_shards.shuffle_into_shards(docs.withColumns(
        {"size": (F.octet_length(text) + 8).cast("long"), "text_crc32": F.crc32(text.cast("binary"))}))
    return written.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.rate_documents(read_table(spark, folder, "documents"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, against its source's target."""
    mix = mixing.balanced_mix(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their 4-word shingles."""
    linked = jaccard_join.link_documents(read_table(spark, folder, "documents"), words=4, percent=85)
    return linked.select("doc_id", "n_shingles", "component_id", "set_id")


def _span_digest(found: DataFrame, kinds: list[str]) -> DataFrame:
    return found.select(
        "doc_id", *(F.size(F.array_remove(F.transform("base", lambda s: s["kind"] == F.lit(kind)), False)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Mail and IP addresses, card and phone numbers in every document."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return _span_digest(found, personal_data.KINDS)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other secrets in every document."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    return _span_digest(found, ["assign", "access", "hex"])


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as training text for each of its speakers."""
    return perspectives.rotate_perspectives(read_table(spark, folder, "conversations"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade all documents: 0 for toxic, 1 for poor, 2 for good text, learnt from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select(
        "doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2).alias("grade"))
    return ordinal_quality.grade_documents(docs, ordinal_quality.train(docs, labels))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontaminate.contaminated_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their terms, and the terms that mark each source."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once strings of 100 bytes that stand earlier in the corpus are removed."""
    cut = suffix_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
