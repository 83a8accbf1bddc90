"""Turn raw documents into training shards, stage by stage.

Each stage reads what the one before wrote.  All but the last return the
columns of ``documents``; the last adds each row's shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.llm.balanced_mix import mixed_documents
from logweave.llm.decontaminate import without_contamination
from logweave.llm.near_copies import without_near_copies
from logweave.llm.quality_rules import keep_good_documents
from logweave.llm.shuffled_shards import shuffle_into_shards
from logweave.llm.stored import stored
from logweave.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents outside the limits of their language and source."""
    return keep_good_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of documents that shares 80% of its 5-word shingles: the one with the smallest id."""
    return without_near_copies(docs, words=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_contamination(docs, read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixed_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle all rows and write them as shards."""
    return shuffle_into_shards(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("sharding", sharding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
