"""Keep one document of each group of near copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.columns import keeps_columns
from logweave.llm.jaccard_join import link_documents
from logweave.llm.stored import stored


@keeps_columns()
def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of documents that share ``percent`` of their ``words``-word shingles: the one with the smallest id.

    Ids may be missing (such rows come last), repeated or reused, so rows go by
    a key made of id and text; of rows equal in both one is kept.  Documents
    without words are all kept.
    """
    key = F.xxhash64("doc_id", "text")
    linked = link_documents(docs.select(key.alias("doc_id"), "text"), words=words, percent=percent)
    groups = linked.where("set_id IS NOT NULL").select(F.col("doc_id").alias("_key"), F.col("component_id").alias("_group")).distinct()
    rows = docs.groupBy(key.alias("_key")).agg(F.min("doc_id").alias("_id"), F.count("*").alias("_rows"))
    rows = stored(groups.join(rows, "_key"), "grouped-rows")
    first = rows.groupBy("_group").agg(F.min(F.struct(F.col("_id").isNull().alias("none"), "_id", "_key")).alias("first"))
    rows = rows.join(first.select("first._key", F.lit(True).alias("_first")), "_key", "left")
    copies = stored(rows.where("_first IS NULL OR _rows > 1").select("_key", "_first"), "near-copies")

    keyed = docs.withColumn("_key", key)
    kept = keyed.join(copies, "_key", "left_anti")
    repeated = copies.where("_first")
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key"]))
    return kept.select(*docs.columns)
