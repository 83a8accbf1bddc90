"""A random order of a whole corpus, written as shards of equal row counts.

Two passes, as for a shuffle on disks.  The first scatters rows by a seeded
hash into buckets that fit in memory.  The second puts each bucket's rows in
a random order (Fisher-Yates) and writes them.  Bucket after bucket, this is
one random order of all rows, which is cut into shards of consecutive rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.columns import keeps_columns
from logweave.llm.stored import stored

PART_ROWS = 1_000


@keeps_columns("shard", "slot")
def shuffle_into_shards(docs: DataFrame, shards: int = 24, seed: int = 17, bucket_bytes: int = 24 << 20) -> DataFrame:
    """Write all rows in random order; return them as read back from the shards.

    Adds ``shard`` (0 to shards - 1, row counts at most one apart) and
    ``slot`` (place in the shard, from 0 without gaps).  The result depends
    only on the rows and the arguments.  Columns of those names are replaced.
    Null ids and texts are ordinary values; rows that are equal throughout may
    change places; an empty table gives an empty one.
    """
    rows, size = docs.agg(F.count("*"), F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()
    buckets = max(1, math.ceil((size or 0) / bucket_bytes))
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    placed = docs.withColumn("_key", key).withColumn("_bucket", F.pmod(F.xxhash64("_key"), F.lit(buckets)))

    # Where each bucket begins in the whole order: one row per bucket, not per document.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = placed.groupBy("_bucket").count().select(
        "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_begin"))
    begins = stored(begins, "shard-buckets")

    def permute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = pa.Table.from_batches(batches)
        number, begin = bucket.column("_bucket")[0].as_py(), bucket.column("_begin")[0].as_py()
        known = pc.sort_indices(bucket.column("_key")).to_numpy()  # whatever order the rows came in
        order = known[np.random.default_rng([seed, number]).permutation(bucket.num_rows)]
        bucket = bucket.drop_columns(["_key", "_bucket", "_begin"])
        # Rows leave in small parts, so that only one copy of the bucket is held.
        for done in range(0, len(order), PART_ROWS):
            part = order[done:done + PART_ROWS]
            place = begin + done + np.arange(len(part))
            shard = place * shards // rows
            slot = place - -(-shard * rows // shards)
            yield from (bucket.take(pa.array(part)).append_column("shard", pa.array(shard, pa.int32()))
                        .append_column("slot", pa.array(slot)).combine_chunks().to_batches())

    schema = docs.schema.add("shard", "integer").add("slot", "long")
    shuffled = placed.join(begins, "_bucket").groupBy("_bucket").applyInArrow(permute, schema)
    return stored(shuffled, "shards")
