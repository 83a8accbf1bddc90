"""Running streaming queries to completion over landed data.

Production runs keep a query up with a processing-time trigger; backfills
and tests run ``availableNow``: every input present at start is processed in
as many micro-batches as ``maxFilesPerTrigger`` allows, then the query stops.
Either way progress and state live in the query's checkpoint folder, so a
stopped query resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.sinks import upsert_by_key


def drop_redelivered(stream: DataFrame, position: list[str]) -> DataFrame:
    """Drop copies of a record delivered again at the same position.

    All positions are remembered, on disk in the state store, so records and
    copies may arrive however late and in any order; none is lost or counted twice.
    """
    return stream.dropDuplicates(position)


def run_available(writer_builder: Callable[[], object], checkpoint: str, name: str,
                  state_partitions: int | None = None) -> None:
    """Start ``writer_builder()`` (a DataStreamWriter) with the given
    checkpoint, process all available input, and wait for it to stop.

    A new query fixes its number of state partitions when it first starts
    (later runs take it from the checkpoint).  It defaults to the cluster's
    default parallelism -- one state partition per core -- rather than the
    session's shuffle partition count, which is often sized for batch joins.
    """
    spark = SparkSession.getActiveSession()
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        writer = writer_builder()
        query: StreamingQuery = (writer.option("checkpointLocation", checkpoint)
                                 .queryName(name).trigger(availableNow=True).start())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def maintain_aggregate(aggregated: DataFrame, keys: list[str], target: str, checkpoint: str,
                       name: str, finish: Callable[[DataFrame], DataFrame] | None = None,
                       delete: Callable[[DataFrame], object] | None = None) -> None:
    """Keep a keyed table current from a streaming aggregate.

    Spark's state store holds the running aggregate; each micro-batch emits
    the keys it changed (update mode), and their absolute values replace the
    stored rows under the batch id.  Progress and state live in
    ``checkpoint``, so after a stop or a failure every input takes effect
    exactly once.  ``finish`` shapes the emitted rows; ``delete`` marks rows
    whose key is to be removed.
    """

    def apply(batch: DataFrame, epoch: int) -> None:
        rows = finish(batch) if finish else batch
        upsert_by_key(batch.sparkSession, rows, target, keys,
                      delete=delete(rows) if delete else None, epoch=epoch)

    run_available(lambda: aggregated.writeStream.outputMode("update").foreachBatch(apply),
                  checkpoint, name)
