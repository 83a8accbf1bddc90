"""A table to which each micro-batch of a stream adds its rows once.

Every attempt at a batch writes its own folder.  A batch that is tried again
after a stop has several; a reader takes one finished folder of each batch::

    <path>/000000012-5be01f/part-*.parquet
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .sinks import _glob


class BatchTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a batch; its earlier attempts, if any, stop counting."""
        rows.write.mode("errorifexists").parquet(f"{self.path}/{batch_id:09d}-{uuid.uuid4().hex[:8]}")

    def batches(self) -> dict[int, str]:
        """Batch id -> folder."""
        found = {}
        for marker in sorted(_glob(self.spark, f"{self.path}/*/_SUCCESS")):
            m = re.search(r"/((\d+)-[0-9a-f]+)/_SUCCESS$", marker)
            if m:
                found[int(m.group(2))] = f"{self.path}/{m.group(1)}"
        return found

    def read(self, schema: StructType) -> DataFrame:
        """The rows of all batches; none before the first."""
        paths = list(self.batches().values())
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def before(self, batch_id: int) -> DataFrame | None:
        """The rows of the last batch before this one."""
        earlier = {b: path for b, path in self.batches().items() if b < batch_id}
        return self.spark.read.parquet(earlier[max(earlier)]) if earlier else None
