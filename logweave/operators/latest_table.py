"""A keyed table that keeps the latest row of each key, in whatever order rows land.

Every merge appends one folder with the last row of each key in the batch;
nothing stored is rewritten.  A reader takes the last row of each key over all
folders, by the table's own order columns and not by when a row was written.
Merging is therefore the same in any landing order, however the input is cut
into batches, and when a batch is merged again after a failure.

::

    <path>/000000004-000000004-1f2e3d/part-*.parquet    one merge
    <path>/000000001-000000003-77aa01/part-*.parquet    three merges, put together

A folder counts once Spark has marked it with ``_SUCCESS``.  Folders of like
size are put together, so their number grows with the logarithm of the table's
size and a row is rewritten about as often.  Folders that a larger one covers
are superseded; :meth:`LatestTable.clear` removes those that this object wrote.

A table has one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .sinks import _fs, _glob

#: So many folders of like size are put together.
SPREAD = 4


@dataclass(frozen=True)
class Version:
    """A committed folder and the merges it holds."""

    first: int
    last: int
    path: str

    def covers(self, other: "Version") -> bool:
        wider = (self.last - self.first, self.path) > (other.last - other.first, other.path)
        return self.first <= other.first and other.last <= self.last and wider


class LatestTable:
    """``keys`` identify a row, ``order`` says which of its versions is the last.

    Rows whose column ``deleted`` is true remove their key.  They stay stored,
    so an older row that lands later does not bring the key back.  With
    ``deleted`` as the first of ``order`` a deletion outlasts newer rows too.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str],
                 deleted: str | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        self.keys, self.order, self.deleted = list(keys), list(order), deleted
        self._written: set[str] = set()

    # -- folders -------------------------------------------------------------

    def committed(self) -> list[Version]:
        found = []
        for marker in _glob(self.spark, f"{self.path}/*/_SUCCESS"):
            m = re.search(r"/((\d+)-(\d+)-[0-9a-f]+)/_SUCCESS$", marker)
            if m:
                found.append(Version(int(m.group(2)), int(m.group(3)), f"{self.path}/{m.group(1)}"))
        return sorted(found, key=lambda v: (v.first, v.last, v.path))

    def current(self) -> list[Version]:
        """The folders that make up the table, oldest merge first."""
        found = self.committed()
        return [v for v in found if not any(w.covers(v) for w in found)]

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        path = f"{self.path}/{first:09d}-{last:09d}-{uuid.uuid4().hex[:8]}"
        rows.write.mode("errorifexists").parquet(path)
        self._written.add(path)

    # -- rows ----------------------------------------------------------------

    def latest(self, rows: DataFrame) -> DataFrame:
        """The last row of each key."""
        rest = [c for c in rows.columns if c not in self.keys]
        last = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), F.struct(*self.order)).alias("__last"))
        return last.select(*self.keys, *[F.col("__last")[c].alias(c) for c in rest])

    def create(self, schema: StructType) -> None:
        """Create the table without rows, when absent."""
        if not self.committed():
            self._write(self.spark.createDataFrame([], schema), 0, 0)

    def merge(self, batch: DataFrame) -> None:
        """Take in a batch, with any number of rows a key; create the table when absent."""
        number = max((v.last for v in self.committed()), default=0) + 1
        self._write(self.latest(batch), number, number)
        self._join_like_sized()

    def stored(self) -> DataFrame:
        """The last row of each key, deletions included."""
        return self._rows(self.current())

    def read(self) -> DataFrame:
        """The current rows."""
        rows = self.stored()
        return rows if self.deleted is None else rows.where(~F.coalesce(self.deleted, F.lit(False)))

    def _rows(self, versions: list[Version]) -> DataFrame:
        rows = self.spark.read.option("mergeSchema", "true").parquet(*[v.path for v in versions])
        return rows if len(versions) == 1 else self.latest(rows)  # one folder has a row for each key

    # -- upkeep --------------------------------------------------------------

    def _size(self, version: Version) -> int:
        fs, jvm = _fs(self.spark, version.path)
        return fs.getContentSummary(jvm.org.apache.hadoop.fs.Path(version.path)).getLength()

    def _join_like_sized(self) -> None:
        """Put the newest folders together, once enough of them are of like size."""
        run, total = [], 0
        for version in reversed(self.current()):
            size = self._size(version)
            if run and size > 2 * total:
                break
            run.insert(0, version)
            total += size
        if len(run) >= SPREAD:
            self._write(self._rows(run), run[0].first, run[-1].last)

    def compact(self) -> None:
        """Put the whole table into one folder."""
        versions = self.current()
        if len(versions) > 1:
            self._write(self._rows(versions), versions[0].first, versions[-1].last)

    def clear(self) -> list[str]:
        """Remove the superseded folders that this object wrote; returns their paths.

        Folders left by other runs stay.  Readers must not be inside a query
        on an older version meanwhile.
        """
        needed = {v.path for v in self.current()}
        old = sorted({v.path for v in self.committed()} & self._written - needed)
        for path in old:
            fs, jvm = _fs(self.spark, path)
            fs.delete(jvm.org.apache.hadoop.fs.Path(path), True)
            self._written.discard(path)
        return old
