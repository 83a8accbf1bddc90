"""Mix sources to target weights by balanced sampling (the cube method).

A source's target against its size says how often each of its documents is
taken on average: some whole times, and once more with a certain probability.
Drawing that last time independently would let totals drift.  The cube method
moves the probabilities together, always along a direction that leaves the
sums of documents and of words as they are, until each is 0 or 1.  Blocks of a source do
this side by side; the few documents that a block leaves undecided go on to
the next round, and only the last handful are rounded without balance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.columns import keeps_columns
from logweave.llm.stored import stored
from logweave.llm.wordarrays import Words, slices

EPS = 1e-9


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (3, 1, 2),
                   share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources by code point, null last, have the ``weights`` in turn and share
    ``share`` times all words; none gets over ``most`` times its own, and what
    it can't take goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, left, full = share * sum(sizes.values()), list(names), {}
    while left:
        rest, by = total - sum(full.values()), sum(weight[s] for s in left)
        over = [s for s in left if rest * weight[s] / by > most * sizes[s]]
        if not over:
            return full | {s: rest * weight[s] / by for s in left}
        full |= {s: most * sizes[s] for s in over}
        left = [s for s in left if s not in over]
    return full


def settle(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator, last: bool) -> np.ndarray:
    """Flight: move the chances until at most two lie strictly between 0 and 1.

    Each step moves three documents along the one direction that keeps both
    sum(chance) and sum(chance * size).  Large documents go first, so that
    small ones are left.  ``last``: also land the rest, as near to the sum of
    sizes as can be.
    """
    chance = chance.copy()
    active: list[int] = []
    draws = iter(rng.random(len(chance) + 8).tolist())
    for i in np.argsort(-size, kind="stable").tolist():
        if not EPS < chance[i] < 1 - EPS:
            continue
        active.append(i)
        if len(active) < 3:
            continue
        a, b, c = active
        u = (float(size[b] - size[c]), float(size[c] - size[a]), float(size[a] - size[b]))
        if u == (0.0, 0.0, 0.0):
            u = (1.0, -1.0, 0.0)
        p = [float(chance[k]) for k in active]
        up = min((1 - x) / d if d > 0 else -x / d for x, d in zip(p, u) if d)
        down = min(x / d if d > 0 else (x - 1) / d for x, d in zip(p, u) if d)
        step = up if next(draws) * (up + down) < down else -down
        for k, x, d in zip((a, b, c), p, u):
            chance[k] = x + step * d
        active = [k for k in active if EPS < chance[k] < 1 - EPS]
    if last and active:
        chance[active] = min(product((0.0, 1.0), repeat=len(active)),
                             key=lambda pick: abs(np.dot(np.array(pick) - chance[active], size[active])))
    return np.where(chance < EPS, 0.0, np.where(chance > 1 - EPS, 1.0, chance))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in slices(b)):
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("source"), part.column("_key"),
             pa.array(Words(part.column("text")).counts())], ["doc_id", "source", "_key", "size"])


def balanced_mix(docs: DataFrame, seed: int = 23, block: int = 20_000, **targets) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, size (words), source_size, target (its source's),
    copies, and ``_key`` (a hash of id and text), a row for each input row.
    ``targets``: as for :func:`source_targets`.  No document is taken more
    than ``most`` times, rounded up.  Texts without words and null texts
    have size 0.  A null source is a source.  Rows that are equal throughout
    are interchangeable.  The same rows give the same mix.
    """
    keyed = docs.select("doc_id", "source", "text", F.xxhash64(F.lit(seed), "doc_id", "text").alias("_key"))
    sized = stored(keyed.mapInArrow(_count_words, "doc_id long, source string, _key long, size long"), "mix-sizes")
    # One row per source.
    sums = {r["source"]: (r["words"], r["docs"]) for r in
            sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("docs")).collect()}
    target = source_targets({s: w for s, (w, _) in sums.items()}, **targets)
    table = sized.sparkSession.createDataFrame(
        [(s, w, float(target[s]), target[s] / w if w else 0.0, max(1, -(-n // block))) for s, (w, n) in sums.items()],
        "_s string, source_size long, target double, _rate double, _blocks long")
    base = (sized.join(table, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
            .withColumn("_whole", F.floor(F.col("_rate") + EPS)).withColumn("chance", F.greatest(F.lit(0.0), F.col("_rate") - F.col("_whole")))
            .withColumn("_block", F.pmod(F.xxhash64("_key"), F.col("_blocks"))))

    def flight(last: bool):
        def run(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("_key")  # whatever order the rows came in
            size = rows.column("size").to_numpy()
            rng = np.random.default_rng([seed, int(last), len(size), int(size.sum())])
            chance = settle(rows.column("chance").to_numpy(), size, rng, last)
            return rows.set_column(rows.column_names.index("chance"), "chance", pa.array(chance))
        return run

    blocks = stored(base.groupBy("source", "_block").applyInArrow(flight(False), base.schema), "mix-flight")
    open_ = F.col("chance").between(EPS, 1 - EPS)
    # Each block leaves two documents at most; blocks are joined until one per source is left.
    done, rest, count = blocks.where(~open_), blocks.where(open_), max([n for _, n in sums.values()], default=0)
    while count > block * block:
        joined = rest.withColumn("_block", F.floor(F.col("_block") / (block // 2)))
        moved = stored(joined.groupBy("source", "_block").applyInArrow(flight(False), base.schema), "mix-flight")
        done, rest, count = done.unionByName(moved.where(~open_)), moved.where(open_), count // (block // 2)
    landed = rest.groupBy("source").applyInArrow(flight(True), base.schema)
    return done.unionByName(landed).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("_whole") + F.round("chance")).cast("long").alias("copies"), "_key")


@keeps_columns()
def mixed_documents(docs: DataFrame, seed: int = 23, **targets) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns.

    Of rows with equal id, text and source one stands for all: it is taken as often as they are together.
    """
    mix = balanced_mix(docs, seed=seed, **targets)
    mix = stored(mix.select(F.xxhash64("_key", "source").alias("_row"), F.col("copies").cast("int").alias("_times")), "mix-copies")
    rows = mix.groupBy("_row").agg(F.sum("_times").cast("int").alias("_times"), F.count("*").alias("_rows"))
    keyed = docs.withColumn("_row", F.xxhash64(F.xxhash64(F.lit(seed), "doc_id", "text"), "source"))
    taken = keyed.join(rows.where("_rows = 1 AND _times > 0").drop("_rows"), "_row")
    repeated = stored(mix.where("_times > 0").join(rows.where("_rows > 1").select("_row"), "_row"), "mix-repeated")
    if not repeated.isEmpty():
        # A row for each time the mix has it, so that no task writes all copies of a text.
        one = keyed.join(repeated.select("_row").distinct(), "_row", "left_semi").dropDuplicates(["_row"])
        taken = taken.unionByName(one.join(repeated, "_row"))
    return taken.withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns)
