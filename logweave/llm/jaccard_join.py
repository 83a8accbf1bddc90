"""Exact Jaccard join of documents on word shingles, and the groups it links.

Prefix filtering: order the shingles of all sets alike, and two sets that are
similar enough must share one among the first few of each.  Here the rarest
shingles come first, and ties are ordered in several different ways; a pair
must pass under every order before its sets are compared.  How common a
shingle is comes from a table of counts by hash, whose size is fixed.

Large groups of copies do not give all their pairs.  Equal sets are one node.
Each shared shingle first links its documents to one leader, the one with
the fewest rare shingles of its own; after that only pairs whose documents are
still apart are looked at, so every group is found whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.llm.stored import discard, stored
from logweave.llm.wordarrays import Words, mix, shingle_sets, slices

COUNT_BITS = 22  # a table of 2**22 counts, 32 MB
ORDERS = 3
PROFILE, MOST = 128, 32_767


def _cells(values: np.ndarray) -> np.ndarray:
    return (mix(values) >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def count_by_cell(rows: DataFrame, values: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """How many of the ``values`` of all rows fall in each of the 2**COUNT_BITS hash cells."""
    part = 1 << 14

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int32)
        for batch in batches:
            cells, found = np.unique(_cells(values(batch)), return_counts=True)
            total[cells] += found.astype(np.int32)
        parts = total.reshape(-1, part)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([parts[i].tobytes() for i in used], pa.binary())], ["part", "counts"])

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(part, np.int64)
        for counts in group.column("counts"):
            total += np.frombuffer(counts.as_py(), np.int32)
        return pa.table({"part": group.column("part")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema, table = "part int, counts binary", np.zeros(1 << COUNT_BITS, np.int64)
    for row in rows.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect():
        table[row["part"] * part:(row["part"] + 1) * part] = np.frombuffer(row["counts"], np.int64)
    return table


def _prefix_length(size: int, percent: int) -> int:
    return size - -(-percent * size // 100) + 1


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(shingles ^ np.uint64(len(shingles))).sum(dtype=np.uint64).view(np.int64))


def _ranked(shingles: np.ndarray, rarity: np.ndarray, order: int) -> np.ndarray:
    """The shingles with the rarest first; ties as the given order has them."""
    return shingles[np.lexsort((mix(shingles + np.uint64(order)), rarity))]


def link_documents(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are alike.

    Two documents link when 100 * |A and B| >= percent * |A or B|.  Returns
    doc_id, n_shingles (set size), set_id (equal for equal sets) and
    component_id (the smallest doc_id that links lead to, its own included), a
    row for each input row.  A-Z count as a-z.  A text with fewer words is one
    shingle; a null text or one without words links with nothing.  Repeated
    rows link with each other.  Where all ids of a group are null, so is
    component_id.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")

    def shingles(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([s for p in slices(batch) for s in shingle_sets(Words(p.column("text")), words)] or [np.zeros(0, np.uint64)])

    counts = count_by_cell(docs, shingles)
    mean = max(1.0, float(counts.mean()))
    level = spark.sparkContext.broadcast((4 * np.log2(np.maximum(counts / mean, 1.0))).astype(np.uint8))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every document's set size and id, and its prefix in the first order."""
        for piece in (p for b in batches for p in slices(b)):
            sets = shingle_sets(Words(piece.column("text")), words)
            ids = [_set_id(s) if len(s) else None for s in sets]
            first = [_ranked(s, level.value[_cells(s)], 0)[:_prefix_length(len(s), percent)].view(np.int64) if len(s) else s.view(np.int64) for s in sets]
            offsets = np.cumsum([0, *map(len, first)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(first))),
                 pa.array([np.bincount((s & np.uint64(PROFILE - 1)).astype(np.int64), minlength=PROFILE).clip(max=MOST) for s in sets], pa.list_(pa.int16()))],
                ["doc_id", "n_shingles", "set_id", "prefix", "profile"])

    described = stored(docs.mapInArrow(describe, "doc_id long, n_shingles long, set_id long, prefix array<long>, profile array<smallint>"), "shingle-prefixes")
    members = stored(described.select("doc_id", "n_shingles", "set_id"), "shingle-members")
    # One row per different set; the prefix of any of its documents is the same.
    nodes = stored(described.where("set_id is not null").groupBy("set_id", "n_shingles").agg(
        F.first("prefix").alias("prefix"), F.first("profile").alias("profile")), "shingle-sets")
    discard(described)
    postings = nodes.select("set_id", "n_shingles", F.posexplode("prefix").alias("place", "shingle"))
    # Most shingles occur once.  A plain count sets them aside before anything else is moved.
    shared = postings.groupBy("shingle").count().where("count > 1").select("shingle")
    postings = stored(postings.join(shared, "shingle", "left_semi"), "shared-shingles")
    leader = F.min(F.struct((F.col("place") / F.col("n_shingles")).alias("depth"), "set_id", "n_shingles", "place"))
    leaders = postings.groupBy("shingle").agg(leader.alias("leader"))

    def may_link(n: str, place: str, m: str, other: str):
        """Sizes are near enough, and enough shingles follow the shared one in both sets."""
        least = F.least(F.col(n) - F.col(place), F.col(m) - F.col(other))
        return ((100 * F.least(n, m) >= percent * F.greatest(n, m))
                & ((100 + percent) * least >= percent * (F.col(n) + F.col(m))))

    to_leader = postings.join(leaders, "shingle").where(F.col("set_id") != F.col("leader.set_id")).where(
        may_link("n_shingles", "place", "leader.n_shingles", "leader.place")).select(
        F.col("set_id").alias("a"), F.col("leader.set_id").alias("b")).distinct()
    found = verified_links(docs, nodes, to_leader, level, words, percent)
    groups = connected_components(found)

    # What is left: documents with a common shingle that no leader has brought together.
    known = postings.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "shingle", "set_id", "n_shingles", "place", F.coalesce("component", "set_id").alias("group"))
    apart = known.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("shingle")
    known = stored(known.join(apart, "shingle"), "unlinked-shingles")
    discard(postings)
    left, right = (known.select("shingle", *(F.col(c).alias(f"{c}_{s}") for c in known.columns[1:])) for s in "ab")
    rest = left.join(right, (left["shingle"] == right["shingle"]) & (F.col("set_id_a") < F.col("set_id_b"))
                     & (F.col("group_a") != F.col("group_b"))
                     & may_link("n_shingles_a", "place_a", "n_shingles_b", "place_b")).select(
        F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct()
    groups = connected_components(found.union(verified_links(docs, nodes, rest, level, words, percent)))
    discard(nodes, known, found)

    labelled = members.join(groups, F.col("set_id") == F.col("node"), "left").withColumn(
        "group", F.coalesce("component", "set_id"))
    smallest = labelled.where("set_id is not null").groupBy(F.col("group").alias("g")).agg(F.min("doc_id").alias("least"))
    return labelled.join(smallest, F.col("group") == F.col("g"), "left").select(
        "doc_id", "n_shingles", "set_id",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"))


def verified_links(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, level, words: int, percent: int) -> DataFrame:
    """The pairs of set ids (a, b) whose sets are alike.

    ``nodes`` has the profile of each set: how many of its shingles fall in each
    of a few hash classes.  Two sets can't share more than the smaller count of
    each class, which settles most pairs.  For the others, sets are built again
    from the texts of their documents only.
    """
    profiles = nodes.select("set_id", "n_shingles", "profile")
    for side in "ab":
        pairs = pairs.join(profiles.select(*(F.col(c).alias(f"{c}_{side}") for c in profiles.columns)), F.col(side) == F.col(f"set_id_{side}"))
    most = F.aggregate(F.zip_with("profile_a", "profile_b", lambda m, n: F.least(m, n)), F.lit(0), lambda total, n: total + n)
    full = F.array_contains("profile_a", F.lit(MOST).cast("smallint"))  # a count that may be higher says nothing
    pairs = pairs.where(full | ((100 + percent) * most >= percent * (F.col("n_shingles_a") + F.col("n_shingles_b")))).select("a", "b")
    pairs = stored(pairs, "candidate-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id"))
    # A table of fixed size keeps most other documents from being built; the joins below are exact.
    flags = count_by_cell(ids, lambda batch: batch.column("set_id").to_numpy().view(np.uint64)) > 0
    wanted = docs.sparkSession.sparkContext.broadcast(flags)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in slices(b)):
            sets = [s for s in shingle_sets(Words(piece.column("text")), words) if len(s)]
            numbers = np.array([_set_id(s) for s in sets], np.int64)
            chosen = np.flatnonzero(wanted.value[_cells(numbers.view(np.uint64))])
            sets = [sets[i] for i in chosen]
            prefixes = [[_ranked(s, level.value[_cells(s)], order)[:_prefix_length(len(s), percent)].view(np.int64)
                         for s in sets] for order in range(1, ORDERS)]
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers[chosen]), pa.array([s.view(np.int64) for s in sets], lists),
                 *(pa.array(p, lists) for p in prefixes)], names)

    names = ["set_id", "shingles", *(f"prefix_{order}" for order in range(1, ORDERS))]
    schema = ", ".join(f"{n} {'long' if n == 'set_id' else 'array<long>'}" for n in names)
    sets = docs.mapInArrow(build, schema).groupBy("set_id").agg(*(F.first(n).alias(n) for n in names[1:]))
    sets = stored(sets, "candidate-sets")
    a, b = (sets.select(*(F.col(n).alias(f"{n}_{s}") for n in names)) for s in "ab")
    both = pairs.join(a, F.col("a") == F.col("set_id_a")).join(b, F.col("b") == F.col("set_id_b"))
    for order in range(1, ORDERS):
        both = both.where(F.arrays_overlap(f"prefix_{order}_a", f"prefix_{order}_b"))
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    alike = (100 + percent) * common >= percent * (F.size("shingles_a") + F.size("shingles_b"))
    links = stored(both.where(alike).select("a", "b"), "links")
    discard(pairs, sets)
    return links
