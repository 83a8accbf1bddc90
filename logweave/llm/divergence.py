"""How the sources of a language differ from one another in their terms.

Terms are counted by 64-bit digest, so that what is shuffled has a fixed width
however long the terms are.  The text of a term is looked up late: for digests
that pass the document limit, to see by their smallest and largest text whether
two terms share a digest, and then for the terms that are reported.  Terms that
share a digest are counted again by their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.jaccard_join import COUNT_BITS, count_by_cell
from logweave.llm.stored import stored
from logweave.llm.wordarrays import LOWER, Words, hash_runs, mix, slices

#: Bytes that are in no term: ASCII other than letters.
NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
COUNTS = "lang string, source string, digest long, term string, count long, docs long"
TERM = ["lang", "digest", "term"]
SCALE = 1_000_000_000
TOP = 10
#: Parts of a language's terms that are compared apart.
PARTS = 64


class _Terms:
    """The terms of a slice of documents, with the digest and the document of each."""

    def __init__(self, piece: pa.RecordBatch, bits: int):
        self.words = Words(piece.column("text"), NOT_LETTER)
        self.lower = LOWER[self.words.data]
        self.digest = (self.words.hashes(lower=True) >> np.uint64(64 - bits)).view(np.int64)
        self.doc = np.repeat(np.arange(piece.num_rows), self.words.counts())

    def texts(self, at: np.ndarray) -> list[str]:
        start, end, data = self.words.start[at], self.words.end[at], self.lower.tobytes()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(start, end)]

    def distinct(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the terms ``at``, the place of one for each different text, and the number of each term's text."""
        other = hash_runs(self.lower ^ np.uint8(0x55), self.words.start[at], self.words.end[at])
        _, first, number = np.unique(mix(other) + self.digest[at].view(np.uint64), return_index=True, return_inverse=True)
        return at[first], number


def _cell_flags(digests: DataFrame) -> np.ndarray:
    """A table of fixed size that is true wherever one of the digests falls."""
    return count_by_cell(digests, lambda batch: batch.column("digest").to_numpy().view(np.uint64)) > 0


def _flagged(flags: np.ndarray, digest: np.ndarray) -> np.ndarray:
    return np.flatnonzero(flags[(mix(digest.view(np.uint64)) >> np.uint64(64 - COUNT_BITS)).astype(np.int64)])


def _count(docs: DataFrame, bits: int, only=None) -> DataFrame:
    """Occurrences of each term, and documents with it, per language and source.

    By digest; with ``only``, a broadcast table of cells, by the text of the terms in them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in slices(b)):
            terms = _Terms(piece, bits)
            groups = list(zip(piece.column("lang").to_pylist(), piece.column("source").to_pylist()))
            numbers = {g: i for i, g in enumerate(dict.fromkeys(groups))}
            group = np.array([numbers[g] for g in groups])[terms.doc]
            if only is None:
                at, term = np.arange(len(terms.digest)), terms.digest
            else:
                at = _flagged(only.value, terms.digest)
                one, term = terms.distinct(at)
            group, doc = group[at], terms.doc[at]
            order = np.lexsort((doc, term, group))
            group, doc, term, at = group[order], doc[order], term[order], at[order]
            new = (np.diff(group, prepend=-1) != 0) | (np.diff(term, prepend=term[:1]) != 0)
            begins = np.flatnonzero(new)
            in_doc = (new | (np.diff(doc, prepend=-1) != 0)).astype(np.int64)
            names, found = list(numbers), group[begins]
            lang, source = (pa.array([n[i] for n in names], pa.string()).take(pa.array(found)) for i in (0, 1))
            texts = [""] * len(begins) if only is None else terms.texts(at[begins])
            yield pa.RecordBatch.from_arrays(
                [lang, source, pa.array(terms.digest[at[begins]]), pa.array(texts, pa.string()), pa.array(np.diff(begins, append=len(term))),
                 pa.array(np.add.reduceat(in_doc, begins) if len(begins) else begins)], ["lang", "source", "digest", "term", "count", "docs"])

    return docs.mapInArrow(count, COUNTS).groupBy("lang", "source", "digest", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _names(docs: DataFrame, bits: int, digests: DataFrame) -> DataFrame:
    """The smallest and the largest text of each of the digests."""
    flags = docs.sparkSession.sparkContext.broadcast(_cell_flags(digests))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in slices(b)):
            terms = _Terms(piece, bits)
            one, _ = terms.distinct(_flagged(flags.value, terms.digest))
            yield pa.RecordBatch.from_arrays([pa.array(terms.digest[one]), pa.array(terms.texts(one), pa.string())], ["digest", "text"])

    found = docs.mapInArrow(name, "digest long, text string").groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    return found.join(digests, "digest", "left_semi")


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * count / total), exactly: long division, three digits at a time."""
    out, rest = count // total, count % total
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // total, rest % total
    return 1 + out


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For terms with their counts by source: sums for each pair of sources, and the terms that stand out in each."""
    for batch in batches:
        langs = batch.column("lang")
        for lang in pc.unique(langs).to_pylist():
            rows = batch.filter(pc.equal(langs, lang))
            sources = rows.column("sources")[0].values
            names, sizes = sources.field("source"), sources.field("size").to_numpy()
            present = rows.column("present")
            row = np.repeat(np.arange(rows.num_rows), np.asarray(present.value_lengths()))
            counts = np.zeros((len(names), rows.num_rows), np.int64)
            counts[pc.index_in(present.flatten().field("source"), names).to_numpy(), row] = present.flatten().field("count").to_numpy()
            twice = 2 * rows.column("n_terms")[0].as_py()
            p = share(counts + 2, sizes[:, None] + twice)
            q = share(counts.sum(axis=0) + 2, np.int64(sizes.sum() + twice))
            digests, terms = rows.column("digest"), rows.column("term")
            for i, source in enumerate(names.to_pylist()):
                sums = distance(p[i], p).sum(axis=1)
                others = np.delete(np.arange(len(names)), i)
                yield _found(lang, source, "pair", names.take(pa.array(others)), pa.nulls(len(others), pa.int64()), sums[others])
                value = distance(p[i], q)
                above = np.flatnonzero((counts[i] > 0) & (p[i] > q))
                if len(above) > TOP:  # no other term of this batch can be among the first
                    above = above[value[above] >= np.partition(value[above], -TOP)[-TOP]]
                yield _found(lang, source, "term", terms.take(pa.array(above)), digests.take(pa.array(above)), value[above])


def _found(lang: str, source: str, part: str, item: pa.Array, digest: pa.Array, value: np.ndarray) -> pa.RecordBatch:
    same = [pa.array([x] * len(value), pa.string()) for x in (lang, source, part)]
    return pa.RecordBatch.from_arrays([*same, item, digest, pa.array(value)], ["lang", "source", "part", "item", "digest", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 10, digest_bits: int = 64) -> DataFrame:
    """Compare the sources of each language by the shares of their terms.

    ``docs``: text, lang, source; null counts as ''.  A term is a run of letters
    and non-ASCII characters, A-Z as a-z, that ``least_docs`` documents of the
    language have.  With V terms, a group with n occurrences of a term, N of all,
    has the share p = 1 + floor(10**9 * (n + 2) / (N + 2 * V)); two shares differ
    by floor((p - q)**2 / (p + q)).

    Returns lang, source, part, item, value and rank (by value, highest first,
    then by item).  Part 'pair' has each other source, with the differences of
    all terms added up (0 where the language has none).  Part 'term' has the
    ``TOP`` terms that the source uses more than its language as a whole, with
    their difference.  Repeated rows count each time; without documents there is no row.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    terms = _kept_terms(_count(docs, digest_bits), least_docs)
    names = stored(_names(docs, digest_bits, terms.select("digest").distinct()), "term-texts")
    clashing = names.where("low != high").select("digest")
    if not clashing.isEmpty():
        flags = docs.sparkSession.sparkContext.broadcast(_cell_flags(clashing))
        apart = _kept_terms(_count(docs, digest_bits, flags).join(clashing, "digest", "left_semi"), least_docs)
        terms = terms.join(clashing, "digest", "left_anti").unionByName(apart)

    sizes = terms.select("lang", F.explode("present").alias("p")).groupBy("lang", "p.source").agg(F.sum("p.count").alias("size"))
    groups = stored(docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").fillna(0, ["size"]), "source-sizes")
    langs = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "size"))).alias("sources"))
    langs = langs.join(terms.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang")
    # There are few languages, so each is dealt over several tasks.
    part = F.pmod("digest", F.lit(PARTS))
    langs = langs.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    compared = stored(terms.withColumn("part", part).join(langs, ["lang", "part"]).mapInArrow(
        _compare, "lang string, source string, part string, item string, digest long, value long"), "source-differences")

    sums = compared.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"]).withColumn("part", F.lit("pair"))
    group = Window.partitionBy("lang", "source", "part")
    best = compared.where("part = 'term'").withColumn("place", F.rank().over(group.orderBy(F.desc("value")))).where(F.col("place") <= TOP)
    best = best.join(names.select("digest", "low"), "digest").withColumn("item", F.when(F.col("item") != "", F.col("item")).otherwise(F.col("low")))
    columns = ["lang", "source", "part", "item", "value"]
    ranked = pairs.select(*columns).unionByName(best.select(*columns)).withColumn(
        "rank", F.row_number().over(group.orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= TOP))


def _kept_terms(counts: DataFrame, least_docs: int) -> DataFrame:
    """Terms in enough documents of their language, with their counts in each source."""
    kept = counts.groupBy(*TERM).agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("present"))
    return stored(kept.where(F.col("docs") >= least_docs).drop("docs"), "kept-terms")
