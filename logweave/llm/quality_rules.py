"""Document quality rules with limits learnt from each language and source.

Each document is measured (words, symbols, repetition, capitals, ...).  The
ratios of every (language, source) go into mergeable quantile sketches; their
quartiles give limits that fit that group, in place of one fixed cut-off for
all text.  A group with too few documents takes the limits of its language,
whose sketches are merged from those of its sources, or else of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.columns import keeps_columns
from logweave.llm.stored import stored
from logweave.llm.wordarrays import Words, hash_runs, inner_windows, mix, per_text, slices, windows

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
WINDOW = 8

#: Ratio of each document, and the least distance of its limits from the quartiles.
RATIOS = {
    "word_length": ("try_divide(_word_chars, _n_words)", 1.5),
    "symbol_share": ("try_divide(_n_symbols, _n_words)", 0.1),
    "dup_line_share": ("try_divide(_n_dup_lines, _n_lines)", 0.6),
    "repeat_share": ("try_divide(_n_repeat_words, _n_words)", 0.2),
    "capital_share": ("try_divide(_n_capitals, _word_chars)", 0.2),
}

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def measure_texts(texts: pa.Array) -> list[np.ndarray]:
    """The ``MEASURES`` of each text."""
    words = Words(texts)
    data, limits, first = words.data, words.limits, words.first
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts())

    runs = np.flatnonzero(inner_windows(first, WINDOW))
    hashes = windows(words.hashes(), WINDOW)[runs]
    again = runs[_repeated(mix(hashes + mix(owner[runs])))]
    change = np.zeros(len(owner) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + WINDOW, -1)
    repeat = np.cumsum(change)[:-1] > 0

    # Lines: cut at newlines and where texts begin; only those that hold a word count.
    cuts = np.unique(np.concatenate([limits, np.flatnonzero(data == 10) + 1, [len(data)]]))
    begin, end = cuts[:-1], cuts[1:]
    end = end - (data[end - 1] == 10) if len(end) else end
    full = np.searchsorted(words.start, begin) < np.searchsorted(words.start, end)
    begin, end = begin[full], end[full]
    line_owner = np.searchsorted(limits, begin, "right") - 1
    lines = mix(hash_runs(data, begin, end) + mix(line_owner.astype(np.uint64)))
    earlier = np.ones(len(lines), bool)
    earlier[np.unique(lines, return_index=True)[1]] = False

    count = len(texts)
    return [words.counts(), per_text(words.inside & ((data & 0xC0) != 0x80), limits),
            per_text(_SYMBOL[data], limits), np.bincount(line_owner, earlier, count).astype(np.int64),
            per_text(repeat, first), np.bincount(line_owner, minlength=count), per_text(_CAPITAL[data], limits)]


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document and its measures; a null text counts as empty."""
    kept = docs.select(*keep, F.col("text").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "_text")):
            yield pa.RecordBatch.from_arrays(
                [part.column(i) for i in range(len(keep))] + [pa.array(m) for m in measure_texts(part.column("_text"))],
                [*keep, *(f"_{m}" for m in MEASURES)])

    schema = docs.select(*keep).schema
    for name in MEASURES:
        schema = schema.add(f"_{name}", "long")
    return kept.mapInArrow(run, schema)


def _ratio(name: str):
    return F.expr(RATIOS[name][0])


def learn_limits(measured: DataFrame, spread: float = 6.0, enough: int = 200) -> DataFrame:
    """Limits of each (lang, source): quartiles widened by ``spread`` times their distance.

    ``enough``: documents that a group needs for limits of its own.
    """
    with_words = measured.where("_n_words > 0")
    by_group = with_words.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(_ratio(r)).alias(r) for r in RATIOS))
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(r).alias(r) for r in RATIOS)]
    by_group = stored(by_group, "quality-sketches")
    by_lang = by_group.groupBy("lang").agg(*merged)
    overall = by_group.agg(*merged).where("n > 0")

    def quartiles(df: DataFrame, level: str) -> DataFrame:
        return df.select(*(c for c in ("lang", "source") if c in df.columns), F.struct("n", *(
            F.kll_sketch_get_quantile_double(r, F.array(F.lit(0.25), F.lit(0.75))).alias(r) for r in RATIOS)).alias(level))

    lang = quartiles(by_lang, "of_lang").withColumnRenamed("lang", "_lang")
    joined = (quartiles(by_group, "own").join(lang, F.col("lang").eqNullSafe(F.col("_lang")), "left")
              .join(F.broadcast(quartiles(overall, "of_all")), F.lit(True), "left"))
    chosen = F.when(F.col("own.n") >= enough, F.col("own")).when(F.col("of_lang.n") >= enough, F.col("of_lang")).otherwise(F.col("of_all"))
    limits = []
    for r, (_, least) in RATIOS.items():
        low, high = F.col("q")[r][0], F.col("q")[r][1]
        width = F.greatest(F.lit(least), spread * (high - low))
        limits += [F.round(low - width, 3).alias(f"_{r}_from"), F.round(high + width, 3).alias(f"_{r}_to")]
    return joined.select("lang", "source", chosen.alias("q")).select(
        F.col("lang").alias("_l"), F.col("source").alias("_s"), *limits)


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``_base_failed`` and ``_kept`` to measured documents."""
    base = F.expr("_n_words < 20 OR 100 * _n_repeat_words > 30 * _n_words")
    inside = reduce(lambda a, b: a & b, (
        F.coalesce(_ratio(r).between(F.col(f"_{r}_from"), F.col(f"_{r}_to")), F.lit(True)) for r in RATIOS))
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("_l")) & F.col("source").eqNullSafe(F.col("_s")), "left")
    return joined.withColumn("_base_failed", base).withColumn("_kept", ~F.col("_base_failed") & inside).drop(*limits.columns)


def rate_documents(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed and kept, a row for each input row.  Null and
    empty texts have no words and fail; a null language or source is a group
    like any other; repeated rows are judged alike.
    """
    measured = stored(measure(docs, ["doc_id", "lang", "source"]), "quality-measures")
    rated = judge(measured, stored(learn_limits(measured), "quality-limits"))
    return rated.select("doc_id", *(F.col(f"_{m}").alias(m) for m in MEASURES[:5]),
                        F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept"))


@keeps_columns()
def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns only; texts are read twice and never shuffled."""
    limits = stored(learn_limits(measure(docs, ["lang", "source"])), "quality-limits")
    return judge(measure(docs, docs.columns), limits).where("_kept").select(*docs.columns)
