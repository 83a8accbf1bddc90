"""Find benchmark passages in documents, also where some words were changed.

Spaced seeds: a fixed mask of 1s and 0s is laid on every run of words, and
only the words under 1s are hashed, so a changed word under a 0 does not hide a
match.  Equal hashes of a document and a benchmark item line the two up; then
the item is compared with the document word by word along that line.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.columns import keeps_columns
from logweave.llm.stored import stored

#: However the words in place are spread, one of these masks finds an item of SHORTEST words or more
#: that has at least 70% of them on one line.  Chance hits are sorted out by comparing words.
MASKS = ("11101", "10010011", "1000111")
#: Shorter items with changed words can't be told from chance; they are looked for word by word.
SHORTEST = 11
#: Quotes of items with fewer words don't make a document unfit: they are in too many.
TELLING = 5
#: A line with so many words in place within so many words is no chance hit.
SURE, SURE_SPAN = 8, 11
#: Lines without such a stretch count together up to this many words apart.
NEAR = 10
#: A quote of so many words of a longer item counts by itself.
PASSAGE = 50
#: Seeds that are sent to every executor; beyond it they are joined by a shuffle.
MOST_SENT = 500_000


def word_hashes(text: Column) -> Column:
    """The hashes of a text's words: runs of letters and digits, in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", -1)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(words: str, mask: str) -> Column:
    """The hash of the masked words from each position on; empty for fewer words than the mask has."""
    under = [i for i, bit in enumerate(mask) if bit == "1"]
    whole = F.size(words) >= len(mask)
    last = F.when(whole, F.size(words) - len(mask)).otherwise(0)
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in under)))
    return F.when(whole, hashes)


def _dense(places: str, count: int, span: int) -> Column:
    """Whether ``count`` of the rising ``places`` lie within ``span`` words."""
    last = F.size(places) - count
    return (last >= 0) & F.exists(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                                  lambda i: F.get(places, i + count - 1) - F.get(places, i) < span)


def find_contamination(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS, share: float = 0.7) -> DataFrame:
    """Benchmark items that documents hold, whole or nearly.

    ``benchmark``: item_id and text.  Returns text_key (a hash of the
    document's text), item_id, n_matched and n_words, one row for each
    different text and item with at least ``share`` of the item's words in
    place, or of PASSAGE words in a row of a longer item.  Words that were put in or left out shift the rest, which is lined up anew.
    Items of fewer than SHORTEST words count when they are there in full.  Null and empty
    texts and items hold nothing.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("item")).distinct()
    items = stored(items.where(F.size("item") > 0), "benchmark-words")
    short = F.size("item") < SHORTEST
    lengths = sorted(row[0] for row in items.where(short).select(F.size("item")).distinct().collect())
    # A short item is its own seed: a mask without gaps, as long as the item.
    wanted = [(mask, ~short) for mask in masks] + [("1" * n, F.size("item") == n) for n in lengths]
    masks, seeds = [mask for mask, _ in wanted], None
    for number, (mask, has_it) in enumerate(wanted):
        part = items.where(has_it).select(F.lit(number).alias("mask"), "item_id", F.posexplode(_seeds("item", mask)).alias("item_at", "seed"))
        seeds = part if seeds is None else seeds.union(part)
    seeds = stored(seeds, "benchmark-seeds")
    if seeds.count() <= MOST_SENT:
        seeds = F.broadcast(seeds)

    texts = docs.select(F.xxhash64("text").alias("text_key"), word_hashes(F.col("text")).alias("words"))
    # One pass over the texts; each position gives a row for every mask.  The outer form of explode
    # keeps the optimizer from copying the whole expression into a filter on its size.
    laid = texts.select("text_key", F.array(*(_seeds("words", m) for m in masks)).alias("laid"))
    laid = laid.select("text_key", F.posexplode_outer("laid").alias("mask", "hashes"))
    placed = laid.select("text_key", "mask", F.posexplode_outer("hashes").alias("at", "seed"))
    hits = stored(placed.join(seeds, ["seed", "mask"]).select(
        "text_key", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct(), "seed-hits")

    # Compare the whole item along each line; a word counts once, on whichever line it is in place.
    # Chance lines all over a long text must not add up to an item, so only sure lines count together
    # from anywhere (group null); others do so with their neighbours, which share one of two groups.
    hit = hits.select("text_key").distinct()
    if hit.count() <= MOST_SENT:
        hit = F.broadcast(hit)
    near = docs.select("text", F.xxhash64("text").alias("text_key")).join(hit, "text_key", "left_semi")
    near = near.select("text_key", word_hashes(F.col("text")).alias("words")).dropDuplicates(["text_key"])
    place = F.sequence(F.lit(0), F.size("item") - 1)
    same = F.filter(place, lambda i: (i + F.col("shift") >= 0) & (F.get("words", i + F.col("shift")) == F.get("item", i)))
    lines = hits.join(near, "text_key").join(items, "item_id").select(
        "text_key", "item_id", "shift", F.size("item").alias("n_words"), same.alias("same"))
    group = F.floor(F.col("shift") / NEAR)
    groups = F.when(_dense("same", SURE, SURE_SPAN), F.array(group, group + 1, F.lit(None))).otherwise(F.array(group, group + 1))
    lines = lines.withColumn("group", F.explode(groups))
    merged = lines.groupBy("text_key", "item_id", "n_words", "group").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("same")))).alias("same"))
    found = merged.groupBy("text_key", "item_id", "n_words").agg(
        F.max(F.size("same")).alias("n_matched"), F.max(_dense("same", ceil(share * PASSAGE), PASSAGE)).alias("quoted"))
    least = F.when(F.col("n_words") < SHORTEST, F.col("n_words")).otherwise(share * F.col("n_words"))
    return found.where((F.col("n_matched") >= least) | F.col("quoted")).select("text_key", "item_id", "n_matched", "n_words")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold benchmark items: doc_id, item_id, n_matched, n_words."""
    found = find_contamination(docs, benchmark, **options)
    return docs.select("doc_id", F.xxhash64("text").alias("text_key")).join(found, "text_key").drop("text_key")


@keeps_columns()
def without_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item of at least TELLING words, with their own columns."""
    found = find_contamination(docs, benchmark, **options).where(F.col("n_words") >= TELLING)
    found = stored(found.select("text_key").distinct(), "contaminated")
    if found.count() <= MOST_SENT:
        found = F.broadcast(found)
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_key"], "left_anti")
