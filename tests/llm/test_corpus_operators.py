"""Corpus operators against brute force, on small rows with odd cases.

All texts, numbers and keys here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import pytest

from pyspark.sql import functions as F

import corpus_pipeline
from logweave.llm import (balanced_mix, decontaminate, jaccard_join, near_copies, ordinal_quality, personal_data, perspectives,
                          quality_rules, secret_scan, shuffled_shards, token_counts)
from logweave.llm.spans import joined

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, base string"


def table(spark, texts):
    rows = [(i, t, ["en", "fr", None][i % 3], ["a", "b", None][i % 3], 0, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    out = [None, "", " \t\n", "one", "One", "a b c", "a\x0bb\x0cc", "x" * 5000, "it's 'll we'll <|endoftext|> 'S", "日本語 ΑΣ Σ ﬁ ǅ"]
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(30, 300))
        out.append(" ".join(base))
        for edits in (0, 1, 2, 5):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            out.append("\n".join([" ".join(copy[:20]), " ".join(copy[20:])]))
    return [*out, " ".join(words * 60)]


def test_token_counts_equal_the_library(spark, texts):
    from tokenizers import Tokenizer

    path = token_counts.tokenizer_path("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(table(spark, texts), path).collect():
        text = texts[row["doc_id"]] or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), expected, expected > 2048)


def test_shards_hold_every_row_once(spark, texts):
    docs = table(spark, texts)
    rows = shuffled_shards.shuffle_into_shards(docs, shards=7, bucket_bytes=20_000).collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter(enumerate(texts))
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = shuffled_shards.shuffle_into_shards(docs.repartition(5), shards=7, bucket_bytes=20_000).collect()
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in rows} == {(r["doc_id"], r["shard"], r["slot"]) for r in again}


def test_linked_groups_equal_all_pairs(spark, texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text in enumerate(texts):
        words = WORD.findall((text or "").translate(lower))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = jaccard_join.link_documents(table(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_one_row_is_kept_of_near_copies_whatever_their_ids(spark):
    rng = random.Random(3)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(5))
    rows = [(1, a), (1, a), (1, a), (2, a + " end"),  # repeated
            (None, b), (None, b), (None, b + " end"),  # without ids
            (7, c), (5, c), (7, d),  # 7 is a copy and also a document of its own
            (9, e), (None, e), (3, None), (3, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = Counter(map(tuple, corpus_pipeline.near_copies(spark, docs, "").collect()))
    of_b = [row for row in kept if row[1] and row[1].startswith(b)]
    assert len(of_b) == 1 and kept.pop(of_b[0]) == 1
    assert kept == Counter([(1, a), (5, c), (7, d), (9, e), (3, None), (3, None), (None, "")])


def test_quality_measures_and_adaptive_verdict(spark, texts):
    rated = {r["doc_id"]: r for r in quality_rules.rate_documents(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeat = {k + j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(8)}
        row = rated[i]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeat))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeat) > 30 * len(words))
    usual = [t for t in texts if t and 30 < len(WORD.findall(t)) < 400]
    shouted = " ".join(f"{w.upper()}###" for w in usual[0].split())
    kept = quality_rules.keep_good_documents(table(spark, [*usual, shouted]))
    assert sorted(r["text"] for r in kept.collect()) == sorted(usual) and kept.columns == table(spark, []).columns


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    docs = table(spark, [" ".join(["w"] * rng.randint(0, 60)) for _ in range(900)])
    rows = balanced_mix.balanced_mix(docs, block=50).collect()
    assert len(rows) == 900 and all(0 <= r["copies"] <= 2 for r in rows)
    for target in {r["target"] for r in rows}:
        assert abs(sum(r["copies"] * r["size"] for r in rows if r["target"] == target) - target) < 40
    again = balanced_mix.balanced_mix(docs.repartition(4), block=50).collect()
    assert {(r["doc_id"], r["copies"]) for r in rows} == {(r["doc_id"], r["copies"]) for r in again}


PRIVATE = ["mail a.b@c.d.com, or x@y@z.org a@b", "1.2.3.4.5.6.7.8 300.1.1.1 01.002.3.255", "4111 1111 1111 1111 and 4111111111111112",
           "call +1 (202) 555-0143 4111111111111111 now", "é +44 20 7946 0958.", "v 1.2.3", None, "", "a" * 3000 + "@"]


def test_repeated_rows_are_taken_as_often_as_the_mix_says(spark):
    rows = [(1, "a b c", "x")] * 500 + [(1, "a b c", "y")] * 300 + [(None, "d e", None)] * 400 + [(i, "f g h i", "y") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    options = {"weights": (3, 2, 1), "share": 0.5}
    expected = Counter()
    for row in balanced_mix.balanced_mix(docs, **options).collect():
        expected[row["source"], row["size"]] += row["copies"]
    taken = Counter((r["source"], len(r["text"].split())) for r in balanced_mix.mixed_documents(docs, **options).collect())
    assert taken == expected and 0 < taken["x", 3] != 500


def test_personal_data(spark):
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(table(spark, PRIVATE)).select(
        "doc_id", joined("base").alias("base"), joined("spans").alias("spans")).collect()}
    assert found[0]["base"] == "email:5:14,email:21:28".replace("5:14", "5:16").replace("21:28", "23:30")
    assert found[1]["base"] == "ip:0:7,ip:8:15,ip:26:38"
    assert found[2]["base"] == "card:0:19"
    assert found[3]["base"] == ""
    assert found[4]["base"] == "phone:2:18"
    assert all(found[i]["base"] == found[i]["spans"] == "" for i in (5, 6, 7, 8))
    assert all(row["spans"].startswith(row["base"]) for i, row in found.items() if i != 3)


def test_secrets(spark):
    key = hashlib.sha1(b"made up").hexdigest()
    rows = [f'API_KEY = "{key}"', "password: short", "AKIA" + "A1B2" * 4 + " x", "deadbeef" * 4, "plain words only", None, "",
            "id Zk3Xq9Lw8Rt2Yp5Vb7Nm4Hc6 end", "aaaaaaaaaaaaaaaaaaaaaaa1A"]
    found = {r["doc_id"]: r for r in secret_scan.scan_secrets(table(spark, rows)).select(
        "doc_id", joined("base").alias("base"), joined("spans").alias("spans")).collect()}
    assert [found[i]["base"] for i in range(7)] == ["assign:0:51,hex:11:51", "", "access:0:20", "hex:0:32", "", "", ""]
    assert found[7]["spans"] == "entropy:3:27" and found[8]["spans"] == ""


def test_contamination_survives_changed_words(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    items = [rng.sample(words, 40) for _ in range(5)]
    changed = [*items[1][:12], "other", *items[1][13:]]
    docs = [" ".join([*rng.sample(words, 50), *items[0], "end"]), " ".join(changed).upper(), " ".join(rng.sample(words, 200)),
            " ".join(items[2][:14]), None, ""]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, "short"), (10, None)], "item_id long, text string")
    found = decontaminate.contaminated_documents(table(spark, docs), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["n_matched"]) for r in found} == {(0, 0, 40), (1, 1, 39)}
    assert {r["doc_id"] for r in decontaminate.without_contamination(table(spark, docs), benchmark).collect()} == {2, 3, 4, 5}


def test_short_items_are_found_with_changed_words(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    docs, items = [], []
    for size, changes in [(11, 3), (15, 2), (15, 3), (15, 4), (20, 4), (20, 6), (30, 9)] * 20:
        item = rng.sample(words, size)
        changed = set(rng.sample(range(size), changes))
        items.append((len(items), " ".join(item)))
        docs.append(" ".join([*rng.sample(words, 30), *("other" if i in changed else w for i, w in enumerate(item)), "end"]))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contaminated_documents(table(spark, docs), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(len(docs))}


def test_chance_hits_do_not_add_up_to_an_item(spark):
    item = [f"w{i}" for i in range(20)]
    filler = iter(range(10_000))
    pieces = [[*item[i:i + 5], *(f"x{next(filler)}" for _ in range(50))] for i in range(0, 20, 5)]
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    assert decontaminate.contaminated_documents(table(spark, [" ".join(sum(pieces, []))]), benchmark).count() == 0


def test_long_quotes_of_longer_items_are_found(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    item = rng.sample(words, 300)
    changed = [w if i % 5 else "other" for i, w in enumerate(item[100:180])]
    docs = [" ".join(["start", *item[50:250], "end"]), " ".join(changed), " ".join(item[:20]), " ".join(rng.sample(words, 300))]
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    found = decontaminate.contaminated_documents(table(spark, docs), benchmark).collect()
    assert {(r["doc_id"], r["n_matched"]) for r in found} == {(0, 200), (1, 64)}


def test_every_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, None, "é"), (1, 70, "ann", "Bye"), (2, 0, "system", "x")]
    rows = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {(r["conv_id"], r["perspective"], r["part"]) for r in rows} == {(1, p, k) for p in ("ann", "bob", "unknown") for k in (0, 1)}
    said = {(r["perspective"], r["part"]): [r["text"][m["start"]:m["end"]] for m in r["mask"]] for r in rows}
    assert said["ann", 0] == ["Hi<|im_end|>"] and said["ann", 1] == ["Bye<|im_end|>"] and said["bob", 1] == []
    assert "<|im_start|>user name=bob\n" in next(r["text"] for r in rows if r["perspective"] == "ann" and r["part"] == 0)


def test_grades_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr(
        "doc_id", "CASE WHEN toxic = 1 THEN 0 WHEN quality = 0 THEN 1 ELSE 2 END AS grade")
    model = ordinal_quality.train(docs, labels.where("doc_id % 4 != 0"))
    graded = ordinal_quality.grade_documents(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id")
    right = graded.selectExpr("avg(CAST(kept = (grade = 2) AS INT)) AS share").first()["share"]
    assert right > 0.93
    assert ordinal_quality.grade_documents(table(spark, [None, ""]), model).count() == 2


@pytest.mark.parametrize("run", [
    lambda d: shuffled_shards.shuffle_into_shards(d), lambda d: jaccard_join.link_documents(d), lambda d: quality_rules.rate_documents(d),
    lambda d: quality_rules.keep_good_documents(d), lambda d: balanced_mix.balanced_mix(d), lambda d: personal_data.find_personal_data(d),
    lambda d: secret_scan.scan_secrets(d)])
def test_empty_tables(spark, run):
    assert run(table(spark, [])).count() == 0


def test_short_items_are_found_when_quoted_in_full(spark):
    item = "what is the capital city of the republic of france"
    docs = [f"Quiz: {item.title()}?", item.replace("city", "town"), "the capital", None]
    benchmark = spark.createDataFrame([(1, item), (2, "Capital!"), (3, ""), (4, "of france, of")], "item_id long, text string")
    found = decontaminate.contaminated_documents(table(spark, docs), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["n_matched"]) for r in found} == {(0, 1, 10), (0, 2, 1), (1, 2, 1), (2, 2, 1)}
    kept = decontaminate.without_contamination(table(spark, docs).withColumn("text_key", F.lit(1)), benchmark)
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, 3}


def test_long_strings_are_scanned_for_secrets(spark):
    """Made-up strings of up to a megabyte: a path, one word, random letters."""
    rng = random.Random(2)
    noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=1_000_000))
    late = "z1" * 5000 + noise[:20] + "z1" * 5000
    texts = ["part/" * 200_000, "x" * 1_000_000, noise, late, "z1" * 5000]
    rows = secret_scan.scan_secrets(table(spark, texts)).select("doc_id", joined(F.col("spans")).alias("spans")).collect()
    assert {r["doc_id"]: r["spans"] for r in rows} == {0: "", 1: "", 2: "entropy:0:1000000", 3: f"entropy:0:{len(late)}", 4: ""}


def test_stages_leave_columns_of_any_name_alone(spark, texts):
    names = ["_key", "_row", "_bucket", "_text", "_n_words", "_kept", "text_key", "_held", "_times", "size"]
    docs = table(spark, texts).withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in names})
    benchmark = spark.createDataFrame([(1, "none of the texts has these words")], "item_id long, text string")
    for stage in (quality_rules.keep_good_documents, near_copies.without_near_copies, balanced_mix.mixed_documents,
                  shuffled_shards.shuffle_into_shards, lambda d: decontaminate.without_contamination(d, benchmark)):
        out = stage(docs)
        assert set(docs.columns) <= set(out.columns) and out.count() > 0
        assert all(out.where(f"`{n}` != concat('{n}', doc_id)").isEmpty() for n in names)
