"""Cut text that has stood before: every string of ``LENGTH`` bytes stays only where it first occurs.

Sorting every suffix of a corpus would move each byte a hundred times.  Here
strings are first brought together by an anchor: of the ``GRAM``-byte runs in
each string of ``LENGTH`` bytes, the one with the lowest hash.  Equal strings
have equal anchors, and neighbouring strings mostly share theirs.  So a text
falls into segments of about 130 bytes with one anchor each, and a segment is
known by a few numbers.

1. Segments that are equal as a whole need no text: all but the first are repeats.
2. Segments that share an anchor but differ, at the edges of a repeated
   passage, are compared by their suffixes.  Deep-shallow sorting: a multikey
   sort orders them by their first ``SHALLOW`` bytes; groups that are still
   tied, and may agree for long, go into blind tries, which look only at the
   bytes where strings part.  An anchor with very many segments, such as part
   of a common line, is split up: each of its strings is a segment of its own.
3. The strings found are cut from their documents.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.stored import stored
from logweave.llm.wordarrays import mix, slices, text_buffer

LENGTH = 100
GRAM = 32
SHALLOW = 16
#: An anchor with more different segments is split up.
CROWDED = 10_000
SORTED_BYTES = 2 << 20

_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
#: A number with n bytes is at or above n - 1 of these.
_BYTE_LIMITS = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position, put together from halves."""
    out, size = _BYTE[data], 1
    while size < GRAM:
        out = mix(out[:-size] * _ODD + out[size:])
        size *= 2
    return out


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` values in a row."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:])


def find_segments(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, first byte, number of strings, anchor hash and segment hash of all segments of the texts."""
    data, limits = text_buffer(texts)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    grams = _grams(data)
    # The position in the low half finds the gram again, and settles ties for the first.
    lowest = _lowest((grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64), LENGTH - GRAM + 1)
    at = (lowest & _LOW).astype(np.int64)
    row = np.repeat(np.arange(len(limits) - 1), np.diff(limits))[:len(at)]
    last = limits[row + 1] - LENGTH
    begins = np.flatnonzero((np.arange(len(at)) <= last) & ((np.diff(at, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0)))
    row, last, at = row[begins], last[begins], at[begins]
    strings = np.minimum(np.append(begins[1:], len(lowest)), last + 1) - begins
    size = strings - 1 + LENGTH
    segment = mix((strings * LENGTH + at - begins).astype(np.uint64))
    for k in range(-(-(2 * LENGTH - GRAM) // GRAM)):
        segment = mix(segment * _ODD + grams[begins + np.minimum(GRAM * k, size - GRAM)])
    return row, begins - limits[row], strings, grams[at], segment


def _place(check, start, strings):
    """Checksum of the text, first byte and number of strings in one number that sorts in this order."""
    return (check << 38) | (start << 7) | strings


def _unplace(place):
    return place >> 38, (place >> 7) & 0x7FFFFFFF, place & 127


def _checks(texts: list[str | None]) -> np.ndarray:
    """25 bits of a checksum, to tell apart rows that share an id."""
    return np.array([zlib.crc32((t or "").encode()) >> 7 for t in texts], np.int64)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All segments.  Those that repeat an earlier one of the same slice are marked; their anchor no longer matters."""
    for piece in (p for b in batches for p in slices(b)):
        row, start, strings, gram, segment = find_segments(piece.column("text"))
        doc = piece.column("doc").to_numpy()[row]
        place = _place(_checks(piece.column("text").to_pylist())[row], start, strings)
        order = np.lexsort((place, doc, segment, gram))
        doc, place, gram, segment = doc[order], place[order], gram[order], segment[order]
        begins = np.flatnonzero((np.diff(gram, prepend=gram[:1] + np.uint64(1)) != 0) | (np.diff(segment, prepend=segment[:1]) != 0))
        first = np.repeat(begins, np.diff(begins, append=len(doc)))
        known = (doc != doc[first]) | (place != place[first])
        gram = np.where(known, mix(doc.view(np.uint64) + mix(place.view(np.uint64))), gram)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (gram.view(np.int64), segment.view(np.int64), doc, place, known)],
                                         ["gram", "segment", "doc", "place", "known"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with their text compressed, which is what moving them costs."""
    for piece in (p for b in batches for p in slices(b)):
        texts = [(t or "").encode() for t in piece.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), piece.column("doc"), pa.array([zlib.crc32(t) >> 7 for t in texts], pa.int64()),
             pa.array(map(len, texts), pa.int64()), pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())],
            ["doc_id", "doc", "check", "n_bytes", "packed"])


def _text(row: dict) -> bytes:
    return pa.decompress(row["packed"], row["n_bytes"], "zstd", asbytes=True) if row["n_bytes"] else b""


STRINGS = "gram long, doc long, place long, bytes binary"


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments of each document; crowded ones string by string."""
    out, size = [], 0

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate([pa.int64()] * 3 + [pa.binary()])],
                                          ["gram", "doc", "place", "bytes"])

    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            text = _text(row)
            for wanted in row["wanted"]:
                check, start, strings = _unplace(wanted["place"])
                if not wanted["crowded"]:
                    out.append((wanted["gram"], row["doc"], wanted["place"], text[start:start + strings - 1 + LENGTH]))
                else:
                    for s in range(start, start + strings):
                        string = text[s:s + LENGTH]
                        key = int.from_bytes(hashlib.blake2b(string, digest_size=8).digest(), "little", signed=True)
                        out.append((key, row["doc"], _place(check, s, 1), string))
                size += strings + LENGTH
                if size > SORTED_BYTES:
                    yield done()
                    out, size = [], 0
    yield done()


def repeated_strings(gram: np.ndarray, age: np.ndarray, data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which of the strings ``data[start:start + LENGTH]`` equal an older one with the same gram.

    ``age``: a number for the place of each string in the corpus; equal numbers are one place.
    """
    word = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    for size in (1, 2, 4):  # the 8 bytes from each position as one number, the first byte highest
        word = (word[:-size] << np.uint64(8 * size)) | word[size:]
    repeated = np.zeros(len(start), bool)

    # Shallow: sort by the first bytes, eight at a time.
    keys = [gram, *(word[start + k] for k in range(0, SHALLOW, 8))]
    rows = np.lexsort((age, *reversed(keys)))
    group = np.cumsum(np.any([np.diff(k[rows], prepend=k[rows[:1]]) != 0 for k in keys], axis=0))

    # Deep: the oldest string of a tied group is a path of its blind trie; the others leave it where they first differ.
    steps = [*range(SHALLOW, LENGTH - 8, 8), LENGTH - 8]
    while True:
        size = np.bincount(group)
        tied = size[group] > 1
        rows, group = rows[tied], group[tied]
        if not len(rows):
            return repeated
        begins = np.flatnonzero(np.diff(group, prepend=-1))
        path = np.repeat(rows[begins], np.diff(begins, append=len(rows)))
        parts, same = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for k in steps:
            differ = word[start[rows[same]] + k] ^ word[start[path[same]] + k]
            left = differ != 0
            parts[same[left]] = k + 7 - np.searchsorted(_BYTE_LIMITS, differ[left], "right")
            same = same[~left]
        repeated[rows[same]] = age[rows[same]] != age[path[same]]
        branch = (group * LENGTH + parts) * 256 + data[start[rows] + parts]
        left = np.flatnonzero(parts)
        _, number = np.unique(branch[left], return_inverse=True)
        order = np.argsort(number, kind="stable")  # still oldest first
        rows, group = rows[left[order]], number[order]


def _sort_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among segments that come sorted by gram.

    Segments are taken a few megabytes at a time.  Of a gram that may go on,
    those with a string that has no older equal so far are kept for what follows.
    """
    def solve(table: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
        gram, doc, place = (table.column(c).to_numpy() for c in ("gram", "doc", "place"))
        held = table.column("bytes").combine_chunks().cast(pa.large_binary())
        _, offsets, buffer = held.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(held) + 1, held.offset * 8)
        data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]]
        check, first, strings = _unplace(place)
        row = np.repeat(np.arange(len(doc)), strings)
        along = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
        at = first[row] + along
        order = np.lexsort((at, check[row], doc[row]))
        new = np.any([np.diff(k[order], prepend=-1) != 0 for k in (doc[row], check[row], at)], axis=0)
        age = np.empty(len(row), np.int64)
        age[order] = np.cumsum(new)
        repeated = repeated_strings(gram[row], age, data, (offsets[:-1] - offsets[0])[row] + along)
        runs = np.flatnonzero(repeated & ~(np.append(False, repeated[:-1]) & (along > 0)))
        ends = np.flatnonzero(repeated & ~(np.append(repeated[1:], False) & (np.append(along[1:], 0) > 0)))
        found = pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[row[runs]], check[row[runs]], at[runs], at[ends] + LENGTH)], ["doc", "check", "start", "end"])
        open_rows = np.bincount(row, ~repeated, len(doc)) > 0
        return found, table.filter(pa.array(open_rows & (gram == gram[-1])))

    waiting, size = [], 0
    for batch in batches:
        waiting.append(pa.Table.from_batches([batch]))
        size += batch.column("bytes").nbytes
        if size > SORTED_BYTES:
            found, rest = solve(pa.concat_tables(waiting))
            yield found
            waiting, size = [rest], 0
    if sum(t.num_rows for t in waiting):
        yield solve(pa.concat_tables(waiting))[0]


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            text, kept, at, removed, spans = _text(row), [], 0, 0, 0
            end = -1
            for span in sorted((s["start"], s["end"]) for s in row["spans"] or []):
                if span[0] > end:
                    spans += 1
                    kept.append(text[at:span[0]])
                    removed += span[1] - span[0]
                elif span[1] > end:
                    removed += span[1] - end
                end = at = max(end, span[1])
            kept.append(text[at:])
            out.append((row["doc_id"], row["n_bytes"], removed, spans, b"".join(kept)))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that lies in a string of ``LENGTH`` bytes which also starts earlier.

    Earlier means in a document with a smaller doc_id, or further ahead in the
    same one.  Strings are those of the input, and overlapping ones count.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept
    (binary, as a cut may fall inside a character), a row for each input row.
    A null text is empty.  A null doc_id comes before all others.  Rows with one
    doc_id but different texts are different documents, in a fixed order; a
    repeated row is the same document again and gets the same result.
    """
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), "text")
    found = texts.mapInArrow(_segments, "gram long, segment long, doc long, place long, known boolean").repartition("gram")
    alike = Window.partitionBy("gram", "segment").orderBy("doc", "place")
    marked = found.withColumns({"first": F.first(F.struct("doc", "place")).over(alike), "number": F.row_number().over(alike)})
    marked = marked.withColumn("different", F.count_if(F.col("number") == 1).over(Window.partitionBy("gram")))
    copied = F.col("known") | (F.col("first") != F.struct("doc", "place"))
    marked = stored(marked.select("doc", "place", "gram", copied.alias("copied"), (F.col("different") > CROWDED).alias("crowded")).where(
        copied | ((F.col("different") > 1) & (F.col("number") == 1))), "segments")

    check = F.shiftright("place", 38)
    packed = texts.mapInArrow(_packed, "doc_id long, doc long, check long, n_bytes long, packed binary")
    wanted = marked.where("NOT copied").groupBy("doc", check.alias("check")).agg(F.collect_list(F.struct("place", "gram", "crowded")).alias("wanted"))
    strings = packed.drop("doc_id").join(wanted, ["doc", "check"]).mapInArrow(_cut_out, STRINGS)
    partly = strings.repartition("gram").sortWithinPartitions("gram").mapInArrow(_sort_strings, "doc long, check long, start long, end long")

    start = F.shiftright("place", 7).bitwiseAND(0x7FFFFFFF)
    whole = marked.where("copied").select("doc", check.alias("check"), start.alias("start"),
                                          (start + F.col("place").bitwiseAND(127) - 1 + LENGTH).alias("end"))
    spans = whole.union(partly).groupBy("doc", "check").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return packed.join(spans, ["doc", "check"], "left").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
