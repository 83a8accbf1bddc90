"""Token counts by a finite-state transducer compiled from a BPE vocabulary.

The transducer reads the UTF-8 bytes of a text's pieces, each followed by a
space, and every transition carries the number of tokens that it adds to (or,
where a merge reaches back, takes from) the count.  It rests on two facts of
byte-pair encoding: the encoding of a prefix is fixed by its last token and
the encoding before it, and a sequence is an encoding exactly if each
neighbouring pair is one.  A state therefore holds only the cuts from which a
longer token may still grow, with the last token and the relative count at
each; there are finitely many, and they are compiled when first met.

Texts are cut into equal chunks.  What a chunk does to the state is a map:
from its first space on it is the same for every entry state, and only the
few bytes before that depend on it.  All chunks run side by side, then their
maps are composed in order, which gives each chunk its true entry state and
each text its count.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from logweave.llm.wordarrays import slices, text_buffer

CHUNK = 1024
SPACE, SKIP = 0x20, 0xFF
END = "</w>"


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Transducer:
    """The compiled machine.  Symbols are bytes; a word's last symbol is its byte plus 256."""

    def __init__(self, model: dict, max_states: int = 200_000):
        letters = _byte_letters()

        def symbols(token: str) -> tuple[int, ...]:
            if token.endswith(END):
                whole = [letters[c] for c in token[:-len(END)]]
                return (*whole[:-1], whole[-1] + 256)
            return tuple(letters[c] for c in token)

        self.rank: dict[tuple, int] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = map(symbols, pair.split(" ") if isinstance(pair, str) else pair)
            self.rank.setdefault((a, b), rank)
        self.tokens = {symbols(t) for t in model["vocab"] if t != END and all(c in letters for c in t.removesuffix(END))}
        self.open = {t[:i] for t in self.tokens for i in range(1, len(t))}  # something longer begins so
        self.pairs: dict[tuple, bool] = {}
        self.max_states = max_states
        self.reset()

    def reset(self) -> None:
        self.states: dict[tuple, int] = {}
        self.keys: list[tuple] = []
        # Entry state * 256 + byte: the next state * 256 + 128 + tokens added; -1: not compiled yet.
        self.table = np.full(1024 * 256, -1, np.int32)
        self._state(((0, (), 0),), b"")

    def _state(self, cuts: tuple, tail: tuple | bytes) -> int:
        """cuts: (bytes since the cut, last token before it, tokens there against now)."""
        key = (cuts, tuple(tail))
        if key not in self.states:
            self.states[key] = at = len(self.keys)
            self.keys.append(key)
            if (at + 1) * 256 > len(self.table):
                self.table = np.concatenate([self.table, np.full(len(self.table), -1, np.int32)])
            self.table[at * 256 + SKIP] = at * 256 + 128
        return self.states[key]

    def encode(self, symbols: tuple[int, ...]) -> list[tuple]:
        """Plain byte-pair encoding of a short symbol sequence."""
        parts = [(s,) for s in symbols]
        while len(parts) > 1:
            rank, i = min((self.rank.get(p, 1 << 30), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def follows(self, last: tuple, token: tuple) -> bool:
        """Whether ``token`` stays a token right after ``last`` (or at a word's beginning)."""
        key = (last, token)
        if key not in self.pairs:
            self.pairs[key] = self.encode(last + token) == [p for p in key if p]
        return self.pairs[key]

    def compile(self, state: int, byte: int) -> None:
        cuts, tail = self.keys[state]
        if byte == SPACE:  # the word is over: its last byte was in truth a last symbol
            added = 0
            if tail:
                closed = (*tail[:-1], tail[-1] + 256)
                added = next(count + 1 for back, last, count in cuts
                             if back and (t := closed[-back:]) in self.tokens and self.follows(last, t))
            to = 0
        else:
            tail = (*tail, byte)
            grown = [(back + 1, last, count) for back, last, count in cuts]
            token, added = next((t, count + 1) for back, last, count in grown
                                if (t := tail[-back:]) in self.tokens and self.follows(last, t))
            kept = [(back, last, count - added) for back, last, count in grown
                    if (t := tail[-back:]) in self.open or (*t[:-1], t[-1] + 256) in self.tokens]
            to = self._state((*kept, (0, token, 0)), tail[-kept[0][0]:])
        self.table[state * 256 + byte] = to * 256 + 128 + added

    def run(self, lanes: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one row of ``lanes`` after another in all columns; the exit states and the counts."""
        state, total = entry * 256, np.zeros(lanes.shape[1], np.int64)
        for row in lanes:
            at = state + row
            got = self.table[at]
            if got.min(initial=0) < 0:
                for x in np.unique(at[got < 0]).tolist():
                    self.compile(x >> 8, x & 255)
                got = self.table[at]
            total += got & 255
            state = got & ~255
        return state >> 8, total - 128 * len(lanes)

    def count(self, data: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Tokens of each stream ``data[limits[i]:limits[i + 1]]``; every stream ends with a space."""
        chunks = -(-np.diff(limits) // CHUNK)
        owner = np.repeat(np.arange(len(chunks)), chunks)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        begin = limits[owner] + nth * CHUNK
        size = np.minimum(limits[owner + 1] - begin, CHUNK)
        step = np.arange(CHUNK)[:, None]
        lanes = np.where(step < size, data[np.minimum(begin + step, len(data) - 1)], np.uint8(SKIP)) if len(data) else np.zeros((0, 0), np.uint8)
        # Up to its first space a chunk depends on the entry state; a text's first chunk starts afresh.
        spaces = lanes == SPACE
        known = spaces.any(axis=0)
        head = np.where(known, spaces.argmax(axis=0) + 1, size)
        head[nth == 0] = 0
        known |= nth == 0
        exits, total = self.run(np.where(step < head, np.uint8(SKIP), lanes), np.zeros(len(owner), np.int64))
        # Compose: a chunk's entry is the exit before it, known at once where that chunk has a space.
        waiting = np.flatnonzero(head)
        while len(waiting):
            now = waiting[known[waiting - 1]]
            width = int(head[now].max())
            left, more = self.run(np.where(step[:width] < head[now], lanes[:width, now], np.uint8(SKIP)), exits[now - 1])
            total[now] += more
            exits[now] = np.where(known[now], exits[now], left)
            waiting = np.setdiff1d(waiting, now, assume_unique=True)
            known[now] = True
        if len(self.keys) > self.max_states:
            self.reset()
        return np.bincount(owner, total, len(chunks)).astype(np.int64)


class TextPieces:
    """Cut texts as the tokenizer file says: added tokens, normal form, pieces."""

    #: Characters that every Unicode version classes alike; other texts are cut by the library.
    COMMON = regex.compile("[\\0-\u024F\u0391-\u03A1\u03A3-\u0481\u048A-\u052F\u2010-\u205E\u20A0-\u20BF"
                           "\u3041-\u3096\u30A1-\u30FF\u4E00-\u9FA5\uAC00-\uD7A3\U0001F300-\U0001F64F]*")

    def __init__(self, tokenizer, spec: dict):
        self.library = tokenizer
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(split).findall
        self.added = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")

    def stream(self, text: str) -> tuple[bytes, int]:
        """The pieces as bytes, each with a space after it, and how many added tokens there were."""
        text, found = self.added.subn(" ", text)
        if text.isascii():
            pieces = self.pieces(text.lower())
        elif self.COMMON.fullmatch(text):  # a capital sigma is lowered alike wherever it stands
            pieces = self.pieces(unicodedata.normalize("NFC", text).replace("\u03A3", "\u03C3").lower())
        else:
            text = self.library.normalizer.normalize_str(text)
            pieces = [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        return (" ".join(pieces) + " ").encode(), found


def count_tokens(docs: DataFrame, tokenizer_file: str, context: int = 2048) -> DataFrame:
    """Count the tokens of every whole text.

    ``tokenizer_file``: a ``tokenizers`` JSON file with a word-end BPE model.
    Returns doc_id, n_bytes, n_tokens and over_limit (n_tokens > context), a
    row for each input row.  A null or empty text has no bytes and no tokens;
    strings of added tokens inside a text count as one token each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        spec = json.loads(shared.value)
        machine, cutter = Transducer(spec["model"]), TextPieces(Tokenizer.from_str(shared.value), spec)
        for part in (p for b in batches for p in slices(b)):
            streams = [cutter.stream(t or "") for t in part.column("text").to_pylist()]
            limits = np.cumsum([0, *(len(s) for s, _ in streams)])
            tokens = machine.count(np.frombuffer(b"".join(s for s, _ in streams), np.uint8), limits)
            tokens += np.array([found for _, found in streams], np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(text_buffer(part.column("text"))[1])),
                 pa.array(tokens), pa.array(tokens > context)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
