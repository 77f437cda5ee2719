"""Packing token sequences into training windows by best-fit decreasing."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable
from itertools import batched

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.distinct_words import WHITE_SPACE, by_distinct_word
from tabwright.llm.scratch import stored, widened

WORD = re.compile(f"[^{WHITE_SPACE}]+")
_SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def stem(word: str) -> str:
    return word.rstrip(_SIGNS).lower()


def word_encoder(tokenizer: str) -> Callable[[], Callable[[list[str]], list[list[int]]]]:
    """Opens the tokenizer, given as JSON, and encodes words with it."""

    def make_encoder():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        coder = tokenizers.Tokenizer.from_str(tokenizer)
        coder.encode_special_tokens = True

        def encode(words: list[str]) -> list[list[int]]:
            # Plain letters and the signs after them are tokens of their own.
            stems: dict[str, list[int]] = {}
            cut = []
            for word in words:
                start = word.rstrip(_SIGNS)
                if not start.isalpha():
                    start = word
                pair = (start.lower() if start.isascii() else start, word[len(start):])
                cut.append(pair)
                stems.update(dict.fromkeys(pair))
            stems.pop("", None)
            for some in batched(list(stems), 2000):
                for own, found in zip(some, coder.encode_batch_fast(list(some), add_special_tokens=False), strict=True):
                    stems[own] = found.ids
            stems[""] = []
            return [stems[a] + stems[b] for a, b in cut]

        return encode

    return make_encoder


def token_pieces(docs: DataFrame, tokenizer: str, window: int, end_id: int, text: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """Cut every text's token ids into pieces of at most ``window`` tokens.

    ``tokenizer`` is the JSON of a tokenizer that drops white space and never
    joins words.  ``end_id`` ends each text, so null and empty texts are that
    one token.  All pieces of a text but the last are full windows.  Columns:
    those of ``docs`` but the text, then start, length, doc_tokens, ids_crc32
    (of the ids as little-endian 32-bit numbers) and, if asked for, ids.
    """
    made = {"start": "bigint", "length": "bigint", "doc_tokens": "bigint", "ids_crc32": "bigint"}
    made |= {"ids": "array<int>"} if with_ids else {}
    docs = docs.drop(*made)

    def finish(others: pa.Table, texts) -> pa.Table:
        row, columns = [], {name: [] for name in made}
        for i, found in enumerate(texts):
            found = np.append(found, end_id).astype("<u4")
            for start in range(0, len(found), window):
                piece = found[start:start + window]
                row.append(i)
                for name, value in zip(made, (start, len(piece), len(found), zlib.crc32(piece.tobytes()), piece)):
                    columns[name].append(value)
        out = others.take(pa.array(row, pa.int64()))
        for name in made:
            out = out.append_column(name, pa.array(columns[name], pa.list_(pa.int32()) if name == "ids" else pa.int64()))
        return out

    return by_distinct_word(docs, text, WORD.findall, stem, word_encoder(tokenizer), finish, widened(docs.drop(text), **made),
                            block_bytes=4 << 20)


class OpenWindows:
    """A segment tree over remaining capacities, 0 to ``size``.

    Each node counts the open windows below it, so the tightest window that
    still holds a piece is found in a number of steps that grows with the
    logarithm of the window size.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        self._change(capacity, 1)

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the (capacity, window) with the least room from ``length`` up."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: everything above it is further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.count[node]
        capacity = node - self.leaves
        self._change(capacity, -1)
        return capacity, self.windows[capacity].pop()


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(window, offset) of each piece: the longest first, each into the tightest window."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_windows, used = OpenWindows(size), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = open_windows.take(length)
        if found is None:
            found, used = (size, used), used + 1
        window[i], offset[i] = found[1], size - found[0]
        if found[0] > length:
            open_windows.add(found[0] - length, found[1])
    return window, offset


def pack_windows(pieces: DataFrame, window: int, length: str = "length", windows_per_group: int = 1_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece lies in its window.

    Pieces are dealt at random to groups that fill about ``windows_per_group``
    windows, each packed by itself, so padding stays close to that of one packing
    over everything.  A group is in memory with all its columns, token ids too,
    so it is bounded by its tokens and not by its number of pieces.  ``pieces``
    is read twice and should be a stored table.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = (pieces.agg(F.sum(length)).first()[0] or 0) // (window * windows_per_group) + 1
    at = pieces.columns.index(length)

    def run(group: pa.Table) -> pa.Table:
        place, offset = best_fit(group.column(at).to_numpy(), window)
        first = group["_group"][0].as_py() << 32
        return group.drop(["_group"]).append_column("sequence_id", pa.array(first + place)).append_column(
            "offset", pa.array(offset))

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(run, widened(pieces, sequence_id="bigint", offset="bigint"))


def pack_texts(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2, text: str = "text",
               with_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack whole texts; see :func:`token_pieces`."""
    return pack_windows(stored(token_pieces(docs, tokenizer, window, end_id, text, with_ids), "pieces"), window)
