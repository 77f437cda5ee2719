"""Token ids by distinct word: every distinct word is encoded once.

Tokenizers cut texts into words first and encode each word by itself, so a
corpus needs only its vocabulary encoded.  The work runs as a shuffle of
distinct words rather than of word occurrences:

1. Texts are read in blocks.  A block keeps, for every word position, a number
   that names the word, and sends its distinct words out, dealt by hash.
2. The tasks that receive them encode each distinct word once and send the ids
   back to the blocks that asked.
3. Each block puts the ids in the place of the words, position by position.

Words and numbers travel as compressed columns, one row per block and part.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tabwright.llm.bytewords import slices
from tabwright.llm.scratch import pack, unpack

# Characters that separate words in the tokenizers' patterns (Unicode White_Space).
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


class WordIds:
    """The ids of a block's words, by the word's number."""

    def __init__(self, sizes: np.ndarray, ids: np.ndarray):
        self.sizes, self.ids = sizes.astype(np.int64), ids
        self.begin = np.cumsum(self.sizes) - self.sizes

    def of(self, words: np.ndarray) -> np.ndarray:
        """Ids of a sequence of words, in order."""
        sizes = self.sizes[words]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes) + np.repeat(self.begin[words], sizes)
        return self.ids[at]


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers as byte planes, which compress better than whole numbers."""
    return pack(np.ascontiguousarray(numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T))


def _numbers(blob: bytes) -> np.ndarray:
    return np.ascontiguousarray(unpack(blob, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def by_distinct_word(docs: DataFrame, text: str, split: Callable[[str], list[str]], home: Callable[[str], str],
                     make_encoder: Callable[[], Callable[[list[str]], list[list[int]]]],
                     finish: Callable[[pa.Table, Iterable[np.ndarray]], pa.Table], schema: str,
                     parts: int | None = None, block_bytes: int = 9 << 20) -> DataFrame:
    """Encode ``text`` of every row and build the result block by block.

    ``split`` cuts a text into words whose ids, one after another, are the
    text's ids.  Words with equal ``home`` are encoded in the same task.
    ``block_bytes`` bounds the text a task holds at a time: larger blocks repeat
    fewer words, smaller ones need less memory.  ``make_encoder`` opens the tokenizer once per task.  ``finish`` gets the
    block's other columns and the ids of each of its texts, in order.  ``docs``
    should be read from files, so that a task run again sees the same rows in
    the same order.
    """
    keep = [c for c in docs.columns if c != text]
    parts = parts or max(32, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def cut(batches):
        task, serial = TaskContext.get().partitionId(), count()
        for batch in batches:
            others = batch.select(keep)
            texts = batch.column(len(keep))
            for lo, hi, _, _ in slices(texts, block_bytes):
                numbers: dict[str, int] = defaultdict(count().__next__)
                lengths, codes = [], []
                for value in texts.slice(lo, hi - lo).to_pylist():
                    words = split(value or "")
                    lengths.append(len(words))
                    codes.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
                part = np.array([zlib.crc32(home(w).encode()) % parts for w in numbers], np.int64)
                order = np.argsort(part, kind="stable")
                vocabulary = np.array([w.encode() for w in numbers] or [b""], object)[order]
                edges = np.searchsorted(part[order], np.arange(parts + 1))
                sent = []
                for p in np.flatnonzero(np.diff(edges)).tolist():
                    words = vocabulary[edges[p]:edges[p + 1]].tolist()
                    sent.append({"part": p, "sizes": _planes(np.array([len(w) for w in words])),
                                 "data": pack(b"".join(words))})
                sink = pa.BufferOutputStream()
                rows = others.slice(lo, hi - lo)
                with pa.ipc.new_stream(sink, rows.schema) as writer:
                    writer.write_batch(rows)
                yield pa.RecordBatch.from_pylist([{
                    "block": (task << 32) + next(serial), "words": sent, "others": pack(sink.getvalue().to_pybytes()),
                    "lengths": _planes(np.array(lengths)), "codes": _planes(np.concatenate(codes)),
                    "parts": _planes(part)}], schema=blocks_schema)

    packet = pa.struct([("part", pa.int32()), ("sizes", pa.binary()), ("data", pa.binary())])
    blocks_schema = pa.schema([("block", pa.int64()), ("words", pa.list_(packet)), ("others", pa.binary()),
                               ("lengths", pa.binary()), ("codes", pa.binary()), ("parts", pa.binary())])
    # Dealt once: the words are read from the same shuffle files as the rest.
    blocks = docs.select(*keep, text).mapInArrow(
        cut, "block bigint, words array<struct<part int, sizes binary, data binary>>, others binary, "
             "lengths binary, codes binary, parts binary").repartition("block")

    def open_words(batches):
        for batch in batches:
            words = batch.column(1)
            flat = words.flatten()
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pc.list_parent_indices(words)), *flat.flatten()],
                                             ["block", "part", "sizes", "data"])

    opened: list = []  # filled once per task

    def encode(asked: pa.Table) -> pa.Table:
        if not opened:
            opened.append(make_encoder())
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        wanted = []
        for sizes, data in zip(asked["sizes"].to_pylist(), asked["data"].to_pylist(), strict=True):
            ends, raw = np.cumsum(_numbers(sizes)).tolist(), unpack(data)
            wanted.append(np.fromiter((numbers[raw[a:b]] for a, b in zip([0, *ends[:-1]], ends, strict=True)),
                                      np.int64, len(ends)))
        found = opened[0]([w.decode() for w in numbers])
        ids = WordIds(np.fromiter(map(len, found), np.int64, len(found)),
                      np.fromiter((i for word in found for i in word), np.uint32))
        return asked.select(["block", "part"]).append_column(
            "sizes", pa.array([_planes(ids.sizes[w]) for w in wanted], pa.binary())).append_column(
            "data", pa.array([_planes(ids.of(w)) for w in wanted], pa.binary()))

    answers = (blocks.mapInArrow(open_words, "block bigint, part int, sizes binary, data binary").groupBy("part")
               .applyInArrow(encode, "block bigint, part int, sizes binary, data binary"))

    def assemble(block: pa.Table, answered: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        answered = answered.sort_by("part").to_pylist()
        none = np.zeros(0, np.uint32)
        sizes = np.concatenate([none, *(_numbers(a["sizes"]) for a in answered)])
        order = np.argsort(_numbers(row["parts"]), kind="stable")
        words = WordIds(sizes, np.concatenate([none, *(_numbers(a["data"]) for a in answered)]))
        number_to_place = np.empty(len(order), np.int64)
        number_to_place[order] = np.arange(len(order))
        codes, ends = number_to_place[_numbers(row["codes"])], np.cumsum(_numbers(row["lengths"])).tolist()
        others = pa.ipc.open_stream(unpack(row["others"])).read_all()
        return finish(others, (words.of(codes[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)))

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(assemble, schema)
