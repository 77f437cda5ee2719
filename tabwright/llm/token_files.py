"""Token ids in compact files: length-limited canonical Huffman coding.

A folder written by :func:`write_token_files` holds three Parquet tables:

``codes``
    ``id`` and ``bits``, the length of its code.  Codes are canonical: sorted
    by length, then id, each is the one before plus one, shifted to its length.
``blocks``
    Runs of texts in ascending key order.  A block can be decoded by itself:
    ``keys`` and ``sizes`` name its texts and their numbers of ids, ``data`` is
    the bit stream and ``checkpoints`` gives the bit at which every
    ``CHECKPOINT``-th id of each text starts, its first id included.
``parts``
    ``part`` and ``start``: how many ids lie before each part of the blocks.

A reader decodes all checkpoints of a block side by side: at each step it looks
the next bits of every run up in one table.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.llm import packing
from tabwright.llm.distinct_words import by_distinct_word
from tabwright.llm.scratch import passing_table, widened

CHECKPOINT = 128
BLOCK_IDS = 1 << 20


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Code length of each symbol, none above ``limit``, with the least total
    ``sum(counts * lengths)`` (package-merge)."""
    n = len(counts)
    if n <= 1:
        return np.ones(n, np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols don't fit codes of {limit} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    weights, levels = leaves, [np.ones(n, bool)]
    for _ in range(limit - 1):
        pairs = len(weights) // 2
        merged = np.concatenate([leaves, weights[:2 * pairs:2] + weights[1:2 * pairs:2]])
        place = np.argsort(merged, kind="stable")
        weights = merged[place]
        levels.append(place < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    return lengths[np.argsort(order)]


@dataclass(frozen=True)
class Codebook:
    """Canonical codes of ids, given the length of each."""

    ids: np.ndarray
    bits: np.ndarray

    @staticmethod
    def of(pairs: list[tuple[int, int]]) -> Codebook:
        ids, bits = np.array(pairs, np.int64).reshape(-1, 2).T
        order = np.lexsort([ids, bits])
        return Codebook(ids[order], bits[order])

    @property
    def longest(self) -> int:
        return int(self.bits[-1]) if len(self.bits) else 1

    def encoder(self) -> tuple[np.ndarray, np.ndarray]:
        """(code, length) by id."""
        room = np.int64(1) << (self.longest - self.bits)
        first = np.cumsum(room) - room
        codes = np.zeros(int(self.ids.max(initial=0)) + 1, np.uint64)
        lengths = np.zeros(len(codes), np.int64)
        codes[self.ids] = first >> (self.longest - self.bits)
        lengths[self.ids] = self.bits
        return codes, lengths

    def decoder(self) -> tuple[np.ndarray, np.ndarray]:
        """(id, length) by the next ``longest`` bits of the stream."""
        room = np.int64(1) << (self.longest - self.bits)
        table = np.zeros((2, 1 << self.longest), np.int64)
        table[:, :room.sum()] = np.repeat([self.ids, self.bits], room, axis=1)
        return table[0].astype(np.uint32), table[1]


def encode_texts(ids: np.ndarray, ends: np.ndarray, codes: np.ndarray, lengths: np.ndarray):
    """Bit streams of texts that end at ``ends`` in ``ids``, each from a whole byte on.

    Returns the bytes, where each text's bytes end, and the bit at which each id starts.
    """
    size = lengths[ids]
    at = np.concatenate([[0], np.cumsum(size)])
    bits = np.diff(at[np.concatenate([[0], ends])])
    byte_ends = np.cumsum(-(-bits // 8))
    at = at[:-1]
    at += np.repeat(8 * byte_ends - np.cumsum(bits) - -bits % 8, np.diff(ends, prepend=0))
    words = np.zeros((int(byte_ends[-1]) if len(ends) else 0) // 8 + 2, np.uint64)
    if len(ids):
        word, code = at >> 6, codes[ids]
        left = 64 - (at & 63) - size
        over = np.flatnonzero(left < 0)  # codes that go on in the next word
        rest, back = code[over], -left[over]
        left[over] = 0
        code <<= left.astype(np.uint64)
        code[over] = rest >> back.astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[first]] = np.bitwise_or.reduceat(code, first)
        words[word[over] + 1] |= rest << (64 - back).astype(np.uint64)
    return words.astype(">u8").view(np.uint8)[:int(byte_ends[-1]) if len(ends) else 0], byte_ends, at


def decode_runs(data: bytes, starts: np.ndarray, sizes: np.ndarray, table: tuple[np.ndarray, np.ndarray],
                longest: int) -> np.ndarray:
    """The ids of all runs, one after another; run i has ``sizes[i]`` ids from bit ``starts[i]`` on."""
    raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint32)
    window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
    order = np.argsort(-sizes, kind="stable")
    at, size = starts[order], sizes[order]
    found = np.zeros((int(size[0]) if len(size) else 0, len(size)), np.uint32)
    for step, running in enumerate(np.searchsorted(-size, -np.arange(len(found)), "left").tolist()):
        place = at[:running]
        index = (window[place >> 3] >> (32 - longest - (place & 7)).astype(np.uint32)) & np.uint32((1 << longest) - 1)
        found[step, :running] = table[0][index]
        place += table[1][index]
    back = np.argsort(order)
    return found.T[back][np.arange(len(found)) < sizes[:, None]]


def _runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, number within the text) of every checkpoint, text after text."""
    runs = -(-sizes // CHECKPOINT)
    text = np.repeat(np.arange(len(sizes)), runs)
    return text, np.arange(len(text)) - (np.cumsum(runs) - runs)[text]


def _run_sizes(sizes: np.ndarray) -> np.ndarray:
    """How many ids each checkpoint covers."""
    text, number = _runs(sizes)
    return np.minimum(sizes[text] - number * CHECKPOINT, CHECKPOINT)


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column of consecutive stretches of ``data``."""
    edges = np.concatenate([[0], ends]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(edges), pa.py_buffer(data.tobytes())]).cast(pa.binary())


def token_ids(docs: DataFrame, tokenizer: str, end_id: int, text: str = "text") -> DataFrame:
    """``ids`` in place of each text: its token ids and ``end_id``, as little-endian
    unsigned 32-bit numbers.

    ``tokenizer`` is the JSON of a tokenizer that drops white space and never joins
    words.  Null texts count as empty.
    """

    def finish(others: pa.Table, texts) -> pa.Table:
        end = np.array([end_id], "<u4").tobytes()
        return others.append_column("ids", pa.array([ids.astype("<u4").tobytes() + end for ids in texts], pa.binary()))

    docs = docs.drop("ids") if text != "ids" else docs
    return by_distinct_word(docs, text, packing.WORD.findall, packing.stem, packing.word_encoder(tokenizer), finish,
                            widened(docs.drop(text), ids="binary"))


def _id_runs(column: pa.Array):
    """Runs of whole texts of a batch: (first row, end row, ids, where each text ends)."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] // 4
    ids = np.frombuffer(column.buffers()[2], "<u4") if ends[-1] else np.zeros(0, "<u4")
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + BLOCK_IDS, "right")) - 1)
        yield lo, hi, ids[ends[lo]:ends[hi]], ends[lo + 1:hi + 1] - ends[lo]
        lo = hi


def _id_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(ids, how often each occurs): counted within tasks, then summed by Spark."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for _, _, ids, _ in _id_runs(batch.column(0)):
                found = np.bincount(ids, minlength=len(total))
                found[:len(total)] += total
                total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "count"])

    counts = texts.select("ids").mapInArrow(count, "id bigint, count bigint").groupBy("id").agg(F.sum("count").alias("count"))
    found = counts.orderBy("id").toPandas()
    return found["id"].to_numpy(np.int64), found["count"].to_numpy(np.int64)


def write_token_files(texts: DataFrame, path: str, key: str = "doc_id", ids: str = "ids") -> None:
    """Write the ids of ``texts``, as :func:`token_ids` gives them, in ascending order of ``key``.

    Code lengths come from the counts of all ids; they and the parts' starts are
    all that passes through the driver, as many numbers as there are different
    ids and parts.  Null ids count as none, null keys come first, rows with equal
    keys follow one another in a fixed order.
    """
    spark = texts.sparkSession
    texts = texts.select(F.col(key).alias("key"), F.coalesce(ids, F.lit(b"")).alias("ids"))

    def encode(batches):
        codes, sizes = book.encoder()
        for batch in batches:
            for lo, hi, ids, ends in _id_runs(batch.column(1)):
                data, byte_ends, at = encode_texts(ids, ends, codes, sizes)
                texts = np.diff(ends, prepend=0)
                text, number = _runs(texts)
                starts = at[(ends - texts)[text] + number * CHECKPOINT] - 8 * np.concatenate([[0], byte_ends])[text]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(lo, hi - lo), pa.array(texts),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), pa.array(starts)),
                    _binary(data, byte_ends)], ["key", "size", "checkpoints", "data"])

    kind = texts.schema["key"].dataType.simpleString()

    def join_blocks(batches):
        part, before = TaskContext.get().partitionId(), 0
        rows: list[dict] = []

        def block():
            nonlocal before
            shift = np.cumsum([0, *(8 * len(r["data"]) for r in rows)])
            made = {"part": part, "before": before, "keys": [r["key"] for r in rows], "sizes": [r["size"] for r in rows],
                    "checkpoints": np.concatenate([np.array(r["checkpoints"], np.int64) + s for r, s in zip(rows, shift, strict=False)]),
                    "data": b"".join(r["data"] for r in rows)}
            before += sum(made["sizes"])
            rows.clear()
            return pa.RecordBatch.from_pylist([made], schema=schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([("part", pa.int32()), ("before", pa.int64()), ("keys", pa.list_(batch.schema[0].type)),
                                          ("sizes", pa.list_(pa.int64())), ("checkpoints", pa.list_(pa.int64())), ("data", pa.binary())])
            held = sum(r["size"] for r in rows)
            for row in batch.to_pylist():
                rows.append(row)
                held += row["size"]
                if held >= BLOCK_IDS:
                    yield block()
                    held = 0
        if rows:
            yield block()

    with ExitStack() as until_written:
        with passing_table(texts, "ids") as stored_ids:
            seen, counts = _id_counts(stored_ids)
            limit = max(16, (len(counts) - 1).bit_length())
            pairs = list(zip(seen.tolist(), code_lengths(counts, limit).tolist(), strict=True))
            spark.createDataFrame(pairs, "id int, bits int").coalesce(1).write.parquet(f"{path}/codes")
            book = Codebook.of(pairs)
            coded = until_written.enter_context(passing_table(stored_ids.mapInArrow(
                encode, f"key {kind}, size bigint, checkpoints array<bigint>, data binary"), "codes"))
        tie = F.xxhash64("data")  # splits a key that many rows share
        (coded.repartitionByRange("key", tie).sortWithinPartitions("key", tie)
         .mapInArrow(join_blocks, f"part int, before bigint, keys array<{kind}>, sizes array<bigint>, "
                                  "checkpoints array<bigint>, data binary")
         .write.option("compression", "none").parquet(f"{path}/blocks"))
    total = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)
    parts = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum(total).alias("ids"))
    # One row per part: few enough for one task.
    start = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts.select("part", F.coalesce(start, F.lit(0)).alias("start")).coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every text in the files: ``key``, ``start`` (ids of all texts before it),
    ``n_tokens`` and ``ids``, the ids as little-endian unsigned 32-bit numbers."""
    book = Codebook.of([tuple(r) for r in spark.read.parquet(f"{path}/codes").select("id", "bits").collect()])
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["keys"].dataType.elementType.simpleString()

    def decode(batches):
        table = book.decoder()
        for batch in batches:
            for i in range(batch.num_rows):
                before, keys, sizes, checkpoints, data = (c[i] for c in batch.columns)
                sizes = sizes.values.to_numpy()
                found = decode_runs(data.as_py(), checkpoints.values.to_numpy(), _run_sizes(sizes), table, book.longest)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([
                    keys.values, pa.array(ends - sizes + before.as_py()), pa.array(sizes),
                    _binary(found.astype("<u4"), ends * 4)], ["key", "start", "n_tokens", "ids"])

    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))  # one row per part
    placed = blocks.join(parts, "part").select((F.col("start") + F.col("before")).alias("before"), "keys", "sizes", "checkpoints", "data")
    return placed.mapInArrow(decode, f"key {kind}, start bigint, n_tokens bigint, ids binary").withColumnRenamed("key", key)
