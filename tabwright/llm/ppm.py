"""Language-model scores by prediction by partial matching (PPM).

The model is a trie of byte contexts counted over all training texts.  A
symbol is predicted by the longest context seen in training; where it never
followed that context, an escape is paid and the next shorter context
predicts, with the symbols already ruled out excluded.

Texts come in kinds (languages, tables, capitals) that spell differently.  The
kind of a text, the nearest of a few byte histograms, is the nearest symbol of
every context, so it is the last to be given up; naming it costs its share of
the training texts.

The trie is never gathered in one place.  Texts are kept in blocks; a block
sends out its distinct contexts and words once, dealt by the end of the
context.  The tasks that receive them hold that branch of the trie, count it
over all blocks and send the predictions back, and each block adds them up
along its texts.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.bytewords import LOWER, SpanHasher, mix, slices, word_spans
from tabwright.llm.scratch import pack, stored, unpack

ORDER = 5  # symbols of context: the text's kind and four bytes
KINDS = 24
DRAWN_AT_ONCE = 6  # first centres drawn in one pass over the histograms
SHARE_STEPS = 65_535  # histograms are kept as whole numbers up to this
BLOCK_BYTES = 6 << 20
PARTS = 256
END = 10  # a line feed ends a text; it never occurs within a word
_U = np.uint64
DRAW_BY = np.random.default_rng(0).integers(1, 1 << 63, 256, _U)
_BLOCK = ("block bigint, body binary, tokens bigint, texts bigint, pairs array<struct<pair:int,n:bigint>>, "
          "asked array<struct<part:int,words:boolean,keys:binary,counts:binary>>")


def token_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case words joined by one blank, each text closed by a line feed."""
    starts, ends, owner = word_spans(data, offsets)
    n = len(offsets) - 1
    words = np.bincount(owner, minlength=n)
    sizes = ends - starts
    # Each word is followed by a blank; a text's last blank becomes its end.
    lengths = np.maximum(np.bincount(owner, sizes + 1, n).astype(np.int64), 1)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    empty = np.concatenate([[0], np.cumsum(words == 0)])
    at = np.cumsum(sizes + 1) - (sizes + 1) + empty[owner]
    stream = np.full(bounds[-1], 32, np.uint8)
    total = int(sizes.sum())
    inner = np.arange(total) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    stream[np.repeat(at, sizes) + inner] = LOWER[data[np.repeat(starts, sizes) + inner]]
    stream[bounds[1:] - 1] = END
    return stream, bounds


def _histograms(stream: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Square roots of each text's byte shares."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    counts = np.bincount(owner * 256 + stream, minlength=n * 256).reshape(n, 256)
    return np.sqrt(counts / counts.sum(1, keepdims=True))


def _kinds(stream: np.ndarray, bounds: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (2 * _histograms(stream, bounds) @ centres.T - (centres ** 2).sum(1)).argmax(1)


def learn_kinds(docs: DataFrame, learn: Column, text: str, turns: int = 15) -> np.ndarray:
    """Typical byte histograms, by k-means over all texts for which ``learn`` holds.

    The texts are read once; every turn goes over their stored histograms.  The
    first centres are drawn a few at a time from the distinct histograms, the
    likelier the farther from those drawn before.
    """
    def measure(batches):
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                points = np.rint(_histograms(*token_stream(data, offsets)) * SHARE_STEPS).astype(np.uint16)
                yield pa.RecordBatch.from_arrays([pa.array([pack(np.ascontiguousarray(points.T))], pa.binary())], ["points"])

    histograms = stored(docs.where(learn).select(text).mapInArrow(measure, "points binary"), "histograms")

    def opened(batches):
        for batch in batches:
            for blob in batch.column(0).to_pylist():
                yield unpack(blob, np.uint16).reshape(256, -1).T.astype(float)

    def draw(batches):
        for points in opened(batches):
            away = (points ** 2).sum(1) + ((centres ** 2).sum(1) - 2 * points @ centres.T).min(1)
            # Equal histograms draw the same number, so copies count once.
            chance = (mix(points.astype(_U) @ DRAW_BY) >> _U(11)) / 2.0 ** 53
            with np.errstate(divide="ignore", invalid="ignore"):
                turn = np.where(away > 1e-6 * SHARE_STEPS ** 2, -np.log1p(-chance) / away, np.inf)
            first, at = np.unique(turn, return_index=True)
            at = at[np.isfinite(first)][:DRAWN_AT_ONCE]
            yield pa.RecordBatch.from_arrays([pa.array(turn[at]), pa.array([points[i].tobytes() for i in at], pa.binary())],
                                             ["turn", "point"])

    def add_up(batches):
        sums = np.zeros((len(centres), 257))  # whole numbers: the same in any order
        for points in opened(batches):
            nearest = (2 * points @ centres.T - (centres ** 2).sum(1)).argmax(1)
            sums[:, :256] += (nearest == np.arange(len(centres))[:, None]).astype(float) @ points
            sums[:, 256] += np.bincount(nearest, minlength=len(centres))
        centre, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(centre), pa.array(place), pa.array(sums[centre, place].astype(np.int64))],
                                         ["centre", "place", "n"])

    centres = np.zeros((1, 256))  # as far from every histogram, so the first draws are even
    while len(centres) <= KINDS:
        drawn = (histograms.mapInArrow(draw, "turn double, point binary").distinct().orderBy("turn", "point")
                 .limit(min(DRAWN_AT_ONCE, KINDS + 1 - len(centres))).collect())
        if not drawn:
            break
        centres = np.vstack([centres, *(np.frombuffer(row["point"]) for row in drawn)])
    if len(centres) == 1:
        return centres
    centres = centres[1:]
    for _ in range(turns):
        sums = np.zeros((len(centres), 257))
        for row in (histograms.mapInArrow(add_up, "centre bigint, place bigint, n bigint").groupBy("centre", "place")
                    .agg(F.sum("n").alias("n")).collect()):  # at most 257 rows per centre
            sums[row["centre"], row["place"]] = row["n"]
        moved = np.where(sums[:, 256:] > 0, sums[:, :256] / np.maximum(sums[:, 256:], 1), centres)
        if np.array_equal(moved, centres):
            break
        centres = moved
    return centres / SHARE_STEPS


def _grams(stream: np.ndarray, bounds: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Context bytes, kind and symbol, packed; line feeds stand before a text's start."""
    lengths = np.diff(bounds)
    since = np.arange(len(stream)) - np.repeat(bounds[:-1], lengths)
    out = stream.astype(_U) | (np.repeat(kinds, lengths).astype(_U) << _U(8))
    for back in range(1, ORDER):
        before = np.full(len(stream), END, _U)
        before[back:] = stream[:-back]
        before[since < back] = END
        out |= before << _U(8 * (back + 1))
    return out


def _keys(stream: np.ndarray, bounds: np.ndarray, kinds: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """For contexts, then words: (code per position, distinct keys, part per key, text per position)."""
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    codes, grams = pd.factorize(_grams(stream, bounds, kinds))
    starts, ends, owner = word_spans(stream, bounds)
    word_codes, words = pd.factorize(SpanHasher(stream)(starts, ends))
    return [(codes, grams, (mix((grams >> _U(8)) & _U(0xFFFF)) % _U(PARTS)).astype(np.int64), texts),
            (word_codes, words, (words % _U(PARTS)).astype(np.int64), owner)]


def _placed(keys: np.ndarray, part: np.ndarray) -> np.ndarray:
    """The order in which keys are sent: by part, then by value."""
    return np.lexsort((keys, part))


def _planes(numbers: np.ndarray) -> bytes:
    return pack(np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T))


def _numbers(blob: bytes, kind) -> np.ndarray:
    raw = unpack(blob, np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _lookup(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, found) of values in a sorted table."""
    at = np.minimum(np.searchsorted(table, wanted), max(len(table) - 1, 0))
    return at, (table[at] == wanted if len(table) else np.zeros(len(wanted), bool))


def predict(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of each gram's symbol after its context.

    ``grams`` are distinct and hold every gram of the contexts' branch, with
    training counts (0: only asked for).  ``pairs`` counts all training
    symbols by the kind of their text, 256 by 256; it answers the contexts of
    the kind alone and of nothing.
    """
    out, open_ = np.zeros(len(grams)), np.ones(len(grams), bool)
    trained, weight = grams[counts > 0], counts[counts > 0]
    above_ctx = above_q = above_key = None  # the next longer contexts and their symbols
    for order in range(ORDER, -1, -1):
        mask = _U((1 << (8 * (order + 1))) - 1)
        if order >= 2:
            key, inverse = np.unique(trained & mask, return_inverse=True)
            n = np.bincount(inverse, weight, len(key))
        else:
            table = pairs if order else pairs.sum(0, keepdims=True)
            n = table.ravel()
            key = np.flatnonzero(n).astype(_U)
            n = n[key.astype(np.int64)]
        ctx, begin = np.unique(key >> _U(8), return_index=True)
        total = np.add.reduceat(n, begin) if len(n) else n
        distinct = np.diff(np.append(begin, len(key)))
        asked = np.flatnonzero(open_)
        at, seen = _lookup(ctx, (grams[asked] & mask) >> _U(8))
        t = np.where(seen, total[at], 0) if len(ctx) else np.zeros(len(asked))
        q = np.where(seen, distinct[at], 0) if len(ctx) else np.zeros(len(asked))
        if above_ctx is not None and len(above_ctx):
            # Symbols of the longer context are excluded: take off their counts here.
            place, _ = _lookup(key, above_key & mask)
            out_n = np.bincount(np.searchsorted(above_ctx, above_key >> _U(8)), n[place], len(above_ctx))
            longer = _U((1 << (8 * (order + 2))) - 1)
            up, known = _lookup(above_ctx, (grams[asked] & longer) >> _U(8))
            t = t - np.where(known, out_n[up], 0)
            q = q - np.where(known, above_q[up], 0)
        spot, here = _lookup(key, grams[asked] & mask)
        room = t + q
        with np.errstate(divide="ignore", invalid="ignore"):
            hit = np.log10(n[spot] / room) if len(key) else np.zeros(len(asked))
            escape = np.log10(np.where(q > 0, q / room, 1.0))
        out[asked] += np.where(here, hit, escape)
        open_[asked[here]] = False
        above_ctx, above_q, above_key = ctx, distinct, key
    out[open_] -= np.log10(256 - len(above_key))  # never seen: all other bytes alike
    return out


def _cut_blocks(docs: DataFrame, key: str, text: str, learn: Column, centres: np.ndarray) -> DataFrame:
    def run(batches):
        task, serial = TaskContext.get().partitionId(), count()
        for batch in batches:
            for lo, hi, data, offsets in slices(batch.column(2), BLOCK_BYTES):
                stream, bounds = token_stream(data, offsets)
                teach = np.array(batch.column(1).slice(lo, hi - lo).to_pylist(), bool)
                asked = []
                for is_word, (codes, keys, part, owner) in enumerate(_keys(stream, bounds, _kinds(stream, bounds, centres))):
                    counts = np.bincount(codes, teach[owner], len(keys)).astype(np.uint32)
                    order = _placed(keys, part)
                    edges = np.searchsorted(part[order], np.arange(PARTS + 1))
                    for p in np.flatnonzero(np.diff(edges)).tolist():
                        own = order[edges[p]:edges[p + 1]]
                        asked.append({"part": p, "words": bool(is_word), "keys": _planes(keys[own]),
                                      "counts": _planes(counts[own])})
                    if is_word:
                        tokens = int(counts.sum()) + int(teach.sum())
                    else:
                        pair = np.bincount((keys & _U(0xFFFF)).astype(np.int64), counts, 1 << 16).astype(np.int64)
                rows = pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), batch.column(1).slice(lo, hi - lo)],
                                                  ["key", "learn"])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema) as writer:
                    writer.write_batch(rows)
                body = [sink.getvalue().to_pybytes(), bounds.tobytes(), stream.tobytes()]
                head = np.array([len(b) for b in body], np.int64).tobytes()
                yield pa.RecordBatch.from_pylist([{
                    "block": (task << 32) + next(serial), "body": pack(head + b"".join(body)), "tokens": tokens,
                    "texts": int(teach.sum()), "asked": asked,
                    "pairs": [{"pair": i, "n": int(pair[i])} for i in np.flatnonzero(pair).tolist()]}], schema=schema)

    asked = pa.struct([("part", pa.int32()), ("words", pa.bool_()), ("keys", pa.binary()), ("counts", pa.binary())])
    schema = pa.schema([("block", pa.int64()), ("body", pa.binary()), ("tokens", pa.int64()), ("texts", pa.int64()),
                        ("pairs", pa.list_(pa.struct([("pair", pa.int32()), ("n", pa.int64())]))),
                        ("asked", pa.list_(asked))])
    return docs.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"), text).mapInArrow(run, _BLOCK)


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model of the texts for which ``learn`` holds.

    Tokens are a text's words, with A to Z in lower case, and one end.  Per
    row: the key, ``held_out`` (not learned from), ``n_tokens``, ``n_known``
    (tokens that occur in training), ``train_tokens``, ``base_score`` (log10
    probability under word frequencies plus one) and ``score`` (log10
    probability under the trie).  Null and empty texts are one end token.
    """
    kind = docs.schema[key].dataType.simpleString()
    centres = learn_kinds(docs, learn, text)
    blocks = stored(_cut_blocks(docs, key, text, learn, centres), "texts")
    sums = blocks.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("texts"), F.lit(0))).first()
    train_tokens, train_texts = int(sums[0]), int(sums[1])
    pairs = np.zeros(1 << 16)
    for row in blocks.select(F.explode("pairs").alias("p")).groupBy("p.pair").agg(F.sum("p.n").alias("n")).collect():
        pairs[row["pair"]] = row["n"]  # at most 65,536 rows
    pairs = pairs.reshape(256, 256)
    # Every text ends once, so the ends count the training texts of each kind.
    naming = np.log10((pairs[:len(centres), END] + 1) / (train_texts + len(centres)))

    def answer(asked: pa.Table) -> pa.Table:
        words = asked["words"][0].as_py()
        keys = [_numbers(b, _U) for b in asked["keys"].to_pylist()]
        counts = [_numbers(b, np.uint32) for b in asked["counts"].to_pylist()]
        codes, distinct = pd.factorize(np.concatenate(keys))
        total = np.bincount(codes, np.concatenate(counts), len(distinct))
        value = (total if words else predict(distinct, total, pairs)).astype(np.float64 if words else np.float32)
        edges = np.cumsum([len(k) for k in keys])[:-1]
        known = int((total > 0).sum()) if words else 0
        return asked.select(["block", "part", "words"]).append_column(
            "values", pa.array([_planes(value[c]) for c in np.split(codes, edges)], pa.binary())).append_column(
            "known", pa.array([known, *[0] * (len(asked) - 1)], pa.int64()))

    answers = stored(blocks.select("block", F.explode("asked").alias("a")).select("block", "a.*").groupBy("part", "words")
                     .applyInArrow(answer, "block bigint, part int, words boolean, values binary, known bigint"), "trie")
    distinct = int(answers.agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]) + (train_texts > 0)
    base = train_tokens + distinct + 1

    def add_up(block: pa.Table, answered: pa.Table) -> pa.Table:
        raw = unpack(block["body"][0].as_py())
        sizes = np.frombuffer(raw[:24], np.int64)
        a, b = 24 + int(sizes[0]), 24 + int(sizes[0] + sizes[1])
        rows = pa.ipc.open_stream(raw[24:a]).read_all()
        bounds, stream = np.frombuffer(raw[a:b], np.int64), np.frombuffer(raw[b:], np.uint8)
        answered = answered.sort_by("part").to_pylist()
        n, per_position = len(bounds) - 1, []
        kinds = _kinds(stream, bounds, centres)
        for is_word, (codes, keys, part, owner) in enumerate(_keys(stream, bounds, kinds)):
            values = np.empty(len(keys))
            values[_placed(keys, part)] = np.concatenate([np.zeros(0)] + [
                _numbers(x["values"], np.float64 if is_word else np.float32) for x in answered if x["words"] == bool(is_word)])
            per_position.append((values[codes], owner))
        (logs, texts), (seen, owner) = per_position
        end = np.log10((train_texts + 1) / base)
        held = np.array([not x for x in rows["learn"].to_pylist()], bool)
        columns = {
            "held_out": held, "n_tokens": np.bincount(owner, minlength=n) + 1,
            "n_known": np.bincount(owner, seen > 0, n).astype(np.int64) + (train_texts > 0),
            "train_tokens": np.full(n, train_tokens), "base_score": np.bincount(owner, np.log10((seen + 1) / base), n) + end,
            "score": np.bincount(texts, logs, n) + naming[kinds]}
        return pa.table([rows["key"], *map(pa.array, columns.values())], [key, *columns])

    return (blocks.select("block", "body").groupBy("block").cogroup(answers.drop("known").groupBy("block"))
            .applyInArrow(add_up, f"`{key}` {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                                  "base_score double, score double"))
