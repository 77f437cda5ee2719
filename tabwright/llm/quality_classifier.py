"""Supervised subword embeddings: a small text classifier.

Words and character n-grams are hashed to learned vectors; a text is the mean
of its vectors, classified by a softmax layer.  Training is plain stochastic
gradient descent in NumPy over a bounded labelled sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.bytewords import SpanHasher, mix, slices, word_spans
from tabwright.llm.scratch import widened

BITS = 17
GRAMS = (3, 5)
END = 0  # the bucket that every text has, so that an empty one has a vector too
AGAIN = 1  # stands for every word that repeats the word before it


def _buckets(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(bucket, text index) pairs: words, repeats, then character n-grams by length."""
    keep = np.uint64((1 << BITS) - 1)
    starts, ends, owner = word_spans(data, offsets)
    words = SpanHasher(data)(starts, ends)
    again = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1])) + 1
    found = [((words & keep).astype(np.int32), owner), (np.full(len(again), AGAIN, np.int32), owner[again])]
    lengths = np.diff(offsets)
    owners = np.repeat(np.arange(len(lengths)), lengths)
    wide = data.astype(np.uint64)
    for n in GRAMS:
        if len(data) < n:
            continue
        gram = np.zeros(len(data) - n + 1, np.uint64)
        for k in range(n):
            gram = (gram << np.uint64(8)) | wide[k:k + len(gram)]
        inside = owners[:len(gram)] == owners[n - 1:]
        found.append(((mix(gram[inside] + np.uint64(n)) & keep).astype(np.int32), owners[:len(gram)][inside]))
    return found


@dataclass(frozen=True)
class TextClassifier:
    """``evidence`` is each bucket's pull towards label 1: vector times layer."""

    evidence: np.ndarray
    bias: float

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the probability of label 1, to every row.

        All of the text counts; null counts as empty, and an empty text is
        judged by the end marker alone.  A column ``score`` is replaced.
        """
        docs = docs.drop("score")
        names, at, model = docs.columns, docs.columns.index(text), self

        def run(batches):
            for batch in batches:
                scores = [np.zeros(0)]
                for _, _, data, offsets in slices(batch.column(at)):
                    n = len(offsets) - 1
                    total, count = np.full(n, float(model.evidence[END])), np.ones(n)
                    for bucket, owner in _buckets(data, offsets):
                        total += np.bincount(owner, model.evidence[bucket], n)
                        count += np.bincount(owner, minlength=n)
                    scores.append(1 / (1 + np.exp(-np.clip(total / count + model.bias, -50, 50))))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))],
                                                 [*names, "score"])

        return docs.mapInArrow(run, widened(docs, score="double"))


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dim: int = 8, epochs: int = 12,
          rate: float = 0.5, seed: int = 7) -> TextClassifier:
    """Stochastic gradient descent over (buckets, weights summing to 1) bags."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (1 << BITS, dim)).astype(np.float32)
    layer, bias = np.zeros((2, dim), np.float32), np.zeros(2, np.float32)
    for step in range(epochs):
        for i in rng.permutation(len(bags)):
            bucket, weight = bags[i]
            hidden = weight @ vectors[bucket]
            logits = layer @ hidden + bias
            p = np.exp(logits - logits.max())
            error = p / p.sum()
            error[labels[i]] -= 1
            now = rate * (1 - step / epochs)
            vectors[bucket] -= now * 50 * weight[:, None] * (error @ layer)
            layer -= now * np.outer(error, hidden)
            bias -= now * 0.1 * error
    return TextClassifier((vectors @ (layer[1] - layer[0])).astype(np.float64), float(bias[1] - bias[0]))


def fit_classifier(docs: DataFrame, labels: DataFrame, usable: Column | None = None, key: str = "doc_id",
                   text: str = "text", label: str = "quality", max_labelled: int = 4000,
                   max_chars: int = 50_000) -> TextClassifier:
    """Train on at most ``max_labelled`` labelled texts of ``max_chars`` at most.

    The bounded sample takes the usable labelled keys with the lowest hashes,
    half of them from each label as far as they go.  Keys with contradictory
    labels and rows without key or label teach nothing.  Without any labelled
    text the classifier answers 0.5.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
             .where(F.lit(True) if usable is None else usable).groupBy(F.col(key).alias("_key"))
             .agg(F.min(label).cast("int").alias("_label"), F.max(label).alias("_high")).where("_label = _high"))
    order = [F.xxhash64("_key"), F.col("_key")]
    half = max_labelled // 2
    chosen = [known.where(F.col("_label") == side).orderBy(*order).limit(half).select("_key", "_label") for side in (0, 1)]
    rows = (docs.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("_text"))
            .where(F.length("_text") <= max_chars).join(F.broadcast(chosen[0].unionByName(chosen[1])), "_key")
            .dropDuplicates(["_key"]))

    def bags(batches):
        for batch in batches:
            out = []
            for _, _, data, offsets in slices(batch.column(1), 1):
                bucket = np.concatenate([np.array([END], np.int32), *(b for b, _ in _buckets(data, offsets))])
                out.append(np.unique(bucket, return_counts=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([b.tobytes() for b, _ in out], pa.binary()),
                 pa.array([c.astype(np.int32).tobytes() for _, c in out], pa.binary())],
                ["_key", "_label", "bucket", "count"])

    kind = docs.schema[key].dataType.simpleString()
    found = rows.select("_key", "_text", "_label").mapInArrow(
        bags, f"_key {kind}, _label int, bucket binary, count binary").orderBy(*order).limit(max_labelled)
    pairs, marks = [], []
    for row in found.toLocalIterator():
        count = np.frombuffer(row["count"], np.int32).astype(np.float32)
        pairs.append((np.frombuffer(row["bucket"], np.int32), count / count.sum()))
        marks.append(row["_label"])
    if not pairs:
        return TextClassifier(np.zeros(1 << BITS), 0.0)
    return train(pairs, np.array(marks))
