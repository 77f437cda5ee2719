"""Similarity join on word n-grams by T-occurrence search.

Two texts link when the Jaccard similarity of their sets of word n-grams
reaches a threshold.  The join runs in four steps:

1. Texts with the same set are folded into one representative.
2. Min-hash bands bring representatives together that may link.  The number
   of bands is chosen so that a pair at the threshold is missed with a
   probability below one in a billion.
3. Candidates that hang together are searched exactly: a task builds inverted
   lists of n-grams and answers each set by DivideSkip, merging the short
   lists and probing the long ones.  Large neighbourhoods are cut into blocks
   and every pair of blocks is searched by a task of its own.
4. The links found become connected components.

Links inside a component already joined are not searched for again, so no
step writes all pairs of a group.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.bytewords import LOWER, SpanHasher, mix, slices, windows, word_spans
from tabwright.llm.components import components
from tabwright.llm.scratch import stored

ROWS = 6  # hashes per band
BLOCK = 2048  # sets per block of a large neighbourhood
FEW = 32  # candidates that are always probed, as merging costs something for each list


def bands_for(threshold: float, miss: float = 1e-9) -> int:
    """Bands needed so that a pair at the threshold is missed that rarely."""
    return math.ceil(math.log(miss) / math.log(1 - threshold ** ROWS))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes per text; fewer words count as one n-gram."""
    data = LOWER[data]
    starts, ends, owner = word_spans(data, offsets)
    words = SpanHasher(data)(starts, ends)
    grams, at = windows(words, owner, size)
    edges = np.searchsorted(owner[at], np.arange(len(offsets)))
    word_edges = np.searchsorted(owner, np.arange(len(offsets)))
    out = []
    for i in range(len(offsets) - 1):
        n = word_edges[i + 1] - word_edges[i]
        if n >= size:
            out.append(np.unique(grams[edges[i]:edges[i + 1]]))
        elif n:
            out.append(windows(words[word_edges[i]:word_edges[i + 1]], np.zeros(n, np.int64), n)[0] + np.uint64(n))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def band_keys(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """A row of band keys per non-empty set, each from the minima of ``ROWS`` hash functions."""
    grams = np.concatenate(sets).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]]).astype(np.int64)
    rng = np.random.default_rng(20)
    keys = np.zeros((len(sets), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(sets), band, np.uint64)
        for factor, shift in rng.integers(1 << 32, size=(ROWS, 2), dtype=np.uint32):
            key = mix(key + np.minimum.reduceat(grams * (factor | np.uint32(1)) ^ shift, starts))
        keys[:, band] = key
    return keys.view(np.int64)


class Links:
    """The components of one task's sets, each named by its first set."""

    def __init__(self, n: int):
        self.first = np.arange(n)

    def root(self, i: int | np.ndarray) -> int | np.ndarray:
        return self.first[i]

    def join(self, i: int, others: np.ndarray) -> None:
        """Put ``i`` and all ``others`` into one component."""
        roots = {int(self.first[i]), *self.first[others].tolist()}
        for root in roots - {min(roots)}:
            self.first[self.first == root] = min(roots)


def t_occurrence(sets: list[np.ndarray], threshold: Fraction) -> Links:
    """Join all non-empty sets whose Jaccard similarity reaches the threshold.

    Sets are answered from the smallest to the largest against the inverted
    lists of those before them, so a set of size n needs T = threshold * n
    shared n-grams at least.  DivideSkip sets the L longest lists aside: a
    candidate must occur T - L times in the merged short lists and is then
    completed by binary probes of the long ones.  Among near copies almost every
    set is a candidate; merging the long lists too then takes fewer steps.
    Candidates already in the same component are passed over.
    """
    links = Links(len(sets))
    if len(sets) < 2:
        return links
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    codes, distinct = pd.factorize(np.concatenate([sets[i] for i in order]))
    edges = np.concatenate([[0], np.cumsum(sizes)])
    # All inverted lists behind one another: sorted by n-gram, then by rank.
    entries = np.sort(codes * len(sets) + np.repeat(np.arange(len(sets)), sizes))
    ranks = entries % len(sets)
    begin = np.searchsorted(entries, np.arange(len(distinct)) * len(sets))
    filled = np.zeros(len(distinct), np.int64)
    up, down = threshold.numerator, threshold.denominator
    # The n-grams that two sets must share, by the sum of their sizes.
    least = np.fromiter((-(-up * n // (up + down)) for n in range(2 * int(sizes[-1]) + 1)), np.int64)
    for rank, i in enumerate(order):
        own = codes[edges[rank]:edges[rank + 1]]
        need = -(-up * len(own) // down)
        found = own[filled[own] > 0]
        if len(found) >= need:
            found = found[np.argsort(filled[found], kind="stable")]
            aside = min(need - 1, int(need / (0.0085 * math.log(filled[found[-1]] + 1) + 1)))
            short, long = found[:len(found) - aside], found[len(found) - aside:]
            merged = np.bincount(np.concatenate([ranks[begin[c]:begin[c] + filled[c]] for c in short]), minlength=rank)
            near = np.flatnonzero(merged >= need - aside)
            # The last one is the closest in size; if it links, the rest of its component needs no search.
            for some in (near[-1:], near[:-1]):
                some = some[links.root(order[some]) != links.root(i)]
                if not len(some):
                    continue
                if len(some) > FEW and filled[long].sum() < len(some) * len(long) * math.log2(len(entries)):
                    total = merged.copy()
                    for c in long:  # a set stands once in a list
                        total[ranks[begin[c]:begin[c] + filled[c]]] += 1
                    both = total[some]
                else:
                    wanted = long * len(sets) + some[:, None]
                    at = np.minimum(np.searchsorted(entries, wanted), len(entries) - 1)
                    both = merged[some] + (entries[at] == wanted).sum(axis=1)
                links.join(i, order[some[both >= least[len(own) + sizes[some]]]])
        filled[own] += 1
    return links


def set_table(docs: DataFrame, key: str, text: str, size: int, bands: int) -> DataFrame:
    """(key, n_shingles, set_id, bands) per row; equal sets have equal ids."""

    def run(batches):
        for batch in batches:
            for lo, hi, data, offsets in slices(batch.column(1)):
                sets = shingle_sets(data, offsets, size)
                full = [i for i, s in enumerate(sets) if len(s)]
                keys: list = [None] * len(sets)
                if full:
                    for i, row in zip(full, band_keys([sets[i] for i in full], bands), strict=True):
                        keys[i] = row
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([set_id(s) for s in sets], pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                    ["_key", "n_shingles", "set_id", "bands"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("_key"), text).mapInArrow(
        run, f"_key {kind}, n_shingles bigint, set_id bigint, bands array<bigint>")


def set_id(grams: np.ndarray) -> int | None:
    """A 64-bit name of a set, null for the empty one."""
    if not len(grams):
        return None
    return int(mix(np.array([np.bitwise_xor.reduce(mix(grams)) + np.uint64(len(grams))])).view(np.int64)[0])


def _candidates(sets: DataFrame) -> DataFrame:
    """(node, component) of the sets that share band keys, directly or in a chain."""
    keys = (sets.where("set_id is not null").groupBy("set_id").agg(F.first("bands").alias("bands"))
            .select("set_id", F.explode("bands").alias("band")).repartition("band"))
    low = keys.groupBy("band").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    edges = keys.join(low, "band").where("set_id != low").select(F.col("set_id").alias("a"), F.col("low").alias("b"))
    return components(edges)


def _search(rows: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Exact links (a, b) among the candidates: rows of (component, set_id, text)."""
    sizes = rows.groupBy("component").agg(F.countDistinct("set_id").alias("n"))
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    small = total // BLOCK + 1
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    # Small neighbourhoods share a task; a large one is dealt to all pairs of its blocks.
    dealt = (rows.join(sizes, "component").withColumn("blocks", blocks)
             .withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(small)))
                     .otherwise(F.col("component")).alias("place"), F.col("blocks").alias("cut"),
                     F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"), "set_id", "text"))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        wanted, found = {}, []
        for name, text in zip(group["set_id"], group["text"], strict=True):
            if name not in wanted:
                data = np.frombuffer(text.encode(), np.uint8)
                grams = shingle_sets(data, np.array([0, len(data)]), size)[0]
                if set_id(grams) == name:
                    wanted[name] = grams
        names = list(wanted)
        links = t_occurrence(list(wanted.values()), threshold)
        found = [(names[i], names[links.root(i)]) for i in range(len(names)) if links.root(i) != i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return dealt.groupBy("place", "cut", "lo", "hi").applyInPandas(run, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                          threshold: str = "0.8") -> DataFrame:
    """(key, n_shingles, component_id) per row of ``docs``.

    ``component_id`` is the smallest key among all texts that links reach.
    A text of fewer than ``words`` words is a single n-gram; a null text or
    one without words has none and is alone.  Upper-case A to Z counts as
    lower case.  Repeated rows are kept, and rows with equal keys but
    different texts are linked by their texts.  ``threshold`` is a decimal
    fraction, compared exactly.
    """
    limit = Fraction(threshold)
    sets = stored(set_table(docs, key, text, words, bands_for(float(limit))), "sets")
    near = _candidates(sets.select("set_id", "bands"))
    chosen = (sets.where("set_id is not null").groupBy("set_id").agg(F.min("_key").alias("_key"))
              .join(near.withColumnRenamed("node", "set_id"), "set_id"))
    rows = stored(docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(chosen, "_key")
                  .select("component", "set_id", "text"), "candidates")
    found = components(stored(_search(rows, words, limit), "links"))
    named = (sets.drop("bands").join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    first = named.where("component is not null").groupBy("component").agg(F.min("_key").alias("_first"))
    return named.join(first, "component", "left").select(
        F.col("_key").alias(key), "n_shingles", F.coalesce("_first", "_key").alias("component_id"))
