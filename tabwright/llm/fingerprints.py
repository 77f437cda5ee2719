"""Document fingerprints: bottom-k sketches of word shingles, in native SQL.

A sketch holds the ``k`` smallest 64-bit hashes of a text's five-word
shingles.  Sketches of parts merge into the sketch of their union, and two
sketches estimate resemblance, containment and the number of shingles.  All
functions build column expressions, so Spark evaluates them without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 128
WORDS = 5
_GAP = r"[\x20\x09-\x0D]+"


def sketch(text: Column, k: int = K, words: int = WORDS) -> Column:
    """The sketch of a text: an ascending array of at most ``k`` hashes.

    A text with fewer words is one shingle; a null text or one without words
    has an empty sketch.
    """
    hashes = F.transform(F.filter(F.split(text, _GAP), lambda w: w != ""), lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        def run(_: Column, i: Column) -> Column:
            return F.xxhash64(*(F.get(h, i + j) for j in range(words)))

        whole = F.when(F.size(h) == 0, F.array().cast("array<bigint>")).otherwise(F.array(F.xxhash64(h)))
        return F.when(F.size(h) < words, whole).otherwise(F.transform(F.slice(h, 1, F.size(h) - (words - 1)), run))

    # An array of one, so that the word hashes are computed once and then named.
    found = F.flatten(F.transform(F.array(F.coalesce(hashes, F.array().cast("array<bigint>"))), shingles))
    return F.slice(F.sort_array(F.array_distinct(found)), 1, k)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of the union of two texts' shingles."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity, 0 to 1; two empty sketches resemble fully."""
    union = merged(a, b, k)
    both = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(both / F.size(union))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, in order."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.hex(h))), "")


def with_next(docs: DataFrame, key: str, value: str, name: str, rows_per_range: int = 5_000,
              max_ranges: int = 10_000) -> DataFrame:
    """Add each row's follower's ``value``, by descending whole-number ``key``.

    The last row is followed by the first.  Rows with equal keys follow each
    other by ascending ``value``, and null keys come last.  Keys are dealt into
    ranges of about ``rows_per_range`` rows (more beyond ``max_ranges``), each
    with a copy of the next range's first row, so a task sees only its range.
    """
    parts = min(max_ranges, docs.count() // rows_per_range)
    shares = [i / parts for i in range(1, parts)]
    cuts = sorted(set(docs.approxQuantile(key, shares, 0.1 / parts))) if shares else []
    place = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col(key))) if cuts else F.lit(0)
    dealt = docs.withColumns({"_range": F.when(F.col(key).isNull(), -1).otherwise(place), "_guest": F.lit(False)})

    heads = sorted(dealt.groupBy("_range").agg(F.max(key).alias("_head")).collect(), key=lambda r: r["_range"])
    if not heads:
        return docs.withColumn(name, F.col(value))
    hosts = [(row["_head"], heads[(i + 1) % len(heads)]["_range"]) for i, row in enumerate(heads)]
    kind = docs.schema[key].dataType.simpleString()
    hosts = docs.sparkSession.createDataFrame(hosts, f"_head {kind}, _host int")
    guests = (dealt.join(F.broadcast(hosts), F.col(key).eqNullSafe(F.col("_head"))).groupBy("_host")
              .agg(F.min(value).alias(value)).select(F.col("_host").alias("_range"), value, F.lit(True).alias("_guest")))
    order = Window.partitionBy("_range").orderBy("_guest", F.desc_nulls_last(key), F.asc_nulls_first(value))
    return (dealt.unionByName(guests, allowMissingColumns=True).withColumn(name, F.lead(value).over(order))
            .where(~F.col("_guest")).drop("_range", "_guest"))


def edited_tail(text: Column, following: Column) -> Column:
    """The text with its last third replaced by the start of another one."""
    size = F.length(text)
    third = F.floor(size / 3).cast("int")
    return F.concat(F.left(text, size - third), F.left(following, third))
