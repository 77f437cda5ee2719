"""Grouping spelling variants: words that differ by one letter.

Two such words have almost the same letters.  Seen as sets of (letter, how many
times so far), their difference has one element if a letter was added, two if
one was replaced.  PartEnum turns that bound into exact signatures: the alphabet
is cut into parts, and a signature leaves out one or two parts, as many as the
difference can touch.  A pair within the bound agrees on at least one signature,
so an equality join finds every such pair.  Since the change is at one place,
the words also agree on their first or on their last half, which each signature
includes.  The edit distance then decides.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.scratch import stored

PARTS = 4  # more parts make signatures more telling, and more of them


def _signatures(word: Column, letters: list[Column], length: Column) -> list[Column]:
    """All signatures of a word: same length with two parts left out, and as the
    shorter and the longer word of a pair with one part left out."""
    out = []

    def add(kind: int, shorter: Column, left_out: tuple[int, ...]) -> None:
        rest = [part for i, part in enumerate(letters) if i not in left_out]
        half = F.floor(shorter / 2).cast("int")
        for side, same in enumerate((F.left(word, half), F.right(word, shorter - half))):
            out.append(F.xxhash64(F.lit(kind), F.lit(side), shorter, same, *rest))

    for number, pair in enumerate(combinations(range(len(letters)), 2)):
        add(number, length, pair)
    for part in range(len(letters)):
        for shorter in (length, length - 1):
            add(-1 - part, shorter, (part,))
    return out


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one insertion, deletion or replacement apart.

    ``words`` has distinct ``word`` and ``n``.  Columns: word, near, near_n; each
    pair comes in both directions.  Very common signatures are spread over tasks
    by Spark's handling of skewed joins; only true pairs leave the join.
    """

    def letters(part: int) -> Column:
        own = F.filter(F.split("word", ""), lambda c: F.ascii(c) % PARTS == part)
        return F.array_join(F.array_sort(own), "").alias(f"_part{part}")

    signed = words.select("word", "n", F.length("word").alias("_length"), *map(letters, range(PARTS)))
    signed = signed.select("word", "n", F.explode(F.array_distinct(F.array(*_signatures(
        F.col("word"), [F.col(f"_part{p}") for p in range(PARTS)], F.col("_length"))))).alias("signature"))
    a, b = signed.alias("a"), signed.alias("b")
    pairs = a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.word") < F.col("b.word"))
                   & (F.levenshtein("a.word", "b.word", 1) == 1))
    pairs = pairs.select(F.struct("a.word", "a.n").alias("x"), F.struct("b.word", "b.n").alias("y")).distinct()
    both = pairs.select(F.explode(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))).alias("p"))
    return both.select("p.x.word", F.col("p.y.word").alias("near"), F.col("p.y.n").alias("near_n"))


def spelling_forms(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The usual form of every word, among the words one letter away.

    ``words`` has distinct, non-null ``word`` and ``n``, how often it occurs.
    ``form`` is the near word of largest n (of equals the first in code-point
    order) if it occurs at least ``ratio`` times as often, else null; ``root`` is
    where the forms lead in the end, the word itself if it has none.  Further
    columns: n, n_near (near words), form_n.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n")), "forms")
    # Each step to a form multiplies n, which bounds the way; each join doubles the part covered.
    most = found.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(most, ratio)))
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        links = links.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
    return found.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
