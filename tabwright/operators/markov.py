"""Markov chains as edge tables.

A transition matrix is a table ``(keys..., src, dst, p)`` with rows as
source states; a state distribution is ``(keys..., state, mass)``.  Matrix
products are joins on the shared state followed by a grouped sum, so many
chains (one per key, e.g. per region) are handled in the same jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def estimate_transitions(
    states: DataFrame,
    entity: str,
    step: str,
    state: str,
    keys: Sequence[str],
    state_values: Sequence[str],
) -> DataFrame:
    """P(next state | current state) per ``keys`` from observed sequences.

    ``states`` holds one row per (entity, step) with the observed ``state``
    (null when unobserved) and the ``keys`` columns.  A transition is an
    entity observed at steps t and t + 1 (an equi-join on entity and step,
    no window); the keys are those of step t.  Returns ``keys..., src, dst,
    pairs, p`` with every (src, dst) pair present for every key value seen,
    zero counts included; p is null for a source never left.
    """
    keys = list(keys)
    obs = states.where(F.col(state).isNotNull())
    nxt = obs.select(
        F.col(entity).alias("_e"), (F.col(step) - 1).alias("_s"), F.col(state).alias("dst")
    )
    cur = obs.select(F.col(entity).alias("_e"), F.col(step).alias("_s"), *keys, F.col(state).alias("src"))
    pairs = cur.join(nxt, ["_e", "_s"]).groupBy(*keys, "src", "dst").agg(F.count(F.lit(1)).alias("pairs"))
    grid_pairs = F.array(*[F.struct(F.lit(a).alias("src"), F.lit(b).alias("dst")) for a in state_values for b in state_values])
    grid = states.select(*keys).distinct().select(*keys, F.explode(grid_pairs).alias("_g")).select(
        *keys, "_g.src", "_g.dst"
    )
    full = grid.join(pairs, [*keys, "src", "dst"], "left").withColumn("pairs", F.coalesce("pairs", F.lit(0)).cast("long"))
    totals = full.groupBy(*keys, "src").agg(F.sum("pairs").alias("_tot"))
    return full.join(totals, [*keys, "src"]).select(
        *keys, "src", "dst", "pairs", F.try_divide(F.col("pairs").cast("double"), F.col("_tot")).alias("p")
    )


def multiply(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matrix product A·B per key: join A.dst = B.src, sum A.p·B.p."""
    keys = list(keys)
    left = a.select(*keys, "src", F.col("dst").alias("_mid"), F.col("p").alias("_pa"))
    right = b.select(*keys, F.col("src").alias("_mid"), "dst", F.col("p").alias("_pb"))
    return left.join(right, [*keys, "_mid"]).groupBy(*keys, "src", "dst").agg(
        F.sum(F.col("_pa") * F.col("_pb")).alias("p")
    )


def powers(m: DataFrame, keys: Sequence[str], exponents: Sequence[int]) -> dict[int, DataFrame]:
    """M^n for each requested n by repeated squaring (log n products per
    power, squares shared)."""
    squares = {1: m}
    result: dict[int, DataFrame] = {}
    top = max(exponents)
    k = 1
    while k * 2 <= top:
        squares[k * 2] = multiply(squares[k], squares[k], keys)
        k *= 2
    for n in exponents:
        acc = None
        bit = 1
        while bit <= n:
            if n & bit:
                acc = squares[bit] if acc is None else multiply(acc, squares[bit], keys)
            bit <<= 1
        result[n] = acc
    return result


def project(start: DataFrame, m: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One step of a distribution: mass'(dst) = Σ mass(src)·M(src, dst)."""
    keys = list(keys)
    s = start.select(*keys, F.col("state").alias("src"), "mass")
    return s.join(m, [*keys, "src"]).groupBy(*keys, "dst").agg(F.sum(F.col("mass") * F.col("p")).alias("mass")).select(
        *keys, F.col("dst").alias("state"), "mass"
    )
