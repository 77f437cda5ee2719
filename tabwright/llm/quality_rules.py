"""Quality rules: text statistics and a learned decision list.

:func:`text_statistics` measures every text.  :func:`learn_rules` grows and
prunes an ordered list of threshold conjunctions by sequential covering, and
:func:`verdict` turns the list into one Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.bytewords import SpanHasher, mix, per_text, slices, windows, word_spans
from tabwright.llm.scratch import widened

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "chars_per_word": ("word_chars", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "dup_lines_per_word": ("n_dup_lines", "n_words"),
}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeats(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs at least twice."""
    codes, _ = pd.factorize(keys)
    return np.bincount(codes, minlength=1)[codes] > 1


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The statistics of :data:`COUNTS` for a batch of texts."""
    n = len(offsets) - 1
    starts, ends, owner = word_spans(data, offsets)
    hasher = SpanHasher(data)
    words = hasher(starts, ends)

    def prefix(flags: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(flags)])

    chars = prefix((data & 0xC0) != 0x80)
    symbols = prefix(_SYMBOL[data])
    capitals = prefix((data >= 65) & (data <= 90))

    grams, at = windows(words, owner, 5)
    hit = at[_repeats(mix(grams + owner[at].astype(np.uint64)))] if len(at) else at
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, hit, 1)
    np.add.at(cover, np.minimum(hit + 5, len(words)), -1)
    repeated = np.cumsum(cover)[:-1] > 0

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.minimum(np.append(line_starts[1:], len(data)), len(data))
    ends_in_break = (line_ends > line_starts) & (data[line_ends - 1] == 10) if len(line_starts) else np.zeros(0, bool)
    line_ends = line_ends - ends_in_break
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_owner = np.searchsorted(offsets, line_starts, "right") - 1
    keys = mix(hasher(line_starts, line_ends) + line_owner.astype(np.uint64))
    later = pd.Series(keys).duplicated().to_numpy()

    return {
        "n_words": per_text(owner, n),
        "word_chars": per_text(owner, n, chars[ends] - chars[starts]),
        "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
        "n_dup_lines": per_text(line_owner, n, later),
        "n_repeat_words": per_text(owner, n, repeated),
        "n_capitals": capitals[offsets[1:]] - capitals[offsets[:-1]],
    }


def text_statistics(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) plus the text's counts.

    Counts: words; code points in words; characters of ``#*$%&|<>``; lines
    with a word that equal an earlier line of the text; words inside five-word
    runs that occur at least twice in the text; capitals A to Z.  A null or
    empty text has zeros.  Rows are kept one for one, repeated ones too; a
    kept column named like a count is replaced by the count.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in COUNTS]
    read = keep if text in keep else [*keep, text]
    at = read.index(text)

    def run(batches):
        for batch in batches:
            for lo, hi, data, offsets in slices(batch.column(at)):
                counts = measure(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(lo, hi - lo) for i in range(len(keep))),
                     *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)], [*keep, *COUNTS])

    return docs.select(*read).mapInArrow(run, widened(docs.select(*keep), **dict.fromkeys(COUNTS, "bigint")))


def base_failure() -> Column:
    """Too short, or more than a fifth of the words in repeated runs."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Rule:
    """Texts for which every (ratio, is_at_least, threshold) holds are rejected."""

    tests: tuple[tuple[str, bool, float], ...]
    precision: float
    covered: int


def _holds(x: np.ndarray, test: tuple[int, bool, float]) -> np.ndarray:
    k, at_least, t = test
    return x[:, k] >= t if at_least else x[:, k] < t


def learn_rules(x: np.ndarray, bad: np.ndarray, names: list[str], min_precision: float = 0.95,
                min_covered: int = 5, max_tests: int = 3) -> list[Rule]:
    """Sequential covering: rules that pick ``bad`` rows, in learned order.

    Two thirds of the rows grow a rule, adding the test with the best
    information gain until it covers no good row; the rest prune its last
    tests while that does not lower (bad - good) / covered.  A rule that is
    not precise enough ends the list.
    """
    fold = np.arange(len(x)) % 3 == 2
    left, rules = np.ones(len(x), bool), []

    def counts(rows, tests):
        for test in tests:
            rows = rows & _holds(x, test)
        return int((rows & bad).sum()), int((rows & ~bad).sum())

    while (left & bad).sum() >= min_covered:
        rows, tests = left & ~fold, []
        while len(tests) < max_tests and (rows & ~bad).any() and (rows & bad).any():
            p0, best = (rows & bad).sum() / rows.sum(), (0.0, None)
            for k in range(x.shape[1]):
                order = np.flatnonzero(rows)[np.argsort(x[rows, k], kind="stable")]
                values, hits = x[order, k], np.cumsum(bad[order])
                cut = np.flatnonzero(values[1:] > values[:-1])
                low_n, low_p = cut + 1, hits[cut]
                for at_least, n, p in ((False, low_n, low_p), (True, len(order) - low_n, hits[-1] - low_p)):
                    gain = p * (np.log2(np.maximum(p, 1e-9) / n) - np.log2(p0))
                    if len(gain) and gain.max() > best[0]:
                        i = int(gain.argmax())
                        best = (gain[i], (k, at_least, float((values[cut[i]] + values[cut[i] + 1]) / 2)))
            if best[1] is None:
                break
            tests.append(best[1])
            rows = rows & _holds(x, best[1])

        def worth(tests):
            p, n = counts(left & fold, tests)
            return (p - n) / (p + n) if p + n else -1.0

        while len(tests) > 1 and worth(tests[:-1]) >= worth(tests):
            tests.pop()
        p, n = counts(left, tests)
        if not tests or p < min_covered or p / (p + n) < min_precision:
            break
        rules.append(Rule(tuple((names[k], a, t) for k, a, t in tests), p / (p + n), p))
        covered = left.copy()
        for test in tests:
            covered &= _holds(x, test)
        left &= ~covered
    return rules


def ratios() -> dict[str, Column]:
    return {name: F.coalesce(F.col(a) / F.nullif(F.col(b), F.lit(0)), F.lit(0.0)) for name, (a, b) in RATIOS.items()}


def verdict(rules: list[Rule]) -> Column:
    """The ordered list as one conditional expression: true keeps the text."""
    column, chain = ratios(), F
    for rule in rules:
        tests = [column[name] >= t if at_least else column[name] < t for name, at_least, t in rule.tests]
        chain = chain.when(reduce(Column.__and__, tests), F.lit(False))
    return chain.otherwise(F.lit(True)) if rules else F.lit(True)


def fit_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
              max_labelled: int = 20_000) -> list[Rule]:
    """Learn the list from at most ``max_labelled`` labelled texts.

    The bounded sample takes the labelled keys with the lowest hashes.  Rows
    without a label, without a key or with contradictory labels are left out;
    without labelled texts of both kinds the list is empty and keeps all.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
             .agg(F.min(label).alias("_label"), F.max(label).alias("_high")).where("_label = _high")
             .orderBy(F.xxhash64("_key"), "_key").limit(max_labelled).select("_key", "_label"))
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(known), "_key")
    rows = (text_statistics(rows, "_text", ["_key", "_label"]).select("_key", "_label", *(c.alias(n) for n, c in ratios().items()))
            .orderBy(F.xxhash64("_key"), "_key", *RATIOS).limit(2 * max_labelled).toPandas())
    return learn_rules(rows[list(RATIOS)].to_numpy(float), (rows["_label"] == 0).to_numpy(), list(RATIOS))
