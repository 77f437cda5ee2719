"""Language identification by compression.

One raw-content zstandard dictionary per language is cut from labelled texts.
A text belongs to the language whose dictionary compresses it best.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.scratch import widened

UNDETERMINED = "und"
PIECE = 4096
SHORT = 256  # bytes; below this every byte saved counts

# ASCII other than letters becomes a space: digits and signs say nothing of a language.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_HAS_LETTER = re.compile(r"[^\W\d_]")


def _plain(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(_LETTERS).split())


def _coder(content: bytes, level: int) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=level)
    return zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False)


def _triples(plain: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The byte triples of a text set between spaces, and how often each occurs."""
    own = np.frombuffer(b" " + plain + b" ", np.uint8).astype(np.int32)
    return np.unique(own[:-2] << 16 | own[1:-1] << 8 | own[2:], return_counts=True)


def _familiarity(triples: np.ndarray, known: np.ndarray, counts: np.ndarray) -> float:
    """How common the triples are in a dictionary; 0 when it has none of them."""
    at = np.minimum(np.searchsorted(known, triples), len(known) - 1)
    return float(np.log1p(np.where(known[at] == triples, counts[at], 0) * 1e6 / counts.sum()).sum())


def learn_dictionaries(docs: DataFrame, usable: Column | None = None, text: str = "text", lang: str = "lang",
                       key: str = "doc_id", texts_per_language: int = 60, max_chars: int = 20_000,
                       max_languages: int = 500) -> dict[str, bytes]:
    """Dictionary content per language from labelled texts.

    The bounded sample takes, for each language, the ``texts_per_language``
    labelled texts of up to ``max_chars`` characters whose keys hash lowest, for
    the ``max_languages`` most common languages, which come first; ``usable`` names the rows allowed for learning.  Rows without a text, a
    letter or a language teach nothing.
    """
    rows = docs.where(F.lit(True) if usable is None else usable).select(
        F.col(lang).alias("lang"), F.xxhash64(F.col(key)).alias("_order"), F.col(text).alias("text"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.length("text") <= max_chars))
    first = Window.partitionBy("lang").orderBy("_order", "text")
    picked = rows.withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= texts_per_language)
    common = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    found: dict[str, list[bytes]] = {row["lang"]: [] for row in common}
    for row in picked.where(F.col("lang").isin(*found)).orderBy("lang", "_place").toLocalIterator():
        found[row["lang"]].append(_plain(row["text"]))
    return {language: b" ".join(texts) for language, texts in found.items()}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", min_margin: float = 0.0) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row.

    A text is compressed in pieces of 4 KB, each against every dictionary, so
    that long texts keep leaning on the dictionary rather than on themselves.
    ``score`` is the share of bytes saved against the second-best language.
    ``lang_pred`` is ``und`` (score 0) for null texts and texts without a
    letter, and where the score is below ``min_margin``.  Among equal sizes, as
    very short texts have them, the dictionary in which the text's byte triples
    are most common wins, by half a byte.  If that is equal too, the one that
    comes first is named with score 0.  Columns of those two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    languages = list(dictionaries)
    names = docs.columns
    at = names.index(text)

    def run(batches):
        usual, thorough = ([_coder(dictionaries[language], level) for language in languages] for level in (6, 12))

        @cache
        def triples_of(i: int) -> tuple[np.ndarray, np.ndarray]:
            return _triples(dictionaries[languages[i]])

        def judge(value: str | None) -> tuple[str, float]:
            if not languages or value is None or not _HAS_LETTER.search(value):
                return UNDETERMINED, 0.0
            plain = _plain(value)
            coders = usual if len(plain) > SHORT else thorough
            pieces = [plain[i:i + PIECE] for i in range(0, len(plain), PIECE)]
            sizes = [sum(len(coder.compress(piece)) for piece in pieces) for coder in coders]
            best = min(range(len(sizes)), key=sizes.__getitem__)
            second = min((s for i, s in enumerate(sizes) if i != best), default=len(plain) + sizes[best])
            margin = 1.0 - sizes[best] / second
            if sizes[best] == second:
                own = _triples(plain)[0]
                common = {i: _familiarity(own, *triples_of(i)) for i, s in enumerate(sizes) if s == second}
                best = max(common, key=common.__getitem__)
                if sum(c == common[best] for c in common.values()) == 1:
                    margin = 0.5 / second
            return (languages[best], margin) if margin >= min_margin else (UNDETERMINED, 0.0)

        for batch in batches:
            judged = [judge(value.as_py()) for value in batch.column(at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([j[0] for j in judged], pa.string()),
                 pa.array([j[1] for j in judged], pa.float64())], [*names, "lang_pred", "score"])

    return docs.mapInArrow(run, widened(docs, lang_pred="string", score="double"))
