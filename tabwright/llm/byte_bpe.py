"""Byte-level BPE: encoding by distinct word, decoding by the token table."""

from __future__ import annotations

import base64
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tabwright.llm.distinct_words import WHITE_SPACE, by_distinct_word
from tabwright.llm.scratch import widened

# How the rank files' vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Coarser pieces that no match of PATTERN crosses: a run without white space and the blank before it.
_PIECE = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to ids from a rank file (base64 token and rank per line)."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace ``text`` by ``ids``, the token ids of the whole text.

    No special tokens are recognised.  Null and empty texts have no ids.  Rows
    are kept one for one; a column already named ``ids`` is replaced.
    """
    if ids != text:
        docs = docs.drop(ids)
    sent = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary: its size doesn't depend on the texts

    def make_encoder():
        coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=sent.value, special_tokens={})
        return lambda words: [coder.encode_ordinary(w) for w in words]

    def finish(others: pa.Table, texts) -> pa.Table:
        found = list(texts)
        ends = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
        flat = np.concatenate([np.zeros(0, np.uint32), *found]).astype(np.int32)
        return others.append_column(ids, pa.ListArray.from_arrays(ends, flat))

    schema = widened(docs.drop(text), **{ids: "array<int>"})
    return by_distinct_word(docs, text, _PIECE.findall, str.strip, make_encoder, finish, schema)


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Replace ``ids`` by ``decoded``, the bytes that the tokens stand for.

    Every id is looked up in the table of token bytes; an id without a token
    is an error.  Null ids give null.
    """
    if ids != decoded:
        docs = docs.drop(decoded)
    sent = docs.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})
    keep = [c for c in docs.columns if c != ids]

    def run(batches):
        token = sent.value.__getitem__
        for batch in batches:
            texts = [None if x is None else b"".join(map(token, x.values.to_numpy().tolist()))
                     for x in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.binary())], [*keep, decoded])

    return docs.select(*keep, ids).mapInArrow(run, widened(docs.drop(ids), **{decoded: "binary"}))
