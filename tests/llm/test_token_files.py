"""Token files: code lengths against plain Huffman coding, and exact round trips.

All texts are made up for the tests.
"""

from __future__ import annotations

import heapq
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.llm import jobs, token_files
from tabwright.llm.scratch import new_folder


def huffman_cost(counts):
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        cost += merged
        heapq.heappush(heap, merged)
    return cost


def test_code_lengths_are_the_shortest_within_the_limit():
    counts = np.random.default_rng(2).integers(1, 9000, 300)
    free, short = token_files.code_lengths(counts, 30), token_files.code_lengths(counts, 9)
    assert (free * counts).sum() == huffman_cost(counts.tolist()) and (0.5**free).sum() == 1
    assert short.max() == 9 and (0.5**short).sum() <= 1 and (short * counts).sum() >= (free * counts).sum()
    assert token_files.code_lengths(np.array([1, 1, 2, 4, 8, 16]), 3).tolist() == [3, 3, 3, 3, 2, 2]
    assert token_files.code_lengths(np.array([5]), 16).tolist() == [1] and not len(token_files.code_lengths(np.array([], int), 16))
    with pytest.raises(ValueError):
        token_files.code_lengths(np.ones(9, int), 3)


def round_trip(spark, rows):
    table = spark.createDataFrame([(k, None if v is None else np.array(v, "<u4").tobytes(), "x") for k, v in rows],
                                  "doc_id bigint, ids binary, start string")
    path = new_folder(spark, "test-files")
    token_files.write_token_files(table, path)
    return [(r["doc_id"], r["start"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist())
            for r in token_files.read_token_files(spark, path).orderBy("start", "n_tokens").collect()]


def test_round_trip_in_key_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)  # many blocks
    rng = np.random.default_rng(4)
    rows = [(int(i), rng.zipf(1.3, rng.integers(0, 400)).clip(0, 50_000).tolist()) for i in rng.permutation(200)]
    rows += [(7, [1, 2, 3]), (7, [1, 2, 3]), (None, [9]), (500, None), (501, []), (502, list(range(60_000))), (503, [4] * 700)]
    found = round_trip(spark, rows)
    assert sorted((k is not None, k or 0, v) for k, _, _, v in found) == sorted((k is not None, k or 0, v or []) for k, v in rows)
    filled = [r for r in found if r[2]]
    assert [k for k, *_ in filled] == sorted((k for k, *_ in filled), key=lambda k: (k is not None, k or 0))
    assert [s for _, s, *_ in filled] == np.cumsum([0, *(n for _, _, n, _ in filled[:-1])]).tolist()
    assert all(n == len(v) for _, _, n, v in found)


def test_one_symbol_and_no_rows(spark):
    assert round_trip(spark, [(1, [5, 5, 5])]) == [(1, 0, 3, [5, 5, 5])]
    assert round_trip(spark, []) == [] and round_trip(spark, [(3, [])]) == [(3, 0, 0, [])]


def test_documents_match_the_tokenizer(spark, tmp_path):
    import tokenizers

    plain = tokenizers.Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    texts = {4: "The cat's hat, 123 times!", 2: None, 9: "", 5: "é ü\n\nLong " + "word " * 3000, 1: "###"}
    folder = tmp_path / uuid.uuid4().hex
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").write.parquet(f"{folder}/documents.parquet")
    start = 0
    for row in jobs.stored_token_ids(spark, str(folder)).orderBy("doc_id").collect():
        ids = np.array([*plain.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, jobs.END_TOKEN], "<u4")
        crc = spark.range(1).select(F.crc32(F.lit(ids.tobytes()))).first()[0]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), crc)
        start += len(ids)
