"""From raw documents to packed training sequences.

``run`` applies the stages one after another to the documents table.  Each
stage's result is written as Parquet and read again as the next one's input.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm import jaccard_join, jobs, language_id, packing, pseudonyms, quality_rules
from tabwright.llm.scratch import stored
from tabwright.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the learned quality rules reject, and texts without a word."""
    rules = quality_rules.fit_rules(docs, read_table(spark, sf_dir, "labels"))
    measured = quality_rules.text_statistics(docs)
    return measured.where((F.col("n_words") > 0) & quality_rules.verdict(rules)).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose language can't be told; fill in a missing language."""
    found = language_id.identify(docs, language_id.learn_dictionaries(docs), min_margin=0.001)
    kept = found.where(F.col("lang_pred") != language_id.UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents without an id stay; of equal rows one stays.
    """
    groups = jaccard_join.near_duplicate_groups(docs)
    later = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def replace_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give personal values in the texts pseudonyms of the same format."""
    replaced = pseudonyms.pseudonymise(docs, jobs.pseudonym_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 4096 tokens: each piece with its ids and place."""
    tokenizer = Path(jobs.tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    return packing.pack_texts(docs.select("doc_id", "text"), tokenizer, jobs.WINDOW, jobs.END_TOKEN, with_ids=True)


STAGES = [
    ("quality rules", keep_good_quality),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("personal values", replace_personal_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
