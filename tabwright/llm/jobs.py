"""Jobs over the corpus tables.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm import byte_bpe, fingerprints, jaccard_join, language_id, packing, ppm, pseudonyms
from tabwright.llm import quality_classifier, quality_rules, token_files, wrappers
from tabwright.llm.scratch import new_folder
from tabwright.tables import read_table

WINDOW = 4096
END_TOKEN = 2


def fold(parts: int) -> Column:
    """A fixed, even split of the documents by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that fixes the pseudonyms: ``spark.tabwright.pseudonymKey``.

    A session without one draws a random key, so nobody can undo its
    pseudonyms; set a key to get the same ones in every session.
    """
    if not spark.conf.get("spark.tabwright.pseudonymKey", ""):
        spark.conf.set("spark.tabwright.pseudonymKey", secrets.token_hex(32))
    return spark.conf.get("spark.tabwright.pseudonymKey")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    return ppm.score_texts(read_table(spark, data_dir, "documents"), fold(7) != 2)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketches of every document and of a copy whose last third is replaced by
    the start of the next document, with their estimated resemblance."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = docs.select("doc_id", F.struct("text", fingerprints.sketch(F.col("text")).alias("sketch")).alias("own"))
    edited = (fingerprints.with_next(own, "doc_id", "own", "next")
              .withColumn("edited", fingerprints.edited_tail(F.col("own.text"), F.col("next.text")))
              .withColumn("edited_sketch", fingerprints.sketch(F.col("edited"))))
    return edited.select(
        "doc_id", F.length("own.text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("own.sketch")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("own.sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.resemblance(F.col("own.sketch"), F.col("next.sketch")).alias("near_next"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal values replaced, and how many were."""
    docs = pseudonyms.pseudonymise(read_table(spark, data_dir, "documents"), pseudonym_key(spark), count="n_replaced")
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word n-grams."""
    return jaccard_join.near_duplicate_groups(read_table(spark, data_dir, "documents"), words=4, threshold="0.85")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training windows."""
    tokenizer = Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    return packing.pack_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer, WINDOW, END_TOKEN)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is good, learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_classifier.fit_classifier(docs, read_table(spark, data_dir, "labels"), fold(3) != 1)
    return model.score(docs).select("doc_id", (fold(3) == 1).alias("held_out"), "score",
                                    (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    ids = byte_bpe.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    digests = ids.select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"))
    return byte_bpe.decode(digests, ranks).select("doc_id", "n_tokens", "ids_sha256",
                                                  F.sha2("decoded", 256).alias("decoded_sha256"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return wrappers.main_text(pages)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    dictionaries = language_id.learn_dictionaries(docs, fold(5) != 0)
    return language_id.identify(docs.drop("lang"), dictionaries).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of the learned rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = quality_rules.fit_rules(docs, read_table(spark, data_dir, "labels"))
    failed = quality_rules.base_failure()
    return quality_rules.text_statistics(docs, keep=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality_rules.verdict(rules)).alias("kept"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids lie in the token files, and their digest,
    all read back from the files."""
    tokenizer = Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    path = new_folder(spark, "token-files")
    token_files.write_token_files(token_files.token_ids(docs, tokenizer, END_TOKEN), path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
