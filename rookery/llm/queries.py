"""The operators applied to whole tables of a corpus folder.

The folder holds ``documents`` (doc_id, text, lang, source), ``pages``
(page_id, url, html), ``benchmark`` (item_id, text) and ``labels`` (doc_id,
quality) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.context import new_work_dir
from rookery.llm import (
    language, leaks, licences, mixing, perplexity, privacy, quality, sharding, simhash, webtext,
)
from rookery.llm import token_files as token_store

#: Labelled texts of each language from which the language network learns.
TEXTS_PER_LANGUAGE = 500
SHARDS = 40


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _fold(of: int) -> Column:
    """Which of ``of`` folds a document is in, by the checksum of its number."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(of))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, to train on prose without page furniture."""
    return webtext.main_text(_read(spark, folder, "pages"))


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document mentions, to decide whether it may be used."""
    return licences.scan_licences(_read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; fold 1 of 3 is held out to measure accuracy."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang")
    texts, labels = language.training_sample(docs.where(_fold(3) != 1), TEXTS_PER_LANGUAGE)
    net = language.train(texts, labels) if texts else None
    return language.identify(docs, net).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that small sources get more weight, in random order."""
    return mixing.mix(_read(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each document, with few good ones lost in any language."""
    good = _read(spark, folder, "labels").where("quality = 1")
    return quality.judge(_read(spark, folder, "documents"), good).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_rules")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, to keep one of each."""
    return simhash.near_duplicate_groups(_read(spark, folder, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, which would spoil evaluations of a trained model."""
    return leaks.find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place in it for every document, and its shard if one more is added."""
    tree = sharding.shard_tree(SHARDS)
    docs = _read(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.number_within_shards(sharding.place(docs, tree)).transform(
        lambda df: sharding.place(df, sharding.grown(tree), "grown_shard"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under an n-gram model; fold 2 of 7 is held out."""
    docs = _read(spark, folder, "documents")
    return perplexity.score_texts(docs, docs.where(_fold(7) != 2)).select(
        "doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document and the words that disclose it, to remove both."""
    by_form = F.filter("spans", lambda s: s["kind"] != "term")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)).alias(kind) for kind in privacy.KINDS[:-1]]
    return privacy.find_private(_read(spark, folder, "documents")).select("doc_id", "spans", *counts).select(
        "doc_id", *[(F.size("spans") - F.col(k)).cast("long").alias(f"n_{k}") for k in privacy.KINDS[:-1]],
        F.sha2(privacy.listed(by_form), 256).alias("base_sha256"), privacy.listed(F.col("spans")).alias("spans"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in files of token ids, to train from them."""
    path = new_work_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_store.write_token_files(_read(spark, folder, "documents"), path, tokenizer)
    return token_store.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
