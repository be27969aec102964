"""The operators of this package applied to a folder of corpus tables.

Each function takes a session and the folder that holds
``documents.parquet`` (``doc_id, text, lang, source, n_chars``) and returns a
digest of the operator's result for every document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import bpe, exact_dedup, language_id, line_dedup, ngram_join, packing, quality_net, quality_rules, sketch_dedup, substring_dedup, suffix_dedup
from tillstar.llm.learning import held_out


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each text, and how many share it."""
    return exact_dedup.find_duplicates(documents(spark, folder))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when lines that five or more documents share stay in one of them."""
    out = line_dedup.drop_repeated_lines(documents(spark, folder))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text they decode to."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    tokens = bpe.encode(documents(spark, folder), vocabulary)
    digests = tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
    )
    return bpe.decode(digests, vocabulary).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes when all are packed into sequences of 4096 tokens."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))


def quality_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the quality rules keep it."""
    docs = documents(spark, folder)
    verdict = quality_rules.style_verdict(docs)
    measured = quality_rules.measure(docs)
    failed = quality_rules.is_short(F.col("n_words")) | quality_rules.is_repetitive(F.col("n_words"), F.col("n_repeat_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        F.when(failed, F.lit(False)).otherwise(verdict.isNull()).alias("kept"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when passages of 20 or more words stay only where they occur first."""
    out = substring_dedup.drop_repeated_passages(documents(spark, folder))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when every 400-byte string that occurs twice is removed."""
    out = suffix_dedup.drop_repeated_strings(documents(spark, folder))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from those that name theirs."""
    found = language_id.identify(documents(spark, folder))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one, learned from the table ``labels``."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    found = quality_net.score(documents(spark, folder), labels)
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return ngram_join.near_duplicates(documents(spark, folder))


def word_pair_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents that share most of a document's word pairs, and whether it stands for the group."""
    return sketch_dedup.near_duplicates(documents(spark, folder))
