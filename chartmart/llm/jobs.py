"""Runnable corpus jobs, each ``job(spark, data_dir) -> DataFrame``.

A job reads its tables as ``<data_dir>/<name>.parquet`` and runs one operator of
this package over all of their rows, with the parameters of a production run."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmart.llm import (
    compression_quality,
    contamination,
    conversation_repair,
    language_id,
    license_scan,
    periodic_runs,
    phrase_dedup,
    repeated_windows,
    shingle_join,
    token_store,
    toxicity,
    tree_bpe,
    vector_search,
)
from chartmart.sources.store import new_run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Marks the fifth of all documents whose labels no model may see."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """The labels that models may learn from, as ``doc_id`` and ``label``."""
    return _table(spark, data_dir, "labels").where(~held_out()).select("doc_id", F.col(label).alias("label"))


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """How likely each document is of good quality, by compression."""
    docs = _table(spark, data_dir, "documents")
    model = compression_quality.fit_quality(docs, training_labels(spark, data_dir, "quality"))
    return compression_quality.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes all documents into a token store and lists what it holds."""
    folder = new_run_folder(spark, "tokens")
    token_store.write_tokens(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    return token_store.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without word passages that an earlier document has."""
    kept = repeated_windows.remove_repeated_windows(_table(spark, data_dir, "documents"), 13, joined=True)
    return kept.select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """How likely each document is toxic, by two language models."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(spark, data_dir, "toxic"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes all documents with byte-level BPE and decodes them again."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = tree_bpe.decode_tokens(tree_bpe.encode_texts(_table(spark, data_dir, "documents"), ranks), ranks)
    return tokens.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    items = contamination.question_and_answer(_table(spark, data_dir, "benchmark"))
    return contamination.find_leaks(_table(spark, data_dir, "documents"), items)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in documents."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The vectors with the largest inner products for every fiftieth vector."""
    vectors = vector_search.whole_vectors(_table(spark, data_dir, "embeddings"))
    return vector_search.top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k)


def repeated_strings_removed(spark: SparkSession, data_dir: str, length: int = 200) -> DataFrame:
    """Documents without long strings that occur more than once."""
    kept = phrase_dedup.remove_repeated_strings(_table(spark, data_dir, "documents"), length)
    return kept.select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return shingle_join.near_duplicates(_table(spark, data_dir, "documents"))


def repetition_report(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Per document the number of its periodic runs, the longest of them (of equal ones the
    first, then that of the shorter period; nulls without any), and digests of all runs and
    of the text without their repetitions."""
    found = periodic_runs.collapse_runs(docs, shortest)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.col2")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.col3")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )


def conversation_repairs(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and the digest of the repaired text for each ``conv_id`` of
    ``conversations``; those without ``rows`` have nothing to repair."""
    repairs = conversation_repair.find_repairs(rows)
    digests = conversation_repair.text_digests(conversation_repair.repaired_rows(rows, repairs))
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (
        conversations.select("conv_id").distinct().join(repairs, "conv_id", "left").join(digests, "conv_id", "left")
        .select(
            "conv_id",
            *[F.coalesce(name, F.lit(0)).alias(name) for name in numbers],
            F.array_join(F.coalesce(F.transform("parts", lambda p: p["audit"]), F.array()), "").alias("audit"),
            F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"),
        )
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    apart = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit_languages(docs.where(~apart))
    return language_id.predict_languages(docs, model).select("doc_id", apart.alias("held_out"), "lang_pred", "score")
