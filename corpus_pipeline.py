"""From raw documents to token ids for language-model training.

Each stage takes the documents that the one before it kept.  ``run`` writes every
stage's result as Parquet and reads it again, so that a stage never repeats the work
of earlier ones and a lost executor costs only tasks of the stage at hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmart.llm import compression_quality, contamination, jobs, repeated_windows, shingle_join, tree_bpe
from chartmart.sources.store import ensure_checkpoint_dir, new_run_folder


def _set_aside(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with all columns but id and text under names that no result has, and those
    names with the real ones."""
    names = {f"_kept_{i}": c for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return docs.withColumnsRenamed({c: kept for kept, c in names.items()}), names


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't compress like bad ones."""
    model = compression_quality.fit_quality(docs, jobs.training_labels(spark, sf_dir, "quality"))
    aside, names = _set_aside(docs)
    scored = compression_quality.score_quality(aside, model, ("text", *names))
    return scored.where("score >= 0.3").drop("score").withColumnsRenamed(names).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, the one with the smallest id."""
    groups = shingle_join.near_duplicates(docs)
    later = groups.where("component_id < doc_id").select("doc_id")
    return shingle_join.without_ids(docs, later)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has."""
    aside, names = _set_aside(docs)
    kept = repeated_windows.remove_repeated_windows(aside, 13, carry=tuple(names))
    kept = kept.select("doc_id", "text", *names).withColumnsRenamed(names)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = contamination.question_and_answer(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = contamination.find_leaks(docs, items).select("doc_id").distinct()
    return shingle_join.without_ids(docs, leaks)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    ranks = jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ensure_checkpoint_dir(spark)
    # Stored in between, so that encoding and decoding don't need their workers at the same time.
    tokens = tree_bpe.decode_tokens(tree_bpe.encode_texts(docs, ranks).checkpoint(), ranks)
    return tokens.select("doc_id", "n_tokens", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", new_passages),
    ("benchmark decontamination", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the last one's result."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
