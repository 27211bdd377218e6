"""Ready-to-run text jobs ``(spark, tables_dir) -> DataFrame`` with default parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from hirebook.llm import (
    bpe,
    exact_dedup,
    fill_in_middle,
    licenses,
    mixing,
    near_copies,
    neighbours,
    packing,
    repeated_spans,
    resampling,
    token_counts,
    toxicity,
    warc,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix takes from each document so that the sources meet their weights."""
    return mixing.mixed_sizes(table(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays."""
    return exact_dedup.copy_groups(table(spark, tables_dir, "documents"))


def encode_texts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document's whole text, encoded and decoded again, as digests."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.digests(bpe.encoded(table(spark, tables_dir, "documents"), file))


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences each document names or quotes, and where."""
    return licenses.label_documents(table(spark, tables_dir, "documents"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to compressed archives, read them back, and tell what each record holds."""
    return warc.archived(table(spark, tables_dir, "pages")).drop("url", "payload")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of documents not held out."""
    return toxicity.scored(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def strip_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without the passages that stand elsewhere too."""
    return repeated_spans.digests(repeated_spans.strip_repeats(table(spark, tables_dir, "documents")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share four fifths of their five-word shingles."""
    return near_copies.near_copies(table(spark, tables_dir, "documents"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest rows to every hundredth vector, with their distances."""
    return neighbours.nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def section_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each section of each document."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), file)


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which quarter of the documents to take so that their wording resembles the benchmark's."""
    scores = resampling.resampled(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return scores.select("doc_id", "n_features", "weight", "score", "rank")


def fill_in_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts rearranged for learning to fill in the middle, and put back, as digests."""
    return fill_in_middle.digests(fill_in_middle.restored(fill_in_middle.rearranged(table(spark, tables_dir, "documents"))))


def pack_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2,048 tokens."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.digests(packing.packed(table(spark, tables_dir, "documents"), file))
