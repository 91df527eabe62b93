"""The corpus operators applied to the tables of a data folder.

Every function takes the session and the folder and works on whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    exact_dedup, html_text, license_scan, mixing, packing, quality, repeats, resampling, search, sharding, simhash,
)

SHARDS = 24
SHINGLE_WORDS, MOST_BITS = 3, 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return license_scan.scan_licenses(table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    return (sharding.shard_documents(table(spark, data_dir, "documents"), SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return exact_dedup.duplicate_groups(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, and whether it is accepted."""
    return quality.document_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, data_dir, "documents"), SHINGLE_WORDS, MOST_BITS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of the sources by target weight."""
    return mixing.mixed_order(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence and offset of every piece of every tokenized document."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file())


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to every hundredth one, by BM25 over all."""
    return search.search(table(spark, data_dir, "documents"), F.col("doc_id") % 100 == 0, k=10)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    return repeats.remove_repeats(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(table(spark, data_dir, "pages"))


def target_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document looks like the benchmark texts, and the twentieth drawn for it."""
    return resampling.draw_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), percent=5)
