"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: documents of low quality go,
then exact and near copies; the rest is put in the order of the source mix and
packed.  ``STAGES`` lists them in order; ``run`` applies them to the documents
of a data folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import checkpoint_dir, remove_at_exit
from shelfwise.llm import exact_dedup, mixing, packing, quality, simhash
from shelfwise.llm.queries import MOST_BITS, SHINGLE_WORDS, table, tokenizer_file


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    return quality.drop_low_quality(docs, table(spark, data_dir, "labels"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MOST_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, ordered so that every stretch has the target mix."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's pieces in the training sequences, which
    follow the order of the stored documents."""
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long")
    stored = F.struct(part.alias("part"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return packing.pack_documents(docs, tokenizer_file(), order=stored)


STAGES = [
    ("quality", keep_quality),
    ("exact_dedup", keep_first_copies),
    ("near_dedup", keep_distinct),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of the last stage over the documents of ``data_dir``; the
    result of each stage is written once, in the shared checkpoint folder, and
    lasts as long as the application."""
    folder = f"{checkpoint_dir(spark)}/corpus_pipeline-{uuid4().hex}"
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        remove_at_exit(spark, f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
