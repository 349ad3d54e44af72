"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the documents that the one before it kept and returns those it keeps, in the same
columns; the last one returns the places of their tokens in training sequences.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescan.llm import byte_pair, packing, quality, toxicity
from zonescan.llm.near_duplicates import one_of_each_group
from zonescan.llm.queries import MAX_TOXICITY, MIN_QUALITY, read_table
from zonescan.llm.repeated_spans import remove_repeated_spans
from zonescan.session import shared_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network accepts."""
    net = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.score_column("text", net) >= MIN_QUALITY)


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't judged toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_column("text", model)["score"] < MAX_TOXICITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has; ``n_chars`` follows the text."""
    cleaned = remove_repeated_spans(docs).drop("spans")
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cleaned


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents' tokens in training sequences."""
    return packing.pack(docs, byte_pair.read_vocab(byte_pair.default_vocab_path()))


STAGES = [
    ("quality", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; what each one keeps is written in the shared folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
