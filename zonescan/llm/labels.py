"""Labelled documents: which ones are held out, and bounded samples to fit a classifier on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescan.llm.words import hash_runs, hash_words, mix, split_words

FOLDS = 5
COPY_MARKS, COPY_WORDS = 4, 3


def held_out(doc_id: Column | str, folds: int = FOLDS, remainder: int = 0) -> Column:
    """True where the id's CRC-32, as text, leaves this remainder; false for null ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds == remainder, F.lit(False))


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, label`` of documents that aren't held out; ids with a null or contradictory label are left out."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    merged = known.groupBy("doc_id").agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("other"))
    return merged.where("label = other").select("doc_id", "label")


def label_share(labels: DataFrame, label: str) -> float:
    """Share of label 1 among the training labels; one half without any."""
    share = training_labels(labels, label).agg(F.avg("label")).first()[0]
    return 0.5 if share is None else share


def without_copies(sample: list[tuple[bytes, int]]) -> list[tuple[bytes, int]]:
    """The first of each group of near copies, so that what a copied text says by chance counts once.

    Copies share one of COPY_MARKS smallest hashes of their word runs.
    """
    seen: set[tuple[int, int]] = set()
    out = []
    for text, label in sample:
        found = hash_runs(hash_words(split_words(text)), COPY_WORDS)
        marks = {(i, int(mix(found + np.uint64(i)).min())) for i in range(COPY_MARKS)} if len(found) else {(0, 0)}
        if not marks & seen:
            out.append((text, label))
        seen |= marks
    return out


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_label: int, max_bytes: int) -> list[tuple[bytes, int]]:
    """At most ``per_label`` texts of each label, none longer than ``max_bytes``, in a fixed order.

    The ids are drawn by their hash from the labels; only their texts are read from the documents.
    Of near copies only one is kept.
    """
    known = training_labels(labels, label)
    drawn = [known.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for v in (0, 1)]
    texts = (
        documents.where(F.octet_length("text") <= max_bytes)
        .join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    return without_copies([(r["text"].encode(), r["label"]) for r in sorted(texts.collect(), key=lambda r: r["doc_id"])])
