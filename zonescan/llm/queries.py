"""One function per result table: each applies an operator to a whole table of a data folder."""

from __future__ import annotations

from hashlib import sha256
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescan.llm import byte_pair, packing, quality, token_alignment, toxicity
from zonescan.llm.exact_top_k import exact_top_k
from zonescan.llm.hard_negatives import hard_negatives
from zonescan.llm.hidden_markov import score_texts
from zonescan.llm.labels import held_out
from zonescan.llm.near_duplicates import near_duplicates
from zonescan.llm.nearest_blocks import nearest
from zonescan.llm.repeated_spans import remove_repeated_spans
from zonescan.llm.repetition import repeats_too_much, repetition_column
from zonescan.llm.vector_blocks import usable
from zonescan.session import shared_dir

NEIGHBOURS = 20
BATCH_ROWS, BATCH_BYTES = 1000, "16m"
MIN_QUALITY, MAX_TOXICITY = 0.3, 0.5
MIN_WORDS, MAX_REPEATED_PCT = 50, 50


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder; rows go to Python tasks in small batches, by bytes too, as texts may be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in training sequences of at most 1024 tokens."""
    vocab = byte_pair.read_vocab(byte_pair.default_vocab_path())
    return packing.pack(read_table(spark, folder, "documents"), vocab)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocab = byte_pair.read_vocab(byte_pair.default_vocab_path())
    ids = read_table(spark, folder, "documents").select("doc_id", byte_pair.encode_column("text", vocab).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_pair.decode_column("ids", vocab), 256).alias("decoded_sha256"),
    )


def _vectors(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The query set (every twentieth id) and all vectors."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return vectors.where(F.col("id") % 20 == 0), vectors


def highest_integer_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Exact top 20 by inner product of the embeddings in steps of 1/64."""
    # floor turns NaN and infinity into numbers, so such vectors are left out before it.
    whole = F.when(usable(F.col("vector")), F.transform("vector", lambda x: F.floor(64 * x.cast("double")).cast("double")))
    queries, vectors = (t.withColumn("vector", whole) for t in _vectors(spark, folder))
    return exact_top_k(queries, vectors, NEIGHBOURS)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for each query vector."""
    queries, vectors = _vectors(spark, folder)
    return nearest(queries, vectors, NEIGHBOURS)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies: at least 80 % of the two-word shingles in common."""
    found = near_duplicates(read_table(spark, folder, "documents"), words=2)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages that an earlier document has, and where those first occur."""
    found = remove_repeated_spans(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "text", "spans.*")


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a network fitted on labelled documents that aren't held out."""
    documents, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    score = quality.score_column("text", quality.fit_quality(documents, labels))
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def scored_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document and how many toxic passages it has, learned like the quality."""
    documents, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    found = toxicity.toxicity_column("text", toxicity.fit_toxicity(documents, labels))
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), found.alias("found"))
    return scored.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= MAX_TOXICITY).cast("int").alias("predicted"),
        F.size("found.passages").alias("n_passages"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, by word frequencies and by a hidden Markov model."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", held_out("doc_id", 7, 2).alias("held_out"))
    return score_texts(documents, documents.where("not held_out").select("text"))


def _alignment_digest(ids: int):
    """Counts, a digest of the token groups written as text (empty without tokens), and the linked ids."""
    words = token_alignment.id_words(ids)
    names = "a", "b", "a_ends", "b_ends"

    def digest(aligned: pa.StructArray) -> pa.StructArray:
        lists = [[v.values.to_numpy(zero_copy_only=False) for v in aligned.field(name)] for name in names]
        texts = [sha256(token_alignment.groups_text(*p, words)).hexdigest() if len(p[0]) else "" for p in zip(*lists, strict=True)]
        counts = [aligned.field(name).value_lengths().cast(pa.int64()) for name in names[:3]]
        return pa.StructArray.from_arrays(
            [*counts, pa.array(texts, pa.string()), token_alignment.linked_ids(aligned)], ["n_a", "n_b", "n_groups", "groups_sha256", "links"]
        )

    return digest


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual the pairs of linked ids are."""
    vocab = byte_pair.read_vocab(byte_pair.default_vocab_path())
    found = token_alignment.alignment_column(
        "text", vocab, token_alignment.default_model_path(), _alignment_digest(len(vocab.token_bytes)),
        f"struct<n_a:bigint,n_b:bigint,n_groups:bigint,groups_sha256:string,links:{token_alignment.LINKS}>",
    )
    path = f"{shared_dir(spark)}/aligned-{uuid4().hex}"
    aligned = read_table(spark, folder, "documents").select("doc_id", F.monotonically_increasing_id().alias("row"), found.alias("found"))
    aligned.select("doc_id", "row", "found.*").write.parquet(path)
    found = spark.read.parquet(path)
    scored = found.drop("links").withColumn("n_links", F.col("n_groups")).join(token_alignment.score_links(found, "row"), "row", "left")
    return scored.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_best", "count_sum")), "groups_sha256",
    )


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition measures of every document, and whether it passes the rules on them."""
    found = read_table(spark, folder, "documents").select("doc_id", repetition_column("text").alias("found"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    return found.select("doc_id", "found.*", repeats_too_much(F.col("found")).alias("repeats")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.col("repeats")).alias("kept"), "covered_words", "longest_repeat",
    )


def mined_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of another label that score a little less than an anchor's nearest rows of its own label.

    Every fiftieth id is an anchor.  Every seventh id gets the next label first, so that labels aren't
    merely a function of the vector.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives(rows.where(F.col("id") % 50 == 0), rows, scale=256)
