"""Removal of passages that repeat across documents, by hashing runs of consecutive sentences.

From every sentence on, and back from every sentence, the shortest run of sentences with enough words is
hashed; no sentence has so many words alone.  A run that occurs more than once anywhere keeps its first
occurrence; the sentences of all others go.  Most occurrences of a very common run meet an earlier one in
their own batch of documents already, so only one of them in each batch is shuffled and compared with
those of all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonescan.llm.words import hash_words, mix
from zonescan.session import shared_dir

RUN_WORDS = 20  # with fewer, stock phrases that good documents share would go too
LONG_SENTENCE_WORDS = 16  # any 51 words that repeat hold a whole run, with or without punctuation
# A span is the first sentence of a run and its last one, in 32 and 31 bits.  In the lowest bit, shuffled runs
# tell whether they come again in the same batch; most of the shuffled data are such places.
_PLACE = ["doc_id", "text_key", "span"]
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)
_RUNS = (
    "struct<runs:array<struct<run:bigint,span:bigint>>,"
    "later:array<struct<own_span:bigint,doc_id:bigint,text_key:bigint,span:bigint>>>"
)

_SPACE, _STOP = (np.isin(np.arange(256), list(signs)) for signs in (b" \t\n\r\x0b\x0c", b".!?"))
_NEWLINE = ord("\n")


def sentence_starts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each sentence starts in a UTF-8 text, and how many words precede it; then both at the end.

    A sentence ends with ``.``, ``!`` or ``?`` before white space, or with its line; the white space
    after it belongs to it.  Longer sentences than LONG_SENTENCE_WORDS, as in text without punctuation,
    are also cut before the word with the smallest hash among so many neighbours, so equal passages are
    cut alike but for their edges.  Joined, the sentences give the text.
    """
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return np.zeros(1, np.int64), np.zeros(1, np.int64)
    space = _SPACE[data]
    begins = ~space & np.concatenate(([True], space[:-1]))
    words = np.concatenate(([0], np.cumsum(begins)))
    ends = _STOP[data] & np.concatenate((space[1:], [False])) | (data == _NEWLINE)
    # The next sentence starts at the first word after an end.
    at = np.flatnonzero(begins)
    after = np.searchsorted(at, np.flatnonzero(ends), side="right")
    starts = at[np.unique(after[after < len(at)])]
    starts = np.concatenate(([0], starts[words[starts] > 0], [len(data)]))
    sizes = np.diff(words[starts])
    if sizes.max() > LONG_SENTENCE_WORDS:
        windows = sliding_window_view(hash_words(text.split()), LONG_SENTENCE_WORDS)
        left = np.repeat(words[starts[1:]], sizes) - np.arange(words[-1])  # words from each one to the end of its sentence
        inside = np.flatnonzero((left >= LONG_SENTENCE_WORDS) & (np.repeat(sizes, sizes) > LONG_SENTENCE_WORDS))
        cuts = inside + windows[inside].argmin(axis=1)
        starts = np.union1d(starts, at[cuts[cuts > 0]])
    return starts, words[starts]


def runs(text: bytes, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and last sentence of each shortest run that has ``min_words`` words."""
    starts, words = sentence_starts(text)
    n = len(starts) - 1
    if n < 1 or words[-1] < min_words:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    cuts = starts.tolist()
    own = mix(np.array([xxhash.xxh3_64_intdigest(text[a:b].rstrip()) for a, b in zip(cuts, cuts[1:])], np.uint64))
    ends = np.searchsorted(words, words[:-1] + min_words)  # one past the last sentence of the run from each one
    forth = np.flatnonzero(ends <= n)
    begins = np.searchsorted(words, words[1:] - min_words, side="right") - 1  # first sentence of the run back from each one
    back = np.flatnonzero(begins >= 0)
    # Both kinds as numbers first * n + last, as they often coincide.
    first, last = np.divmod(np.unique(np.concatenate((forth * n + ends[forth] - 1, begins[back] * n + back))), n)
    powers, inverse = np.ones((2, n), np.uint64)
    powers[1:], inverse[1:] = _STEP, _BACK
    powers, inverse = powers.cumprod(), inverse.cumprod()
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(own * powers)))
    hashes = mix((sums[last + 1] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))
    return hashes.view(np.int64), first, last


def without_sentences(text: bytes, ranges: np.ndarray) -> tuple[bytes, int, int]:
    """The text without the sentences in ``first, last`` ranges; how many it has, and how many went."""
    starts, _ = sentence_starts(text)
    n = len(starts) - 1
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, ranges[:, 0], 1)
    np.add.at(change, ranges[:, 1] + 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    cuts = starts.tolist()
    return b"".join(text[a:b] for a, b, out in zip(cuts, cuts[1:], gone.tolist()) if not out), n, int(gone.sum())


def _find_runs(min_words: int):
    """Runs of each document; the spans mark those that a later place of the same batch has too.

    ``later`` holds these later places instead, each with the batch's first place of the run.
    """

    def find(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, keys, texts in batches:
            found = [runs(t.as_py() or b"", min_words) for t in texts]
            counts = np.array([len(f[0]) for f in found], np.int64)
            run, first, last = (np.concatenate([np.empty(0, np.int64), *(f[i] for f in found)]) for i in range(3))
            row = np.repeat(np.arange(len(counts)), counts)
            known, number = np.asarray(ids.is_valid()), ids.fill_null(0).to_numpy(zero_copy_only=False)
            documents = np.column_stack((known, number, keys.to_numpy(zero_copy_only=False)))
            place = np.unique(documents, axis=0, return_inverse=True)[1].ravel()  # equal rows are one document
            order = np.lexsort((first, place[row], run))
            new = np.append(True, run[order][1:] != run[order][:-1])[: len(run)]
            origin = np.empty(len(run), np.int64)
            origin[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(run)), 0))]
            earliest = (place[row] == place[row[origin]]) & (first == first[origin])
            again = np.zeros(len(run), bool)
            again[origin[~earliest]] = True
            of = origin[~earliest]
            span = first.astype(np.int64) << 32 | last.astype(np.int64) << 1
            columns = {
                "runs": (earliest, {"run": run[earliest], "span": (span | again)[earliest]}),
                "later": (~earliest, {
                    "own_span": span[~earliest], "doc_id": ids.take(pa.array(row[of])), "text_key": keys.take(pa.array(row[of])), "span": span[of],
                }),
            }
            sides = []
            for name, (chosen, values) in columns.items():
                ends = np.append(0, np.cumsum(np.bincount(row[chosen], minlength=len(counts))))
                rows = pa.StructArray.from_arrays([v if isinstance(v, pa.Array) else pa.array(v) for v in values.values()], [*values])
                sides.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows))
            yield pa.StructArray.from_arrays(sides, ["runs", "later"])

    return F.arrow_udf(find, _RUNS)


def _cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    out, total, gone = [], [], []
    for text, found in zip(texts, ranges, strict=True):
        text = text.as_py() or b""
        spans = np.array(found.as_py() or [], np.int64)
        kept, n, removed = without_sentences(text, np.column_stack((spans >> 32, (spans & 0xFFFFFFFF) >> 1)))
        out.append(kept.decode())
        total.append(n)
        gone.append(removed)
    return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())], ["text", "n_sentences", "n_removed"])


def remove_repeated_spans(documents: DataFrame, min_words: int = RUN_WORDS) -> DataFrame:
    """Every document without the runs of sentences that an earlier place has.

    Takes ``doc_id, text`` and any other columns, and returns them all, ``text`` shortened, with
    ``n_sentences``, ``n_removed`` and ``repeats_of`` (ids of the documents where removed passages
    first occur) in a struct ``spans``, which replaces a column of that name.  Earlier means a smaller
    doc_id, then an earlier place in the text; null ids come first.  Rows with the same id and text are
    one document.  Null texts stay null, and texts under ``min_words`` words stay whole.
    """
    spark = documents.sparkSession
    key = F.xxhash64("text")
    once = documents.where(F.col("text").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), key.alias("text_key"), F.col("text").cast("binary").alias("text"))
    path = f"{shared_dir(spark)}/runs-{uuid4().hex}"
    once.select("doc_id", "text_key", _find_runs(min_words)("doc_id", "text_key", "text").alias("found")).write.parquet(path)
    found = spark.read.parquet(path)
    # The first place of each run in every batch meets those of the other batches.
    in_order = Window.partitionBy("run").orderBy(*_PLACE)
    again = F.col("span").bitwiseAND(1) == 1
    bare = lambda span: F.col(span).bitwiseAND(-2).alias("span")
    # Plain columns in the window: a struct would be shuffled beside them.
    numbered = found.select("doc_id", "text_key", F.inline("found.runs")).select(
        *_PLACE, F.row_number().over(in_order).alias("number"), *(F.first(c).over(in_order).alias(f"first_{c}") for c in _PLACE)
    )
    origin = F.struct(F.col("first_doc_id").alias("doc_id"), F.col("first_text_key").alias("text_key"), bare("first_span"))
    numbered.where((F.col("number") > 1) | again).select("doc_id", "text_key", bare("span"), again.alias("again"), origin.alias("origin")).write.parquet(f"{path}-met")
    met = spark.read.parquet(f"{path}-met")
    elsewhere = met.where(~F.struct(*_PLACE).eqNullSafe(F.col("origin"))).select(*_PLACE, F.col("origin.doc_id").alias("origin"))
    # Places with an earlier one in their batch have its origin; no such place is shared by many rows.
    same_batch = found.select(F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key"), F.inline("found.later")).alias("l")
    known = met.where("again").select(*_PLACE, F.col("origin.doc_id").alias("origin")).alias("k")
    same = reduce(and_, (F.col(f"l.{c}").eqNullSafe(F.col(f"k.{c}")) for c in _PLACE))
    later = elsewhere.unionByName(
        same_batch.join(known, same).select(F.col("own_id").alias("doc_id"), F.col("own_key").alias("text_key"), F.col("own_span").alias("span"), "k.origin")
    )
    found = later.groupBy("doc_id", "text_key").agg(F.collect_set("span").alias("ranges"), F.collect_set("origin").alias("repeats_of"))
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), F.struct("ranges", "repeats_of").alias("found"))
    columns = [c for c in documents.columns if c != "spans"]
    others = F.struct(F.lit(0).alias("_"), *(c for c in columns if c != "text"))
    whole = documents.select(others.alias("row"), "doc_id", "text", key.alias("text_key"))
    joined = whole.join(found, whole["doc_id"].eqNullSafe(found["found_id"]) & (whole["text_key"] == found["found_key"]), "left")
    cut = F.arrow_udf(_cut, "struct<text:string,n_sentences:bigint,n_removed:bigint>")
    cleaned = joined.select("row", F.col("text").isNull().alias("none"), "found", cut(F.col("text").cast("binary"), "found.ranges").alias("cut"))
    text = F.when(~F.col("none"), F.col("cut.text")).alias("text")
    extra = F.struct("cut.n_sentences", "cut.n_removed", F.coalesce("found.repeats_of", F.array().cast("array<bigint>")).alias("repeats_of"))
    return cleaned.select(*(text if c == "text" else F.col("row")[c].alias(c) for c in columns), extra.alias("spans"))
