"""Best-fit packing of token sequences, planned on the histogram of their lengths.

Documents are tokenised, ended with a separator id and cut only where they are longer than one
training sequence.  The packing plan looks at how many pieces there are of each length, never at
the pieces: best-fit decreasing places whole groups of equal pieces at once.  Pieces then take the
planned slots by their rank within their length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonescan.llm.byte_pair import PRETOKEN, Vocab
from zonescan.session import shared_dir

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 2
RANK_GROUP_ROWS = 50_000
PIECE = "struct<piece:int,start:bigint,length:int,ids_crc32:bigint>"

_ENCODINGS: dict[str, object] = {}


def _encoding(vocab: Vocab):
    """This worker process's tiktoken encoding of a vocabulary, special strings included."""
    if vocab.name not in _ENCODINGS:
        import tiktoken

        special = set(vocab.specials.values())
        ranks = {b: i for i, b in enumerate(vocab.token_bytes) if i not in special}
        _ENCODINGS[vocab.name] = tiktoken.Encoding(vocab.name, pat_str=PRETOKEN, mergeable_ranks=ranks, special_tokens=vocab.specials)
    return _ENCODINGS[vocab.name]


def piece_lengths(tokens: int, size: int) -> list[int]:
    """Lengths of a document's pieces: full ones, after a first one that may be shorter."""
    first = tokens % size
    return ([first] if first else []) + [size] * (tokens // size)


def pieces_column(text: Column, vocab: Vocab, size: int = SEQUENCE_TOKENS, separator: int = SEPARATOR_ID) -> Column:
    """Array of the pieces of a text: number, start and length in tokens, CRC-32 of the ids."""

    @F.arrow_udf(f"array<{PIECE}>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(vocab)
        for batch in batches:
            rows: list[tuple[int, int, int, int]] = []
            ends = [0]
            for text in batch:
                ids = encoding.encode(text.as_py() or "", allowed_special="all")
                ids.append(separator)
                data, start = np.array(ids, "<u4").tobytes(), 0
                for k, n in enumerate(piece_lengths(len(ids), size)):
                    rows.append((k, start, n, zlib.crc32(data[4 * start : 4 * (start + n)])))
                    start += n
                ends.append(len(rows))
            number, start, length, crc = np.array(rows, np.int64).reshape(-1, 4).T
            fields = [pa.array(number, pa.int32()), pa.array(start), pa.array(length, pa.int32()), pa.array(crc)]
            yield pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids_crc32"])
            )

    return cut(text)


@dataclass(frozen=True)
class Slots:
    """Planned places for pieces of one length, by rank: from ``first`` on, one sequence each."""

    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def plan_best_fit(histogram: dict[int, int], size: int) -> tuple[dict[int, Slots], int]:
    """Best-fit decreasing over counts per length; returns slots per length and the sequences used.

    Sequences with the same contents are one group (first sequence, how many); a group is split
    where only a part of it takes the next pieces.  The work depends on the number of distinct
    lengths, not on the counts.
    """
    open_groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free tokens
    slots: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    used = 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0

        def take(first: int, count: int, free: int) -> None:
            """Fill sequences first..first+count with pieces of this length, as many as fit."""
            nonlocal left, rank
            while count and left:
                each = min(free // length, left)  # pieces for one sequence
                some = min(count, left // each)
                for k in range(each):
                    slots[length].append((rank, first, size - free + k * length))
                    rank += some
                left -= some * each
                open_groups[free - each * length].append((first, some))
                first, count = first + some, count - some
            if count:
                open_groups[free].append((first, count))

        for free in sorted(f for f in open_groups if f >= length):
            for first, count in open_groups.pop(free):
                take(first, count, free)
            if not left:
                break
        if left:
            new = -(-left // (size // length))
            used, first = used + new, used
            take(first, new, size)
    return {n: Slots(*np.array(rows, np.int64).T) for n, rows in slots.items()}, used


def _ranked(pieces: DataFrame, keys: list[str], groups: int) -> DataFrame:
    """``pieces`` with ``rank``, their number from 0 within their length.

    Each length is dealt over ``groups`` parts that are numbered on their own and then shifted by
    the rows of the parts before, so a length that most pieces share isn't sorted in one task.
    """
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    within = Window.partitionBy("length", "part")
    counts = dealt.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    numbered = dealt.withColumn("place", F.row_number().over(within.orderBy(*keys)) - 1)
    return numbered.join(shifts, ["length", "part"]).withColumn("rank", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def pack(documents: DataFrame, vocab: Vocab, size: int = SEQUENCE_TOKENS, separator: int = SEPARATOR_ID) -> DataFrame:
    """Place every document's pieces in training sequences of at most ``size`` tokens.

    Takes ``doc_id, text`` (other columns are ignored) and returns one row per piece: ``doc_id,
    piece, start, length, ids_crc32, sequence_id, offset``.  Sequences have no gaps and no overlap.
    A null or empty text is one piece that holds the separator only; repeated rows are packed as
    often as they occur; an empty table gives no rows.
    """
    shared_dir(documents.sparkSession)
    pieces = (
        documents.select("doc_id", F.explode(pieces_column(F.col("text"), vocab, size, separator)).alias("p"))
        .select("doc_id", "p.*")
        .checkpoint()
    )
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    plan, _ = plan_best_fit(histogram, size)
    groups = 1 + max(histogram.values(), default=0) // RANK_GROUP_ROWS

    @F.pandas_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        out = np.zeros((2, len(ranks)), np.int64)
        for n in np.unique(lengths):
            slots, rows = plan[int(n)], np.flatnonzero(lengths == n)
            at = np.searchsorted(slots.first, ranks[rows], side="right") - 1
            out[0, rows] = slots.sequence[at] + ranks[rows] - slots.first[at]
            out[1, rows] = slots.offset[at]
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    ranked = _ranked(pieces, ["doc_id", "piece", "start", "ids_crc32"], groups)
    return ranked.withColumn("slot", place("length", "rank")).select(
        "doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), "ids_crc32", "slot.sequence_id", "slot.offset"
    )
