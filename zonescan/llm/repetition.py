"""Rules on how much a text repeats itself, measured on a suffix array of its words.

The suffixes of a text in order, with the number of words that neighbours have in common, show every
repeated run of words: runs of neighbours that share at least so many words (longest-common-prefix
intervals) are the places of one repeated run.  The deepest interval of a suffix is the longest repeat
that starts there, so these runs together cover the same words as all maximal repeats.  A text is
rejected if repeats cover too much of it or one of them is too long.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_WORDS = 3
MIN_REPEAT_WORDS = 8
MAX_COVERED = 0.35
MAX_LONGEST = 50
CHUNK_CHARS = 2_000_000
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat",
)
REPETITION = f"struct<{','.join(f'{m}:bigint' for m in MEASURES)},spans:array<struct<start:int,stop:int>>>"


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in order, and how many symbols each has in common with the one before it.

    Sorting by prefix doubling: after each round, suffixes are ordered by their first ``length`` symbols,
    and only those that still share all of them with another one are sorted again.  ``symbols`` are
    numbers from 0 on, and no suffix may be the start of another, so a text ends with a symbol of its own.
    """
    n = len(symbols)
    counts = np.bincount(symbols) if n else np.zeros(0, np.int64)
    rank = (np.cumsum(counts) - counts)[symbols]
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    open_ = np.flatnonzero(counts[symbols] > 1)
    levels, length = [rank.astype(np.int32)], 1
    while len(open_):
        group, following = rank[open_], rank[open_ + length]
        by = np.argsort(group * n + following, kind="stable")
        open_, group, following = open_[by], group[by], following[by]
        new_group = np.concatenate(([True], group[1:] != group[:-1]))
        new = new_group | np.concatenate(([True], following[1:] != following[:-1]))
        place = np.arange(len(open_))
        starts = np.maximum.accumulate(np.where(new_group, place, 0))
        order[group + place - starts] = open_
        firsts = np.flatnonzero(new)
        sizes = np.diff(np.append(firsts, len(open_)))
        rank = rank.copy()
        rank[open_] = np.repeat((group + place - starts)[firsts], sizes)
        open_ = open_[np.repeat(sizes > 1, sizes)]
        levels.append(rank.astype(np.int32))
        length *= 2
    common = np.zeros(n, np.int64)
    for level in reversed(range(len(levels))):
        ranks, size = levels[level], 1 << level
        left, right = order[:-1] + common[1:], order[1:] + common[1:]
        both = np.flatnonzero((left < n) & (right < n))
        common[1 + both[ranks[left[both]] == ranks[right[both]]]] += size
    return order, common


def _measure_words(texts: list[str], min_words: int) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Word measures of each text, and the text, start and stop of every stretch that repeats cover."""
    parts, number = [], count()
    for text in texts:
        known: defaultdict[bytes, int] = defaultdict(number.__next__)  # words of other texts get other numbers
        words = text.encode().split()
        parts.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
        parts.append(np.array([next(number)]))
    symbols = np.concatenate(parts)
    n_words = np.array([*map(len, parts[::2])], np.int64)
    ends = np.cumsum(n_words + 1)
    order, common = suffix_array(symbols)
    longest = np.zeros(len(symbols) + 1, np.int64)
    longest[order] = np.maximum(common, np.append(common[1:], 0))
    text_of = np.repeat(np.arange(len(texts)), n_words + 1)
    windows = _covered(longest[:-1] >= WINDOW_WORDS, np.full(len(symbols), WINDOW_WORDS))
    covered = _covered(longest[:-1] >= min_words, longest[:-1])
    edges = np.diff(np.concatenate(([0], covered.astype(np.int8), [0])))
    starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    owner = text_of[starts]
    first = ends - n_words - 1
    measures = {
        "n_words": n_words,
        "n_repeat_words": np.bincount(text_of[windows], minlength=len(texts)),
        "covered_words": np.bincount(text_of[covered], minlength=len(texts)),
        "longest_repeat": np.maximum.reduceat(np.where(longest[:-1] >= min_words, longest[:-1], 0), first),
    }
    return measures, owner, starts - first[owner], stops - first[owner]


def _covered(chosen: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places that a run from a chosen place covers."""
    at = np.flatnonzero(chosen)
    depth = np.bincount(at, minlength=len(chosen) + 1) - np.bincount(at + lengths[at], minlength=len(chosen) + 1)
    return np.cumsum(depth[:-1]) > 0


def _repeated_lines(text: str) -> int:
    """Lines with a word that are equal to an earlier line."""
    if "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def measure(texts: list[str], min_words: int = MIN_REPEAT_WORDS) -> pa.Array:
    """``REPETITION`` of each text."""
    found, owner, starts, stops = _measure_words(texts, min_words)
    found["word_chars"] = np.array([len(t) - sum(map(t.count, BLANKS)) for t in texts], np.int64)
    found["n_symbols"] = np.array([sum(map(t.count, SYMBOLS)) for t in texts], np.int64)
    found["n_dup_lines"] = np.array([*map(_repeated_lines, texts)], np.int64)
    spans = pa.StructArray.from_arrays([pa.array(starts, pa.int32()), pa.array(stops, pa.int32())], ["start", "stop"])
    offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=len(texts))))
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)
    return pa.StructArray.from_arrays([*(pa.array(found[m], pa.int64()) for m in MEASURES), lists], [*MEASURES, "spans"])


def repetition_column(text: Column | str, min_words: int = MIN_REPEAT_WORDS) -> Column:
    """Measures of a text and the stretches of it that repeats of ``min_words`` words or more cover.

    Words are parted by ASCII white space and compared as they are.  ``spans`` are ranges of words, which
    hold ``covered_words`` in all; ``longest_repeat`` is the longest run of words found twice (both may
    overlap).  ``n_repeat_words`` counts words in windows of three words that the text has more than once,
    ``n_dup_lines`` lines equal to an earlier one.  A null text is measured like an empty one: all zero.
    """

    @F.arrow_udf(REPETITION)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            made, part, chars = [], [], 0
            for text in batch.to_pylist():
                part.append(text or "")
                chars += len(part[-1])
                if chars >= CHUNK_CHARS:
                    made.append(measure(part, min_words))
                    part, chars = [], 0
            if part:
                made.append(measure(part, min_words))
            yield pa.concat_arrays(made) if made else pa.array([], pa.null())

    return found(F.col(text) if isinstance(text, str) else text)


def repeats_too_much(found: Column, max_covered: float = MAX_COVERED, max_longest: int = MAX_LONGEST) -> Column:
    """Whether repeats cover more than ``max_covered`` of the words, or one is longer than ``max_longest``."""
    return (found["covered_words"] > max_covered * found["n_words"]) | (found["longest_repeat"] > max_longest)
