"""How two tokenizers cut the same text: where their tokens end together, and which ids meet there.

Both token sequences of a batch of texts are two sorted lists of byte ends.  Merging them finds the
ends they share.  The merge path is divided at evenly spaced diagonals, found by binary search, into
pieces of equal work that need nothing from each other; numpy walks all pieces at once, one step at a
time.  Each piece gives the shared ends on its way, and a group of tokens that runs over the border
of pieces is put together from the shared ends on both sides.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescan.llm.byte_pair import PRETOKEN, Vocab
from zonescan.session import shared_dir

MODEL_FILE = "piece_bpe_32k.model"
PIECE_STEPS = 64
CHUNK_CHARS = 1_000_000
MAX_KEPT_CHARS = 4_000_000
FREQUENT_SHARE = 200_000
ALIGNED = "struct<a:array<int>,b:array<int>,a_ends:array<int>,b_ends:array<int>>"
LINKS = "array<struct<a:int,b:int,uses:int>>"
_SPACE_MARK = "▁"


def default_model_path() -> str:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def merge_path(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Places in two rising lists where they hold the same value, by merging pieces of ``steps`` steps."""
    total = len(a) + len(b)
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    diagonals = np.arange(0, total, steps)
    # On each diagonal, the first split where a's next value comes after b's last one.
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        ahead = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - 1 - middle, 0, len(b) - 1)]
        low, high = np.where(open_ & ahead, middle + 1, low), np.where(open_ & ~ahead, middle, high)
    i, j = low, diagonals - low
    last = np.iinfo(np.int64).max
    a, b = np.append(a, last), np.append(b, last)  # past its end, a list never comes first
    met = np.zeros((steps, len(diagonals)), bool)
    at_a, at_b = np.empty(met.shape, np.int64), np.empty(met.shape, np.int64)
    for step in range(steps):
        here_a, here_b = a[i], b[j]
        take_a = here_a <= here_b
        at_a[step], at_b[step] = i - 1, j
        met[step] = ~take_a & (a[i - 1] == here_b) & (i > 0)
        over = (here_a == last) & (here_b == last)
        i, j = i + (take_a & ~over), j + (~take_a & ~over)
    # Piece by piece, so that the shared ends of neighbouring pieces follow each other.
    return at_a.T[met.T], at_b.T[met.T]


class Aligner:
    """Encodes texts by both tokenizers and aligns the tokens; keeps the ids of words it has met."""

    def __init__(self, vocab: Vocab, model_path: str):
        import sentencepiece
        import tiktoken

        special = set(vocab.specials.values())
        ranks = {token: i for i, token in enumerate(vocab.token_bytes) if i not in special}
        self.encode_a = tiktoken.Encoding(f"{vocab.name} plain", pat_str=PRETOKEN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.encode_b = model.encode
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(_SPACE_MARK, " ").encode()
            for i, p in ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))
        ]
        self.sizes_a = np.array([*map(len, vocab.token_bytes)], np.int64)
        self.sizes_b = np.array([*map(len, self.b_bytes)], np.int64)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.same = np.zeros(0, bool)
        self.ids = (np.zeros(0, np.int32), np.zeros(0, np.int32))
        self.counts = (np.zeros(0, np.int64), np.zeros(0, np.int64))

    def words(self, text: str) -> list[str]:
        """Parts of a text that both tokenizers cut independently of each other.

        Where single spaces and newlines part all words, each word stands for a space and itself,
        unless it starts with its newline.  Any other text is one part.
        """
        gaps = text.count(" ") + text.count("\n")
        if _SPACE_MARK not in text and len(text.split()) == gaps + 1:
            return text.replace("\n", " \n").split(" ")
        return [" " + text]

    def learn(self, words: list[str]) -> None:
        written = [w if w[:1] in (" ", "\n") else " " + w for w in words]
        ids_a = [*map(self.encode_a, written)]
        ids_b = self.encode_b([w.removeprefix(" ") for w in words], num_threads=1)
        # The model puts a space before every text, which a word after a newline doesn't have.
        ids_b = [b[1:] if w[:1] == "\n" else b for w, b in zip(words, ids_b, strict=True)]
        same = np.ones(len(words), bool)
        if b"".join(map(self.b_bytes.__getitem__, chain.from_iterable(ids_b))) != "".join(written).encode():
            same[:] = [b"".join(map(self.b_bytes.__getitem__, b)) == w.encode() for w, b in zip(written, ids_b, strict=True)]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.chars += sum(map(len, words))
        self.same = np.append(self.same, same)
        new = ids_a, ids_b
        self.ids = tuple(np.append(old, np.fromiter(chain.from_iterable(ids), np.int32)) for old, ids in zip(self.ids, new, strict=True))
        self.counts = tuple(np.append(old, np.fromiter(map(len, ids), np.int64)) for old, ids in zip(self.counts, new, strict=True))

    def align(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Flat arrays ``a, b, a_ends, b_ends`` over all texts, and how many values of each a text has.

        The ends count a text's tokens up to each shared byte end.  A text that the second
        tokenizer doesn't give back unchanged has no tokens.
        """
        if self.chars > MAX_KEPT_CHARS:
            self.forget()
        split = [self.words(t) if t else [] for t in texts]
        new = list(set(chain.from_iterable(split)) - self.known.keys())
        if new:
            self.learn(new)
        per_text = np.fromiter(map(len, split), np.int64, len(split))
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, per_text.sum())
        owner = np.repeat(np.arange(len(texts)), per_text)
        whole = np.bincount(owner[~self.same[at]], minlength=len(texts)) == 0
        at, owner = at[whole[owner]], owner[whole[owner]]
        tokens, ends, sizes = [], [], []
        for ids, counts, lengths in zip(self.ids, self.counts, (self.sizes_a, self.sizes_b), strict=True):
            tokens.append(_gather(ids, counts, at))
            ends.append(np.cumsum(lengths[tokens[-1]]))
            sizes.append(np.bincount(owner, weights=counts[at], minlength=len(texts)).astype(np.int64))
        met = merge_path(*ends)
        firsts = [np.cumsum(s) - s for s in sizes]
        text_of = np.searchsorted(firsts[0] + sizes[0], met[0], side="right")
        cuts = [m + 1 - first[text_of] for m, first in zip(met, firsts, strict=True)]
        groups = np.bincount(text_of, minlength=len(texts))
        return [*tokens, *cuts], [*sizes, groups, groups]


def _gather(values: np.ndarray, counts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The values of the chosen entries, one entry after the other."""
    starts, own = (np.cumsum(counts) - counts)[at], counts[at]
    return values[np.repeat(starts - np.cumsum(own) + own, own) + np.arange(own.sum())]


def _parts(texts: list[str], size: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Texts in groups of about ``size`` characters."""
    part, chars = [], 0
    for text in texts:
        part.append(text)
        chars += len(text)
        if chars >= size:
            yield part
            part, chars = [], 0
    yield part


def alignment_column(
    text: Column | str, vocab: Vocab, model_path: str, summary: Callable[[pa.StructArray], pa.Array] | None = None, schema: str = ALIGNED
) -> Column:
    """Tokens of a space and the text by both tokenizers, and how many of each end at every shared end.

    ``a`` and ``b`` are the ids; group ``g`` holds the tokens from ``a_ends[g-1]`` to ``a_ends[g]`` and
    from ``b_ends[g-1]`` to ``b_ends[g]``.  Special strings in a text are plain text.  A null or empty
    text has no tokens, nor has a text that the second tokenizer changes, as one holding its space mark.

    With ``summary``, the column holds what that function makes of these arrays, of type ``schema``; the
    arrays then never leave the Python task.
    """

    @F.arrow_udf(schema)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Aligner(vocab, model_path)
        for batch in batches:
            made = []
            for part in _parts([t or "" for t in batch.to_pylist()]):
                flat, sizes = own.align(part)
                lists = [_lists(v, n) for v, n in zip(flat, sizes, strict=True)]
                aligned = pa.StructArray.from_arrays(lists, ["a", "b", "a_ends", "b_ends"])
                made.append(summary(aligned) if summary else aligned)
            yield pa.concat_arrays(made)

    return align(F.col(text) if isinstance(text, str) else text)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, pa.int32()))


def linked_ids(aligned: pa.StructArray) -> pa.ListArray:
    """Distinct pairs of ids whose tokens end together in a text, and how often each does (``LINKS``)."""
    ids = []
    for name in "ab":
        tokens, ends = aligned.field(name), aligned.field(f"{name}_ends")
        starts, groups = tokens.offsets.to_numpy()[:-1], ends.value_lengths().to_numpy()
        ids.append(tokens.values.to_numpy()[np.repeat(starts, groups) + ends.flatten().to_numpy() - 1].astype(np.int64))
    row = np.repeat(np.arange(len(aligned)), groups)
    order = np.lexsort((*ids, row))
    row, a, b = row[order], ids[0][order], ids[1][order]
    first = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(a) != 0) | (np.diff(b) != 0))[: len(row)])
    uses = np.diff(np.append(first, len(row)))
    pairs = pa.StructArray.from_arrays([pa.array(v, pa.int32()) for v in (a[first], b[first], uses)], ["a", "b", "uses"])
    ends = np.append(0, np.cumsum(np.bincount(row[first], minlength=len(aligned))))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)


def score_links(linked: DataFrame, key: str) -> DataFrame:
    """How well established each row's links are: ``key, n_best, count_sum``, for rows that have links.

    ``linked`` has the unique column ``key`` and ``links`` (as by ``linked_ids``), and is read several
    times.  A pair's count is the number of its links in all rows.  ``count_sum`` adds the counts of a
    row's links; ``n_best`` counts links whose count is the highest of any pair with their ``b``.

    Pairs that make up at least one in FREQUENT_SHARE of all links, so never more than that many, go to
    all tasks; only links of the rarer ones are shuffled, and none of those is common enough to weigh on
    one task.
    """
    shared_dir(linked.sparkSession)
    rows = linked.select(key, F.inline("links"))
    counts = rows.groupBy("a", "b").agg(F.sum("uses").alias("count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    pairs = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")).checkpoint()
    links = pairs.agg(F.sum("count")).first()[0] or 0
    frequent = F.col("count") * FREQUENT_SHARE >= links
    common = F.broadcast(pairs.where(frequent))
    found = rows.join(common, ["a", "b"]).unionByName(
        rows.join(common.select("a", "b"), ["a", "b"], "left_anti").join(pairs.where(~frequent), ["a", "b"])
    )
    return found.groupBy(key).agg(
        F.sum(F.when(F.col("best"), F.col("uses")).otherwise(0)).alias("n_best"), F.sum(F.col("uses") * F.col("count")).alias("count_sum")
    )


def groups_text(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, words: np.ndarray) -> bytes:
    """The groups of a text as ``a1,a2|b1;a3|b2,b3`` in decimal ids; ``words`` is ``id_words`` of all ids."""
    first = np.append(0, a_ends[:-1]), np.append(0, b_ends[:-1])
    out = np.empty(len(a) + len(b), object)
    for ids, ends, starts, others, mark in ((a, a_ends, first[0], first[1], 1), (b, b_ends, first[1], a_ends, 2)):
        marks = np.zeros(len(ids), np.int64)
        marks[starts] = mark
        out[np.arange(len(ids)) + np.repeat(others, ends - starts)] = words[marks, ids]
    return b"".join(out)[1:]


def id_words(ids: int) -> np.ndarray:
    """Every id as text after a comma, after a semicolon and after a bar."""
    return np.array([[mark + b"%d" % i for i in range(ids)] for mark in (b",", b";", b"|")], object)
