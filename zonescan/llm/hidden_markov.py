"""Language-model scores of whole texts from a hidden Markov model over words.

A word's probability in a state is its corpus frequency times how much the state favours the word's
group.  Each word that the corpus has often enough is a group of its own, so the model grows with the
corpus; other frequent words share hash groups, and all the rest, unseen words included, are one group.
Baum-Welch counts are summed over all partitions; a scaled forward recursion then gives the exact
probability of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescan.llm.words import hash_words, split_words
from zonescan.session import shared_dir

STATES = 6
SHARED_GROUPS = 2**13  # for less usual words, by hash
WINDOW = 256  # training cuts texts into stretches of this many tokens; scoring never does
START_TEXTS, START_ROUNDS = 1000, 12  # a first model comes from about so many texts
FULL_ROUNDS = 2  # passes over all training texts
SMOOTHING = 50.0  # tokens of the corpus average mixed into every state
FREQUENT_WORDS = 400_000  # counts that every task holds; those of rarer words are joined
BATCH_TOKENS = 1_000_000
END = np.array([0x5851F42D4C957F2D], np.uint64)  # stands for the end of a text


def tokens(text: bytes | None) -> np.ndarray:
    """Hashes of a text's words, then the end."""
    return np.concatenate((hash_words(split_words(text)), END))


@dataclass
class Model:
    """Start and change of states, and how much likelier each word group is in a state than overall."""

    start: np.ndarray
    change: np.ndarray
    favour: np.ndarray  # group, state

    @classmethod
    def random(cls, groups: int, states: int = STATES) -> Model:
        draw = np.random.default_rng(3)
        change = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), change, draw.uniform(0.5, 1.5, (groups, states)))

    def update(self, start: np.ndarray, change: np.ndarray, groups: np.ndarray, share: np.ndarray, added: np.ndarray) -> Model:
        """Model for expected counts; ``share`` is each group's part of the add-one counts.

        ``added`` is what counting one more of every word adds to a group, for each token of the corpus.
        States get it too, so that all of them together give words their corpus frequency.
        """
        tokens = groups.sum(axis=0)
        mixed = (groups + tokens * added[:, None] + SMOOTHING * share[:, None]) / (tokens * (1 + added.sum()) + SMOOTHING)
        favour = np.divide(mixed, share[:, None], out=np.ones_like(mixed), where=share[:, None] > 0)
        return Model((start + 1) / (start + 1).sum(), (change + 1) / (change + 1).sum(axis=1, keepdims=True), favour)

    def log10_ratio(self, texts: list[np.ndarray]) -> np.ndarray:
        """How much likelier the model makes each text (token groups) than corpus frequencies alone."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        flat = np.concatenate([texts[i] for i in order]) if len(texts) else np.empty(0, np.int64)
        begins = np.cumsum(lengths) - lengths
        total, now = np.zeros(len(texts)), np.tile(self.start, (len(texts), 1))
        for t in range(lengths.max(initial=0)):
            n = np.searchsorted(-lengths, -t, side="left")  # texts longer than t come first
            step = (now[:n] @ self.change if t else now[:n]) * self.favour[flat[begins[:n] + t]]
            scale = step.sum(axis=1)
            now[:n] = step / scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(texts))
        out[order] = total
        return out

    def expected(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts: first states, changes, and groups by state, over windows of the texts.

        Only the first window of a text counts for first states; others begin in the long-run states.
        """
        k, groups = len(self.start), len(self.favour)
        cut = sorted(((t[i : i + WINDOW], i == 0) for t in texts for i in range(0, len(t), WINDOW)), key=lambda w: -len(w[0]))
        if not cut:
            return np.zeros(k), np.zeros((k, k)), np.zeros((groups, k))
        windows, first = [w for w, _ in cut], np.array([f for _, f in cut])
        lengths = np.array([len(w) for w in windows])
        begin = np.where(first[:, None], self.start, np.linalg.matrix_power(self.change, 1024)[0])
        flat, begins = np.concatenate(windows), np.cumsum(lengths) - lengths
        favour, forward = self.favour[flat], np.empty((len(flat), k))
        active = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(lengths[0])]
        for t, n in enumerate(active):
            at = begins[:n] + t
            step = (forward[at - 1] @ self.change if t else begin) * favour[at]
            forward[at] = step / step.sum(axis=1, keepdims=True)
        posterior, change = forward.copy(), np.zeros((k, k))
        for t in range(lengths[0] - 1, 0, -1):
            at = begins[: active[t]] + t
            before = forward[at - 1]
            weight = posterior[at] / np.maximum(before @ self.change, 1e-300)
            change += self.change * (before.T @ weight)
            posterior[at - 1] = before * (weight @ self.change.T)
        by_state = np.column_stack([np.bincount(flat, posterior[:, s], groups) for s in range(k)])
        return posterior[begins[first]].sum(axis=0), change, by_state


def _batches(column: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    held, size = [], 0
    for batch in column:
        for one in batch.column(0):
            held.append(np.frombuffer(one.as_py(), "<u4").astype(np.int64))
            size += len(held[-1])
            if size >= BATCH_TOKENS:
                yield held
                held, size = [], 0
    if held:
        yield held


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words with their counts, of about BATCH_TOKENS tokens at a time."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            held.append(tokens(text.as_py()))
            size += len(held[-1])
        if size >= 4 * BATCH_TOKENS:
            yield counted()
            held, size = [], 0
    if held:
        yield counted()


@dataclass
class FrequentWords:
    """Frequent words in order of their hash, with their counts and groups; group 0 is for all other words."""

    keys: np.ndarray
    counts: np.ndarray
    groups: np.ndarray

    @classmethod
    def grouped(cls, keys: np.ndarray, counts: np.ndarray) -> FrequentWords:
        own = cls.usual(counts)
        shared = 1 + own.sum() + (keys & (SHARED_GROUPS - 1))
        return cls(keys, counts, np.where(own, np.cumsum(own), shared))

    @staticmethod
    def usual(counts: np.ndarray) -> np.ndarray:
        """Words with state counts of their own; there are more of them in a larger corpus, at most its square root."""
        return counts >= np.sqrt(counts.sum())

    def shares(self, total: int, distinct: int) -> np.ndarray:
        """Each group's part of the add-one counts, and its words (all unseen ones as one) for each token."""
        n = 1 + int(self.usual(self.counts).sum()) + SHARED_GROUPS
        share = np.bincount(self.groups, self.counts + 1, n) / (total + distinct + 1)
        words = np.bincount(self.groups, minlength=n).astype(float)
        share[0], words[0] = 1 - share.sum(), distinct + 1 - len(self.keys)
        return np.array([share, words / max(1, total)])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word, and whether it is held."""
        if not len(self.keys):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        own = hashes.view(np.int64)
        at = np.minimum(np.searchsorted(self.keys, own), len(self.keys) - 1)
        return at, self.keys[at] == own

    def groups_of(self, hashes: np.ndarray) -> np.ndarray:
        at, held = self.find(hashes)
        return np.where(held, self.groups[at], 0) if len(self.keys) else np.zeros(len(hashes), np.int64)


def train(groups: DataFrame, shares: np.ndarray) -> Model:
    """Fit the model to texts given as token groups (32-bit numbers in a ``binary`` column)."""
    drawn = F.pmod(F.xxhash64("groups"), F.lit(max(1, groups.count()))) < START_TEXTS
    start = [np.frombuffer(r[0], "<u4").astype(np.int64) for r in groups.where(drawn).limit(2 * START_TEXTS).collect()]
    model = Model.random(shares.shape[1])
    for _ in range(START_ROUNDS):
        model = model.update(*model.expected(start), *shares)
    names = [f"s{i}" for i in range(STATES)]
    fields = ["row", *names]

    for _ in range(FULL_ROUNDS):

        def count(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            total = [np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((shares.shape[1], STATES))]
            for texts in _batches(batches):
                for t, x in zip(total, model.expected(texts), strict=True):
                    t += x
            table = np.vstack(total)
            rows = np.flatnonzero(table.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(table[rows, i]) for i in range(STATES))], fields)

        summed = groups.mapInArrow(count, "row bigint, " + ", ".join(f"{n} double" for n in names)).groupBy("row").agg(*(F.sum(n).alias(n) for n in names))
        table = np.zeros((1 + STATES + shares.shape[1], STATES))
        for r in summed.collect():  # one row for each state and group
            table[r["row"]] = r[1:]
        model = model.update(table[0], table[1 : 1 + STATES], table[1 + STATES :], *shares)
    return model


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score whole texts with a model learned from the texts of ``training``.

    Returns the columns of ``documents`` but ``text``, and ``n_tokens``, ``n_known`` (tokens that
    training texts have), ``train_tokens``, ``base_score`` (log10 probability by add-one word
    frequencies) and ``score`` (by the model); these replace columns of the same names.  The end of a
    text is a token, so a null or empty text has one.  Unknown words get the probability of all
    unknown words together in either score, so texts that differ only in them score alike.  Without training texts both scores rest on no counts.
    """
    shared_dir(documents.sparkSession)
    words = (
        training.select(F.col("text").cast("binary")).mapInArrow(_count_words, "word bigint, n bigint")
        .groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    )
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = size[0], size[1]

    # Words by the power of their count, from the most frequent down, as many as the bound allows.
    power = F.floor(8 * F.log2("n")).cast("int")
    by_power = {r["p"]: r["count"] for r in words.groupBy(power.alias("p")).count().collect()}
    least, held = max(by_power, default=0) + 1, 0
    while least - 1 >= 0 and held + by_power.get(least - 1, 0) <= FREQUENT_WORDS:
        least, held = least - 1, held + by_power.get(least - 1, 0)
    frequent = words.where(power >= least).toPandas().sort_values("word")
    held_words = FrequentWords.grouped(frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64))

    @F.arrow_udf("binary")
    def to_groups(texts: pa.Array) -> pa.Array:
        return pa.array([held_words.groups_of(tokens(t.as_py())).astype("<u4").tobytes() for t in texts], pa.binary())

    model = train(training.select(to_groups(F.col("text").cast("binary")).alias("groups")).checkpoint(), held_words.shares(total, distinct))

    @F.arrow_udf("struct<n_tokens:bigint,n_known:bigint,counted:double,ratio:double,rare:array<bigint>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [tokens(t.as_py()) for t in batch]
            known, counted, rare = [], [], []
            for hashes in texts:
                at, hit = held_words.find(hashes)
                known.append(int(hit.sum()))
                counted.append(float(np.log10(held_words.counts[at[hit]] + 1).sum()))
                rare.append(hashes.view(np.int64)[~hit])
            ratio = model.log10_ratio([held_words.groups_of(h) for h in texts])
            fields = [pa.array([len(t) for t in texts], pa.int64()), pa.array(known, pa.int64()), pa.array(counted, pa.float64()), pa.array(ratio, pa.float64()), pa.array(rare, pa.list_(pa.int64()))]
            yield pa.StructArray.from_arrays(fields, ["n_tokens", "n_known", "counted", "ratio", "rare"])

    made = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in documents.columns if c != "text" and c not in made]
    scored = documents.select(
        F.struct(F.lit(0).alias("_"), *kept).alias("row"), F.monotonically_increasing_id().alias("row_id"), score(F.col("text").cast("binary")).alias("s")
    ).checkpoint()
    rare = (
        scored.select("row_id", F.explode("s.rare").alias("word")).join(words.where(power < least), "word")
        .groupBy("row_id").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rest"))
    )
    base = F.col("s.counted") + F.coalesce("rest", F.lit(0.0)) - F.col("s.n_tokens") * float(np.log10(total + distinct + 1))
    return scored.join(rare, "row_id", "left").select(
        *(F.col("row")[c].alias(c) for c in kept),
        F.col("s.n_tokens").alias("n_tokens"), (F.col("s.n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), base.alias("base_score"), (base + F.col("s.ratio")).alias("score"),
    )
