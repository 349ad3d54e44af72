"""Toxic passages by maximum-scoring segments over word log-odds.

Each word's log-odds between toxic and other texts come with a Dirichlet prior and count only as far
as they are certain.  A linear scan then finds every segment of a text whose words add up to a
locally highest score.  How high a score chance alone reaches grows with the text; the extreme-value
distribution of clean texts takes that out, and what segments exceed it by gives one probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescan.llm.labels import label_share, labelled_sample

PER_LABEL, MAX_BYTES = 3000, 20_000  # bounds of the training sample: texts per label, bytes per text
PRIOR_TEXTS = 1.0
CERTAINTY = 2.0  # log-likelihood ratio that evidence must reach beyond what the best of all reaches by chance
DRIFT = 0.05  # what a word without evidence takes off a segment
MAX_RATE = 3.0
START_BYTES = (4, 5, 6)
MAX_KEPT_WORDS = 300_000

# Lower case for A-Z; other ASCII signs but digits separate words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_PASSAGES = "struct<score:double,passages:array<struct<first:int,last:int,score:double>>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def evidence(word: bytes) -> list[bytes]:
    """What a word can be known by: itself and, for forms not seen before, how it starts."""
    return [word, *(word[:n] + b"*" for n in START_BYTES if len(word) >= n)]


class WordScores(dict):
    """Score of each word by its strongest evidence, worked out once per word and kept up to a bound."""

    def __init__(self, odds: dict[bytes, float]):
        super().__init__()
        self.odds = odds

    def __missing__(self, word: bytes) -> float:
        if len(self) >= MAX_KEPT_WORDS:
            self.clear()
        self[word] = score = max((self.odds.get(e, 0.0) for e in evidence(word)), key=abs) - DRIFT
        return score

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), float, len(words))


def log_odds(toxic: Counter, other: Counter, n_toxic: int, n_other: int) -> dict[bytes, float]:
    """Log-odds of evidence between toxic and other texts, from the texts that have it.

    The Dirichlet prior is half a text of either kind, plus PRIOR_TEXTS with the evidence as common
    as it is overall.  Evidence that may as well be chance is left out.
    """
    found = list(toxic + other)
    y, z = (np.array([c[w] for w in found], float) for c in (toxic, other))
    prior = 0.5 + PRIOR_TEXTS * (y + z) / max(1, n_toxic + n_other)
    odds = np.log((y + prior) / (n_toxic - y + PRIOR_TEXTS)) - np.log((z + prior) / (n_other - z + PRIOR_TEXTS))
    expected = (y + z) * n_toxic / max(1, n_toxic + n_other)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(y > 0, y * np.log(y / expected), 0) + np.where(z > 0, z * np.log(z / (y + z - expected)), 0)
    return {found[i]: float(odds[i]) for i in np.flatnonzero(ratio > np.log(max(2, len(found))) + CERTAINTY)}


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score) of a sequence, in order.

    No segment can be extended or shortened for a higher score; only positive scores start one.
    """
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[float, float, int, int]] = []  # sum before, sum after, first, last
    for i in np.flatnonzero(scores > 0).tolist():
        before, after, first = sums[i], sums[i + 1], i
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= before:
                j -= 1
            if j < 0 or found[j][1] >= after:
                break
            before, first = found[j][0], found[j][2]
            del found[j:]
        found.append((before, after, first, i))
    return [(first, last, float(after - before)) for before, after, first, last in found]


@dataclass
class ToxicityModel:
    """Log-odds, the extreme-value distribution of clean texts, and the final scale."""

    odds: dict[bytes, float]
    rate: float = 1.0
    volume: float = 1.0
    slope: float = 0.0
    offset: float = 0.0
    scores: WordScores = field(init=False, repr=False)

    def __post_init__(self):
        self.scores = WordScores(self.odds)

    def __reduce__(self):  # the kept word scores stay behind
        return ToxicityModel, (self.odds, self.rate, self.volume, self.slope, self.offset)

    def passages(self, text: bytes) -> tuple[float, list[tuple[int, int, float]]]:
        """How far all segments exceed chance, and the segments that do, with their excess."""
        words = words_of(text)
        scores = self.scores.of(words)
        if not len(words) or scores.max() <= 0:
            return 0.0, []
        chance = np.log(self.volume * len(words) + 1)
        above = [(a, b, self.rate * s - chance) for a, b, s in segments(scores)]
        kept = [s for s in above if s[2] > 0]
        return sum(s[2] for s in kept) if kept else 0.0, kept

    def probability(self, excess: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(excess) + self.offset, -500, 500)))


def fit(sample: list[tuple[bytes, int]], share: float | None = None) -> ToxicityModel:
    """Model from texts with label 1 (toxic) or 0; ``share`` is the share of toxic texts to assume.

    Without texts of both labels, every text gets the share.
    """
    texts = [words_of(t) for t, _ in sample]
    labels = np.array([y for _, y in sample], float)
    share = float(np.clip(labels.mean() if share is None and len(labels) else share or 0.5, 0.001, 0.999))
    toxic, other = (Counter(w for ws, y in zip(texts, labels, strict=True) if y == v for w in {e for w in set(ws) for e in evidence(w)}) for v in (1, 0))
    model = ToxicityModel(log_odds(toxic, other, int(labels.sum()), int((1 - labels).sum())), offset=float(np.log(share / (1 - share))))
    if not model.odds or not 0 < labels.mean() < 1:
        return model
    clean = [model.scores.of(ws) for ws, y in zip(texts, labels, strict=True) if y == 0 and ws]
    model.rate = _rate(np.concatenate(clean))
    highest = np.array([max((s for _, _, s in segments(c)), default=0.0) for c in clean])
    model.volume = len(clean) / sum(len(c) * np.exp(-model.rate * h) for c, h in zip(clean, highest, strict=True))
    x = np.log1p([model.passages(t)[0] for t, _ in sample])
    importance = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean()))
    model.slope, model.offset = _logistic(x, labels, importance, model.offset)
    return model


def _logistic(x: np.ndarray, labels: np.ndarray, importance: np.ndarray, offset: float) -> tuple[float, float]:
    """Slope and offset of a logistic regression with a little ridge, by Newton's method from a flat start.

    A step that would worsen the fit is halved: whole steps can run away where the labels lie well apart.
    """
    design, ridge = np.column_stack((x, np.ones(len(x)))), np.array((1.0, 0.01))

    def loss(beta: np.ndarray) -> float:
        z = design @ beta
        return float(importance @ (np.logaddexp(0, z) - labels * z) + ridge @ beta**2 / 2)

    beta = np.array([0.0, offset])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -500, 500)))
        hessian = (design * (importance * p * (1 - p))[:, None]).T @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, design.T @ (importance * (labels - p)) - ridge * beta)
        now = loss(beta)
        while loss(beta + step) > now and np.abs(step).max() > 1e-9:
            step /= 2
        beta = beta + step
    return float(beta[0]), float(beta[1])


def _rate(scores: np.ndarray) -> float:
    """The positive rate at which the mean of exp(rate * score) is 1, at most MAX_RATE."""
    values, counts = np.unique(scores, return_counts=True)
    low, high = 0.0, MAX_RATE
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (counts * np.exp(middle * values)).sum() < len(scores) else (low, middle)
    return max(low, 1e-3)


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Model for a label column, fitted on at most PER_LABEL texts of each label that aren't held out."""
    return fit(labelled_sample(documents, labels, label, PER_LABEL, MAX_BYTES), label_share(labels, label))


def toxicity_column(text: Column | str, model: ToxicityModel) -> Column:
    """Probability that a text is toxic, and its toxic passages as word ranges with their excess.

    A null or empty text has no passages and the lowest probability.
    """

    @F.arrow_udf(_PASSAGES)
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [model.passages(t.as_py() or b"") for t in batch]
            ends = np.cumsum([0, *(len(p) for _, p in found)])
            rows = np.array([s for _, p in found for s in p], float).reshape(-1, 3)
            fields = [pa.array(rows[:, 0].astype(np.int32)), pa.array(rows[:, 1].astype(np.int32)), pa.array(rows[:, 2])]
            passages = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["first", "last", "score"]))
            score = pa.array(model.probability(np.array([x for x, _ in found], float)))
            yield pa.StructArray.from_arrays([score, passages], ["score", "passages"])

    return judge((F.col(text) if isinstance(text, str) else text).cast("binary"))
