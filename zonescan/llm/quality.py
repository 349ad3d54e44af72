"""Document quality from the raw bytes: a small convolutional network in numpy.

Every byte has a learned vector.  Learned filters look at overlapping chunks of bytes that cover the
whole document, each filter keeps its highest answer, and the answers are combined into one
probability.  Training is plain gradient descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescan.llm.labels import label_share, labelled_sample

STRIDE = 8  # bytes from one chunk to the next; a chunk has twice as many
DEPTH, FILTERS = 8, 24
PER_LABEL, MAX_BYTES = 1500, 20_000  # bounds of the training sample: texts per label, bytes per text
EPOCHS, BATCH_TEXTS, RATE, DECAY = 12, 64, 0.01, 1e-4
SCORE_BYTES = 1_000_000  # texts are scored in groups of about this size
EMPTY_BYTE = 0  # stands before and after each text


@dataclass
class ByteNetwork:
    """Byte vectors, filters over two strides of bytes, and the weights of their highest answers."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def random(cls, seed: int = 7) -> ByteNetwork:
        draw, width = np.random.default_rng(seed), 2 * STRIDE * DEPTH
        made = (draw.normal(0, 0.5, (256, DEPTH)), draw.normal(0, width**-0.5, (width, FILTERS)), np.zeros(FILTERS), draw.normal(0, 0.2, FILTERS), np.zeros(1))
        return cls(*(m.astype(np.float32) for m in made))

    def parts(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.bias, self.weights, self.offset]

    def pool(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's highest answer per text; the bytes by stride, the answers, and where texts start."""
        padded = [b"\0" * STRIDE + t + b"\0" * (STRIDE + -len(t) % STRIDE) for t in texts]
        data = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, STRIDE)
        x = np.take(self.vectors, data.ravel(), axis=0).reshape(len(data), STRIDE * DEPTH)
        half = STRIDE * DEPTH
        answers = x @ self.filters[:half]
        answers[:-1] += (x @ self.filters[half:])[1:]
        rows = np.array([len(p) // STRIDE for p in padded])
        starts = np.cumsum(rows) - rows
        answers[starts + rows - 1] = -np.inf  # a chunk that would reach into the next text
        return np.maximum.reduceat(answers, starts, axis=0), data, answers, starts

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text."""
        out, group, size = [], [], 0
        for text in [*texts, None]:
            if text is not None:
                group.append(text)
                size += len(text)
            if group and (text is None or size >= SCORE_BYTES):
                highest = np.maximum(self.pool(group)[0] + self.bias, 0)
                out.append(1 / (1 + np.exp(-(highest @ self.weights + self.offset).astype(np.float64))))
                group, size = [], 0
        return np.concatenate(out) if out else np.empty(0)

    def gradients(self, texts: list[bytes], labels: np.ndarray, importance: np.ndarray) -> list[np.ndarray]:
        """Gradient of the weighted log loss; it reaches only the chunk with a filter's highest answer."""
        highest, data, answers, starts = self.pool(texts)
        active = np.maximum(highest + self.bias, 0)
        error = (1 / (1 + np.exp(-(active @ self.weights + self.offset))) - labels) * importance / len(texts)
        back = np.where(active > 0, error[:, None] * self.weights, 0).astype(np.float32)
        ends = np.append(starts[1:], len(data))
        at = np.array([a + answers[a:b].argmax(axis=0) for a, b in zip(starts, ends, strict=True)])  # text, filter
        chunk = np.concatenate((data[at], data[np.minimum(at + 1, len(data) - 1)]), axis=2)  # text, filter, byte
        x = self.vectors[chunk]
        filters = np.einsum("tf,tfbd->bdf", back, x).reshape(self.filters.shape)
        into = back[:, :, None, None] * self.filters.T.reshape(1, FILTERS, 2 * STRIDE, DEPTH)
        vectors = np.zeros_like(self.vectors)
        np.add.at(vectors, chunk.ravel(), into.reshape(-1, DEPTH))
        return [vectors, filters, back.sum(axis=0), active.T @ error, error.sum(keepdims=True)]


def fit(sample: list[tuple[bytes, int]], share: float | None = None, seed: int = 7) -> ByteNetwork:
    """Network fitted to texts with labels 0 or 1 by Adam.

    ``share`` is the share of label 1 that probabilities should assume; by default the sample's own.
    Without texts of both labels the network returns the share for every text.
    """
    net, draw = ByteNetwork.random(seed), np.random.default_rng(seed)
    labels = np.array([y for _, y in sample], np.float32)
    ones = labels.mean() if len(labels) else 0.5
    share = ones if share is None else share
    if not 0 < ones < 1:
        net.weights[:], net.offset[:] = 0, np.log(np.clip(share, 0.01, 0.99) / np.clip(1 - share, 0.01, 0.99))
        return net
    importance = np.where(labels == 1, share / ones, (1 - share) / (1 - ones)).astype(np.float32)
    mean, square = ([np.zeros_like(p) for p in net.parts()] for _ in range(2))
    step, steps = 0, EPOCHS * -(-len(sample) // BATCH_TEXTS)
    for _ in range(EPOCHS):
        order = draw.permutation(len(sample))
        for start in range(0, len(order), BATCH_TEXTS):
            some = order[start : start + BATCH_TEXTS]
            step += 1
            rate = RATE * (1 - step / (steps + 1))
            for p, g, m, v in zip(net.parts(), net.gradients([sample[i][0] for i in some], labels[some], importance[some]), mean, square, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8) + DECAY * p)
    return net


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality") -> ByteNetwork:
    """Network for a label column, fitted on at most PER_LABEL texts of each label that aren't held out."""
    return fit(labelled_sample(documents, labels, label, PER_LABEL, MAX_BYTES), label_share(labels, label))


def score_column(text: Column | str, net: ByteNetwork) -> Column:
    """Probability of label 1 for a text; a null text scores like an empty one."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(net.score([t or b"" for t in batch.to_pylist()]))

    return score((F.col(text) if isinstance(text, str) else text).cast("binary"))
