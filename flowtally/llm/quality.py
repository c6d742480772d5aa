"""Text quality classifier: random-indexing word vectors and a small network.

Every token has a fixed sparse random vector. A token's meaning is the sum of the
random vectors of its neighbours over the training texts, so tokens used alike get
similar vectors without any matrix factorisation. A document is the mean of its
tokens' vectors; a two-layer network turns it into a score, and a temperature
fitted on texts that the network has not seen makes the score a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.llm.labelled import fetch_texts, fold, sample_ids

TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
DIMENSIONS = 64
NONZERO = 4  # entries of a random vector that are not zero
SHAPES = ("<digits>", "<upper>", "<title>", "<lower>", "<marks>", "<again>")
# They stand for unseen tokens, the last one for a word that repeats one of the two tokens before.
AGAIN = 5
CACHED_TOKENS = 400_000


def shape(token: str) -> int:
    if token[0].isdigit():
        return 0
    if not token[0].isalpha():
        return 4
    return 1 if len(token) > 1 and token.isupper() else 2 if token[0].isupper() else 3


def token_vectors(texts: list[list[int]], size: int) -> np.ndarray:
    """Random-indexing vectors of tokens from their neighbours up to two places away."""
    rng = np.random.default_rng(3)
    index = np.zeros((size, DIMENSIONS), np.float32)
    places = rng.permuted(np.tile(np.arange(DIMENSIONS), (size, 1)), axis=1)[:, :NONZERO]
    np.put_along_axis(index, places, rng.choice([-1, 1], places.shape).astype(np.float32), axis=1)
    context = index.copy()
    flat = np.concatenate([np.array([*t, -1, -1], dtype=np.int64) for t in texts]) if texts else np.zeros(0, np.int64)
    for step in (1, 2):
        a, b = flat[:-step], flat[step:]
        inside = (a >= 0) & (b >= 0)
        pairs, count = np.unique(a[inside] * size + b[inside], return_counts=True)
        left, right = pairs // size, pairs % size
        weight = np.log1p(count).astype(np.float32)
        for own, other in ((left, right), (right, left)):
            for at in range(0, own.size, 100_000):
                part = slice(at, at + 100_000)
                order = np.argsort(own[part], kind="stable")
                tokens, first = np.unique(own[part][order], return_index=True)
                terms = weight[part][order, None] * index[other[part][order]]
                context[tokens] += np.add.reduceat(terms, first, axis=0)
    return context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class QualityModel:
    """Token vectors, standardisation, two layers and the temperature."""

    vocabulary: dict[str, int]
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def ids(self, text: str, cache: dict[str, int]) -> list[int]:
        out, last, before = [], "", ""
        for token in TOKEN.findall(text):
            place = cache.get(token)
            if place is None:
                if len(cache) >= CACHED_TOKENS:
                    cache.clear()
                place = cache[token] = self.vocabulary.get(token, shape(token))
            out.append(AGAIN if (token == last or token == before) and token[0].isalpha() else place)
            last, before = token, last
        return out

    def pool(self, texts: list[str], cache: dict[str, int]) -> np.ndarray:
        """Mean token vector of each text; zeros for a text without tokens."""
        out = np.zeros((len(texts), DIMENSIONS))
        for i, text in enumerate(texts):
            if text and (ids := self.ids(text, cache)):
                counts = np.bincount(ids)
                used = np.flatnonzero(counts)
                out[i] = counts[used] @ self.vectors[used] / len(ids)
        return out

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((pooled - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, texts: list[str], cache: dict[str, int]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(self.pool(texts, cache)) / self.temperature, -30, 30)))


def fit_layers(x: np.ndarray, y: np.ndarray, hidden: int = 16, steps: int = 600, rate: float = 0.01, decay: float = 1e-3):
    """Two layers (tanh, then logistic) by full-batch Adam."""
    rng = np.random.default_rng(5)
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        inner = np.tanh(x @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -30, 30))) - y) / len(y)
        back = np.outer(error, weights[2]) * (1 - inner**2)
        gradients = [x.T @ back + decay * weights[0], back.sum(0), inner.T @ error + decay * weights[2], np.array([error.sum()])]
        for k, g in enumerate(gradients):
            first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.999 * second[k] + 0.001 * g * g
            weights[k] = weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return weights[0], weights[1], weights[2], float(weights[3][0])


def fit(texts: list[str], labels: np.ndarray, most_tokens: int = 5000) -> QualityModel:
    """Fit vectors and network; every fifth text only sets the temperature."""
    counts = Counter(token for text in texts for token in TOKEN.findall(text))
    common = sorted((t for t, n in counts.items() if n >= 5), key=lambda t: (-counts[t], t))[:most_tokens]
    vocabulary = {token: i for i, token in enumerate(common, len(SHAPES))}
    size = len(SHAPES) + len(vocabulary)
    flat = np.zeros(DIMENSIONS)
    start = QualityModel(vocabulary, np.zeros((size, DIMENSIONS)), flat, flat + 1, (np.zeros((DIMENSIONS, 1)), np.zeros(1), np.zeros(1), 0.0), 1.0)
    if len(texts) < 10 or len(set(labels.tolist())) < 2:  # nothing to tell apart: a constant score
        share = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(*list(vars(start).values())[:4], (*start.layers[:3], float(np.log(share / (1 - share)))), 1.0)
    cache: dict[str, int] = {}
    vectors = token_vectors([start.ids(text, cache) for text in texts], size)
    pooled = QualityModel(vocabulary, vectors, *list(vars(start).values())[2:]).pool(texts, cache)
    check = np.arange(len(texts)) % 5 == 0
    centre, scale = pooled[~check].mean(0), pooled[~check].std(0) + 1e-3
    layers = fit_layers((pooled[~check] - centre) / scale, labels[~check])
    model = QualityModel(vocabulary, vectors, centre, scale, layers, 1.0)
    logits, truth = model.logits(pooled[check]), labels[check]
    loss = lambda t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean()
    return QualityModel(*list(vars(model).values())[:5], float(min(np.geomspace(0.25, 8, 41), key=loss)))


def train_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, most_docs: int = 6000) -> QualityModel:
    """Fit on at most ``most_docs`` labelled documents outside the fold ``held_out``.

    Their texts are taken up to ``labelled.SAMPLE_BYTES``."""
    seen = labels.where((fold(F.col("doc_id"), folds) != held_out) & F.col("quality").isNotNull())
    rows = fetch_texts(docs, sample_ids(seen.select("doc_id", "quality").dropDuplicates(["doc_id"]), most_docs))
    return fit(rows["text"].tolist(), rows["quality"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text.

    A null or empty text has no tokens and scores as the zero vector does."""

    def work(batches):
        cache: dict[str, int] = {}
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"], "score": model.scores(rows["text"].tolist(), cache)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(work, f"doc_id {kind}, score double")
