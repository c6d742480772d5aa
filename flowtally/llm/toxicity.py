"""Toxicity classifier fitted by non-negative positive-unlabelled learning.

Only documents confirmed as toxic carry a label in training; all other text is
unlabelled, and may hold toxic documents too. With the share of toxic documents
(class prior) known, the risk on clean text is the risk of unlabelled text taken
as clean, less the part that its toxic documents add. That difference cannot be
negative in truth, so it is held at zero or above; without this a flexible model
would fit the few positives by heart.

A text's features are the stems and words it holds that are much more frequent
in toxic than in unlabelled text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.llm.labelled import fetch_texts, fold, sample_ids

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)  # lengths of the word beginnings that count as features
CACHED_WORDS = 150_000


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, which unite inflected forms."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


def text_features(text: str) -> set[str]:
    return {f for word in set(WORD.findall(text.lower())) for f in word_features(word)}


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic weights of features; a text without any of them scores the bias."""

    weights: dict[str, float]
    bias: float

    def scores(self, texts: Iterable[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        known: dict[str, tuple[str, ...]] = {}
        out = []
        for text in texts:
            found: set[str] = set()
            for word in set(WORD.findall(text.lower())) if text else ():
                features = known.get(word)
                if features is None:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    features = known[word] = tuple(f for f in word_features(word) if f in self.weights)
                if features:
                    found.update(features)
            out.append(self.bias + sum(self.weights[f] for f in sorted(found)))
        return 1 / (1 + np.exp(-np.clip(np.array(out, dtype=float), -30, 30)))


def choose_features(positive: list[str], unlabelled: list[str], most: int, ratio: float) -> list[str]:
    """Features at least ``ratio`` times as frequent in toxic as in unlabelled text.

    Features are counted text by text, so that only counts are held."""
    among, rest = Counter(), Counter()
    for text in positive:
        among.update(text_features(text))
    least = max(4, len(positive) // 50)
    among = {f: n for f, n in among.items() if n >= least}
    for text in unlabelled:
        rest.update(f for f in text_features(text) if f in among)
    # a count is taken one standard deviation lower, so that chance finds in few texts drop out
    lift = {f: ((n - n**0.5) / len(positive)) / ((rest[f] + 1) / (len(unlabelled) + 1)) for f, n in among.items()}
    return sorted((f for f in lift if lift[f] >= ratio), key=lambda f: (-among[f] * np.log(lift[f]), f))[:most]


def fit(
    positive: list[str],
    unlabelled: list[str],
    prior: float,
    most_features: int = 1000,
    steps: int = 400,
    rate: float = 0.1,
    decay: float = 1e-4,
) -> ToxicityModel:
    """Minimise the non-negative positive-unlabelled risk of a logistic model.

    Copies of a text count once, so that the words of an often repeated document
    are not taken for signs of toxicity."""
    positive, unlabelled = list(dict.fromkeys(positive)), list(dict.fromkeys(unlabelled))
    if not positive:
        return ToxicityModel({}, -10.0)
    # a feature of toxic text only is 1/prior times as frequent there as in all text
    names = choose_features(positive, unlabelled, most_features, ratio=1 + 0.4 * (1 / prior - 1))
    place = {f: i for i, f in enumerate(names)}

    def matrix(texts):
        out = np.zeros((len(texts), len(names) + 1), np.float32)
        out[:, -1] = 1
        for i, text in enumerate(texts):
            out[i, [place[f] for f in text_features(text) if f in place]] = 1
        return out

    p, u = matrix(positive), matrix(unlabelled)
    w = np.zeros(len(names) + 1, np.float32)
    first, second = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    loss_clean = lambda z: np.logaddexp(0, z).mean() if z.size else 0.0
    for step in range(1, steps + 1):
        zp, zu = p @ w, u @ w
        toward_clean = p.T @ sigmoid(zp) / len(p)
        toward_toxic = p.T @ (sigmoid(zp) - 1) / len(p)
        from_unlabelled = u.T @ sigmoid(zu) / max(1, len(u)) - prior * toward_clean
        if loss_clean(zu) - prior * loss_clean(zp) >= 0:
            gradient = prior * toward_toxic + from_unlabelled
        else:  # the clean risk went below zero: undo that instead
            gradient = -from_unlabelled
        gradient[:-1] += decay * w[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel({f: float(w[i]) for f, i in place.items() if w[i] != 0}, float(w[-1]))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, folds: int = 5, most_positive: int = 2000, most_unlabelled: int = 5000
) -> ToxicityModel:
    """Fit on at most ``most_positive`` confirmed toxic documents and ``most_unlabelled`` of any kind.

    Both are drawn from the rows of ``labels``, the second ones without regard to
    their label, so that the class prior, the share of toxic documents among all
    labelled ones, holds for them. Documents of fold 0 (see ``labelled.fold``) are
    left out. Texts are taken up to ``labelled.SAMPLE_BYTES`` for either kind."""
    seen = labels.where((fold(F.col("doc_id"), folds) != 0) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    toxic, known = seen.agg(F.count_if(F.col("toxic") == 1), F.count("*")).first()
    positive = fetch_texts(docs, sample_ids(seen.where("toxic = 1").select("doc_id").distinct(), most_positive))
    unlabelled = fetch_texts(docs, sample_ids(seen.select("doc_id").distinct(), most_unlabelled, seed=12))
    prior = min(max(toxic / max(known, 1), 0.001), 0.9)
    return fit(positive["text"].tolist(), unlabelled["text"].tolist(), prior)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each whole text, 0 to 1, higher is more toxic."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.fillna("")))

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every whole text.

    A null or empty text has no features and scores as ordinary clean text."""
    return docs.select("doc_id", toxicity(F.col("text"), model).alias("score"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; all columns kept.

    Each row is judged by its own text, whatever its ``doc_id``."""
    return docs.where(toxicity(F.col("text"), model) < threshold)
