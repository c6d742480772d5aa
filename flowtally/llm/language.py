"""Language identification: known words first, then ever shorter character n-grams.

Each known word carries the logarithm of its relative frequency in every language.
An unseen word takes the mean of its longest character n-grams that are known in
any language. A text's languages are compared by the sums over its words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.llm.labelled import fold, sample_ids
from flowtally.operators.ordering import with_position

WORD = re.compile(r"[^\W\d_]+")
LONGEST = 5  # characters of the longest n-grams
UNKNOWN = "und"
CACHED_WORDS = 300_000


def n_grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word between boundary marks."""
    marked = f"<{word}>"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)] if n > 1 else list(word)


def log_shares(counts: np.ndarray) -> np.ndarray:
    """Log relative frequency per language (columns), smoothed for unseen entries."""
    smooth = counts + 0.5
    return np.log(smooth / (counts.sum(axis=0) + 0.5 * len(counts))).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies of words and n-grams: each one's row in a table with a column per language.

    Row 0 of ``word_scores`` is left for words without letters."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray

    @staticmethod
    def build(languages: list[str], counts: dict[str, np.ndarray]) -> LanguageModel:
        blank = np.zeros((1, len(languages)), np.float32)
        if not counts:
            return LanguageModel(languages, {}, blank, {}, blank)
        table = np.stack(list(counts.values()))
        grams: dict[str, int] = {}
        scores = []
        for n in range(1, LONGEST + 1):  # n-grams of one length are compared with each other
            own: dict[str, int] = {}
            found = [[own.setdefault(g, len(own)) for g in n_grams(word, n)] for word in counts]
            flat, sizes = np.array([g for row in found for g in row], np.int64), [len(row) for row in found]
            scores.append(log_shares(np.stack([np.bincount(flat, np.repeat(c, sizes), len(own)) for c in table.T], axis=1)))
            first = len(grams)
            grams.update((g, first + i) for g, i in own.items())
        words = {word: i for i, word in enumerate(counts, 1)}
        return LanguageModel(languages, words, np.concatenate([blank, log_shares(table)]), grams, np.concatenate(scores))

    def unseen(self, words: list[str]) -> np.ndarray:
        """Scores of words that the model does not hold, from their longest known n-grams."""
        grams, flat, sizes = self.grams, [], np.zeros(len(words), np.int64)
        for i, word in enumerate(words):
            for n in range(LONGEST, 0, -1):
                found = [grams[g] for g in n_grams(word, n) if g in grams]
                if found:
                    flat += found
                    sizes[i] = len(found)
                    break
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        known = np.flatnonzero(sizes)
        if known.size:
            first = np.cumsum(sizes[known]) - sizes[known]
            scores[known] = np.add.reduceat(self.gram_scores[flat], first, axis=0) / sizes[known, None]
        return scores


class WordCache:
    """Predicts texts with a model and remembers the scores of words already met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.places = dict(model.words)
        self.table = np.zeros((len(model.languages), len(model.word_scores) + CACHED_WORDS), np.float32)
        self.table[:, : len(model.word_scores)] = model.word_scores.T
        self.used = len(model.word_scores)

    def _places(self, words: list[str]) -> np.ndarray:
        """Column of ``table`` of each word; 0 for words without letters."""
        new = set(words).difference(self.places)
        if self.used + len(new) > self.table.shape[1]:
            self.places, self.used = dict(self.model.words), len(self.model.word_scores)
            new = set(words).difference(self.places)
        if new:
            self.places.update((w, 0) for w in new)
            lettered = [w for w in new if any(map(str.isalpha, w))]
            end = self.used + len(lettered)
            self.places.update(zip(lettered, range(self.used, end)))
            self.table[:, self.used : end] = self.model.unseen(lettered).T
            self.used = end
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Best language of a text and its share of the probability."""
        sums, n = np.zeros(len(self.model.languages)), 0
        words = WORD.findall(text.lower()) if text and self.model.languages else []
        for at in range(0, len(words), 100_000):
            places = self._places(words[at : at + 100_000])
            n += np.count_nonzero(places)
            sums += [column[places].sum(dtype=float) for column in self.table]
        if not n:
            return UNKNOWN, 0.0
        best = int(sums.argmax())
        return self.model.languages[best], float(1 / np.exp(sums - sums[best]).sum())


def train_languages(
    docs: DataFrame, folds: int = 3, held_out: int = 1, most_docs: int = 20_000, most_words: int = 20_000
) -> LanguageModel:
    """Count words on at most ``most_docs`` documents that have a language.

    The fold ``held_out`` is left out. Keeps the ``most_words`` most frequent words
    of each language. The counting is a Spark aggregation; only those words reach
    the driver."""
    seen = docs.where((fold(F.col("doc_id"), folds) != held_out) & F.col("lang").isNotNull())
    chosen = seen.select("doc_id", "text", "lang").join(F.broadcast(sample_ids(seen.select("doc_id"), most_docs)), "doc_id")
    words = chosen.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    ranked = with_position(words.groupBy("lang", "word").count(), [F.desc("count"), F.asc("word")], within=["lang"], name="rank")
    top = ranked.where(F.col("rank") <= most_words)  # a language's words are ranked by many tasks
    rows = top.select("lang", "word", "count").orderBy("word", "lang").toPandas()
    languages = sorted(rows["lang"].unique())
    counts: dict[str, np.ndarray] = {}
    for lang, word, count in rows.itertuples(index=False):
        counts.setdefault(word, np.zeros(len(languages)))[languages.index(lang)] = count
    return LanguageModel.build(languages, counts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    A null text, or one without letters, is ``und`` with score 0. Equal scores go
    to the first language by name."""

    def work(batches):
        cache = WordCache(model)
        for rows in batches:
            found = [cache.predict(text) for text in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(work, f"doc_id {kind}, lang_pred string, score double")
