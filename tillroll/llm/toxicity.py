"""Toxicity scores from non-negative positive-unlabelled learning.

Moderators confirm some toxic texts; nobody confirms that the rest is clean.
The classifier therefore trains from confirmed toxic examples and unlabelled
text.  Its loss counts every unlabelled text as clean, takes away what the
share of toxic texts among them adds to that, and never lets the corrected
part fall below zero.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import fold, map_text, read_table, sample_rows, word_hashes

#: Confirmed toxic texts and unlabelled texts that train the model at most.
POSITIVE_ROWS = 6_000
UNLABELLED_ROWS = 12_000

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_STEMS = (4, 5)


def text_words(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct words and word beginnings of a text, A-Z lower-cased; none for null.

    Beginnings let the inflections and compounds of a word share what is learned.
    """
    words = set(_WORD.findall((text or "").encode("utf-8", "surrogatepass").lower()))
    stems = {word[:n] + b"*" for n in _STEMS for word in words}
    return np.unique(word_hashes(b" ".join(words | stems)))


@dataclass
class ToxicityModel:
    """Weights of the words that carry a signal, sorted by hash, and a bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        found = np.isin(self.words, text_words(text), assume_unique=True)
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[found].sum(), -30, 30))))


def fit_toxicity_model(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                       steps: int = 400, rate: float = 0.1, ridge: float = 1e-5,
                       least: int = 3, ratio: float = 4.0) -> ToxicityModel:
    """Minimise the non-negative risk of a linear classifier over word presence.

    Words count if at least ``least`` positive texts hold them and they are
    ``ratio`` times as frequent there as in unlabelled text, or the reverse.
    ``prior`` is the share of toxic texts in the unlabelled ones.  Without
    positive or unlabelled texts the model scores every text by the prior.
    """
    prior = min(max(prior, 1e-3), 0.999)
    bias = float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), bias)
    in_p, in_u = (dict(zip(*(a.tolist() for a in np.unique(np.concatenate(rows), return_counts=True))))
                  for rows in (positive, unlabelled))
    p, u = len(positive), len(unlabelled)
    words = np.array(sorted(w for w, n in in_p.items() if n >= least
                            and n / p >= ratio * (in_u.get(w, 0) + 0.5) / u), np.uint64)
    if not len(words):
        return ToxicityModel(words, np.zeros(0), bias)
    rows_p, cols_p = _entries(positive, words)
    rows_u, cols_u = _entries(unlabelled, words)
    weights = np.zeros(len(words) + 1)
    weights[-1] = bias
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        # sigmoid loss: the chance that the classifier gives to the other class
        s_p = _sigmoid(np.bincount(rows_p, weights[cols_p], p) + weights[-1])
        s_u = _sigmoid(np.bincount(rows_u, weights[cols_u], u) + weights[-1])
        slope_p, slope_u = s_p * (1 - s_p) / p, s_u * (1 - s_u) / u
        if s_u.mean() - prior * s_p.mean() >= 0:
            down_p, down_u = -2 * prior * slope_p, slope_u
        else:  # the clean part has been overfitted: step back from it
            down_p, down_u = prior * slope_p, -slope_u
        gradient = ridge * weights
        gradient[:-1] += (np.bincount(cols_p, down_p[rows_p], len(words)) + np.bincount(cols_u, down_u[rows_u], len(words)))
        gradient[-1] = down_p.sum() + down_u.sum()
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(words, weights[:-1], float(weights[-1]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _entries(rows: list[np.ndarray], words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every chosen word in every text."""
    columns = [np.flatnonzero(np.isin(words, row, assume_unique=True)) for row in rows]
    return np.repeat(np.arange(len(rows)), list(map(len, columns))), np.concatenate(columns)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, positives: int = POSITIVE_ROWS,
                         unlabelled: int = UNLABELLED_ROWS) -> ToxicityModel:
    """Fit the model to documents outside the held-out fold.

    Confirmed texts are those with ``toxic`` 1; unlabelled ones are drawn from
    all training documents, whatever their label says.  The class prior is the
    share of toxic ones among labelled documents.  Both samples are bounded
    and chosen by a hash of the id, so the ids of confirmed texts can be
    broadcast; only hashes of the texts' words reach the driver.
    """
    known = labels.where(fold(F.col("doc_id")) != 0).select("doc_id", "toxic").dropna()
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    confirmed = sample_rows(known.where("toxic = 1").select("doc_id").distinct(), "doc_id", positives)
    texts = docs.where(fold(F.col("doc_id")) != 0).select("doc_id", "text")
    other = sample_rows(texts, "doc_id", unlabelled)

    def words(rows: DataFrame) -> list[np.ndarray]:
        made = map_text(rows, [("words", "binary")], lambda: lambda texts: [[text_words(t).tobytes() for t in texts]])
        return [np.frombuffer(r[0], np.uint64) for r in made.select("words").toLocalIterator()]

    return fit_toxicity_model(words(texts.join(F.broadcast(confirmed), "doc_id")), words(other), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Append ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on), judged from each whole text.

    Null and empty texts hold no word and get the score of the bias alone.
    """
    def make():
        def run(texts):
            scores = [model.score(t) for t in texts]
            return [scores, [int(s >= 0.5) for s in scores]]
        return run

    return map_text(docs, [("score", "double"), ("predicted", "int")], make)


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out fold."""
    docs = read_table(spark, folder, "documents")
    model = train_toxicity_model(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "text"), model)
