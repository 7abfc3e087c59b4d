"""Quality rules: gradient-boosted trees over document statistics.

Counts that any corpus filter needs (words, symbols, repeated lines, repeated
word runs) are computed from each whole text.  Two fixed rules reject texts
that are too short or mostly repetition; a small model of boosted trees,
trained from labelled documents, decides on the rest.  Its trees are flattened
into numpy node arrays, so that a batch of documents descends all of them at
once, and chosen features can only push the verdict one way.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import SPACES, map_text, read_table, sample_rows, set_columns_aside, window_hashes, word_hashes

#: Labelled documents that train the model at most; statistics of these alone reach the driver.
TRAINING_ROWS = 20_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Shares the model sees, and the direction in which each may move the odds of good quality.
FEATURES = {"log_words": 0, "mean_word": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1,
            "distinct_share": 0, "digit_share": 0, "upper_share": 0}

_SYMBOLS = list(b"#*$%&|<>")
_BLANKS = " \t\n\v\f\r"


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The five counts of a text and the model's features; a null text counts as empty."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = word_hashes(data)
    n = len(words)
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = len(text) - int(seen[SPACES].sum())
    symbols = int(seen[_SYMBOLS].sum())
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    repeats = 0
    if n > 3:
        _, group, sizes = np.unique(window_hashes(words, 3), return_inverse=True, return_counts=True)
        if len(sizes) < len(group):
            again = sizes[group] > 1
            hit = np.zeros(n, bool)
            for k in range(3):
                hit[k:n - 2 + k] |= again
            repeats = int(hit.sum())
    duplicates = len(lines) - len(set(lines))
    features = [np.log1p(n), chars / max(n, 1), symbols / max(chars, 1), duplicates / max(len(lines), 1),
                repeats / max(n, 1), len(np.unique(words)) / max(n, 1),
                int(seen[48:58].sum()) / max(chars, 1), int(seen[65:91].sum()) / max(chars, 1)]
    return [n, chars, symbols, duplicates, repeats], features


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth as node arrays: row = tree, column = node in level order."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the positive class for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total


def train_trees(x: np.ndarray, y: np.ndarray, monotone: list[int], trees: int = 40, depth: int = 3,
                rate: float = 0.3, ridge: float = 1.0, bins: int = 64) -> BoostedTrees:
    """Boost logistic loss with histogram splits; a split that breaks a monotone direction is refused.

    Each node carries the range that its leaf values may take.  A split on a
    constrained feature divides the range at the middle of its two children, so
    that no later split below can undo the direction.  With rows of one class
    only, or none, the model is a constant.
    """
    inner = 2 ** depth - 1
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if len(np.unique(y)) < 2:
        return BoostedTrees(feature[:0], threshold[:0], leaf[:0], base)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    codes = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)], axis=1)
    margin = np.full(len(y), base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, curvature = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        ranges = {0: (-4.0, 4.0)}
        for at in range(inner):
            rows = np.flatnonzero(node == at)
            low, high = ranges.pop(at)
            split = _best_split(codes[rows], gradient[rows], curvature[rows], cuts, monotone, ridge, low, high)
            ranges[2 * at + 1] = ranges[2 * at + 2] = (low, high)
            if split:
                column, code, left, right = split
                feature[tree, at], threshold[tree, at] = column, cuts[column][code]
                middle = (left + right) / 2
                if monotone[column] > 0:
                    ranges[2 * at + 1], ranges[2 * at + 2] = (low, middle), (middle, high)
                elif monotone[column] < 0:
                    ranges[2 * at + 1], ranges[2 * at + 2] = (middle, high), (low, middle)
            node[rows] = 2 * at + 1 + (x[rows, feature[tree, at]] > threshold[tree, at])
        for k in range(inner + 1):
            rows = node == inner + k
            low, high = ranges[inner + k]
            value = gradient[rows].sum() / (curvature[rows].sum() + ridge)
            leaf[tree, k] = rate * min(max(value, low), high)
        margin += leaf[tree][node - inner]
    return BoostedTrees(feature, threshold, leaf, base)


def _best_split(codes, gradient, curvature, cuts, monotone, ridge, low, high):
    """Feature, bin and both child values of the split with the largest gain, or None."""
    g, h = gradient.sum(), curvature.sum()
    best, most = None, g * g / (h + ridge) + 1e-6
    for column, direction in enumerate(monotone):
        size = len(cuts[column])
        if not size or not len(codes):
            continue
        gl = np.cumsum(np.bincount(codes[:, column], gradient, size + 1))[:size]
        hl = np.cumsum(np.bincount(codes[:, column], curvature, size + 1))[:size]
        left, right = (np.clip(a / (b + ridge), low, high) for a, b in ((gl, hl), (g - gl, h - hl)))
        gain = gl * gl / (hl + ridge) + (g - gl) ** 2 / (h - hl + ridge)
        gain[(hl < 1e-3) | (h - hl < 1e-3) | (direction * (right - left) < 0)] = 0
        code = int(gain.argmax())
        if gain[code] > most:
            best, most = (column, code, float(left[code]), float(right[code])), gain[code]
    return best


def train_quality_model(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit the trees to labelled documents (``labels``: doc_id, quality 1 for good).

    At most about ``limit`` labelled ids are chosen by a hash; they are the
    only rows joined with the documents, and only their eight features reach
    the driver.  Rows with a null label or id are left out.
    """
    chosen = sample_rows(labels.select("doc_id", "quality").dropna().distinct(), "doc_id", limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    made = map_text(rows, [("features", "array<double>")],
                    lambda: lambda texts: [[text_statistics(t)[1] for t in texts]])
    # in a fixed order, so that sums of floats and with them the trees come out the same
    table = sorted((row.features, row.quality) for row in made.select("features", "quality").toLocalIterator())
    x = np.array([f for f, _ in table], float).reshape(-1, len(FEATURES))
    return train_trees(x, np.array([q for _, q in table], float), list(FEATURES.values()))


def score_quality(docs: DataFrame, model: BoostedTrees, keep_text: bool = False) -> DataFrame:
    """Append the counts, ``base_failed``, ``quality_score`` (0 to 1) and ``kept`` to the documents.

    A null or empty text has no words and fails the word rule.  Every row is
    judged by its own text alone, so repeated ids and rows keep their number.
    """
    def make():
        def run(texts):
            counts, features = zip(*map(text_statistics, texts))
            margin = model.margins(np.array(features, float))
            counts = np.array(counts, np.int64)
            failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
            return [*counts.T, failed, 1 / (1 + np.exp(-margin)), ~failed & (margin >= 0)]
        return run

    fields = [*((name, "long") for name in COUNTS), ("base_failed", "boolean"), ("quality_score", "double"),
              ("kept", "boolean")]
    return map_text(docs, fields, make, keep_text=keep_text)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document, by a model trained from the table of labels."""
    docs = read_table(spark, folder, "documents")
    model = train_quality_model(docs, read_table(spark, folder, "labels"))
    return score_quality(docs.select("doc_id", "text"), model)


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass both the fixed rules and the model, with their own columns, whatever these are called.

    A null text has no words and goes.  Of repeated rows all stay or all go.
    """
    plain, restore = set_columns_aside(docs, "text")
    return restore(score_quality(plain, train_quality_model(docs, labels), keep_text=True).where("kept"))
