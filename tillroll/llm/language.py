"""Language identification with string kernels.

Two texts are alike when they share character n-grams: the kernel counts the
n-grams of one to three bytes present in both and divides by the geometric
mean of both counts (a blended spectrum kernel over presence, not frequency).
A few landmark texts stand for the whole corpus (the Nystrom method), and one
ridge regression for each language is solved in the space they span.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import fold, map_text, read_table

#: Training texts of one language at most, on average, and how many of all of them become landmarks.
TEXTS_PER_LANGUAGE = 600
LANDMARKS = 256
#: N-grams are told apart by a hash of this many bits.
BITS = 14
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_PIECE = 1 << 20
_SEEDS = np.array([0, 0x3C6EF372, 0x78DDE6E4], np.uint32)


def gram_presence(text: str) -> np.ndarray:
    """Which of the hashed n-grams a whole text contains."""
    raw = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
    row = np.zeros(1 << BITS, bool)
    for at in range(0, len(raw), _PIECE):
        part = raw[at:at + _PIECE + 2].astype(np.uint32)
        grams = part
        for n in range(3):
            if n:
                grams = (grams[:-1] << np.uint32(8)) | part[n:]
            row[(grams * np.uint32(2654435761) + _SEEDS[n]) >> np.uint32(32 - BITS)] = True
    return row


def kernel_rows(present: list[np.ndarray]) -> np.ndarray:
    """Presence rows scaled to length 1, so that their products are kernel values."""
    rows = np.stack(present).astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Landmark rows, one column of dual weights for each language, and the languages' names."""

    landmarks: np.ndarray
    weights: np.ndarray
    languages: list[str]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        known = [i for i, t in enumerate(texts) if t and _LETTER.search(t)]
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        # the kernel is linear in the presence rows, so landmarks and weights multiply once for all texts
        primal = self.landmarks.T @ self.weights
        for at in range(0, len(known), 256) if self.languages else ():
            rows = known[at:at + 256]
            values = np.clip(kernel_rows([gram_presence(texts[i]) for i in rows]) @ primal, 1e-6, 1)
            best = values.argmax(axis=1)
            for i, k, score in zip(rows, best, values.max(axis=1) / values.sum(axis=1)):
                names[i], scores[i] = self.languages[k], float(score)
        return names, scores


def fit_language_model(present: list[np.ndarray], languages: list[str], landmarks: int = LANDMARKS,
                       ridge: float = 1e-2) -> LanguageModel:
    """Solve one-versus-rest kernel ridge regression on landmark texts.

    With K the kernel between training texts and landmarks and M that among
    landmarks, the weights solve (K'K + ridge M) w = K'y.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel(np.zeros((0, 1 << BITS), np.float32), np.zeros((0, 0), np.float32), [])
    rows = kernel_rows(present)
    chosen = rows[np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int)]
    kernel, among = (rows @ chosen.T).astype(float), (chosen @ chosen.T).astype(float)
    target = np.array([[float(name == language) for name in names] for language in languages])
    left = kernel.T @ kernel + ridge * len(rows) / len(chosen) * among + 1e-6 * np.eye(len(chosen))
    return LanguageModel(chosen, np.linalg.solve(left, kernel.T @ target).astype(np.float32), names)


def train_language_model(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit the model to ``text`` and ``lang`` of documents outside the held-out fold.

    For each language about ``per_language`` texts are chosen by a hash of
    their id; null, empty and letterless texts and null languages teach nothing.
    Tasks read the texts; the driver gets one bit for each hashed n-gram.
    """
    usable = docs.where((fold(F.col("doc_id")) != 0) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().toLocalIterator()}
    if not sizes:
        return fit_language_model([], [])
    share = F.coalesce(*(F.when(F.col("lang") == name, F.lit(per_language / n)) for name, n in sizes.items()))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) / 1_000_000
    rows = map_text(usable.where(chance < share).select("doc_id", "lang", "text"), [("present", "binary")],
                    lambda: lambda texts: [[np.packbits(gram_presence(t)).tobytes() for t in texts]])
    # ordered by id, so that landmarks mix languages and every run picks the same ones
    table = sorted((r["doc_id"], r["lang"], bytes(r["present"])) for r in rows.toLocalIterator())
    present = [np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool) for _, _, bits in table]
    return fit_language_model(present, [name for _, name, _ in table])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Append ``lang_pred`` and ``score`` (0 to 1), judged from each whole text.

    A text that is null or has no letter is ``und`` with score 0.  Equal texts
    get equal answers; repeated ids and rows keep their number.
    """
    return map_text(docs, [("lang_pred", "string"), ("score", "double")], lambda: model.predict)


def predict_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out fold."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs)
    rows = docs.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "text")
    return identify_languages(rows, model)
