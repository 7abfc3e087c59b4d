"""Secret scan: fixed patterns plus character Markov models.

Assignments, access keys and long hexadecimal runs are found by pattern.
Other secrets have no fixed shape but look random: two character Markov models,
one of random strings and one of ordinary identifiers, rate every long token,
and a token that the first explains much better is reported too.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import map_text, read_table, sample_rows

KINDS = ("assign", "access", "hex", "random")
#: Log-likelihood ratio for each character, and length, from which a token counts as random.
MIN_RATIO = 0.9
MIN_LENGTH = 20
MASK = "[secret]"

#: Names and notations in which secrets are assigned, and shapes of keys.
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % MIN_LENGTH)

_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_CODE = {c: i for i, c in enumerate(_ALPHABET)}


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret of a known shape, leftmost first within a kind."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return found


@dataclass
class CharacterModels:
    """Log ratio of both models for each pair of neighbouring characters."""

    ratio: np.ndarray

    def rate(self, token: str) -> float:
        """Mean log-likelihood ratio for each character; above 0 the token looks random."""
        codes = np.array([_CODE[c] for c in token])
        return float(self.ratio[codes[:-1], codes[1:]].mean())


def labelled_tokens(words: list[str], seed: int = 7, size: int = 20_000) -> list[tuple[str, bool]]:
    """Training samples: identifiers joined from real words, and strings drawn at random.

    Identifiers come in the usual notations (snake, kebab, camel and path
    style, some with a number), random strings in the usual key alphabets.
    """
    draw = random.Random(seed)
    alphabets = (_ALPHABET[:62], _ALPHABET, _ALPHABET[26:62], _ALPHABET[:26] + _ALPHABET[52:62], "0123456789abcdef")
    samples = [("".join(draw.choices(draw.choice(alphabets), k=draw.randint(20, 48))), True) for _ in range(size)]
    words = words or ["name"]
    for _ in range(size):
        parts = draw.choices(words, k=draw.randint(1, 5))
        style = draw.randrange(6)
        if style == 1:
            parts = [p.capitalize() for p in parts]
        elif style == 2:
            parts = [p.upper() for p in parts]
        if draw.random() < 0.2:
            parts.append(str(draw.randrange(10_000)))
        samples.append((("" if style == 1 else "_-/="[draw.choice((0, 0, 1, 1, 2, 3))]).join(parts), False))
    return samples


def fit_character_models(samples: list[tuple[str, bool]]) -> CharacterModels:
    """First-order Markov models of both classes from labelled tokens.

    Pairs seen rarely lean on how frequent their second character is, so that
    a character unknown to identifiers speaks against them.
    """
    counts = np.zeros((2, len(_ALPHABET), len(_ALPHABET)))
    for token, is_random in samples:
        codes = [_CODE[c] for c in token if c in _CODE]
        np.add.at(counts[int(is_random)], (codes[:-1], codes[1:]), 1)
    single = counts.sum(axis=1, keepdims=True) + 1
    smooth = counts + 20 * single / single.sum(axis=2, keepdims=True)
    logs = np.log(smooth / smooth.sum(axis=2, keepdims=True))
    return CharacterModels(logs[1] - logs[0])


def train_character_models(docs: DataFrame, limit: int = 2_000) -> CharacterModels:
    """Fit the models; the ordinary identifiers are built from the corpus' own words.

    At most about ``limit`` documents, chosen by a hash of the text, lend
    up to 50 of their words of plain letters each, evenly spaced in the alphabet.
    """
    rows = sample_rows(docs.select("text"), "text", limit)

    def some(texts):
        found = (sorted(set(re.findall(r"(?<!\S)[A-Za-z]{2,12}(?=[\s.,])", t or ""))) for t in texts)
        return [[words[::len(words) // 50 + 1] for words in found]]

    words = map_text(rows, [("words", "array<string>")], lambda: some)
    table = words.select(F.explode("words").alias("word")).groupBy("word").count()
    ranked = table.orderBy(F.desc("count"), "word").limit(20 * limit).toLocalIterator()
    return fit_character_models(labelled_tokens([row["word"].lower() for row in ranked]))


def find_secrets(text: str | None, models: CharacterModels) -> list[tuple[int, int, str]]:
    """All spans (start, end, kind) in code points, ordered by start, then as listed in ``KINDS``.

    Spans of the models never overlap a pattern's span.
    """
    text = text or ""
    found = pattern_spans(text)
    starts = sorted(a for a, _, _ in found)
    ends = sorted(b for _, b, _ in found)
    for match in _TOKEN.finditer(text):
        start, end = match.span()
        mixed = re.search(r"[0-9]", match[0]) and re.search(r"[A-Za-z]", match[0])
        # a span overlaps if it begins before the token's end and doesn't end before its start
        free = mixed and bisect_left(starts, end) == bisect_right(ends, start)
        if free and models.rate(match[0]) >= MIN_RATIO:
            found.append((start, end, "random"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def scan_secrets(docs: DataFrame, models: CharacterModels) -> DataFrame:
    """Append ``secrets``: an array of start, end and kind for each whole text, empty for null."""
    return map_text(docs, [("secrets", "array<struct<start:int,end:int,kind:string>>")],
                    lambda: lambda texts: [[[dict(zip(("start", "end", "kind"), span))
                                             for span in find_secrets(t, models)] for t in texts]])


def _notation(spans: Column | str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def report_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secrets of each kind and all their places, for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = scan_secrets(docs, train_character_models(docs))
    kinds = F.transform("secrets", lambda s: s.kind)

    def count(kind: str) -> Column:
        return F.size(F.filter(kinds, lambda k: k == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:3]),
                        F.sha2(_notation(F.filter("secrets", lambda s: s.kind != "random")), 256).alias("base_sha256"),
                        _notation("secrets").alias("spans"), count("random"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Replace every secret in ``text`` by a mark and count ``n_chars`` anew; all documents stay.

    Overlapping spans become one mark.  A null text stays null.
    """
    models = train_character_models(docs)

    def mask(text):
        if not text:
            return text
        parts, at = [], 0
        for start, end, _ in find_secrets(text, models):
            if start >= at:
                parts += [text[at:start], MASK]
            at = max(at, end)
        return "".join(parts) + text[at:]

    masked = map_text(docs, [("text", "string")], lambda: lambda texts: [list(map(mask, texts))])
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
