"""Byte-pair encoding in linear time by backtracking, and decoding by an offset table.

Merging pair by pair looks at a word again after each merge.  Here an
Aho-Corasick automaton names all vocabulary entries that start at each place of
a word; the encoder takes the longest one that may stand beside its left
neighbour and steps back where none may.  Two tokens may stand side by side if
no merge across their border would have come before the merges that made them,
so the result is exactly that of the merges.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Callable
from unicodedata import is_normalized

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import map_text, read_table

VOCABULARY = "word_bpe_49k.json"

#: White-space-delimited strings whose tokens a worker remembers.
REMEMBERED = 250_000

#: Stands for the end of a word inside the automaton.
_END = ""
_ODD_SPACES = regex.compile(r"[\x1c-\x1f]")
_SPACE = regex.compile(r"[^\S\x1c-\x1f]+")


def read_vocabulary(path: str | None = None) -> str:
    """Text of a tokenizer file; by default the word-based one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def split_at_spaces(text: str) -> list[str]:
    """Strings between Unicode white space; the four ASCII separators 1C to 1F are not white space here."""
    return text.split() if not _ODD_SPACES.search(text) else [part for part in _SPACE.split(text) if part]


def letter_forms(library) -> dict[int, str]:
    """How a tokenizer spells lower-case Latin letters inside its vocabulary, as a table for ``str.translate``.

    A word of these letters alone is one piece that normalising leaves as it is.
    """
    letters = filter(is_plain_letter, map(chr, range(0x250)))
    return {ord(letter): library.pre_tokenizer.pre_tokenize_str(letter)[0][0] for letter in letters}


def is_plain_letter(letter: str) -> bool:
    return letter.isalpha() and letter == letter.lower()


def is_plain_word(word: str) -> bool:
    """Whether a string holds nothing but lower-case Latin letters."""
    return word.isalpha() and word.islower() and (word.isascii() or max(word) < "\u0250")


class WordIds(dict):
    """Token ids, as bytes, of strings without white space; found on first use and kept within a bound.

    Words that differ in case or in a last punctuation mark share one encoding.
    ``merge`` encodes plain words, ``encode`` any string.
    """

    def __init__(self, merge: Callable[[str], list[int]], encode: Callable[[str], list[int]], bound: int = REMEMBERED):
        super().__init__()
        self.merge, self.encode, self.bound = merge, encode, bound

    def __missing__(self, word: str) -> bytes:
        if is_plain_word(word):
            ids = array("I", self.merge(word)).tobytes()
        elif word[-1] in ".,;:!?" and word[:-1].lower().isalpha() and is_normalized("NFC", word):
            ids = self[word[:-1]] + self[word[-1]]
        elif word != (lower := word.lower()) and lower.isalpha() and "\u03a3" not in word and is_normalized("NFC", word):
            ids = self[lower]
        else:
            ids = array("I", self.encode(word)).tobytes()
        if len(self) >= self.bound:
            self.clear()
        self[word] = ids
        return ids


class Bpe:
    """Encoder and decoder for a tokenizer file whose pre-tokenizer drops white space."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer
        spec = json.loads(vocabulary)
        model = spec["model"]
        library = Tokenizer.from_str(vocabulary)
        self._normalise, self._cut = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        if [piece for piece, _ in self._cut("ab c,")] != ["ab", "c", ","]:
            raise ValueError("this tokenizer doesn't cut at white space and around letters")
        self._letters_as = letter_forms(library)
        suffix = model["end_of_word_suffix"] or ""
        self._end = _END if suffix else ""

        def internal(token: str) -> str:
            return token[:-len(suffix)] + _END if suffix and token.endswith(suffix) else token

        ids = model["vocab"]
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._added = added
        self._added_pattern = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self._halves, self._joined, self._rank = {}, {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, token = (ids[left], ids[right]), ids[left + right]
            self._joined[pair] = rank
            if token not in self._halves:
                self._halves[token], self._rank[token] = pair, rank
        entries = {internal(token): number for token, number in ids.items() if token not in added}
        self._automaton = ahocorasick.Automaton()
        self._sizes = [0] * (max(ids.values()) + 1)
        #: For each token the next shorter one that begins it, or -1.
        self._shorter = [-1] * len(self._sizes)
        for token, number in entries.items():
            self._automaton.add_word(token, (len(token) - 1, number))
            self._sizes[number] = len(token)
            self._shorter[number] = next((entries[token[:n]] for n in range(len(token) - 1, 0, -1)
                                          if token[:n] in entries), -1)
        self._automaton.make_automaton()
        self._beside: dict[tuple[int, int], bool] = {}
        self._words = WordIds(lambda word: self._backtrack(word.translate(self._letters_as) + self._end), self._encode_any)
        by_id = {number: token for token, number in (ids | added).items()}
        parts = [(by_id.get(i, "") + " ").encode() for i in range(max(by_id) + 1)]
        self._letters = np.frombuffer(b"".join(parts), np.uint8)
        self._offsets = np.cumsum([0, *map(len, parts)])

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; none for null."""
        return np.frombuffer(b"".join(map(self._words.__getitem__, split_at_spaces(text or ""))), np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        """Vocabulary entries of the ids, one blank between them, in UTF-8."""
        parts = []
        for at in range(0, len(ids), 100_000):
            some = ids[at:at + 100_000]
            first, sizes = self._offsets[some], self._offsets[some + np.uint32(1)] - self._offsets[some]
            done = np.cumsum(sizes)
            parts.append(self._letters[np.arange(done[-1]) + np.repeat(first - done + sizes, sizes)].tobytes())
        return b"".join(parts)[:-1]

    def _encode_any(self, word: str) -> list[int]:
        """Ids of a string without white space: added tokens first, then each piece by itself."""
        ids: list[int] = []
        for part in self._added_pattern.split(word) if self._added_pattern else [word]:
            if part in self._added:
                ids.append(self._added[part])
            elif part:
                for piece, _ in self._cut(self._normalise(part)):
                    ids += self._backtrack(piece + self._end)
        return ids

    def _backtrack(self, piece: str) -> list[int]:
        longest = [-1] * len(piece)
        for last, (before, token) in self._automaton.iter(piece):
            longest[last - before] = token  # matches that end later are longer
        beside, sizes, shorter = self._beside, self._sizes, self._shorter
        tokens: list[int] = []
        at, end, dead = 0, len(piece), set()
        token = longest[0]
        while at < end:
            while token >= 0:
                to = at + sizes[token]
                if to not in dead:
                    if not tokens:
                        break
                    pair = tokens[-1], token
                    if beside[pair] if pair in beside else self._may_stand(pair):
                        break
                token = shorter[token]
            if token >= 0:
                tokens.append(token)
                at = to
                token = longest[at] if at < end else -1
            elif tokens:  # nothing fits here: try a shorter left neighbour
                dead.add(at)
                token = tokens.pop()
                at -= sizes[token]
                token = shorter[token]
            else:
                raise ValueError(f"the vocabulary cannot spell {piece!r}")
        return tokens

    def _may_stand(self, pair: tuple[int, int]) -> bool:
        """Whether the merges leave these neighbours apart; remembered in the table of pairs."""
        if len(self._beside) >= 2 * REMEMBERED:
            self._beside.clear()
        known = self._beside[pair] = self._stay_apart(*pair)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo the merges of both tokens, latest first, and look for an earlier one across the border.

        Between equal ranks the merge further left comes first.
        """
        limit = (len(self._joined), 0)
        while True:
            across = self._joined.get((left, right))
            if across is not None and (across, 1) < limit:
                return False
            a, b = self._rank.get(left, -1), self._rank.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                # left of the border: at equal rank it had come before a merge across
                limit, left = (a, 0), self._halves[left][1]
            else:
                limit, right = (b, 2), self._halves[right][0]


def encode_texts(docs: DataFrame, vocabulary: str, keep_text: bool = False) -> DataFrame:
    """Append ``ids`` (array of int), the tokens of each whole text; a null or blank text has none."""
    import pyarrow as pa

    def make(bpe: Bpe):
        def run(texts):
            found = list(map(bpe.encode, texts))
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            return [pa.ListArray.from_arrays(offsets, np.concatenate(found).astype(np.int32))]
        return run

    return map_text(docs, [("ids", "array<int>")], make, keep_text=keep_text, model=(Bpe, vocabulary))


def digest_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document and the text they decode to, as digests."""
    def make(bpe: Bpe):
        def describe(text):
            ids = bpe.encode(text)
            return (len(ids), hashlib.sha256(" ".join(map(str, ids.tolist())).encode()).hexdigest(),
                    hashlib.sha256(bpe.decode(ids)).hexdigest())
        return lambda texts: list(zip(*map(describe, texts)))

    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return map_text(docs, [("n_tokens", "long"), ("ids_sha256", "string"), ("decoded_sha256", "string")], make,
                    model=(Bpe, read_vocabulary(vocabulary)))


def tokenize_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The documents with their token ids (``ids``) and number of tokens (``n_tokens``), ready for training.

    A null or blank text has no token.  Every row is encoded by itself, repeated ones too.
    Columns of the two names are replaced; all others stay.
    """
    coded = encode_texts(docs, read_vocabulary(vocabulary), keep_text=True)
    return coded.withColumn("n_tokens", F.size("ids").cast("long"))
