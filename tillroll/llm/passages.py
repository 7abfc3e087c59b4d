"""Benchmark decontamination with a distributed positional inverted index.

Each document's words are stored once as postings: its distinct terms in order
and, for each, the positions it takes.  A search cuts the benchmark items into
windows of ten words, starts from the rarest word of each window and intersects
the offset-adjusted positions of the others, rarest first.  Postings stay with
their document, so a passage that half the corpus repeats burdens no single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.texts import NON_ALNUM, map_text, read_table, set_columns_aside, store, word_hashes

WINDOW = 10
#: Words by which positions may be off in a proximity match.
SLOP = 2
#: Distinct windows that one pass over the index looks for; more windows take more passes.
BLOCK = 100_000
#: Places of rarest words that are compared at once, those of one window at least.
PLACES = 1 << 18

_POSTINGS = [("n_words", "long"), ("terms", "binary"), ("counts", "binary"), ("positions", "binary")]


def text_words(text: str | None) -> np.ndarray:
    """Hashed words of letters and digits in order, A-Z lower-cased; none for null."""
    return word_hashes((text or "").encode("utf-8", "surrogatepass").lower(), NON_ALNUM)


def build_index(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Store the postings of every document; other columns are carried along.

    ``row`` numbers the rows, so that repeated ids stay apart.  Documents
    without words have empty postings.
    """
    def post(text):
        words = text_words(text)
        order = np.argsort(words, kind="stable")
        ranked = words[order]
        first = np.flatnonzero(np.diff(ranked, prepend=~ranked[:1]))
        counts = np.diff(first, append=len(words))
        small = np.uint16 if len(words) <= 1 << 16 else np.uint32
        return len(words), ranked[first].tobytes(), counts.astype(np.uint32).tobytes(), order.astype(small).tobytes()

    rows = map_text(docs, _POSTINGS, lambda: lambda texts: list(zip(*map(post, texts))), keep_text=keep_text)
    return store(rows.withColumn("row", F.monotonically_increasing_id()), "positional-index")


@dataclass
class Windows:
    """Distinct windows of benchmark items: terms, lengths, and the items each stands in."""

    terms: np.ndarray
    sizes: np.ndarray
    items: list[list[str]]

    @property
    def vocabulary(self) -> np.ndarray:
        return np.unique(self.terms[np.arange(WINDOW) < self.sizes[:, None]])


def cut_windows(items: DataFrame, item: str = "item_id", text: str = "text", block: int = BLOCK) -> Iterator[Windows]:
    """Windows of all items in blocks of bounded size; an item of fewer words is one window.

    Items stream through the driver one by one; null and wordless ones have none.
    """
    found: dict[bytes, list[str]] = {}
    for row in items.select(F.col(item).cast("string"), text).toLocalIterator(prefetchPartitions=True):
        words = text_words(row[1])
        for at in range(max(1, len(words) - WINDOW + 1) if len(words) else 0):
            found.setdefault(words[at:at + WINDOW].tobytes(), []).append(row[0] or "")
        if len(found) >= block:
            yield _windows(found)
            found = {}
    if found:
        yield _windows(found)


def _windows(found: dict[bytes, list[str]]) -> Windows:
    rows = [np.frombuffer(key, np.uint64) for key in found]
    terms = np.zeros((len(rows), WINDOW), np.uint64)
    for at, row in enumerate(rows):
        terms[at, :len(row)] = row
    return Windows(terms, np.array(list(map(len, rows))), list(found.values()))


def count_terms(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each term of a sorted vocabulary occurs in all documents."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for terms, counts in zip(*(batch.column(k).to_pylist() for k in (0, 1))):
                terms, counts = np.frombuffer(terms, np.uint64), np.frombuffer(counts, np.uint32)
                at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
                same = vocabulary[at] == terms
                total[at[same]] += counts[same]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "n"])

    counts = np.zeros(len(vocabulary), np.int64)
    summed = index.select("terms", "counts").mapInArrow(task, "term long, n long").groupBy("term").agg(F.sum("n"))
    for term, n in summed.toLocalIterator():
        counts[term] = n
    return counts


class Searcher:
    """Looks for one block of windows in the postings of single documents."""

    def __init__(self, windows: Windows, vocabulary: np.ndarray, counts: np.ndarray, slop: int):
        inside = np.arange(WINDOW) < windows.sizes[:, None]
        often = counts[np.minimum(np.searchsorted(vocabulary, windows.terms), len(vocabulary) - 1)]
        #: Offsets of each window's words, rarest first; places after its end come last.
        self.order = np.argsort(np.where(inside, often, np.iinfo(np.int64).max), axis=1, kind="stable")
        rarest = windows.terms[np.arange(len(inside)), self.order[:, 0]]
        self.by_anchor = np.argsort(rarest, kind="stable")
        self.anchors, self.first = np.unique(rarest[self.by_anchor], return_index=True)
        self.last = np.append(self.first[1:], len(rarest))
        self.windows, self.slop = windows, slop

    def search(self, n: int, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray):
        """Hit spans (start, end), items matched exactly, and items matched by proximity."""
        at = np.searchsorted(self.anchors, terms)
        held = np.flatnonzero(self.anchors[np.minimum(at, len(self.anchors) - 1)] == terms)
        if not len(held):
            return [], [], []
        windows = np.concatenate([self.by_anchor[self.first[at[k]]:self.last[at[k]]] for k in held])
        for rank in range(1, 4):  # the next rarest words must stand somewhere in the document
            term = self.windows.terms[windows, self.order[windows, rank]]
            place = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
            windows = windows[(terms[place] == term) | (self.windows.sizes[windows] <= rank)]
        if not len(windows):
            return [], [], []
        pad = WINDOW + self.slop
        words = np.zeros(n + 2 * pad, np.uint64)
        words[positions.astype(np.int64) + pad] = np.repeat(terms, counts)
        anchor = np.searchsorted(terms, self.windows.terms[windows, self.order[windows, 0]])
        amount, first = counts[anchor].astype(np.int64), (np.cumsum(counts, dtype=np.int64) - counts)[anchor]
        spans, exact, near = [], set(), set()
        for some in np.split(np.arange(len(windows)), np.flatnonzero(np.diff(np.cumsum(amount) // PLACES)) + 1):
            sizes = amount[some]
            nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            places = positions[np.repeat(first[some], sizes) + nth].astype(np.int64)
            found, starts, same = self._intersect(words, np.repeat(windows[some], sizes), places, pad)
            near.update(item for window in np.unique(found) for item in self.windows.items[window])
            found, starts = found[same], starts[same]
            exact.update(item for window in np.unique(found) for item in self.windows.items[window])
            spans += zip(starts.tolist(), (starts + self.windows.sizes[found]).tolist())
        return _merge(spans), sorted(exact), sorted(near)

    def _intersect(self, words, windows, places, pad) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows and starts of which all words stand near their places, and whether they stand exactly there.

        ``places`` are those of each window's rarest word; the others follow, rarest first.
        """
        starts = places - self.order[windows, 0]
        for rank in range(1, WINDOW):
            offset = self.order[windows, rank]
            term, there = self.windows.terms[windows, offset], starts + offset + pad
            close = self.windows.sizes[windows] <= rank
            for shift in range(-self.slop, self.slop + 1):
                close |= words[there + shift] == term
            windows, starts = windows[close], starts[close]
        offsets = np.arange(WINDOW)
        same = words[starts[:, None] + offsets + pad] == self.windows.terms[windows]
        return windows, starts, (same | (offsets >= self.windows.sizes[windows][:, None])).all(axis=1)


def _merge(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Join overlapping spans."""
    merged: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"start": start, "end": end})
    return merged


def find_passages(index: DataFrame, items: DataFrame, slop: int = SLOP) -> DataFrame:
    """Match every indexed document with every item.

    Returns the index' other columns with ``n_words``, ``spans`` (word places
    hit by exact windows, not overlapping within a block of windows), ``items``
    (ids matched exactly) and ``near_items`` (ids of which all words of a
    window stand at most ``slop`` words off their places; exact ones included).
    """
    postings = [name for name, _ in _POSTINGS[1:]]
    keep = [c for c in index.columns if c not in (*postings, "spans", "items", "near_items")]
    kinds = "spans array<struct<start:int,end:int>>, items array<string>, near_items array<string>"
    schema = T.StructType([*index.select(keep).schema, *T.StructType.fromDDL(kinds)])

    def search(windows: Windows) -> DataFrame:
        vocabulary = windows.vocabulary
        searcher = Searcher(windows, vocabulary, count_terms(index, vocabulary), slop)

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark.sql.pandas.types import to_arrow_type
            for batch in batches:
                n = batch.column(keep.index("n_words")).to_pylist()
                rows = zip(n, *(batch.column(len(keep) + k).to_pylist() for k in range(3)))
                found = [searcher.search(n, np.frombuffer(t, np.uint64), np.frombuffer(c, np.uint32),
                                         np.frombuffer(p, np.uint16 if n <= 1 << 16 else np.uint32))
                         for n, t, c, p in rows]
                made = [pa.array(column, to_arrow_type(schema[len(keep) + k].dataType))
                        for k, column in enumerate(zip(*found))]
                if found:
                    yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *made], names=schema.names)

        return index.select(*keep, *postings).mapInArrow(task, schema)

    passes = [search(windows) for windows in cut_windows(items)]
    if not passes:
        return index.select(*keep, *(F.array().cast(schema[c].dataType).alias(c) for c in schema.names[len(keep):]))
    if len(passes) == 1:
        return passes[0]
    lists = {c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in schema.names[len(keep):]}
    # one row for each pass and document, so the lists that meet are as many as the passes
    return (reduce(DataFrame.unionAll, passes).groupBy("row")
            .agg(*(F.first(c).alias(c) for c in keep if c != "row"), *lists.values()).select(schema.names))


def report_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item, and the items."""
    index = build_index(read_table(spark, folder, "documents").select("doc_id", "text"))
    found = find_passages(index, read_table(spark, folder, "benchmark"))
    places = F.flatten(F.transform("spans", lambda s: F.sequence(s.start, s.end - 1)))
    return found.select("doc_id", "n_words", F.size(F.array_distinct(places)).cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that repeat no window of a benchmark item, with their own columns, whatever these are called.

    A null text repeats nothing and stays.  Of repeated rows all stay or all go.
    """
    plain, restore = set_columns_aside(docs, "text")
    return restore(find_passages(build_index(plain, keep_text=True), items).where(F.size("spans") == 0))
