"""Shared text helpers: Arrow column mapping, word hashing, folds and samples."""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import state_dir

#: The model that this worker process keeps between tasks.
_kept: dict = {}

#: Text bytes that one call of a mapped function gets at most, one row at least.
SLICE_BYTES = 2 << 20

#: Bytes that separate words: blank and the five ASCII control characters from tab to return.
SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True

#: Bytes outside words of letters and digits; bytes of non-ASCII characters belong to words.
NON_ALNUM = np.ones(256, bool)
NON_ALNUM[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False

_HASH_BYTES = 1 << 20
#: Hash values among which samples are drawn; far more than any table has rows.
_SHARES = 1 << 60
_ODD = np.uint64(0x9E3779B97F4A7C15)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def worker_model(build: Callable, *args):
    """``build(*args)``, kept by the worker process for its next tasks.

    A worker keeps one model: another one, or a task of ``map_text`` without any, frees it.
    """
    if (build, args) not in _kept:
        free_model()
        _kept[build, args] = build(*args)
    return _kept[build, args]


def free_model() -> None:
    """Drop the model that this worker process keeps, and give unused memory back to the system.

    A task must call this function, not clear ``_kept``: Spark sends a task's own
    code with copies of the variables that it names.
    """
    _kept.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library keeps freed memory otherwise
    if trim:
        trim(0)


def set_columns_aside(df: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Rename all columns but ``used``, so that columns added later can't clash with them.

    Also returns a function that brings back the columns as they were, and these alone.
    """
    names = {name: name if name in used else f"__own_{k}" for k, name in enumerate(df.columns)}
    return df.withColumnsRenamed(names), lambda made: made.select(*(F.col(new).alias(old) for old, new in names.items()))


def map_text(df: DataFrame, fields: list[tuple[str, str]], make: Callable[[], Callable],
             text: str = "text", keep_text: bool = False, model: tuple | None = None) -> DataFrame:
    """Append columns computed from a text column, slice by slice, inside the tasks.

    ``make`` runs once in each task and returns a function from a list of texts
    (``None`` for null) to one list or Arrow array for each of ``fields``.  A
    field replaces an existing column of the same name; the text column itself
    stays only with ``keep_text``.  With ``model``, ``make`` is given what ``worker_model`` makes of it.
    """
    new = [name for name, _ in fields]
    keep = [c for c in df.columns if c not in new and (keep_text or c != text)]
    kinds = [T.StructType.fromDDL(f"x {kind}")[0].dataType for _, kind in fields]
    schema = T.StructType([*(df.schema[c] for c in keep), *(T.StructField(n, k) for n, k in zip(new, kinds))])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type
        arrow = [to_arrow_type(kind) for kind in kinds]
        if not model:
            free_model()
        run = make(worker_model(*model)) if model else make()
        for batch in batches:
            for part in slices(batch, len(keep)):
                made = run(part.column(len(keep)).to_pylist())
                made = [pa.array(m, type=a) if not isinstance(m, pa.Array) else m.cast(a)
                        for m, a in zip(made, arrow)]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], *made], names=[*keep, *new])

    return df.select(*keep, F.col(text).cast("string").alias("__mapped_text")).mapInArrow(task, schema)


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold ``limit`` bytes of one column at most, or one row."""
    import pyarrow.compute as pc
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums and products of the results behave as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: bytes, separators: np.ndarray = SPACES) -> np.ndarray:
    """64-bit hashes of the words of a text in order, equal for equal words.

    The text is worked in pieces that end between words, so that memory stays
    a small multiple of the text however long it is.
    """
    found, at = [], 0
    raw = np.frombuffer(data, np.uint8)
    while at < len(raw):
        to = min(len(raw), at + _HASH_BYTES)
        while to < len(raw):
            gaps = np.flatnonzero(separators[raw[at:to]])
            if len(gaps):
                to = at + int(gaps[-1]) + 1
                break
            to = min(len(raw), to + _HASH_BYTES)
        found.append(_piece_hashes(raw[at:to], separators))
        at = to
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _piece_hashes(raw: np.ndarray, separators: np.ndarray) -> np.ndarray:
    inside = ~separators[raw]
    edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    letters = raw[inside].astype(np.uint64)
    first = np.cumsum(sizes) - sizes
    place = (np.arange(len(letters)) - np.repeat(first, sizes)).astype(np.uint64)
    longest = int(sizes.max())
    weights = mix((np.arange(longest, dtype=np.uint64) + np.uint64(1)) * _ODD) | np.uint64(1)
    sums = np.add.reduceat((letters + np.uint64(1)) * weights[place], first)
    return mix(sums + sizes.astype(np.uint64) * _ODD)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` consecutive words; a shorter text is one run."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total = mix(total + words[k:len(words) - width + 1 + k] + _ODD)
    return total


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def fold(key: Column) -> Column:
    """0 to 4 from the CRC-32 of the key as text; fold 0 is held out from training."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 5


def sample_rows(df: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows, chosen by a hash of the key; all rows of a smaller table.

    Only for fitting a model: the choice is the same in every run and for every
    order of the rows, and needs one count and no sort.
    """
    count = df.count()
    if count <= limit:
        return df
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(_SHARES)) < share_of(limit, count))


def share_of(limit: int, count: int) -> int:
    """The share of ``_SHARES`` equally likely hash values that picks about ``limit`` of ``count`` rows, one at least."""
    return max(1, min(_SHARES, _SHARES * limit // max(1, count)))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to a new folder of the shared checkpoint area and read it from there.

    For results that several later steps read: unlike a cache, they outlive
    the executors that made them.  The checkpoint area's expiry removes them.
    """
    path = state_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
