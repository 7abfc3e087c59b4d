"""Near-duplicate vectors by binary codes of randomly rotated coordinates.

Every vector is rotated at random and reduced to one bit for each coordinate, its
sign, with a correction factor: how well the signs stand for the vector.  The
product of another vector with the signs, divided by that factor, estimates the
cosine without bias, and the factor bounds the estimate's error.  Only vectors for
which the upper bound of some pair reaches the threshold are compared exactly.

Vectors meet in cells around sampled centres: each lies in the cell of its nearest
centre and looks for partners in the nearest few.  A cell's rows are dealt out as
a grid of bounded blocks, so a crowded one is shared by many tasks.  Blocks give
back how many links each vector has and a spanning forest of them, never the pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import read_table, sample_rows, store
from tillroll.operators.components import connected_components

COSINE = 0.93
#: Centres at most; the cells in which a vector looks for partners; and rows of one side of a block, about.
CENTRES, PROBES, BLOCK = 4096, 8, 4096
#: Width of the confidence interval: an estimate misses by more about once in ten thousand pairs.
DEVIATIONS = 4.0
#: Sampled centres with a larger cosine than this to another one are left out, so that copies don't split a cell.
APART = 0.7

_KEY = ["label", "cell", "own_part", "ask_part"]


def unit_rows(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of a column of lists are usable vectors, and those rows scaled to length one in double precision."""
    column = column.cast(pa.list_(pa.float64()))
    usable = pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False)
    rows = column.filter(pa.array(usable)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    largest = np.abs(rows).max(axis=1, initial=0)
    good = np.isfinite(largest) & (largest > 0)
    usable[np.flatnonzero(usable)[~good]] = False
    rows = rows[good] / largest[good, None]
    return usable, rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_centres(vectors: DataFrame, size: int, limit: int = CENTRES) -> np.ndarray:
    """Centres of cells from a bounded sample: about as many as the square root of the number of vectors."""
    wanted = min(limit, 1 + math.isqrt(vectors.count()))
    table = sample_rows(vectors.select("vec_id", "embedding"), "vec_id", wanted).orderBy("vec_id").toArrow()
    rows = unit_rows(table["embedding"].combine_chunks(), size)[1]
    near, kept = rows @ rows.T > APART, []
    for k in range(len(rows)):
        if not near[k, kept].any():
            kept.append(k)
    return rows[kept] if kept else np.eye(1, size)


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random rotation, the same for the same seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def pack_codes(turned: np.ndarray) -> list[bytes]:
    """Sign bits of rotated unit vectors, each row followed by its correction factor."""
    factor = np.abs(turned).sum(axis=1) / math.sqrt(turned.shape[1])
    return [a + b for a, b in _row_bytes(np.packbits(turned > 0, axis=1), factor.astype(np.float32)[:, None])]


def pack_queries(turned: np.ndarray) -> list[bytes]:
    """Rotated unit vectors in four bits a coordinate, each row followed by its step."""
    step = np.maximum(np.abs(turned).max(axis=1), 1e-12) / 7
    level = (np.rint(turned / step[:, None]) + 8).astype(np.uint8)
    level = np.pad(level, ((0, 0), (0, level.shape[1] % 2)))
    return [a + b for a, b in _row_bytes(level[:, ::2] << 4 | level[:, 1::2], step.astype(np.float32)[:, None])]


def _row_bytes(*arrays: np.ndarray) -> Iterator[tuple[bytes, ...]]:
    return zip(*([row.tobytes() for row in array] for array in arrays))


def may_reach(codes: list[bytes], queries: list[bytes], size: int, cosine: float = COSINE) -> np.ndarray:
    """For each query and code whether their cosine can reach the threshold by its confidence bound."""
    codes, queries = (np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1) for rows in (codes, queries))
    factor, step = (rows[:, -4:].copy().view(np.float32)[:, 0] for rows in (codes, queries))
    signs = np.unpackbits(codes[:, :-4], axis=1, count=size).astype(np.float32) * 2 - 1
    level = np.stack([queries[:, :-4] >> 4, queries[:, :-4] & 15], axis=2).reshape(len(queries), -1)[:, :size]
    turned = (level.astype(np.float32) - 8) * step[:, None]
    # what the signs leave open in a pair right at the threshold, and the rounding of coordinates
    spread = np.sqrt((1 - cosine ** 2) * np.maximum(1 - factor ** 2, 0) / max(size - 1, 1) + step[:, None] ** 2 / 12)
    return turned @ signs.T / math.sqrt(size) / factor - cosine >= -DEVIATIONS * spread / factor


def encode_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Store every row with a number, ``row``, and usable vectors also with a key of their content, codes and nearest
    cells, the own one first.  Returns the number of coordinates too."""
    sizes = vectors.where("embedding is not null").groupBy(F.size("embedding").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    size = max(1, common["size"]) if common else 1
    centres, turn = choose_centres(vectors, size), rotation(size)
    made = {"key": pa.binary(), "code": pa.binary(), "query": pa.binary(), "cells": pa.list_(pa.int32())}

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, rows = unit_rows(batch.column("embedding"), size)
            turned = rows @ turn.T
            near = np.argsort(-(rows @ centres.T), axis=1, kind="stable")[:, :PROBES]
            keys = [hashlib.blake2b(row.tobytes(), digest_size=16).digest() for row in rows]
            columns = [keys, pack_codes(turned), pack_queries(turned), near.tolist()]
            at = pa.array(np.where(usable, np.cumsum(usable) - 1, 0), mask=~usable)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, kind).take(at) for c, kind in zip(columns, made.values()))],
                names=[*batch.schema.names, *made])

    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), "embedding")
    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    coded = rows.mapInArrow(task, f"{kinds}, key binary, code binary, query binary, cells array<int>")
    return store(coded.withColumn("row", F.monotonically_increasing_id()), "coded-vectors"), size


def deal_blocks(groups: DataFrame) -> DataFrame:
    """The codes of every cell's own vectors and the queries to it, as a grid of blocks of bounded size."""
    visits = groups.select("label", "node", "code", "query", F.posexplode("cells").alias("nth", "cell"))
    parts = visits.groupBy("label", "cell").agg(F.ceil(F.sum((F.col("nth") == 0).cast("long")) / BLOCK).alias("own_parts"),
                                                F.ceil(F.count("*") / BLOCK).alias("ask_parts")).where("own_parts > 0")
    visits = visits.join(parts, ["label", "cell"])

    def side(rows: DataFrame, mine: str, other: str, data: str) -> DataFrame:
        placed = rows.withColumns({mine: F.pmod(F.xxhash64("node"), f"{mine}s").cast("int"),
                                   other: F.explode(F.sequence(F.lit(0), F.col(f"{other}s").cast("int") - 1))})
        return placed.select(*_KEY, "node", F.lit(data == "code").alias("own"), F.col(data).alias("data"))

    return side(visits.where("nth = 0"), "own_part", "ask_part", "code").union(
        side(visits, "ask_part", "own_part", "query"))


def screen_blocks(blocks: DataFrame, size: int) -> DataFrame:
    """The rows of every block that may have a partner in it."""
    def screen(table: pa.Table) -> pa.Table:
        own = table["own"].to_numpy()
        node, data = table["node"].to_numpy(), table["data"].to_pylist()
        mine, asks = np.flatnonzero(own), np.flatnonzero(~own)
        found = np.zeros(len(own), bool)
        if len(mine) and len(asks):
            reach = may_reach([data[k] for k in mine], [data[k] for k in asks], size)
            reach &= node[asks][:, None] != node[mine]
            found[mine], found[asks] = reach.any(axis=0), reach.any(axis=1)
        return table.select([*_KEY, "node", "own"]).filter(pa.array(found))

    schema = "label string, cell int, own_part int, ask_part int, node long, own boolean"
    return blocks.groupBy(*_KEY).applyInArrow(screen, schema)


def link_blocks(rows: DataFrame, size: int, cosine: float = COSINE) -> DataFrame:
    """Compare the rows of every block exactly: ``node``, ``links`` found there, and an ``other`` node of a spanning forest.

    A pair that looks for each other counts in one of its blocks only.
    """
    def link(table: pa.Table) -> pa.Table:
        own, node, copies = (table[name].to_numpy() for name in ("own", "node", "copies"))
        units = unit_rows(table["embedding"].combine_chunks(), size)[1]
        cells = np.array(table["cells"].to_pylist())
        mine, asks = np.flatnonzero(own), np.flatnonzero(~own)
        links, edges = np.zeros(len(own), np.int64), []
        for some in np.array_split(asks, max(1, len(asks) // 256)):
            a, b = np.nonzero(units[some] @ units[mine].T >= cosine)
            a, b = some[a], mine[b]
            here, there = cells[b, 0], cells[a, 0]
            mutual = (cells[b] == there[:, None]).any(axis=1)
            once = np.where(here == there, node[a] < node[b], ~mutual | (here < there))
            a, b = a[once], b[once]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            edges.append(_forest(a, b, len(own)))
        a, b = np.concatenate(edges, axis=1) if edges else np.zeros((2, 0), np.int64)
        some = np.flatnonzero(links)
        return pa.table({"node": np.concatenate([node[some], node[a]]),
                         "links": np.concatenate([links[some], np.zeros(len(a), np.int64)]),
                         "other": np.concatenate([node[some], node[b]])})

    return rows.groupBy(*_KEY).applyInArrow(link, "node long, links long, other long")


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Few pairs that join the same places as all pairs ``a``, ``b``: each place with the lowest it reaches."""
    lowest = np.arange(size)
    while True:
        low = np.minimum(lowest[a], lowest[b])
        before = lowest.copy()
        np.minimum.at(lowest, a, low)
        np.minimum.at(lowest, b, low)
        if np.array_equal(before, lowest):
            break
    some = np.flatnonzero(lowest != np.arange(size))
    return np.stack([some, lowest[some]])


def link_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vec_id``, ``embedding`` and ``label``.

    Rows with equal labels link from a cosine of 0.93 on.  ``n_links`` counts the
    other rows linked directly, ``component_id`` is the smallest id reachable, and
    ``kept`` marks the row that has it.  A row links with nothing if its label is
    null, or its vector is null, zero, holds null or non-finite values or has not
    the usual number of them.  No pair below the threshold links; nearly all from
    it on are found (see ``PROBES`` and ``DEVIATIONS``).
    """
    coded, size = encode_vectors(vectors)
    named = coded.where("key is not null and label is not null")
    groups = store(named.groupBy("label", "key").agg(
        F.min("row").alias("node"), F.count("*").alias("copies"), F.first("code").alias("code"),
        F.first("query").alias("query"), F.first("cells").alias("cells")), "distinct-vectors")
    found = store(screen_blocks(deal_blocks(groups), size), "possible-links")
    wanted = found.select("node").distinct().join(groups.select("node", "copies", "cells"), "node").join(
        coded.select(F.col("row").alias("node"), "embedding"), "node")
    links = store(link_blocks(found.join(wanted, "node"), size), "vector-links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(links.where("node != other"), "node", "other")
    nodes = (groups.select("label", "key", "node", "copies").join(counts, "node", "left").join(parts, "node", "left")
             .select("label", "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("part")))
    rows = coded.select("vec_id", "label", "key", "row").join(nodes, ["label", "key"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("part", "row").alias("part"))
    lowest = rows.groupBy("part").agg(F.min("vec_id").alias("component_id"))
    return rows.join(lowest, "part").select("vec_id", "n_links", "component_id",
                                            F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def link_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return link_vectors(read_table(spark, folder, "embeddings"))
