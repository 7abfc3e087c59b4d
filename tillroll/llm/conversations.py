"""The prefix trie of conversations: which openings they share, and what training on each once would save.

A node is a distinct sequence of first turns.  Every prefix of every
conversation gets a digest, the exclusive-or of its turns' hashes salted with
their places.  A count-min sketch of all digests then screens them: where its
estimate is one, the prefix belongs to a single conversation, so it and the tail
after it become nodes at once.  Only prefixes that may be shared are shuffled and
grouped exactly; a collision in the sketch costs a shuffled row, never a result.

The smallest conversation that starts with a node owns it.  A conversation owns
its nodes from some depth on, because fewer conversations share a longer prefix.
So each one branches off at one place, and everything that a node says about its
subtree is a sum over its conversations' branching places: no step goes down
the trie level by level, and a conversation may be of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.running import stretch_rows, totals_before
from tillroll.llm.texts import store

#: Counters in each of the sketch's two rows at most.  With many more prefixes than this, more rows are shuffled.
COUNTERS = 1 << 25
_BLOCK = 1 << 16
_WORD = r"[^\x20\x09-\x0D]+"


def prefix_digests(turns: DataFrame) -> DataFrame:
    """One row for each prefix: ``conv_id``, ``depth``, digest ``a``, ``b``, that of its parent, and words.

    ``words`` counts those of the last turn, ``before`` those of the turns before
    it.  Turns are ordered by ``turn``, null first, and equal ones by content; a
    null role or text counts as empty.  Rows without ``conv_id`` are left out.
    """
    content = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.lit(1).alias("one"),
        F.xxhash64(F.lit(1), *content).alias("x"), F.xxhash64(F.lit(2), *content).alias("y"),
        F.regexp_count(content[1], F.lit(_WORD)).cast("long").alias("words"))
    order = ["turn", "x", "y"]
    placed = totals_before(stretch_rows(rows, "conv_id", order), "conv_id", order, {"place": ("sum", "one")})
    salted = placed.withColumns({c: F.xxhash64("place", "x", "y", F.lit(c)) for c in ("a", "b")})
    known = totals_before(salted, "conv_id", order, {"parent_a": ("xor", "a"), "parent_b": ("xor", "b"),
                                                     "before": ("sum", "words")})
    return known.select("conv_id", (F.col("place") + 1).alias("depth"),
                        *(F.col(c).bitwiseXOR(F.col(f"parent_{c}")).alias(c) for c in ("a", "b")),
                        "parent_a", "parent_b", "words", "before")


def crowded_counters(prefixes: DataFrame, counters: int = COUNTERS) -> np.ndarray:
    """The sketch, reduced to what the screen asks: which counters of its two rows have counted to two or more.

    Every task counts its own prefixes, up to two; blocks of counters are added
    up across tasks.  The result has one bit for each counter, so its size is bounded.
    """
    width = 1 << min(int(counters).bit_length() - 1, max(16, int(8 * prefixes.count()).bit_length()))
    size = min(_BLOCK, 2 * width)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(2 * width, np.uint8)
        for batch in batches:
            for row in range(2):
                at, n = np.unique(_counter(batch.column(row), row, width), return_counts=True)
                seen[at] = np.minimum(seen[at] + np.minimum(n, 2), 2)
        blocks = seen.reshape(-1, size)
        for k in np.flatnonzero(blocks.any(axis=1)):
            yield pa.RecordBatch.from_arrays([pa.array([int(k)]), pa.array([blocks[k].tobytes()])], names=["block", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, n in zip(*(column.to_pylist() for column in batch.columns)):
                n = np.frombuffer(n, np.uint8)
                total[block] = np.minimum(total[block] + n, 2) if block in total else n
        for block, n in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([np.packbits(n > 1).tobytes()])], names=["block", "n"])

    crowded = np.zeros((2 * width // size, size // 8), np.uint8)
    parts = prefixes.select("a", "b").mapInArrow(count, "block long, n binary").repartition("block")
    for row in parts.mapInArrow(add, "block long, n binary").toLocalIterator():
        crowded[row["block"]] = np.frombuffer(row["n"], np.uint8)
    return crowded.reshape(-1)


def _counter(digests: pa.Array, row: int, width: int) -> np.ndarray:
    return (digests.to_numpy() & (width - 1)) + row * width


def screen_prefixes(prefixes: DataFrame, crowded: np.ndarray) -> DataFrame:
    """Append ``alone``: the sketch proves that this prefix and the one before it belong to a single conversation."""
    width = 4 * len(crowded)
    shared = prefixes.sparkSession.sparkContext.broadcast(crowded)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            alone = batch.column("depth").to_numpy() > 1
            for pair in (("a", "b"), ("parent_a", "parent_b")):
                at = [_counter(batch.column(name), row, width) for row, name in enumerate(pair)]
                # one counter that has not gone beyond one is proof enough
                alone &= np.any([(bits[k >> 3] >> (7 - (k & 7)).astype(np.uint8) & 1) == 0 for k in at], axis=0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(alone)], names=[*batch.schema.names, "alone"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in prefixes.dtypes)
    return prefixes.mapInArrow(task, f"{kinds}, alone boolean")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, counters: int = COUNTERS) -> DataFrame:
    """All nodes of the trie, from the root (depth 0) down, each named by its smallest conversation and depth.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may add a table of ``conv_id`` with those that have no turn, which only the root holds.

    ``n_convs`` counts the conversations that start with the node, ``n_children``
    the nodes right below, and ``n_leaves`` the childless ones in its subtree,
    itself included.  ``saved_tokens`` is what the subtree saves if every node's last
    turn is trained on once: its words times the other conversations, summed.
    ``ends_sha256`` is the digest of the ids, in ascending order, of the
    conversations that end there.  An empty table has no node.
    """
    prefixes = store(prefix_digests(turns), "conversation-prefixes")
    lengths = prefixes.groupBy("conv_id").agg(F.max("depth").alias("length"))
    if conversations is not None:
        lengths = (lengths.union(conversations.select(F.col("conv_id").cast("long"), F.lit(0).cast("long")).dropna())
                   .groupBy("conv_id").agg(F.max("length").alias("length")))
    lengths = store(lengths, "conversation-lengths")
    screened = store(screen_prefixes(prefixes, crowded_counters(prefixes, counters)).join(lengths, "conv_id"),
                     "screened-prefixes")
    ends = F.col("depth") == F.col("length")

    tails = screened.where("alone").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
        F.when(ends, 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.sha2(F.when(ends, F.col("conv_id").cast("string")).otherwise(""), 256).alias("ends_sha256"))

    zero = F.lit(0).cast("long")
    names = ["conv_id", "depth", "a", "b", "words", "before", "length"]
    root = lengths.select("conv_id", zero, zero, zero, zero, zero, "length")
    maybe = screened.where("not alone").select(names).union(root)
    groups = maybe.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.sum(ends.cast("long")).alias("n_ends"))
    # the root is one row, which every conversation looks up
    at_root, below, key = F.col("depth") == 0, F.col("depth") > 0, ["depth", "a", "b"]
    owned = store(maybe.where(below).join(groups.where(below), key).unionByName(
        maybe.where(at_root).join(F.broadcast(groups.where(at_root)), key)).drop("a", "b"), "owned-prefixes")
    foreign = F.col("conv_id") != F.col("owner")

    # where each conversation leaves those with smaller ids, and whether its end is a leaf that it owns
    branches = owned.groupBy("conv_id").agg(
        F.max(F.when(foreign, F.struct("depth", "owner", (F.col("before") + F.col("words")).alias("words")))).alias("left"),
        F.coalesce(F.max(F.when(ends, ~foreign & (F.col("n_convs") == F.col("n_ends")))), F.lit(True)).alias("leaf"))
    left_at = F.coalesce("left.depth", F.lit(-1))
    goes_on = (F.col("length") > F.col("depth")) & (~foreign | (left_at == F.col("depth")))
    parent = F.when(F.col("depth") > 0, F.when(left_at == F.col("depth") - 1, F.col("left.owner")).otherwise(F.col("conv_id")))
    shared = owned.join(branches, "conv_id").groupBy(F.col("owner").alias("conv_id"), "depth").agg(
        F.max(F.when(~foreign, parent)).alias("parent_conv_id"), F.first("n_convs").alias("n_convs"),
        F.sum(goes_on.cast("long")).alias("n_children"), F.sum(F.col("leaf").cast("long")).alias("n_leaves"),
        F.sum(F.when(foreign, F.col("left.words") - F.col("before")).otherwise(0)).alias("saved_tokens"),
        F.max("n_ends").alias("n_ends"), F.min(F.when(ends, F.col("conv_id"))).alias("end"))
    many = digest_ids(owned.where(ends & (F.col("n_ends") > 1)).select(F.col("owner"), "depth", "conv_id"))
    one = F.sha2(F.coalesce(F.col("end").cast("string"), F.lit("")), 256)
    shared = (shared.join(many.withColumnRenamed("owner", "conv_id"), ["conv_id", "depth"], "left")
              .select(*tails.columns[:-1], F.coalesce("ids_sha256", one).alias("ends_sha256")))
    return shared.union(tails)


def digest_ids(rows: DataFrame) -> DataFrame:
    """``ids_sha256`` for each ``owner`` and ``depth``: SHA-256 of its ids, ascending and comma-joined.

    Ids are first joined in short runs, all tasks taking part; the runs of a
    group then pass through one digest as a stream, so none is ever held whole.
    """
    runs = rows.groupBy("owner", "depth", F.shiftright("conv_id", 12).alias("run")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for owner, depth, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if (owner, depth) != node:
                    if digest:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (owner, depth), hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            if done:
                yield _digests(done)
        if digest:
            yield _digests([(*node, digest.hexdigest())])

    dealt = runs.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "run").select("owner", "depth", "ids")
    return dealt.mapInArrow(task, "owner long, depth long, ids_sha256 string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["owner", "depth", "ids_sha256"])
