"""Near-duplicate groups by an exact set-similarity join.

Two texts are near duplicates if their sets of five-word shingles have a
Jaccard similarity of 0.75 or more.  The join partitions the universe of
shingles: every shingle falls into one of the segments of its size band, by its
hash.  Sets that are alike differ in fewer shingles than there are segments, so
at least one segment holds exactly the same shingles in both (pigeonhole), and
only texts that share such a segment are compared.

* A set emits its non-empty segments in order until it has one more than any
  partner can spoil.  The set that needs the shorter run is then sure to meet
  the other one in it.
* Where a band's sets are so small that one segment with its one-deletion
  neighbourhood costs less than several exact segments, that is emitted instead.
* A candidate is verified exactly on the full sets.

Only links between groups matter.  First each text is compared with the one text
that it meets most often, which joins most copies.  The texts that share segments
with the same first text are then compared block by block inside the tasks, by
parity bits of their sets; only pairs of different groups that these cannot rule
out leave a task and are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.texts import free_model, map_text, mix, read_table, sample_rows, store, window_hashes, word_hashes
from tillroll.operators.components import connected_components
from tillroll.session import cut_lineage

WIDTH = 5
#: Similarity from which texts are linked: 75 of 100 shingles of the union.
SHARED, UNION = 75, 100
#: Size bands: 1 to 5 shingles, 6 to 11, 12 to 23 and so on.
BANDS = np.array([1, *(6 << k for k in range(40))])
#: Texts whose frequent shingles are left out of segments where enough others remain, and how many must share one.
SAMPLE, FREQUENT = 20_000, 8
#: Ids and groups up to this number are broadcast when they are looked up; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: Texts of one side of a block at most, about, and rows that a task holds at once besides.
BLOCK, CHUNK = 4096, 8192

_TAGS = mix(np.arange(1, 300, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of five words; a shorter text is one run, none for null."""
    return np.unique(window_hashes(word_hashes((text or "").encode("utf-8", "surrogatepass").lower()), WIDTH))


def fingerprint(shingles: np.ndarray) -> int:
    """One 64-bit number for a set of shingles; 0 for the empty set."""
    if not len(shingles):
        return 0
    return int(mix(np.array([mix(shingles + _TAGS[0]).sum() + np.uint64(len(shingles))]))[0].astype(np.int64))


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """One bit for each bucket of shingles: whether it holds an odd number.

    Two sets differ in at least as many shingles as these bits, which rules
    out most candidates without their sets.  Long bit rows fold onto short ones.
    """
    size = max(64, 1 << int(len(shingles)).bit_length())
    return (np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1).astype(np.uint8)


def spoiled(size: int, other: int) -> int:
    """Shingles in which two linked sets of these sizes can differ at most."""
    return (size + other) * (UNION - SHARED) // (UNION + SHARED)


def signatures(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Hashes of which two linked, different sets share at least one.

    Sets meet in the band of the larger one, so a set near its band's end also
    emits for the next band.  ``frequent`` changes the cost, never the result.
    """
    size, found = len(shingles), []
    band = int(np.searchsorted(BANDS, size, side="right")) - 1
    common = np.isin(shingles, frequent, assume_unique=True)
    rare = shingles[~common]
    for at in (band, band + 1) if size * UNION // SHARED >= BANDS[band + 1] else (band,):
        top = int(BANDS[at + 1]) - 1
        need = spoiled(size, min(size * UNION // SHARED, top)) + 1
        if _by_deletion(top):
            found.append(_one_deletion(shingles) + _TAGS[4 * at])
            continue
        emit = _segments(rare, at, top)
        found.append(emit[:need] + _TAGS[4 * at + 1])
        if len(emit) < need:  # then segments of one shingle each, frequent ones last
            single = np.concatenate([np.sort(mix(part + _TAGS[5])) for part in (rare, shingles[common])])
            found.append(single[:need] + _TAGS[4 * at + 2])
    return mix(np.concatenate(found))


def _by_deletion(top: int) -> bool:
    """Whether one segment with its one-deletion neighbourhood is the cheaper allocation for a band.

    It can make up for one spoiled shingle and emits one hash for each shingle.
    Exact segments are fewer, but the fewer shingles one holds, the more
    unrelated texts meet in it.
    """
    segments = spoiled(top, top) + 1
    return segments == 2 and 1 + top < segments * (1 + 16 * (segments / top) ** 2)


def _one_deletion(shingles: np.ndarray) -> np.ndarray:
    """The whole set, and the set without each one of its shingles where that can still be linked to it.

    A set of three or fewer is linked to none of its parts.  Without this limit all
    sets of one shingle would meet in the empty set.
    """
    scrambled = mix(shingles + _TAGS[1])
    parts = scrambled if UNION * (len(shingles) - 1) >= SHARED * len(shingles) else scrambled[:0]
    return np.append(scrambled.sum() - parts, scrambled.sum())


def _segments(shingles: np.ndarray, band: int, top: int) -> np.ndarray:
    """One hash for each non-empty segment of a band's partition of the universe, in order."""
    if not len(shingles):
        return shingles
    count = np.uint64(max(4, round(0.35 * top)))
    scrambled = mix(shingles + _TAGS[2])
    segment = (scrambled >> np.uint64(32)) * count >> np.uint64(32)
    order = np.argsort(segment, kind="stable")
    segment = segment[order]
    first = np.flatnonzero(np.diff(segment, prepend=~segment[:1]))
    return mix(np.add.reduceat(mix(scrambled[order] + _TAGS[3]), first) + segment[first])


def frequent_shingles(docs: DataFrame, sample: int = SAMPLE, least: int = FREQUENT) -> np.ndarray:
    """Shingles that ``least`` or more of about ``sample`` texts share.  Only the cost depends on them."""
    count = docs.count()
    rows = sample_rows(docs.select("text"), "text", sample)
    made = map_text(rows.distinct() if count <= sample else rows, [("shingles", "array<long>")],
                    lambda: lambda texts: [[shingle_set(t).astype(np.int64) for t in texts]])
    often = made.select(F.explode("shingles").alias("s")).groupBy("s").count().where(F.col("count") >= least)
    return np.sort(np.array([row["s"] for row in often.select("s").collect()], np.int64).astype(np.uint64))


def shared_segments(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Signatures that different sets share: ``sig``, ``fp``, and the set's ``rank`` and first ``pivot`` there.

    A task emits the signatures of equal sets once, so that copies never pile up.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_model()
        seen: set[int] = {0}
        for batch in batches:
            keys, values = [], []

            def flush():
                sizes = list(map(len, values))
                return pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(values).astype(np.int64)), pa.array(np.repeat(np.array(keys), sizes))],
                    names=["sig", "fp"])

            for text in batch.column(0):
                shingles = shingle_set(text.as_py())
                key = fingerprint(shingles)
                if key not in seen:
                    if len(seen) > 1_000_000:
                        seen = {0}
                    seen.add(key)
                    keys.append(key)
                    values.append(signatures(shingles, frequent))
                    if len(keys) >= 1000:
                        yield flush()
                        keys.clear(), values.clear()
            if keys:
                yield flush()

    group = Window.partitionBy("sig").orderBy("fp")
    rows = docs.select(F.col("text").cast("string")).mapInArrow(task, "sig long, fp long").select(
        "sig", "fp", F.dense_rank().over(group).alias("rank"), F.first("fp").over(group).alias("pivot"),
        F.lead("fp").over(group).alias("next"))
    # the last of equal rows stays, unless its set is alone
    return rows.where((F.col("next").isNull() & (F.col("rank") > 1)) | (F.col("next") != F.col("fp"))).drop("next")


def _compare(pairs: DataFrame, sides: DataFrame, value: str, accept) -> DataFrame:
    """Pairs ``a``, ``b`` whose two values, looked up by ``fp``, are accepted."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_model()
        for batch in batches:
            keep = [accept(x.as_buffer(), y.as_buffer()) for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sides.select(F.col("fp").alias("a"), F.col(value).alias("x"))
    two = sides.select(F.col("fp").alias("b"), F.col(value).alias("y"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y").mapInArrow(task, "a long, b long")


def _may_link(x, y) -> bool:
    """Whether parity bits and sizes leave a chance; the first 8 bytes hold the size."""
    n, m = (int(np.frombuffer(side, np.int64, 1)[0]) for side in (x, y))
    if UNION * min(n, m) < SHARED * max(n, m):
        return False
    bits = sorted((np.unpackbits(np.frombuffer(side, np.uint8, offset=8)) for side in (x, y)), key=len)
    return int((bits[0] ^ np.bitwise_xor.reduce(bits[1].reshape(-1, len(bits[0])), axis=0)).sum()) <= spoiled(n, m)


def _are_linked(x, y) -> bool:
    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return UNION * both >= SHARED * (len(x) + len(y) - both)


def verify_links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The candidate pairs that are near duplicates, by their whole sets.

    ``pairs`` is read twice, so it should be a stored table.  ``nodes`` gives for
    each ``fp`` one document; only texts of candidates are read again.
    """
    wanted = pairs.select(F.col("a").alias("fp")).union(pairs.select("b")).distinct()
    ids = cut_lineage(nodes.join(wanted, "fp").select(F.col("doc_id").alias("id")).distinct())
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")

    def run(texts):
        sets = list(map(shingle_set, texts))
        return [list(map(fingerprint, sets)), [s.tobytes() for s in sets]]

    sets = map_text(texts, [("fp", "long"), ("shingles", "binary")], lambda: run)
    return cut_lineage(_compare(pairs, sets, "shingles", _are_linked).distinct())


def _fold(bits: np.ndarray, size: int) -> np.ndarray:
    """Rows of packed parity bits, folded onto rows of ``size`` bytes."""
    return np.bitwise_xor.reduce(bits.reshape(len(bits), -1, size), axis=1).view(np.uint64)


def close_pairs(key: np.ndarray, part: np.ndarray, group: np.ndarray, bits: list[bytes]
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows with equal keys and different groups that may be linked, and by how many shingles they differ at least.

    Equal keys are neighbours.  Under one key, rows of two parts are compared across them only.
    """
    sizes = np.array([int.from_bytes(b[:8], "little") for b in bits])
    widths = np.array([len(b) - 8 for b in bits])
    folded = {}
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        whole = np.frombuffer(b"".join(bits[k][8:] for k in rows), np.uint8).reshape(len(rows), width)
        for size in np.unique(widths[widths <= width]):
            table, place = folded.setdefault(int(size), ([], np.full(len(bits), -1)))
            place[rows] = sum(map(len, table)) + np.arange(len(rows))
            table.append(_fold(whole, int(size)))
    folded = {size: (np.concatenate(table), place) for size, (table, place) in folded.items()}
    first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
    split = np.repeat(np.maximum.reduceat(part, first) != np.minimum.reduceat(part, first), np.diff(first, append=len(key)))
    found, a, lag = [], np.arange(len(key)), 0
    while len(a):
        lag += 1
        a = a[a + lag < len(key)]
        a = a[key[a] == key[a + lag]]
        b = a + lag
        small, large = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
        fits = (group[a] != group[b]) & (UNION * small >= SHARED * large) & ~(split[a] & (part[a] == part[b]))
        for size, (table, place) in folded.items():
            some = np.flatnonzero(fits & (np.minimum(widths[a], widths[b]) == size))
            if len(some):
                x, y = a[some], b[some]
                apart = np.bitwise_count(table[place[x]] ^ table[place[y]]).sum(axis=1, dtype=np.int64)
                near = apart <= (sizes[x] + sizes[y]) * (UNION - SHARED) // (UNION + SHARED)
                found.append((x[near], y[near], apart[near]))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def candidate_pairs(members: DataFrame, nodes: DataFrame, closest: bool) -> DataFrame:
    """Pairs ``a``, ``b`` of different groups that meet at a pivot and may be linked by size and parity bits.

    ``members`` has ``pivot``, ``fp`` and ``group``.  With ``closest``, every text
    proposes only the most similar partner that it meets at a pivot.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_model()
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= CHUNK:
                table = pa.Table.from_batches(held).combine_chunks()
                key = table["key"].to_numpy()
                end = int(np.searchsorted(key, key[-1]))  # the last key may go on in the next batch
                if end:
                    yield pairs(table.slice(0, end))
                held, rows = table.slice(end).to_batches(), table.num_rows - end
        if rows:
            yield pairs(pa.Table.from_batches(held))

    def pairs(table: pa.Table) -> pa.RecordBatch:
        key, part, fp, group = (table[name].to_numpy() for name in ("key", "part", "fp", "group"))
        a, b, apart = close_pairs(key, part, group, table["bits"].to_pylist())
        if closest:
            a, b = np.concatenate([a, b]), np.concatenate([b, a])
            order = np.lexsort((np.concatenate([apart, apart]), a))
            first = order[np.flatnonzero(np.diff(a[order], prepend=-1))]
            a, b = a[first], b[first]
        ends = np.sort(np.stack([fp[a], fp[b]]), axis=0)
        return pa.RecordBatch.from_arrays(list(map(pa.array, ends)), names=["a", "b"])

    open_ = members.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"), F.min("group").alias("low"),
                                         F.max("group").alias("high")).where("low != high").drop("low", "high")
    part, other = F.pmod("fp", "parts").cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (members.join(open_, "pivot").withColumn("part", part).withColumn("other", other)
             .withColumn("key", F.xxhash64("pivot", F.least("part", "other"), F.greatest("part", "other")))
             .join(nodes.select("fp", "bits"), "fp"))
    rows = dealt.select("key", "part", "fp", "group", "bits").repartition("key").sortWithinPartitions("key")
    return rows.mapInArrow(task, "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    Documents reachable from each other over links, copies included, share the
    smallest of their ids.  A null or wordless text has no shingle and keeps its
    own id.  Repeated rows and ids stay as they are.
    """
    def describe(texts):
        sets = list(map(shingle_set, texts))
        bits = [np.int64(len(s)).tobytes() + np.packbits(parity_bits(s)).tobytes() for s in sets]
        return [list(map(len, sets)), list(map(fingerprint, sets)), bits]

    fields = [("n_shingles", "long"), ("fp", "long"), ("bits", "binary")]
    known = store(map_text(docs.select("doc_id", "text"), fields, lambda: describe), "shingle-counts")
    shared = store(shared_segments(docs, frequent_shingles(docs)), "shared-segments")
    nodes = store(known.join(shared.select("fp").distinct(), "fp").groupBy("fp")
                  .agg(F.min("doc_id").alias("doc_id"), F.min("bits").alias("bits")), "shingle-nodes")

    # each set against the pivot it meets most often: that links most copies of a text to one of them
    met = store(shared.where("rank > 1").groupBy("fp", "pivot").count(), "met-pivots")
    best = met.groupBy("fp").agg(F.max_by("pivot", F.struct("count", "pivot")).alias("b"))
    likely = cut_lineage(_compare(best.select(F.col("fp").alias("a"), "b"), nodes, "bits", _may_link))
    groups = connected_components(verify_links(likely, nodes, docs))
    # then all texts that meet at a pivot: joining the closest ones leaves few groups in which all the rest can link
    members = met.select("pivot", "fp").union(met.select("pivot", F.col("pivot").alias("fp")).distinct())
    near = F.broadcast if nodes.count() <= BROADCAST_IDS else lambda df: df
    joined = True
    for closest in (True, True, False):
        if closest and not joined:  # the same candidates would come again
            continue
        marked = cut_lineage(members.join(near(groups.withColumnRenamed("node", "fp")), "fp", "left").select(
            "pivot", "fp", F.coalesce("component", "fp").alias("group")))
        pairs = cut_lineage(candidate_pairs(marked, nodes, closest))
        if pairs.isEmpty():  # no text has a partner left outside its group
            break
        new = verify_links(pairs, nodes, docs)
        joined = not new.isEmpty()
        if joined:
            # groups stand for the links found before
            groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(new))
    return _number_groups(known, groups)


def _number_groups(known: DataFrame, groups: DataFrame) -> DataFrame:
    """Name each group by its smallest document id."""
    rows = known.drop("bits").join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "fp")).alias("group"))
    names = (rows.groupBy("group").agg(F.min("doc_id").alias("lowest"), F.count("*").alias("n"))
             .where("n > 1 and group is not null").drop("n"))
    return rows.join(names, "group", "left").select("doc_id", "n_shingles",
                                                    F.coalesce("lowest", "doc_id").alias("component_id"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def keep_representatives(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, that with the smallest id, with its own columns.

    Rows are told apart by a stored number, so repeated ids and null ids are no
    exception: of equal ids the first row stays, and a null id only where its
    group has no other.  Documents without words are in no group and all stay.
    """
    place = F.struct(F.col("doc_id").isNull(), "doc_id", F.monotonically_increasing_id())
    numbered = store(docs.withColumn("__place", place), "numbered-documents")
    found = near_duplicates(numbered.select(F.col("__place").alias("doc_id"), "text"))
    chosen = found.where("doc_id = component_id").select(F.col("doc_id").alias("__place"))
    return numbered.join(chosen, "__place", "left_semi").select(docs.columns)
