"""Balanced label propagation: shards of even size that cut few links.

Documents start in shards dealt out by a hash.  In each round every document
looks at the shards of its linked documents and asks to move to the most
frequent one; a shard admits as many as its quota leaves room for, largest
gains first.  A last step evens the sizes exactly and moves unlinked documents
before linked ones.  All of it is joins and aggregates; nothing passes through
the driver but one row for each shard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.texts import read_table
from tillroll.session import cut_lineage

SHARDS = 24
ROUNDS = 4
#: Rows in which numbers are given out at a time: one task sorts about a shard's share of one bucket.
BUCKETS = 1024


def number_rows(rows: DataFrame, group: str, order: list[str], start: dict[str, Column] | None = None) -> DataFrame:
    """Append ``slot``, gapless from 0 within each ``group``, in the order of the columns ``order``.

    The first of them must be an integer from 0 to ``BUCKETS`` - 1: each
    bucket is numbered by itself and then shifted by the sizes of those before.
    """
    bucket = order[0]
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(group, bucket).count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    within = F.row_number().over(Window.partitionBy(group, bucket).orderBy(*order[1:]))
    return (rows.withColumn("within", within).join(F.broadcast(sizes.drop("count")), [group, bucket])
            .withColumn("slot", (F.col("within") - 1 + F.col("before")).cast("int")).drop("within", "before"))


def propagate_shards(nodes: DataFrame, links: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Assign every node (unique, non-null ``node``) to a shard; row counts differ by one at most.

    ``links`` (``node``, ``hub``) ties nodes to the hubs they share, such as
    a text, a host or a topic; nodes of one hub are neighbours.  A hub with a
    third of all nodes is only ever seen as its counts by shard, never as pairs.
    Returns ``node``, ``shard`` and ``slot``, gapless from 0 within the shard.
    """
    total = nodes.count()
    quota = -(-total // shards)
    spread = F.pmod(F.xxhash64("node", F.lit("spread")), F.lit(BUCKETS)).cast("int")
    placed = nodes.select("node", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"))
    linked = links.select("node", "hub").dropna().distinct()
    for turn in range(rounds if total else 0):
        # votes of a hub: its shard with most nodes; equal counts fall to another shard in each round
        seats = linked.join(placed, "node").groupBy("hub", "shard").count()
        tie = F.xxhash64("hub", "shard", F.lit(turn))
        votes = seats.groupBy("hub").agg(F.max_by("shard", F.struct("count", tie)).alias("to"),
                                         F.max("count").alias("gain"), F.sum("count").alias("members"))
        wish = (linked.join(votes.where("members > 1"), "hub").groupBy("node")
                .agg(F.max_by("to", F.struct("gain", "to")).alias("to"), F.max("gain").alias("gain")))
        asked = placed.join(wish, "node", "left").withColumn("moves", F.coalesce(F.col("to") != F.col("shard"), F.lit(False)))
        # those who stay keep their seats; movers fill what the quota leaves, by gain
        staying = asked.groupBy("shard").agg(F.sum(F.when(~F.col("moves") & F.col("to").isNotNull(), 1).otherwise(0)).alias("held"))
        # 24 buckets for each power of two of the gain, so that one hub's many movers are numbered in parallel
        rank = (F.greatest(F.lit(0), 41 - F.floor(F.log2(F.col("gain")))) * 24
                + F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(24))).cast("int")
        movers = number_rows(asked.where("moves").select("node", "to", rank.alias("rank")), "to", ["rank", "node"])
        room = F.lit(quota) - F.coalesce(F.col("held"), F.lit(0))
        admitted = (movers.join(F.broadcast(staying.withColumnRenamed("shard", "to")), "to", "left")
                    .where(F.col("slot") < room).select("node", F.col("to").alias("new")))
        placed = cut_lineage(placed.join(admitted, "node", "left")
                             .select("node", F.coalesce("new", "shard").alias("shard")))
    return _even_out(placed, linked, total, shards, spread)


def _even_out(placed: DataFrame, linked: DataFrame, total: int, shards: int, spread: Column) -> DataFrame:
    """Move the rows above each shard's exact share to shards below theirs, unlinked rows first."""
    share = F.when(F.col("shard") < total % shards, total // shards + 1).otherwise(total // shards)
    groups = linked.groupBy("hub").count().where("count > 1")
    tied = linked.join(groups, "hub").select("node").distinct().withColumn("tied", F.lit(1))
    half = F.floor(spread / 2).cast("int")
    rows = placed.join(tied, "node", "left").select(
        "node", "shard", F.when(F.col("tied").isNull(), half + BUCKETS // 2).otherwise(half).alias("rank"))
    seated = cut_lineage(number_rows(rows, "shard", ["rank", "node"]).withColumn("share", share))
    over = number_rows(seated.where("slot >= share").select("node", F.lit(0).alias("all"), spread.alias("rank")),
                       "all", ["rank", "node"]).select("node", F.col("slot").alias("number"))
    # one row for each shard: its free slots, and how many free slots come before them
    held = {row["shard"]: row["count"] for row in seated.where("slot < share").groupBy("shard").count().collect()}
    free, before = [], 0
    for shard in range(shards):
        size = total // shards + (shard < total % shards)
        gap = size - held.get(shard, 0)
        if gap:
            free.append((F.col("number") < before + gap, shard, held.get(shard, 0) - before))
        before += gap
    kept = seated.where("slot < share").select("node", "shard", "slot")
    if not free:
        return kept

    def pick(values: list) -> Column:
        return reduce(lambda rest, one: F.when(one[0], F.lit(one[1])).otherwise(rest), reversed(values), F.lit(None))

    moved = over.select("node", pick([(test, shard) for test, shard, _ in free]).cast("int").alias("shard"),
                        (F.col("number") + pick([(test, shift) for test, _, shift in free])).cast("int").alias("slot"))
    return kept.unionByName(moved)


def shard_documents(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """Deal all documents out to shards of even row counts, equal texts together where they fit.

    ``size`` is the text's UTF-8 bytes plus 8 for its length.  Repeated ids
    are separate rows.  Null texts count as empty and are linked with nothing.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.md5(data)).alias("hub"))
    docs = cut_lineage(docs.withColumn("node", F.monotonically_increasing_id()))
    dealt = propagate_shards(docs, docs, shards)
    return docs.join(dealt, "node").select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                           F.lit(None).cast("int").alias("grown_shard"))
