"""A Merkle manifest of a dataset: one root digest that vouches for every document.

Documents are leaves, in ascending order of id within their group (a language,
say); groups are in order of their names, null first.  Every eight neighbours
become one node until a group's subroot remains, and the subroots become one root
in the same way.

A leaf's coordinate is the rank of its id, read off bitmaps instead of a sort:
each group has a bitmap of its ids, kept as those 64-bit words that are not zero
and merged across tasks by bitwise or, with a directory of how many ids come
before each word.  From there on every level is one aggregation that puts
digests into the eight slots of their parent, which Spark combines before it
shuffles.

A proof lists the siblings on the way to the root.  ``verify_documents`` folds a
document's present content with them and compares the outcome with the root, so
a copy of the dataset can be checked without the original texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.running import stretch_rows, totals_before
from tillroll.llm.texts import store

#: Nodes that share a parent.
ARITY = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: The number of an id's 64-bit word without this many last bits names the run of words it is counted in.
_RUN_BITS = 10
_NO_SIBLINGS = "array<struct<before:string,after:string>>"


@dataclass
class Manifest:
    """``leaves``: the place of every id in its group's tree; ``groups``: subroots with the siblings above them."""

    leaves: DataFrame
    levels: list[DataFrame]
    groups: DataFrame
    root: str | None
    columns: Sequence[str]
    group: str


def read_leaves(docs: DataFrame, columns: Sequence[str] = COLUMNS, group: str = "lang") -> DataFrame:
    """``doc_id``, ``tree`` (the group as text that is never null and sorts first for null) and ``digest``.

    The digest is SHA-256 over the columns, each as its length in bytes, a
    colon and its value, or ``-`` for null.
    """
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"),
                       F.sha2(F.concat(*map(part, columns)), 256).alias("digest"))


def rank_ids(leaves: DataFrame) -> DataFrame:
    """Append ``place``, how many ids of the same ``tree`` are smaller, and ``size``, how many it has."""
    word, run = F.shiftright("doc_id", 6), F.shiftright("word", _RUN_BITS)
    bitmaps = store(leaves.groupBy("tree", word.alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(doc_id & 63 as int))")).alias("bits")), "id-bitmaps")
    runs = bitmaps.groupBy("tree", run.alias("run")).agg(F.sum(F.bit_count("bits")).alias("ids"))
    before = totals_before(stretch_rows(runs, "tree", ["run"]), "tree", ["run"], {"base": ("sum", "ids")})
    sizes = runs.groupBy("tree").agg(F.sum("ids").alias("size"))
    earlier = Window.partitionBy("tree", "run").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    directory = (bitmaps.withColumn("run", run)
                 .withColumn("before", F.coalesce(F.sum(F.bit_count("bits")).over(earlier), F.lit(0)))
                 .join(before.select("tree", "run", "base"), ["tree", "run"]).join(sizes, "tree")
                 .select("tree", "word", "bits", "size", (F.col("base") + F.col("before")).alias("first")))
    lower = F.expr("bits & ~shiftleft(-1L, cast(doc_id & 63 as int))")
    return (leaves.withColumn("word", word).join(directory, ["tree", "word"])
            .withColumn("place", F.col("first") + F.bit_count(lower)).drop("word", "bits", "first"))


def grow_trees(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Reduce every tree's nodes (``tree``, ``size``, ``place``, ``digest``) to one.

    Returns the levels above, whose rows hold the digests below them, and what
    remains of each tree.
    """
    levels, tops = [], nodes.where("size = 1").select("tree", "digest")
    left = nodes.agg(F.max("size")).first()[0] or 0
    while left > 1:
        slots = [F.min(F.when(F.col("place") % ARITY == k, F.col("digest"))) for k in range(ARITY)]
        level = nodes.where("size > 1").groupBy(
            "tree", F.ceil(F.col("size") / ARITY).alias("size"), F.floor(F.col("place") / ARITY).alias("place")).agg(
            F.array_compact(F.array(*slots)).alias("digests"))
        levels.append(store(level, "merkle-level"))
        nodes = levels[-1].select("tree", "size", "place", F.sha2(F.array_join("digests", ""), 256).alias("digest"))
        tops = tops.union(nodes.where("size = 1").select("tree", "digest"))
        left = -(-left // ARITY)
    return levels, tops


def add_siblings(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Append ``siblings`` to rows with ``tree``, ``size`` and ``place``: the digests before and after, level by level.

    ``tops`` has for each tree the ``siblings`` that lie above it.
    """
    single = nodes.where("size = 1").join(tops.select("tree", "siblings"), "tree")
    if not levels:
        return single
    above = add_siblings(levels[0], levels[1:], tops).select(
        "tree", F.col("place").alias("parent"), F.col("digests").alias("family"), F.col("siblings").alias("upper"))
    slot = (F.col("place") % ARITY).cast("int")
    own = F.struct(F.array_join(F.slice("family", F.lit(1), slot), "").alias("before"),
                   F.array_join(F.slice("family", slot + 2, F.lit(ARITY)), "").alias("after"))
    many = (nodes.where("size > 1").withColumn("parent", F.floor(F.col("place") / ARITY)).join(above, ["tree", "parent"])
            .withColumn("siblings", F.concat(F.array(own), "upper")))
    return single.unionByName(many.select(single.columns))


def build_manifest(docs: DataFrame, columns: Sequence[str] = COLUMNS, group: str = "lang") -> Manifest:
    """The manifest of ``docs``.

    Rows that repeat an id within a group share one leaf, the smallest of their
    digests.  Rows with a null id have none.  An empty table has no root.
    """
    found = read_leaves(docs, columns, group).where("doc_id is not null")
    leaves = store(found.groupBy("tree", "doc_id").agg(F.min("digest").alias("digest")), "merkle-leaves")
    leaves = store(rank_ids(leaves), "merkle-places")
    levels, subroots = grow_trees(leaves)
    listed = stretch_rows(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest",
                                          F.lit(1).alias("one")), "tree", ["name"])
    placed = (totals_before(listed, "tree", ["name"], {"place": ("sum", "one")})
              .withColumn("size", F.lit(listed.count()).cast("long")))
    upper, root = grow_trees(placed)
    top = root.withColumn("siblings", F.array().cast(_NO_SIBLINGS))
    groups = store(add_siblings(placed, upper, top).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"),
                                                           "siblings"), "merkle-groups")
    found = root.first()
    return Manifest(leaves, levels, groups, found and found["digest"], columns, group)


def verify_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Check every row of ``docs`` against the manifest, by its content and the recorded siblings.

    Returns ``doc_id``; ``leaf``, ``subroot`` and ``root`` as recorded;
    ``proof_sha256``, the digest of all siblings in order; ``folded_root``, what
    the present content leads to; and ``verified``.  A row that the manifest does
    not list under its id and group has nulls there and isn't verified.
    """
    present = read_leaves(docs, manifest.columns, manifest.group).withColumnRenamed("digest", "present")
    known = manifest.leaves.withColumnRenamed("digest", "leaf")
    proven = add_siblings(present.join(known, ["tree", "doc_id"]), manifest.levels, manifest.groups)
    proven = proven.join(manifest.groups.select("tree", "subroot"), "tree")
    folded = F.aggregate("siblings", F.col("present"), lambda h, s: F.sha2(F.concat(s.before, h, s.after), 256))
    proof = F.sha2(F.array_join(F.transform("siblings", lambda s: F.concat(s.before, s.after)), ""), 256)
    root = F.lit(manifest.root).cast("string")
    rows = proven.select("doc_id", "leaf", "subroot", root.alias("root"), proof.alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
    missing = present.join(known, ["tree", "doc_id"], "left_anti")
    nothing = F.lit(None).cast("string")
    return rows.union(missing.select("doc_id", nothing, nothing, root, nothing, nothing, F.lit(False)))
