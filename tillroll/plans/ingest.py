"""Ingest jobs: reading the sources, landing them, and merging them in.

Besides full replaces, two tables are maintained by merges (the current
store records and the order fact keyed by source order number), and the
order load can run in restartable batches.
"""

from __future__ import annotations

import math
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.operators.cleaning import drop_columns, flag_and_null_invalid_cards
from tillroll.plans import loads
from tillroll.session import cut_lineage, job_dir, warehouse_dir
from tillroll.sources.database import register_landed_tables, snapshot_database
from tillroll.sources.documents import align_by_header
from tillroll.sources.service import (STORE_FIELDS, all_successful_bodies, fetch_records, latest_successes,
                                      pending_keys)
from tillroll.sources.sinks import claim_table, mark_table, merge_latest, read_table, replace_table

# Name of the catalog database that exposes landed source-database extracts.
SOURCE_DATABASE = "retail_source"
SOURCE_DATABASE_TABLES = (tables.USERS, tables.ORDERS)
ORDER_DEDUP_COLUMNS = ["index", "date_uuid", "user_uuid", "card_number", "store_code", "product_code",
                       "product_quantity"]


def _path(base: str, name: str) -> str:
    return posixpath.join(base.rstrip("/"), name)


# --- documents and the store service ---------------------------------------

def read_card_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tables on all card-document pages, aligned by header names."""
    return align_by_header(tables.read_source(spark, source_dir, tables.CARD_PAGES))


def fetch_and_land(spark: SparkSession, keys: DataFrame, url_template: str, replies_path: str,
                   headers: dict[str, str] | None = None, transport=None, partitions: int = 8,
                   block_size: int = 10_000, **fetch_options) -> DataFrame:
    """Call the store service for every key that has not yet succeeded and land the replies.

    Replies already landed at ``replies_path`` are kept; keys with a
    status-200 reply there are never called again.  Replies land in blocks of
    about ``block_size`` keys, so a fetch that is stopped and run again repeats
    the calls of one block at most.  Returns all landed replies.
    """
    landed = read_table(spark, replies_path)
    todo = keys
    if landed is not None:
        done = landed.where(F.col("status") == 200).select("store_number").distinct()
        todo = keys.join(done, keys[keys.columns[0]] == done["store_number"], "left_anti")
    options = dict(fetch_options)
    if transport is not None:
        options["transport"] = transport
    claim_table(spark, replies_path)
    todo = cut_lineage(todo)  # what is still to be called must not change as replies land
    key = keys.columns[0]
    blocks = max(1, math.ceil(todo.count() / block_size))
    for block in range(blocks):
        part = todo.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == block)
        replies = fetch_records(part, url_template, headers, partitions=partitions, key_col=key, **options)
        replies.write.mode("append").parquet(replies_path)
    mark_table(spark, replies_path)
    return spark.read.parquet(replies_path)


def fetch_store_details(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Parse the landed store-service replies: one row per store from its latest success.

    Store numbers that never succeeded are written beside it as the failure
    output (``store_fetch_failures``) with their latest status.
    """
    replies = tables.read_source(spark, source_dir, tables.STORE_REPLIES)
    target = warehouse_dir(spark, warehouse)
    replace_table(pending_keys(replies), _path(target, "store_fetch_failures"))
    return latest_successes(replies)


def resume_store_fetch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store numbers that still need a successful call, with attempts and the latest status."""
    return pending_keys(tables.read_source(spark, source_dir, tables.STORE_REPLIES))


def snapshot_source_database(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Discover the tables of the source database and land each one unchanged.

    The source database's extracts (user accounts and orders) are exposed as
    tables of a catalog database; every table found there is read whole and
    written under ``source_snapshot``.
    """
    source = register_landed_tables(spark, SOURCE_DATABASE,
                                    {t: tables.table_path(source_dir, t) for t in SOURCE_DATABASE_TABLES})
    return snapshot_database(spark, source, _path(warehouse_dir(spark, warehouse), "source_snapshot"))


# --- merges ----------------------------------------------------------------------

def _time_batches(df: DataFrame, col: str, batches: int) -> list[tuple]:
    """Split ``df`` into ``batches`` consecutive ranges of ``col`` (bounds from one aggregate)."""
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return []
    if batches <= 1 or lo == hi:
        return [(None, None)]
    step = (hi - lo) / batches
    cuts = [lo + step * i for i in range(1, batches)]
    return list(zip([None, *cuts], [*cuts, None]))


def _in_range(col: str, lo, hi):
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(col) < F.lit(hi))
    return cond


def merge_store_replies(replies: DataFrame, target: str, batches: int = 1) -> DataFrame:
    """Merge successful replies into the current store table at ``target``, newest per code winning."""
    parsed = all_successful_bodies(replies).where(F.col("store_code").isNotNull())
    columns = ["store_code", "store_number", "fetched_at", *[f for f in STORE_FIELDS if f != "store_code"]]
    parsed = parsed.select(*columns)
    out = None
    for lo, hi in _time_batches(parsed, "fetched_at", batches):
        out = merge_latest(parsed.where(_in_range("fetched_at", lo, hi)), target,
                           ["store_code"], ["fetched_at", "store_number"])
    return (out if out is not None else parsed.limit(0)).select(*columns)


def upsert_store_details(spark: SparkSession, source_dir: str, target: str | None = None,
                         batches: int = 4) -> DataFrame:
    """Merge store replies, in arrival-time batches, into a current store table."""
    replies = tables.read_source(spark, source_dir, tables.STORE_REPLIES)
    return merge_store_replies(replies, target or job_dir(spark, "store_current", source_dir), batches)


def merge_orders(orders: DataFrame, target: str, batches: int = 1) -> DataFrame:
    """Merge order extracts into the fact table at ``target``: one row per index, latest load winning."""
    cleaned = flag_and_null_invalid_cards(drop_columns(orders, ["first_name", "last_name", "col_1"]))
    cleaned = cleaned.select("level_0", *loads.ORDER_COLUMNS)
    out = None
    for lo, hi in _time_batches(cleaned, "level_0", batches):
        out = merge_latest(cleaned.where(_in_range("level_0", lo, hi)), target, ["index"], ["level_0"])
    return (out if out is not None else cleaned.limit(0)).select(*loads.ORDER_COLUMNS)


def upsert_orders_by_index(spark: SparkSession, source_dir: str, target: str | None = None,
                           batches: int = 4) -> DataFrame:
    """Merge the order extracts, in load-order batches, into a fact table keyed by index."""
    orders = tables.read_source(spark, source_dir, tables.ORDERS)
    return merge_orders(orders, target or job_dir(spark, "orders_by_index", source_dir), batches)


# --- restartable batch load -------------------------------------------------------

def _committed(spark: SparkSession, progress: str) -> tuple[int, int | None]:
    """How many batches are in, and the ``level_0`` from which rows are still missing."""
    done = read_table(spark, progress)
    if done is None:
        return 0, None
    last, upto = done.agg(F.max("batch"), F.max("upto")).first()
    return (0 if last is None else int(last) + 1), upto


def load_orders_in_batches(orders: DataFrame, target: str, batches: int = 8,
                           stop_after: int | None = None) -> DataFrame | None:
    """Load orders in ``level_0`` batches so that a stopped load can be restarted.

    Batch ``b`` holds the cleaned rows of its ``level_0`` range that equal no
    row of an earlier batch (compared before card numbers are blanked, as the
    order load does).  Earlier rows are first compared by a stored 64-bit
    hash, which reads one narrow column; only rows whose hash was seen are
    compared column by column, so the result stays exact.  Each batch is
    written to its own partition, replacing any half-written attempt, and
    only then recorded in ``_progress`` with the ``level_0`` it reached; a rerun
    goes on from there, also when orders have arrived since or ``batches`` has
    changed.  A last batch takes what no range of this run covers: rows without
    ``level_0``, and rows that arrived late below the point where it went on.
    Returns the table once every batch is in, or None when stopped after
    ``stop_after`` batches.
    """
    spark = orders.sparkSession
    claim_table(spark, target)
    progress = _path(target, "_progress")
    lo, hi = orders.agg(F.min("level_0"), F.max("level_0")).first()
    b, upto = _committed(spark, progress)
    ran = 0

    def new_rows(part: DataFrame) -> DataFrame:
        rows = drop_columns(part, loads.ORDER_DROPPED).select(*ORDER_DEDUP_COLUMNS).withColumn(
            ROW_HASH, F.xxhash64(*[F.col(c) for c in ORDER_DEDUP_COLUMNS]))
        return _not_in_earlier_batches(spark, rows, target, b) if b > 0 else rows.distinct()

    def write(rows: DataFrame) -> None:
        cleaned = flag_and_null_invalid_cards(rows.withColumn("_source_card_number", F.col("card_number")))
        (cleaned.withColumn("batch", F.lit(b)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(target))
        mark_table(spark, target)
        spark.createDataFrame([(b, upto)], "batch int, upto long").write.mode("append").parquet(progress)

    uncovered = F.col("level_0").isNull()
    if lo is not None:
        width = max(1, math.ceil((hi - lo + 1) / batches))
        at = lo if upto is None else upto
        uncovered = uncovered | (F.col("level_0") < at)
        while at <= hi:
            if stop_after is not None and ran >= stop_after:
                return None
            upto = min(at + width, hi + 1)
            write(new_rows(orders.where((F.col("level_0") >= at) & (F.col("level_0") < upto))))
            at, b, ran = upto, b + 1, ran + 1
    late = orders.where(uncovered)
    rest = None if late.isEmpty() else cut_lineage(new_rows(late))
    if rest is not None and not rest.isEmpty():
        if stop_after is not None and ran >= stop_after:
            return None
        write(rest)
    elif b == 0:
        return loads.clean_orders(orders)
    return spark.read.parquet(target).select(*loads.ORDER_COLUMNS)


ROW_HASH = "_row_hash"
#: Row hashes up to this number are broadcast when stored rows are looked up; more are joined by a shuffle.
BROADCAST_HASHES = 1_000_000


def _not_in_earlier_batches(spark: SparkSession, rows: DataFrame, target: str, batch: int) -> DataFrame:
    """The distinct rows of ``rows`` equal to no row stored by an earlier batch (NULLs compare equal).

    The hashes that both have are found first, from that column alone.  Whole
    rows are then shuffled once, and stored ones only where their hash is met again.
    """
    earlier = spark.read.parquet(target).where(F.col("batch") < batch)
    met = cut_lineage(rows.select(ROW_HASH).distinct().join(earlier.select(ROW_HASH), ROW_HASH, "left_semi"))
    count = met.count()
    if not count:
        return rows.distinct()
    if count <= BROADCAST_HASHES:
        met = F.broadcast(met)
    stored = {c: ("_source_card_number" if c == "card_number" else c) for c in ORDER_DEDUP_COLUMNS}
    earlier_rows = (earlier.join(met, ROW_HASH, "left_semi")
                    .select(F.col(ROW_HASH).alias("_e_hash"),
                            *[F.col(src).alias(f"_e_{c}") for c, src in stored.items()]))
    same = (F.col(ROW_HASH) == F.col("_e_hash"))
    for c in ORDER_DEDUP_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_e_{c}"))
    still_new = rows.join(met, ROW_HASH, "left_semi").distinct().join(earlier_rows, same, "left_anti")
    return rows.join(met, ROW_HASH, "left_anti").distinct().unionByName(still_new)


def _order_target(spark: SparkSession, source_dir: str) -> str:
    """Folder of the batched order table, a new one once a file that it was loaded from is gone or has changed."""
    base = job_dir(spark, "orders_batched", source_dir)
    files = tables.source_files(spark, source_dir, tables.ORDERS)
    known = read_table(spark, _path(base, "sources"))
    rows = [] if known is None else known.collect()
    loaded = {row["file"] for row in rows}
    target = rows[0]["target"] if rows and loaded <= set(files) else _path(base, f"orders-{uuid.uuid4().hex}")
    if loaded != set(files):
        replace_table(spark.createDataFrame([(file, target) for file in files], "file string, target string"),
                      _path(base, "sources"))
    return target


def restart_order_load(spark: SparkSession, source_dir: str, target: str | None = None,
                       batches: int = 8) -> DataFrame:
    """Load the orders in restartable batches and return the written fact table."""
    orders = tables.read_source(spark, source_dir, tables.ORDERS)
    return load_orders_in_batches(orders, target or _order_target(spark, source_dir), batches)
