"""Account for every source row of the six loads: kept, or the step that removed it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.operators.cleaning import drop_columns, union_by_name
from tillroll.plans import loads
from tillroll.plans.checks import store_rejects
from tillroll.plans.warehouse import Warehouse

KEPT = "kept"
UUID_LENGTH = 36


def missing_value(df: DataFrame) -> Column:
    """``value_missing`` for rows with a NULL in any column."""
    complete = F.lit(True)
    for name in df.columns:
        complete = complete & F.col(name).isNotNull()
    return F.when(~complete, "value_missing")


def count_outcomes(rows: DataFrame, failed: Column, keys: Sequence[str], repeated: str,
                   failed_later: Column | None = None) -> DataFrame:
    """Rows per outcome of a load that checks rows, keeps one per key and then checks that one.

    ``failed`` names the first check a row fails, or is NULL; of the rows that
    pass, all but one per ``keys`` are ``repeated``; ``failed_later`` names a
    later check, by key, that the remaining one fails.  The source is read once
    and every key is reduced to a count before the shuffle.
    """
    passing = F.col("_failed").isNull()
    groups = (rows.withColumn("_failed", failed)
              .groupBy("_failed", *[F.when(passing, F.col(k)).alias(k) for k in keys])
              .agg(F.count(F.lit(1)).alias("_n")))
    last = F.lit(KEPT) if failed_later is None else F.coalesce(failed_later, F.lit(KEPT))

    def counted(outcome: Column, n: Column) -> Column:
        return F.struct(outcome.alias("outcome"), n.cast("bigint").alias("n"))

    parts = F.when(passing, F.array(counted(F.lit(repeated), F.col("_n") - 1), counted(last, F.lit(1)))).otherwise(
        F.array(counted(F.col("_failed"), F.col("_n"))))
    return (groups.select(F.explode(parts).alias("_part")).where("_part.n > 0")
            .groupBy("_part.outcome").agg(F.sum("_part.n").alias("row_count")))


def user_outcomes(users: DataFrame) -> DataFrame:
    short = F.when(F.length("user_uuid") != UUID_LENGTH, "uuid_length")
    return count_outcomes(users, missing_value(users), ["user_uuid"], "duplicate_uuid", short)


def product_outcomes(listing: DataFrame) -> DataFrame:
    weighed = loads.weigh_products(listing)
    tidied = loads.tidy_products(weighed.withColumn("_missing", missing_value(weighed)))
    keys = [c for c in weighed.columns if c != "csv_row"]
    short = F.when(F.length("uuid") != UUID_LENGTH, "uuid_length")
    return count_outcomes(tidied, F.col("_missing"), keys, "repeated_row", short)


def order_outcomes(orders: DataFrame) -> DataFrame:
    rows = drop_columns(orders, loads.ORDER_DROPPED)
    return count_outcomes(rows, F.lit(None).cast("string"), rows.columns, "repeated_row")


def date_time_outcomes(date_details: DataFrame) -> DataFrame:
    return count_outcomes(loads.date_time_checks(date_details), F.col("_reason"), ["date_uuid"], "duplicate_uuid")


def store_outcomes(replies: DataFrame, fetched: DataFrame) -> DataFrame:
    """Outcomes per store number, however many replies it had."""
    stores = replies.groupBy("store_number").agg(F.coalesce(F.max(F.col("status") == 200), F.lit(False)).alias("_fetched"))
    reasons = store_rejects(fetched).select(F.col("store_number").alias("_number"), "reason")
    outcome = F.when(~F.col("_fetched"), "fetch_failed").otherwise(F.coalesce("reason", F.lit(KEPT)))
    return (stores.join(reasons, F.col("store_number").eqNullSafe(F.col("_number")), "left")
            .groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("row_count")))


def card_outcomes(card_pages: DataFrame) -> DataFrame:
    """The card load keeps every row below a page's header."""
    return card_pages.where(F.col("row") > 0).groupBy(F.lit(KEPT).alias("outcome")).agg(F.count(F.lit(1)).alias("row_count"))


def audit_warehouse_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many rows of each source the loads keep, and how many leave at which step.

    The counts of a source add up to its rows; for store replies, to its store
    numbers, and for card documents, to the rows below the headers.
    """
    wh = Warehouse(spark, source_dir)
    outcomes = {
        tables.USERS: user_outcomes(wh.raw(tables.USERS)),
        tables.CARD_PAGES: card_outcomes(wh.raw(tables.CARD_PAGES)),
        tables.STORE_REPLIES: store_outcomes(wh.raw(tables.STORE_REPLIES), wh.fetched_stores),
        tables.PRODUCT_LISTING: product_outcomes(wh.raw(tables.PRODUCT_LISTING)),
        tables.ORDERS: order_outcomes(wh.raw(tables.ORDERS)),
        tables.DATE_DETAILS: date_time_outcomes(wh.raw(tables.DATE_DETAILS)),
    }
    return union_by_name([counts.select(F.lit(source).alias("source"), "outcome", "row_count")
                          for source, counts in outcomes.items()])
