"""One wide sales table for analysts, and its summary with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import assemble_timestamp
from tillroll.operators.cleaning import sales_channel
from tillroll.plans.insights import card_first_rows
from tillroll.plans.warehouse import Warehouse, open_warehouse
from tillroll.session import warehouse_dir
from tillroll.sources.sinks import replace_table

LEVELS = {"store_country": "all_countries", "store_type": "all_store_types", "category": "all_categories"}
# Values among which missing keys are spread, so that they never meet in one task.
SPREAD = 4096


def join_outer(fact: DataFrame, dimension: DataFrame, key: str, spread_by: str = "index") -> DataFrame:
    """Left join on a text key that may be NULL in very many rows of ``fact``.

    ``dimension`` holds every key once.  Rows without a key get one that no
    dimension has, many different ones, instead of all being sent to the same task.
    """
    missing = F.concat(F.lit("\0"), F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)).cast("string"))
    keyed = dimension.where(F.col(key).isNotNull()).withColumnRenamed(key, "_key")
    return fact.withColumn("_key", F.coalesce(key, missing)).join(keyed, "_key", "left").drop("_key")


def flat_sales(wh: Warehouse) -> DataFrame:
    """One row per order with the attributes of its customer, store, product, card and sale time.

    A NULL or unknown key leaves the columns of that dimension NULL.
    """
    sale_time = assemble_timestamp("year", "month", "day", "timestamp")
    stores = wh.stores_keep_missing.select("store_code", F.col("country_code").alias("store_country"), "store_type")
    joined = wh.orders
    for dimension, key in [
            (wh.dates.select("date_uuid", sale_time.alias("sale_time")), "date_uuid"),
            (wh.users.select("user_uuid", F.col("country_code").alias("user_country")), "user_uuid"),
            (stores, "store_code"),
            (wh.products.select("product_code", "product_name", "category", "product_price"), "product_code"),
            (card_first_rows(wh.cleaned_card_rows, "card_provider"), "card_number")]:
        joined = join_outer(joined, dimension, key)
    channel = F.when(F.col("store_code").isNotNull(), sales_channel(F.col("store_code")))
    return joined.select(
        "index", "sale_time", "user_uuid", "user_country", "store_code", "store_country", "store_type",
        channel.alias("channel"), "product_code", "product_name", "category", "card_provider", "product_quantity",
        F.col("product_price").cast("decimal(18,2)").alias("product_price"),
        (F.col("product_price") * F.col("product_quantity")).cast("decimal(38,2)").alias("revenue"))


def mark_buyers(per_buyer: DataFrame) -> DataFrame:
    """Adds ``_buyers``: for each level, by its grouping id, 1 on one row of every buyer and combination, else 0.

    ``per_buyer`` holds each combination of a buyer once.  The rows of a buyer
    are put in three orders whose leading columns are all the levels, so that
    no row has to be repeated for each level.
    """
    country, store_type, category = LEVELS
    marked, marks = per_buyer, {0: F.lit(True)}
    for order, lengths in [((country, store_type, category), (0, 1, 2)), ((store_type, category, country), (1, 2)),
                           ((category, country, store_type), (1, 2))]:
        before = f"_before_{order[0]}"
        rows = Window.partitionBy("user_uuid").orderBy(*order)
        marked = marked.withColumn(before, F.lag(F.struct(*order)).over(rows))
        for length in lengths:
            level = sum(1 << place for place, column in enumerate(reversed(LEVELS)) if column in order[length:])
            marks[level] = F.col(before).isNull()
            for column in order[:length]:
                marks[level] |= ~F.col(before)[column].eqNullSafe(F.col(column))
            marked = marked.withColumn(f"_first_{level}", marks[level])
            marks[level] = F.col(f"_first_{level}")
        marked = marked.drop(before)
    known = F.col("user_uuid").isNotNull()
    return marked.select(*per_buyer.columns, F.array(
        *[(known & marks[level]).cast("bigint") for level in sorted(marks)]).alias("_buyers"))


def summarise_sales(sales: DataFrame) -> DataFrame:
    """Orders, units, buyers and revenue for each combination of country, store type and category, and all subtotals.

    A totalled column is NULL and has its flag set; NULL without the flag is an
    unknown value.  Orders are first reduced to one row per combination and
    buyer, where each buyer is marked once for every level, and then to one row
    per combination, so that the subtotals are formed from very few rows.
    """
    per_buyer = sales.groupBy(*LEVELS, "user_uuid").agg(
        F.count("*").alias("_orders"), F.sum("product_quantity").alias("_units"), F.sum("revenue").alias("_revenue"))
    levels = range(1 << len(LEVELS))
    combined = mark_buyers(per_buyer).groupBy(*LEVELS).agg(
        F.sum("_orders").alias("_orders"), F.sum("_units").alias("_units"), F.sum("_revenue").alias("_revenue"),
        *[F.sum(F.col("_buyers")[level]).alias(f"_buyers_{level}") for level in levels])
    return combined.cube(*LEVELS).agg(
        *[(F.grouping(column) == 1).alias(flag) for column, flag in LEVELS.items()],
        F.sum("_orders").alias("order_count"), F.sum("_units").cast("bigint").alias("units"),
        F.array(*[F.sum(f"_buyers_{level}") for level in levels])[F.grouping_id().cast("int")].alias("buyers"),
        F.sum("_revenue").cast("decimal(38,2)").alias("total_sales"))


def publish_flat_sales(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the wide sales table, replacing its previous version, and return it."""
    target = f"{warehouse_dir(spark, warehouse).rstrip('/')}/flat_sales"
    return replace_table(flat_sales(open_warehouse(spark, source_dir, warehouse)), target)


def sales_summary_with_subtotals(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Sales by store country, store type and category, with every subtotal and the grand total."""
    return summarise_sales(flat_sales(open_warehouse(spark, source_dir, warehouse)))
