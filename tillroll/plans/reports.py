"""Sales reports over the star schema.

Each report is a function of the cleaned tables it reads, plus a job taking
``(spark, source_dir)`` that builds those tables from the landed sources (or
reads them from a written warehouse).  Orders are reduced to (product, key)
totals before prices are joined in (see ``revenue_by``); descending sorts
put NULL first and ties fall to the group keys in ascending order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import assemble_timestamp, seconds_between, time_between
from tillroll.operators.analytics import (attach_total, count_by, filter_groups, join_dimension, mean_interval,
                                          next_event, percent_of, revenue_by, sort_rows, sum_by, top_k)
from tillroll.operators.cleaning import add_sales_channel as with_channel
from tillroll.plans.warehouse import open_warehouse
from tillroll.session import cut_lineage

# The country the per-country store-type report looks at by default.
DEFAULT_COUNTRY = "DE"


# --- store counts ---------------------------------------------------------

def count_stores_by_country(stores: DataFrame) -> DataFrame:
    """Stores per country; the NULL country counts 0 (its own codes are not counted)."""
    out = count_by(stores, ["country_code"], "country_code", "total_no_stores")
    return sort_rows(out, [("total_no_stores", True), ("country_code", False)])


def localities_with_many_stores(stores: DataFrame, min_stores: int = 10) -> DataFrame:
    """Localities with at least ``min_stores`` stores, most first."""
    out = filter_groups(count_by(stores, ["locality"], "locality", "count"), F.col("count") >= min_stores)
    return sort_rows(out, [("count", True), ("locality", False)])


def total_staff_by_country(stores: DataFrame) -> DataFrame:
    """Staff summed per country, largest first."""
    out = sum_by(stores, ["country_code"], {"total_staff": F.col("staff_numbers").cast("bigint")})
    return sort_rows(out.select("total_staff", "country_code"), [("total_staff", True), ("country_code", False)])


# --- revenue by time ------------------------------------------------------

def revenue_by_year_month(orders: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """total_sales, units and order_count per (year, month) of orders with a product and a date."""
    dated = join_dimension(orders.select("date_uuid", "product_code", "product_quantity"),
                           dates.select("date_uuid", "year", "month"), "date_uuid")
    return revenue_by(dated, products, ["year", "month"])


def best_months(orders: DataFrame, products: DataFrame, dates: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` calendar months (years pooled) with the most revenue; NULL revenue counts as largest."""
    per_month = (revenue_by_year_month(orders, products, dates)
                 .groupBy("month").agg(F.sum("total_sales").cast("decimal(38,2)").alias("total_sales")))
    return top_k(per_month.select("total_sales", "month"),
                 [F.col("total_sales").desc_nulls_first(), F.col("month").asc_nulls_last()], k)


def best_year_months(orders: DataFrame, products: DataFrame, dates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best (year, month) pairs by revenue over all years."""
    per = revenue_by_year_month(orders, products, dates).select("total_sales", "year", "month")
    return top_k(per, [F.col("total_sales").desc_nulls_first(), F.col("year").asc_nulls_last(),
                       F.col("month").asc_nulls_last()], k)


# --- channels and store types --------------------------------------------

def store_channels(stores: DataFrame) -> DataFrame:
    """Stores with their sales channel ('web' for WEB codes, else 'offline')."""
    return with_channel(stores).select("store_code", "store_type", "country_code", "locality",
                                       "staff_numbers", "web_or_offline")


def channel_sales(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders and units per sales channel over orders of known stores."""
    per_store = orders.groupBy("store_code").agg(
        F.count("product_quantity").alias("_n"), F.sum("product_quantity").alias("_units"))
    joined = per_store.join(store_channels(stores).select("store_code", "web_or_offline"), "store_code")
    out = joined.groupBy("web_or_offline").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("number_of_sales"),
        F.sum("_units").cast("bigint").alias("product_quantity_count"))
    return (out.select("number_of_sales", "product_quantity_count", "web_or_offline")
            .orderBy(F.col("product_quantity_count").asc_nulls_last(), F.col("web_or_offline").asc_nulls_last()))


def revenue_per_store(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per store code of all orders matching a product (stores not joined)."""
    return revenue_by(orders.select("store_code", "product_code", "product_quantity"), products, ["store_code"])


def store_type_shares(orders: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per store type and its share of the revenue of all product-matched orders.

    One pass: per-store revenue is left-joined to the stores and reduced to
    one row per (store type, store known); that small table is checkpointed
    and gives both the per-type totals and the denominator, which keeps
    orders of unknown stores (so shares may total under 100).
    """
    per_store = revenue_per_store(orders, products)
    known = stores.select("store_code", "store_type", F.lit(True).alias("_known"))
    by_type = cut_lineage(per_store.join(known, "store_code", "left").groupBy("store_type", "_known").agg(
        F.sum("total_sales").alias("total_sales")))
    total = by_type.agg(F.sum("total_sales").alias("_all"))
    per_type = (by_type.where(F.col("_known")).groupBy("store_type")
                .agg(F.sum("total_sales").cast("decimal(38,2)").alias("total_sales")))
    out = attach_total(per_type, total).select(
        "store_type", "total_sales", percent_of(F.col("total_sales"), F.col("_all")).alias("percentage_of_total_sales"))
    return out.orderBy(F.col("total_sales").desc_nulls_first(), F.col("store_type").asc_nulls_last())


def store_type_sales_in_country(orders: DataFrame, products: DataFrame, stores: DataFrame,
                                country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Revenue per store type among the stores of one country, smallest first."""
    in_country = stores.where(F.col("country_code") == country).select("store_code", "store_type")
    per_store = revenue_per_store(orders, products)
    out = (per_store.join(in_country, "store_code")
           .groupBy("store_type").agg(F.sum("total_sales").cast("decimal(38,2)").alias("total_sales")))
    return (out.select("total_sales", "store_type", F.lit(country).alias("country_code"))
            .orderBy(F.col("total_sales").asc_nulls_last(), F.col("store_type").asc_nulls_last()))


# --- time between sales ---------------------------------------------------

def distinct_sale_times(dates: DataFrame) -> DataFrame:
    """Distinct (year, sale_time) pairs; impossible dates or times are left out."""
    sale_time = assemble_timestamp("year", "month", "day", "timestamp")
    return (dates.select("year", sale_time.alias("sale_time"))
            .where(F.col("sale_time").isNotNull()).distinct())


def longest_mean_gaps(dates: DataFrame, k: int = 5) -> DataFrame:
    """Years with the longest mean gap between consecutive distinct sale times.

    Consecutive gaps telescope, so their mean is (last - first) / (n - 1):
    a plain aggregate per year, with no sort of a whole year's times.
    """
    per_year = distinct_sale_times(dates).groupBy("year").agg(
        F.count(F.lit(1)).alias("_n"), F.min("sale_time").alias("_first"), F.max("sale_time").alias("_last"))
    gaps = per_year.where(F.col("_n") > 1).select(
        "year", (seconds_between("_first", "_last") / (F.col("_n") - 1)).alias("avg_time_difference_seconds"))
    return top_k(gaps, [F.col("avg_time_difference_seconds").desc_nulls_first(), F.col("year").asc_nulls_last()], k)


def mean_gaps_by_window(dates: DataFrame) -> DataFrame:
    """The mean gap per year taken the long way: next sale time, interval, average.

    Equal to ``longest_mean_gaps`` before its top-k; kept to cross-check it.
    """
    times = distinct_sale_times(dates)
    nexts = next_event(times, ["year"], "sale_time", F.date_trunc("hour", F.col("sale_time")), "next_sale_time")
    gaps = nexts.where(F.col("next_sale_time").isNotNull()).withColumn(
        "gap", time_between("sale_time", "next_sale_time"))
    return mean_interval(gaps, ["year"], "gap", "avg_time_difference")


def gaps_between_sales(dates: DataFrame) -> DataFrame:
    """Every distinct sale time with the next one of the same year and the gap in seconds."""
    times = distinct_sale_times(dates)
    nexts = next_event(times, ["year"], "sale_time", F.date_trunc("hour", F.col("sale_time")),
                          "next_sale_time")
    return nexts.select("year", "sale_time", "next_sale_time",
                        seconds_between("sale_time", "next_sale_time").alias("gap_seconds"))


# --- jobs -----------------------------------------------------------------

def stores_by_country(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Count stores per country, most first."""
    return count_stores_by_country(open_warehouse(spark, source_dir, warehouse).stores)


def top_localities(spark: SparkSession, source_dir: str, min_stores: int = 10,
                   warehouse: str | None = None) -> DataFrame:
    """Localities with at least ``min_stores`` stores, most first."""
    return localities_with_many_stores(open_warehouse(spark, source_dir, warehouse).stores, min_stores)


def top_sales_months(spark: SparkSession, source_dir: str, k: int = 6,
                     warehouse: str | None = None) -> DataFrame:
    """The ``k`` calendar months with the most revenue, all years pooled."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return best_months(wh.orders, wh.products, wh.dates, k)


def add_sales_channel(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every store of the store dimension with its web-or-offline channel."""
    return store_channels(open_warehouse(spark, source_dir, warehouse).stores)


def sales_by_channel(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Orders and units sold through web and offline stores."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return channel_sales(wh.orders, wh.stores)


def sales_by_channel_keep_web(spark: SparkSession, source_dir: str,
                              warehouse: str | None = None) -> DataFrame:
    """As ``sales_by_channel``, keeping stores without coordinates so web sales count."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return channel_sales(wh.orders, wh.stores_keep_missing)


def sales_share_by_store_type(spark: SparkSession, source_dir: str,
                              warehouse: str | None = None) -> DataFrame:
    """Revenue per store type and its percentage of all revenue."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return store_type_shares(wh.orders, wh.products, wh.stores)


def top_sales_year_months(spark: SparkSession, source_dir: str, k: int = 10,
                          warehouse: str | None = None) -> DataFrame:
    """The ``k`` best (year, month) pairs by revenue across all years."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return best_year_months(wh.orders, wh.products, wh.dates, k)


def staff_by_country(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Total staff per country, largest first."""
    return total_staff_by_country(open_warehouse(spark, source_dir, warehouse).stores)


def country_sales_by_store_type(spark: SparkSession, source_dir: str, country: str = DEFAULT_COUNTRY,
                                warehouse: str | None = None) -> DataFrame:
    """Revenue per store type within one country, smallest first."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return store_type_sales_in_country(wh.orders, wh.products, wh.stores, country)


def sale_gap_by_year(spark: SparkSession, source_dir: str, k: int = 5,
                     warehouse: str | None = None) -> DataFrame:
    """The ``k`` years with the longest mean time between consecutive distinct sale times."""
    return longest_mean_gaps(open_warehouse(spark, source_dir, warehouse).dates, k)


def sale_gaps(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """For every distinct sale time, the next sale time of the same year."""
    return gaps_between_sales(open_warehouse(spark, source_dir, warehouse).dates)
