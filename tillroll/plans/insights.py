"""Further sales, store and customer analyses over the star schema.

As in the reports, orders are reduced to (product, grouping keys) totals
before prices are joined in, so hot products and the web store's many
orders collapse by partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import assemble_date, assemble_timestamp, completed_years
from tillroll.operators.analytics import attach_total, percent_of, rank_descending, revenue_by, top_k
from tillroll.operators.cleaning import sales_channel
from tillroll.plans.warehouse import open_warehouse
from tillroll.session import cut_lineage

QTY = "product_quantity"


def _dated(orders: DataFrame, dates: DataFrame, *date_cols: str) -> DataFrame:
    return orders.join(dates.select("date_uuid", *date_cols), "date_uuid", "inner")


# --- stores ---------------------------------------------------------------

def store_revenue(orders: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders, units and revenue per store of orders matching a product and a store."""
    per_store = revenue_by(orders.select("store_code", "product_code", "product_quantity"),
                           products, ["store_code"])
    return (per_store.join(stores.select("store_code", "country_code", "store_type"), "store_code")
            .select("store_code", "country_code", "store_type", "order_count",
                    F.col("units").cast("bigint").alias("units"), "total_sales"))


def staff_productivity(store_rev: DataFrame, stores: DataFrame) -> DataFrame:
    """Each store's revenue per member of staff (NULL without staff or revenue)."""
    joined = store_rev.join(stores.select("store_code", "staff_numbers"), "store_code")
    per_staff = F.when((F.col("staff_numbers") != 0) & F.col("total_sales").isNotNull(),
                       F.col("total_sales").cast("double") / F.col("staff_numbers"))
    return joined.select("store_code", "staff_numbers", "total_sales", per_staff.alias("sales_per_staff"))


def rank_stores_in_country(store_rev: DataFrame) -> DataFrame:
    """Each store's revenue rank among the stores of its country (NULL revenue last)."""
    ranked = rank_descending(store_rev.select("country_code", "store_code", "total_sales"), "country_code",
                             "total_sales", "sales_rank")
    return ranked.select("country_code", "store_code", "total_sales", "sales_rank")


def openings_by_year(stores: DataFrame) -> DataFrame:
    """Stores and staff per opening year and store type."""
    return stores.groupBy(F.year("opening_date").alias("year"), "store_type").agg(
        F.count(F.lit(1)).alias("store_count"), F.sum("staff_numbers").cast("bigint").alias("total_staff"))


# --- time -----------------------------------------------------------------

def country_month_revenue(orders: DataFrame, products: DataFrame, stores: DataFrame,
                          dates: DataFrame) -> DataFrame:
    """Units and revenue per (store country, year, month) of fully joined orders."""
    lines = _dated(orders.select("date_uuid", "store_code", "product_code", "product_quantity"),
                   dates, "year", "month")
    per = revenue_by(lines, products, ["store_code", "year", "month"])
    joined = per.join(stores.select("store_code", "country_code"), "store_code")
    return joined.groupBy("country_code", "year", "month").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("total_sales").cast("decimal(38,2)").alias("total_sales"))


def web_share(orders: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Web and total revenue per (year, month), judged by the order's store code, with the web share."""
    lines = _dated(orders.select("date_uuid", "store_code", "product_code", "product_quantity"),
                   dates, "year", "month").withColumn(
        "_web", F.coalesce(sales_channel(F.col("store_code")) == "web", F.lit(False)))
    per = revenue_by(lines, products, ["year", "month", "_web"])
    zero = F.lit(0).cast("decimal(38,2)")
    out = per.groupBy("year", "month").agg(
        F.coalesce(F.sum(F.when(F.col("_web"), F.col("total_sales"))), zero).cast("decimal(38,2)").alias("web_sales"),
        F.coalesce(F.sum("total_sales"), zero).cast("decimal(38,2)").alias("all_sales"))
    return out.withColumn("web_share_pct", percent_of(F.col("web_sales"), F.col("all_sales")))


def month_revenue(orders: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue per (year, month) of orders with a product and a sale time."""
    lines = _dated(orders.select("date_uuid", "product_code", "product_quantity"), dates, "year", "month")
    return revenue_by(lines, products, ["year", "month"]).select("year", "month", "total_sales")


def year_over_year(per_month: DataFrame) -> DataFrame:
    """Monthly revenue beside the same month a year earlier, with growth in percent."""
    prev = per_month.select((F.col("year") + 1).alias("year"), "month",
                            F.col("total_sales").alias("previous_year_sales"))
    joined = per_month.join(prev, ["year", "month"], "left")
    growth = F.when(F.col("previous_year_sales") != 0,
                    (F.col("total_sales") - F.col("previous_year_sales")).cast("double")
                    / F.col("previous_year_sales").cast("double") * 100.0)
    return joined.select("year", "month", "total_sales", "previous_year_sales", growth.alias("growth_pct"))


def running_total_in_year(per_month: DataFrame) -> DataFrame:
    """Monthly revenue with a running total that restarts each year."""
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.select("year", "month", "total_sales",
                            F.sum("total_sales").over(w).cast("decimal(38,2)").alias("running_total"))


def hourly_orders(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Orders and units per hour of the day of the sale time text."""
    ts = F.col("timestamp")
    hour = F.when(F.instr(ts, ":") > 0, F.substring_index(ts, ":", 1).try_cast("int"))
    hour = F.when(hour.between(0, 23), hour)
    lines = _dated(orders.select("date_uuid", "product_quantity"), dates, "timestamp")
    return lines.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("order_count"),
                                                 F.sum(QTY).cast("bigint").alias("units"))


def time_period_sales(orders: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Orders, units and revenue per part of day (revenue where a product matched)."""
    lines = _dated(orders.select("date_uuid", "product_code", "product_quantity"), dates, "time_period")
    per = lines.groupBy("product_code", "time_period").agg(F.count(F.lit(1)).alias("_n"),
                                                           F.sum(QTY).alias("_units"))
    priced = per.join(products.select("product_code", "product_price"), "product_code", "left")
    return priced.groupBy("time_period").agg(
        F.sum("_n").cast("bigint").alias("order_count"), F.sum("_units").cast("bigint").alias("units"),
        F.sum(F.col("product_price") * F.col("_units")).cast("decimal(38,2)").alias("total_sales"))


# --- products -------------------------------------------------------------

def _product_totals(orders: DataFrame, products: DataFrame, *product_cols: str) -> DataFrame:
    per = orders.groupBy("product_code").agg(F.count(F.lit(1)).alias("order_count"), F.sum(QTY).alias("units"))
    joined = per.join(products.select("product_code", "product_price", *product_cols), "product_code")
    return joined.withColumn("total_sales", (F.col("product_price") * F.col("units")).cast("decimal(38,2)"))


def best_products(orders: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most revenue (NULL revenue last)."""
    per = _product_totals(orders, products, "product_name", "category").select(
        "product_code", "product_name", "category", "order_count",
        F.col("units").cast("bigint").alias("units"), "total_sales")
    return top_k(per, [F.col("total_sales").desc_nulls_last(), F.col("product_code").asc_nulls_last()], k)


def category_shares(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue and share of all revenue per product category."""
    per = _product_totals(orders, products, "category")
    # One pass over the orders: the small per-category table is checkpointed and gives the total too.
    per_cat = cut_lineage(per.groupBy("category").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("total_sales").cast("decimal(38,2)").alias("total_sales")))
    total = per_cat.agg(F.sum("total_sales").alias("_all"))
    return attach_total(per_cat, total).select(
        "category", "units", "total_sales", percent_of(F.col("total_sales"), F.col("_all")).alias("share_pct"))


def removed_but_sold(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Products marked removed that still have orders, with their orders and units."""
    removed = products.where(F.col("removed") == "Removed")
    per = orders.groupBy("product_code").agg(F.count(F.lit(1)).alias("order_count"),
                                             F.sum(QTY).cast("bigint").alias("units"))
    return removed.select("product_code", "product_name").join(per, "product_code")


# --- cards ----------------------------------------------------------------

def card_first_rows(cleaned_card_rows: DataFrame, value_col: str) -> DataFrame:
    """Per card number, ``value_col`` of its first row in document order."""
    order = F.struct("doc_path", "page", "row")
    return cleaned_card_rows.where(F.col("card_number").isNotNull()).groupBy("card_number").agg(
        F.min_by(F.col(value_col), order).alias(value_col))


def provider_revenue(orders: DataFrame, products: DataFrame, cleaned_card_rows: DataFrame) -> DataFrame:
    """Orders, units and revenue per card provider of each card's first document row."""
    providers = card_first_rows(cleaned_card_rows, "card_provider")
    per_card = revenue_by(orders.select("card_number", "product_code", "product_quantity"),
                          products, ["card_number"])
    joined = per_card.join(providers, "card_number")
    return joined.groupBy("card_provider").agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("total_sales").cast("decimal(38,2)").alias("total_sales"))


def expired_card_orders(orders: DataFrame, cleaned_card_rows: DataFrame, dates: DataFrame) -> DataFrame:
    """Order rows whose sale date falls after the card's expiry month."""
    expiry = card_first_rows(cleaned_card_rows.where(F.col("expiry_date").isNotNull()), "expiry_date")
    dated = _dated(orders.select("index", "card_number", "date_uuid"), dates, "year", "month", "day")
    joined = dated.join(expiry, "card_number").withColumn(
        "sale_date", assemble_date("year", "month", "day"))
    return (joined.where(F.col("sale_date") > F.last_day("expiry_date"))
            .select("index", "card_number", "sale_date", "expiry_date"))


# --- users ----------------------------------------------------------------

def joins_by_month(users: DataFrame) -> DataFrame:
    """Users per (year, month) of joining; unknown join dates form one row."""
    return users.groupBy(F.year("join_date").alias("year"), F.month("join_date").alias("month")).agg(
        F.count(F.lit(1)).alias("user_count"))


def age_at_join(users: DataFrame) -> DataFrame:
    """Users, youngest, oldest and mean age at joining per country."""
    known = users.where(F.col("date_of_birth").isNotNull() & F.col("join_date").isNotNull()
                        & (F.col("join_date") >= F.col("date_of_birth")))
    age = completed_years("date_of_birth", "join_date")
    return known.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("user_count"), F.min(age).cast("int").alias("min_age"),
        F.max(age).cast("int").alias("max_age"), F.avg(age).alias("avg_age"))


def customer_summary(orders: DataFrame, users: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Per buying user: orders, units, revenue and first and last sale time."""
    sale_time = assemble_timestamp("year", "month", "day", "timestamp")
    timed = dates.select("date_uuid", sale_time.alias("sale_time"))
    mine = orders.select("user_uuid", "date_uuid", "product_code", "product_quantity").join(
        users.select("user_uuid"), "user_uuid")
    with_time = mine.join(timed, "date_uuid", "left")
    per = with_time.groupBy("user_uuid", "product_code").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(QTY).alias("_units"),
        F.min("sale_time").alias("_first"), F.max("sale_time").alias("_last"))
    priced = per.join(products.select("product_code", "product_price"), "product_code", "left")
    return priced.groupBy("user_uuid").agg(
        F.sum("_n").cast("bigint").alias("order_count"), F.sum("_units").cast("bigint").alias("units"),
        F.sum(F.col("product_price") * F.col("_units")).cast("decimal(38,2)").alias("total_sales"),
        F.min("_first").alias("first_sale"), F.max("_last").alias("last_sale"))


def repeat_rate(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Buyers and repeat buyers (two or more orders) per user country."""
    per_user = (orders.select("user_uuid", "index").where(F.col("user_uuid").isNotNull())
                .distinct().groupBy("user_uuid").agg(F.count("index").alias("_indexes"),
                                                     F.count(F.lit(1)).alias("_rows")))
    joined = per_user.join(users.select("user_uuid", "country_code"), "user_uuid")
    out = joined.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_indexes") >= 2).alias("repeat_buyers"))
    return out.withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))


def country_pairs(orders: DataFrame, users: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue per (user country, store country)."""
    per = revenue_by(orders.select("user_uuid", "store_code", "product_code", "product_quantity"),
                     products, ["user_uuid", "store_code"])
    joined = (per.join(users.select("user_uuid", F.col("country_code").alias("user_country")), "user_uuid")
              .join(stores.select("store_code", F.col("country_code").alias("store_country")), "store_code"))
    return joined.groupBy("user_country", "store_country").agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("total_sales").cast("decimal(38,2)").alias("total_sales"))


# --- jobs -----------------------------------------------------------------

def revenue_by_store(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Revenue, units and orders per store."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return store_revenue(wh.orders, wh.products, wh.stores)


def revenue_by_country_month(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Monthly revenue per store country."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return country_month_revenue(wh.orders, wh.products, wh.stores, wh.dates).select(
        "country_code", "year", "month", "units", "total_sales")


def web_share_by_month(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Share of monthly revenue taken by web orders (judged by store code)."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return web_share(wh.orders, wh.products, wh.dates)


def top_products_by_revenue(spark: SparkSession, source_dir: str, k: int = 10,
                            warehouse: str | None = None) -> DataFrame:
    """The ``k`` products with the most revenue."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return best_products(wh.orders, wh.products, k)


def revenue_by_category(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Revenue and units per product category with each category's share."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return category_shares(wh.orders, wh.products)


def sales_by_time_period(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Orders, units and revenue per part of day."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return time_period_sales(wh.orders, wh.products, wh.dates)


def revenue_by_card_provider(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Orders and revenue per card provider."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return provider_revenue(wh.orders, wh.products, wh.cleaned_card_rows)


def orders_with_expired_cards(spark: SparkSession, source_dir: str,
                              warehouse: str | None = None) -> DataFrame:
    """Orders paid with a card whose expiry month had ended before the sale date."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return expired_card_orders(wh.orders, wh.cleaned_card_rows, wh.dates)


def revenue_per_staff_member(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Revenue per employee of each store."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return staff_productivity(store_revenue(wh.orders, wh.products, wh.stores), wh.stores)


def year_over_year_monthly_revenue(spark: SparkSession, source_dir: str,
                                   warehouse: str | None = None) -> DataFrame:
    """Monthly revenue beside the same month of the previous year, with growth."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return year_over_year(month_revenue(wh.orders, wh.products, wh.dates))


def monthly_revenue_running_total(spark: SparkSession, source_dir: str,
                                  warehouse: str | None = None) -> DataFrame:
    """Monthly revenue with a running total restarting each year."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return running_total_in_year(month_revenue(wh.orders, wh.products, wh.dates))


def store_rank_within_country(spark: SparkSession, source_dir: str,
                              warehouse: str | None = None) -> DataFrame:
    """Rank of each store by revenue among the stores of its country."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return rank_stores_in_country(store_revenue(wh.orders, wh.products, wh.stores))


def new_users_by_join_month(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Users who joined in each month."""
    return joins_by_month(open_warehouse(spark, source_dir, warehouse).users)


def user_age_at_join(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Age of users when they joined, per country."""
    return age_at_join(open_warehouse(spark, source_dir, warehouse).users)


def store_openings_by_year(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stores opened per year and store type."""
    return openings_by_year(open_warehouse(spark, source_dir, warehouse).stores)


def removed_products_still_sold(spark: SparkSession, source_dir: str,
                                warehouse: str | None = None) -> DataFrame:
    """Products marked as removed from the catalogue that still have orders."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return removed_but_sold(wh.orders, wh.products)


def busiest_hours(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Orders and units per hour of the day."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return hourly_orders(wh.orders, wh.dates)


def customer_order_summary(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per customer: orders, units, revenue and first and last purchase."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return customer_summary(wh.orders, wh.users, wh.products, wh.dates)


def repeat_customer_rate_by_country(spark: SparkSession, source_dir: str,
                                    warehouse: str | None = None) -> DataFrame:
    """Share of buying customers who bought more than once, per customer country."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return repeat_rate(wh.orders, wh.users)


def cross_border_sales(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Revenue by customer country against store country."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return country_pairs(wh.orders, wh.users, wh.stores, wh.products)
