"""Single cleaning and analysis steps applied on their own to the landed sources.

Each job shows what one step does to real data (for example every user's
names before and after capitalisation, or the stores a coordinate check
keeps), which is how a step is inspected or debugged in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.functions import dates, numbers, text
from tillroll.operators import analytics, cleaning, quality
from tillroll.plans import loads
from tillroll.plans.warehouse import Warehouse


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return tables.read_source(spark, source_dir, name)


# --- filters and row steps ---------------------------------------------------

def drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders without the copied-in names, the leftover column and the load row number."""
    return cleaning.drop_columns(_raw(spark, source_dir, tables.ORDERS), loads.ORDER_DROPPED)


def drop_incomplete(spark: SparkSession, source_dir: str) -> DataFrame:
    """User accounts with a value in every column."""
    return cleaning.drop_incomplete(_raw(spark, source_dir, tables.USERS))


def require_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetched stores that have an address, a locality and a store code."""
    return cleaning.require_values(Warehouse(spark, source_dir).fetched_stores, ["address", "locality", "store_code"])


def filter_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale-time rows whose month is a number from 1 to 12."""
    rows = _raw(spark, source_dir, tables.DATE_DETAILS).withColumn("month_number", numbers.coerce_number("month"))
    return cleaning.filter_range(rows, "month_number", 1, 12)


def filter_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetched stores whose parsed latitude and longitude are in range."""
    stores = Warehouse(spark, source_dir).fetched_stores.withColumns(
        {"latitude": numbers.coerce_number("latitude"), "longitude": numbers.coerce_number("longitude")})
    return cleaning.filter_coordinates(stores)


def filter_allowed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale-time rows whose capitalised part of day is one of the known four."""
    rows = _raw(spark, source_dir, tables.DATE_DETAILS).withColumn("time_period", text.capitalize("time_period"))
    return cleaning.filter_allowed(rows, "time_period", loads.TIME_PERIODS)


def filter_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """User accounts whose id has exactly 36 characters."""
    return cleaning.filter_length(_raw(spark, source_dir, tables.USERS), "user_uuid", 36)


def filter_card_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card rows whose number has 13 to 19 characters, spaces and hyphens ignored."""
    return cleaning.filter_card_length(Warehouse(spark, source_dir).card_rows)


def flag_digits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order row with a flag for an all-digit card number."""
    return cleaning.flag_digits(_raw(spark, source_dir, tables.ORDERS), "card_number", "is_card_number_valid")


def null_unless(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order row with card numbers that are not all digits set to NULL."""
    return cleaning.flag_and_null_invalid_cards(_raw(spark, source_dir, tables.ORDERS))


def fill_constant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetched stores with unparseable staff numbers counted as 0."""
    stores = Warehouse(spark, source_dir).fetched_stores.withColumn("staff_numbers", numbers.coerce_number("staff_numbers"))
    return cleaning.fill_constant(stores, "staff_numbers", 0.0)


def impute_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetched stores with a missing longitude replaced by the mean longitude."""
    stores = Warehouse(spark, source_dir).fetched_stores.withColumn("longitude", numbers.coerce_number("longitude"))
    return cleaning.impute_mean(stores, "longitude")


def cast_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale-time date parts as numbers truncated to integers."""
    rows = _raw(spark, source_dir, tables.DATE_DETAILS).withColumns(
        {c: numbers.coerce_number(c) for c in ("month", "year", "day")})
    return cleaning.cast_columns(rows, {"month": "int", "year": "int", "day": "int"})


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders without repeated rows, ignoring the load row number and copied-in names."""
    orders = cleaning.drop_columns(_raw(spark, source_dir, tables.ORDERS), loads.ORDER_DROPPED)
    return cleaning.distinct_rows(orders)


def dedup_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first sale-time row (lowest row label) of every sale id."""
    return cleaning.dedup_first(_raw(spark, source_dir, tables.DATE_DETAILS), ["date_uuid"], ["row_label"])


def union_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card rows of all documents stacked with order card numbers they lack (other columns NULL)."""
    wh = Warehouse(spark, source_dir)
    cards = wh.card_rows.select("card_number", "expiry_date", "card_provider", "date_payment_confirmed")
    missing = wh.orders.select("card_number").where(F.col("card_number").isNotNull()).distinct().join(
        cards.select("card_number"), "card_number", "left_anti")
    return cleaning.union_by_name([cards, missing])


# --- checks ------------------------------------------------------------------

def count_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows beyond the first per user id among the user accounts."""
    return quality.count_duplicates(_raw(spark, source_dir, tables.USERS), "user_uuid")


def longest_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest text of every column of the cleaned users, first in index order."""
    return quality.longest_values(Warehouse(spark, source_dir).users, "dim_users", ["index"])


# --- column transforms ---------------------------------------------------------

def capitalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user's names as given and with the first letter upper case, the rest lower."""
    users = _raw(spark, source_dir, tables.USERS)
    return users.select("index", "first_name", "last_name",
                        text.capitalize("first_name").alias("first_name_clean"),
                        text.capitalize("last_name").alias("last_name_clean"))


def normalize_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue names and categories trimmed and lower-cased."""
    listing = _raw(spark, source_dir, tables.PRODUCT_LISTING)
    return listing.select("csv_row", text.normalize_text("product_name", "lower", True).alias("product_name"),
                          text.normalize_text("category", "lower", True).alias("category"))


def format_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user's phone number as given and laid out."""
    users = _raw(spark, source_dir, tables.USERS)
    return users.select("index", "phone_number", text.format_phone("phone_number").alias("phone_number_clean"))


def coerce_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store coordinates and staff numbers parsed as numbers (junk is NULL)."""
    stores = Warehouse(spark, source_dir).fetched_stores
    return stores.select("store_number", *[numbers.coerce_number(c).alias(c) for c in
                                           ("longitude", "latitude", "staff_numbers")])


def parse_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue prices as given and as decimals."""
    listing = _raw(spark, source_dir, tables.PRODUCT_LISTING)
    return listing.select("csv_row", "product_price", numbers.parse_price("product_price").alias("price"))


def parse_mixed_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """User birth and join dates parsed from whichever layout each value uses."""
    users = _raw(spark, source_dir, tables.USERS)
    return users.select("index", "date_of_birth", "join_date",
                        dates.parse_mixed_dates("date_of_birth", dates.MIXED_DATE_FORMATS).alias("birth"),
                        dates.parse_mixed_dates("join_date", dates.MIXED_DATE_FORMATS).alias("joined"))


def parse_inferred_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store opening dates in the layout of the first store's date (others NULL)."""
    stores = Warehouse(spark, source_dir).fetched_stores.select(
        "store_number", "opening_date", F.col("opening_date").alias("opened"))
    return dates.parse_inferred_dates(stores, "opened", ["store_number"], dates.STRICT_DATE_FORMATS)


def parse_expiry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card expiry texts and the first day of their month."""
    cards = Warehouse(spark, source_dir).card_rows
    return cards.select("doc_path", "page", "row", "expiry_date", dates.parse_expiry("expiry_date").alias("expires"))


def assemble_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale times of the cleaned date-time rows, without time zone."""
    cleaned = Warehouse(spark, source_dir).dates
    return cleaned.select("date_uuid", dates.assemble_timestamp("year", "month", "day", "timestamp").alias("sale_time"))


def line_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of every cleaned order line that has a product."""
    wh = Warehouse(spark, source_dir)
    joined = analytics.join_dimension(wh.orders, wh.products.select("product_code", "product_price"),
                                      "product_code")
    return joined.select("index", "product_code", "product_quantity",
                         analytics.line_revenue(F.col("product_price"), F.col("product_quantity")).alias("revenue"))


# --- joins and aggregates -------------------------------------------------------

def join_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned orders with their product price and sale date parts."""
    wh = Warehouse(spark, source_dir)
    return analytics.join_star(wh.orders, [(wh.products.select("product_code", "product_price"), "product_code"),
                                           (wh.dates.select("date_uuid", "year", "month", "day"), "date_uuid")])


def count_by(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows with a quantity per store code."""
    return analytics.count_by(Warehouse(spark, source_dir).orders, ["store_code"], "product_quantity", "orders")


def sum_by(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold per store code and product."""
    return analytics.sum_by(Warehouse(spark, source_dir).orders, ["store_code", "product_code"],
                            {"units": F.col("product_quantity")})


def grand_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units of all cleaned orders and the mean units per order."""
    return analytics.grand_total(Warehouse(spark, source_dir).orders, {"units": F.col("product_quantity")},
                                 {"mean_units": F.col("product_quantity")})


def mean_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean time between consecutive distinct sale times per year, as an interval."""
    from tillroll.plans.reports import mean_gaps_by_window
    return mean_gaps_by_window(Warehouse(spark, source_dir).dates)
