"""Cleaning and loading the six retail sources into the star schema.

Each ``clean_*`` function takes the raw rows as a DataFrame and returns the
cleaned rows; step order matters and is kept.  Each ``load_*`` job reads the
landed source, cleans it and replaces its warehouse table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.functions.dates import (MIXED_DATE_FORMATS, STRICT_DATE_FORMATS, parse_expiry,
                                      parse_inferred_dates, parse_mixed_dates)
from tillroll.functions.numbers import coerce_number, parse_price, weight_to_kg
from tillroll.functions.text import capitalize, format_phone, strip_outer
from tillroll.functions.text import normalize_text
from tillroll.operators.cleaning import (add_missing_keys, cast_columns, coordinates_valid, dedup_first,
                                         distinct_rows, drop_columns, drop_incomplete, fill_constant,
                                         filter_card_length, flag_and_null_invalid_cards, impute_mean,
                                         null_tokens, require_values)
from tillroll.operators.quality import check_unique
from tillroll.session import cut_lineage, warehouse_dir
from tillroll.sources.documents import align_by_header
from tillroll.sources.service import latest_successes
from tillroll.sources.sinks import replace_table

USER_COLUMNS = ["index", "first_name", "last_name", "date_of_birth", "company", "email_address",
                "address", "country", "country_code", "phone_number", "join_date", "user_uuid"]
CARD_COLUMNS = ["card_number", "expiry_date", "card_provider", "date_payment_confirmed",
                "is_card_number_valid"]
STRICT_CARD_COLUMNS = ["card_number", "expiry_date", "card_provider", "date_payment_confirmed",
                       "card_number_length"]
STORE_COLUMNS = ["index", "address", "longitude", "lat", "locality", "store_code", "staff_numbers",
                 "opening_date", "store_type", "latitude", "country_code", "continent"]
PRODUCT_COLUMNS = ["product_name", "product_price", "weight", "category", "EAN", "date_added", "uuid",
                   "removed", "product_code", "converted_weight", "uuid_length"]
PRODUCT_IDENTIFIERS = ["uuid", "EAN", "product_code"]
ORDER_COLUMNS = ["index", "date_uuid", "user_uuid", "card_number", "store_code", "product_code",
                 "product_quantity", "is_card_number_valid"]
ORDER_DROPPED = ["first_name", "last_name", "col_1", "level_0"]
DATE_COLUMNS = ["timestamp", "month", "year", "day", "time_period", "date_uuid"]
# The parts of the day a sale may fall in, as cleaned.
TIME_PERIODS = ["Morning", "Midday", "Evening", "Late_hours"]
# Sales from this year on are not loaded.
YEAR_LIMIT = 2025


# --- users ---------------------------------------------------------------

def clean_users(users: DataFrame) -> DataFrame:
    """Drop incomplete rows, parse dates, fix name case, keep the first row per user."""
    df = drop_incomplete(users)
    df = df.withColumns({
        "date_of_birth": parse_mixed_dates("date_of_birth", MIXED_DATE_FORMATS),
        "join_date": parse_mixed_dates("join_date", MIXED_DATE_FORMATS),
        "first_name": capitalize("first_name"),
        "last_name": capitalize("last_name"),
    })
    df = dedup_first(df, ["user_uuid"], ["index"])
    df = df.where(F.length("user_uuid") == 36)
    df = df.withColumns({"country_code": normalize_text("country_code", case="upper"),
                         "phone_number": format_phone("phone_number")})
    return df


# --- cards ---------------------------------------------------------------

def card_rows(card_pages: DataFrame) -> DataFrame:
    """Card-document cells aligned under their header names (text unchanged)."""
    return align_by_header(card_pages)


def _parse_card_dates(cards: DataFrame) -> DataFrame:
    df = cards.withColumn("expiry_date", parse_expiry("expiry_date"))
    return parse_inferred_dates(df, "date_payment_confirmed", ["doc_path", "page", "row"],
                                STRICT_DATE_FORMATS)


def clean_card_rows(cards: DataFrame) -> DataFrame:
    """Flag and blank invalid numbers and parse both dates; drops no row.

    Keeps the document position columns so callers can order by them.
    """
    df = flag_and_null_invalid_cards(cards)
    return _parse_card_dates(df)


def clean_cards(cards: DataFrame, orders_clean: DataFrame | None = None) -> DataFrame:
    """The card dimension, with placeholders for cards orders use but documents lack."""
    df = clean_card_rows(cards).select(*CARD_COLUMNS)
    if orders_clean is not None:
        df = add_missing_keys(df, orders_clean.select("card_number"), "card_number")
    return df


def clean_cards_strict(cards: DataFrame) -> DataFrame:
    """Older card cleaning: plausible lengths and complete rows only."""
    df = filter_card_length(_parse_card_dates(cards))
    return drop_incomplete(df.select(*STRICT_CARD_COLUMNS))


# --- stores --------------------------------------------------------------

def fetched_stores(store_replies: DataFrame) -> DataFrame:
    """One parsed record per store number from its latest successful reply."""
    return latest_successes(store_replies)


def _store_steps(fetched: DataFrame) -> DataFrame:
    """Store cleaning up to (not including) the first-row-per-code step."""
    df = require_values(fetched, ["address"])
    df = df.withColumn("longitude", coerce_number("longitude"))
    df = impute_mean(df, "longitude")
    df = df.withColumns({"latitude": coerce_number("latitude"),
                         "staff_numbers": coerce_number("staff_numbers")})
    df = require_values(df, ["address", "locality", "store_code"])
    df = parse_inferred_dates(df, "opening_date", ["store_number"], STRICT_DATE_FORMATS)
    return cast_columns(fill_constant(df, "staff_numbers", 0.0), {"staff_numbers": "int"})


def store_type_and_coordinates(df: DataFrame, keep_missing: bool = False) -> DataFrame:
    """The last steps: normalise the store type, then check the coordinates."""
    return _store_finish(df, keep_missing)


def _store_finish(df: DataFrame, keep_missing: bool) -> DataFrame:
    df = df.withColumn("store_type", capitalize(strip_outer("store_type")))
    return df.where(coordinates_valid(F.col("latitude"), F.col("longitude"), keep_missing))


def store_steps(fetched: DataFrame) -> DataFrame:
    """Store cleaning up to (not including) the first-row-per-code step."""
    return _store_steps(fetched)


def store_winners(steps: DataFrame) -> DataFrame:
    """The first row per store code, in store-number order."""
    return dedup_first(steps, ["store_code"], ["store_number"])


def clean_stores(fetched: DataFrame, keep_missing: bool = False) -> DataFrame:
    """Clean fetched store records (one per store number) into the store dimension.

    With ``keep_missing`` a store lacking coordinates (the web portal) stays.
    """
    df = store_winners(_store_steps(fetched))
    return _store_finish(df, keep_missing).select(*STORE_COLUMNS)


# --- products ------------------------------------------------------------

def weigh_products(listing: DataFrame) -> DataFrame:
    """Catalogue rows with missing values as NULL and the weight in kilograms."""
    return null_tokens(listing).withColumn("converted_weight", weight_to_kg("weight"))


def tidy_products(df: DataFrame) -> DataFrame:
    """Normalise names and categories, read prices and dates."""
    return df.withColumns({
        "product_name": normalize_text("product_name", case="lower", strip=True),
        "category": normalize_text("category", case="lower", strip=True),
        "product_price": parse_price("product_price"),
        "date_added": parse_mixed_dates("date_added", MIXED_DATE_FORMATS),
    })


def product_rows_before_check(listing: DataFrame) -> DataFrame:
    """Catalogue rows cleaned up to the identifier check (repeats removed)."""
    return distinct_rows(tidy_products(drop_incomplete(weigh_products(listing))), ignore=["csv_row"])


def finish_products(checked: DataFrame) -> DataFrame:
    """The last product steps: add the UUID length and keep 36-character UUIDs."""
    df = checked.withColumn("uuid_length", F.length("uuid"))
    return df.where(F.col("uuid_length") == 36).select(*PRODUCT_COLUMNS)


def clean_products(listing: DataFrame) -> DataFrame:
    """The product dimension for reports that clean the catalogue as they run.

    A product code that stands in several rows would count its orders several
    times, so it stops the report, as it stops the load.
    """
    rows = product_rows_before_check(listing)
    others = [c for c in rows.columns if c != "product_code"]
    per_code = rows.groupBy("product_code").agg(F.count("*").alias("_n"), F.min(F.struct(*others)).alias("_row"))
    repeated = F.raise_error(F.concat(F.lit("product code repeats: "), F.col("product_code")))
    only = per_code.select("product_code", F.when(F.col("_n") == 1, F.col("_row")).otherwise(repeated).alias("_row"))
    return finish_products(only.select("product_code", "_row.*"))


class IdentifierError(ValueError):
    """A product identifier repeats; the product load must not write."""


def checked_products(listing: DataFrame) -> DataFrame:
    """The product dimension after verifying that every identifier is unique.

    The rows are checkpointed so that the check and the write read the same
    materialised data; the check result is three rows.
    """
    before = cut_lineage(product_rows_before_check(listing))
    report = check_unique(before, PRODUCT_IDENTIFIERS).collect()
    repeated = [r["column_name"] for r in report if not r["is_unique"]]
    if repeated:
        raise IdentifierError(f"product identifiers repeat in: {repeated}")
    return finish_products(before)


# --- orders --------------------------------------------------------------

def clean_orders(orders: DataFrame) -> DataFrame:
    """Drop copied-in and leftover columns, remove repeated rows, flag card numbers."""
    df = drop_columns(orders, ORDER_DROPPED)
    df = distinct_rows(df)
    return flag_and_null_invalid_cards(df).select(*ORDER_COLUMNS)


# --- date times ----------------------------------------------------------

def date_time_checks(date_details: DataFrame, year_limit: int = YEAR_LIMIT) -> DataFrame:
    """Adds parsed parts and ``_reason``: the first failing check, NULL when all pass."""
    month, year, day = (coerce_number(c) for c in ("month", "year", "day"))
    period = capitalize("time_period")
    reason = (F.when(~F.coalesce(month.between(1, 12), F.lit(False)), "month_invalid")
              .when(~F.coalesce((year >= 0) & (year < year_limit), F.lit(False)), "year_invalid")
              .when(~F.coalesce(day.between(1, 31), F.lit(False)), "day_invalid")
              .when(~F.coalesce(period.isin(TIME_PERIODS), F.lit(False)), "period_invalid"))
    return date_details.withColumns({
        "_reason": reason,
        "month": month.cast("int"), "year": year.cast("int"), "day": day.cast("int"),
        "time_period": period,
    })


def clean_date_times(date_details: DataFrame, year_limit: int = YEAR_LIMIT) -> DataFrame:
    """Range-check the date parts, normalise the period, keep the first row per sale id."""
    checked = date_time_checks(date_details, year_limit).where(F.col("_reason").isNull()).drop("_reason")
    return dedup_first(checked, ["date_uuid"], ["row_label"]).select(*DATE_COLUMNS)


# --- jobs ----------------------------------------------------------------

def _target(spark: SparkSession, warehouse: str | None, name: str) -> str:
    return f"{warehouse_dir(spark, warehouse).rstrip('/')}/{name}"


def load_users(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Clean the user accounts and replace ``dim_users``."""
    raw = tables.read_source(spark, source_dir, tables.USERS)
    return replace_table(clean_users(raw).select(*USER_COLUMNS), _target(spark, warehouse, "dim_users"))


def load_orders(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Clean the raw orders and replace the ``orders_table`` fact table."""
    raw = tables.read_source(spark, source_dir, tables.ORDERS)
    return replace_table(clean_orders(raw), _target(spark, warehouse, "orders_table"))


def load_card_details(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build ``dim_card_details`` from the card documents, with placeholder cards."""
    cards = card_rows(tables.read_source(spark, source_dir, tables.CARD_PAGES))
    orders = clean_orders(tables.read_source(spark, source_dir, tables.ORDERS))
    return replace_table(clean_cards(cards, orders), _target(spark, warehouse, "dim_card_details"))


def load_card_details_strict(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Older card load: plausible lengths and complete rows only."""
    cards = card_rows(tables.read_source(spark, source_dir, tables.CARD_PAGES))
    return replace_table(clean_cards_strict(cards), _target(spark, warehouse, "dim_card_details"))


def load_store_details(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Clean the fetched stores and replace ``dim_store_details``."""
    fetched = fetched_stores(tables.read_source(spark, source_dir, tables.STORE_REPLIES))
    return replace_table(clean_stores(fetched), _target(spark, warehouse, "dim_store_details"))


def load_store_details_keep_missing(spark: SparkSession, source_dir: str,
                                    warehouse: str | None = None) -> DataFrame:
    """Store load that keeps stores without coordinates, such as the web portal."""
    fetched = fetched_stores(tables.read_source(spark, source_dir, tables.STORE_REPLIES))
    return replace_table(clean_stores(fetched, keep_missing=True),
                         _target(spark, warehouse, "dim_store_details"))


def load_products(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Convert weights, clean and check the catalogue, and replace ``dim_products``."""
    listing = tables.read_source(spark, source_dir, tables.PRODUCT_LISTING)
    return replace_table(checked_products(listing), _target(spark, warehouse, "dim_products"))


def load_date_times(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Clean the sale-time rows and replace ``dim_date_times``."""
    raw = tables.read_source(spark, source_dir, tables.DATE_DETAILS)
    return replace_table(clean_date_times(raw), _target(spark, warehouse, "dim_date_times"))


def land_raw_cards(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Land the card-document rows uncleaned, as text, aligned by header."""
    cards = card_rows(tables.read_source(spark, source_dir, tables.CARD_PAGES))
    return replace_table(cards, _target(spark, warehouse, "card_data_raw"))


def land_raw_stores(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Land the fetched store records uncleaned, so cleaning reruns without the service."""
    fetched = fetched_stores(tables.read_source(spark, source_dir, tables.STORE_REPLIES))
    return replace_table(fetched, _target(spark, warehouse, "store_data_raw"))


# Loads by dataset name: the six sources of the star schema.
LOADS = {
    "users": load_users,
    "card_details": load_card_details,
    "store_details": load_store_details,
    "products": load_products,
    "orders": load_orders,
    "date_times": load_date_times,
}
# Uncleaned landings, for sources that are expensive to extract again.
RAW_LANDINGS = {
    "card_details": land_raw_cards,
    "store_details": land_raw_stores,
}


def load_dataset(spark: SparkSession, dataset: str, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Extract, clean and replace one dataset by name; an unknown name raises."""
    if dataset not in LOADS:
        raise ValueError(f"unknown dataset {dataset!r}; expected one of {sorted(LOADS)}")
    return LOADS[dataset](spark, source_dir, warehouse)


def land_raw(spark: SparkSession, dataset: str, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Land one dataset uncleaned by name; an unknown name raises."""
    if dataset not in RAW_LANDINGS:
        raise ValueError(f"no raw landing for {dataset!r}; expected one of {sorted(RAW_LANDINGS)}")
    return RAW_LANDINGS[dataset](spark, source_dir, warehouse)
