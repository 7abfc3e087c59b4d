"""Data checks over the raw sources and the loads.

These size and explain the cleaning: duplicate keys, value lengths, null
rates, card-number quality, referential gaps, and the rows each load leaves
out together with the step that removed them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.functions.dates import STRICT_CLOCK_TIME, assemble_timestamp, seconds_between
from tillroll.functions.numbers import weight_to_kg, weight_to_kg_unit_aware
from tillroll.functions.text import is_ascii_digits, title_case
from tillroll.operators.analytics import running_max_before
from tillroll.operators.cleaning import coordinates_valid
from tillroll.operators.quality import count_duplicates, longest_values as longest_of, null_profile, check_unique
from tillroll.plans import loads
from tillroll.plans.warehouse import Warehouse
from tillroll.session import warehouse_dir
from tillroll.sources.sinks import replace_table

# Natural key of every raw source, as (table, key column).
NATURAL_KEYS = [
    (tables.USERS, "user_uuid"),
    (tables.ORDERS, "index"),
    (tables.DATE_DETAILS, "date_uuid"),
    (tables.PRODUCT_LISTING, "product_code"),
    (tables.STORE_REPLIES, "store_number"),
    (tables.CARD_PAGES, "card_number"),
]
# Order of a late row: it arrives more than this many seconds behind the newest sale time.
DEFAULT_DELAY_SECONDS = 86400


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def card_quality(card_numbers: DataFrame, table_name: str) -> DataFrame:
    """Rows, valid, invalid and missing card numbers of one table."""
    c = F.col("card_number")
    return card_numbers.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(is_ascii_digits(c)).alias("valid_count"),
        F.count_if(c.isNotNull() & ~is_ascii_digits(c)).alias("invalid_count"),
        F.count_if(c.isNull()).alias("null_count")).select(F.lit(table_name).alias("table_name"), "*")


def missing_cards(orders_clean: DataFrame, cleaned_card_rows: DataFrame) -> DataFrame:
    """Card numbers used by orders that no cleaned card row has, with their order counts."""
    used = (orders_clean.where(F.col("card_number").isNotNull())
            .groupBy("card_number").agg(F.count(F.lit(1)).alias("order_count")))
    known = cleaned_card_rows.select("card_number").where(F.col("card_number").isNotNull()).distinct()
    return used.join(known, "card_number", "left_anti")


def orphan_counts_all(orders_clean: DataFrame, dims: list[tuple[str, DataFrame]]) -> DataFrame:
    """Orders, NULL keys, orphans and orphan units for each foreign key, in one pass.

    An orphan is a non-NULL key matching no row of its dimension (exact
    text).  The keys are unpivoted into (key_column, value) pairs and reduced per
    pair before one join with the dimensions' distinct keys, so the orders
    are read and de-duplicated once however many keys are checked.
    """
    names = [k for k, _ in dims]
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).cast("string").alias("value"))
                                for k in names]))
    per_value = (orders_clean.select(pairs.alias("kv"), "product_quantity")
                 .groupBy("kv.key_column", "kv.value")
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum("product_quantity").alias("_units")))
    known = None
    for k, dim in dims:
        keys = dim.select(F.lit(k).alias("key_column"), F.col(k).cast("string").alias("value")).where(
            F.col("value").isNotNull()).distinct()
        known = keys if known is None else known.unionByName(keys)
    joined = per_value.join(known.withColumn("_known", F.lit(True)), ["key_column", "value"], "left")
    orphan = F.col("value").isNotNull() & F.col("_known").isNull()
    keys = orders_clean.sparkSession.createDataFrame([(k,) for k in names], "key_column string")
    counted = joined.groupBy("key_column").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_count"),
        F.coalesce(F.sum(F.when(orphan, F.col("_units"))), F.lit(0)).cast("bigint").alias("orphan_units"))
    # without orders, every key still has its row
    return keys.join(counted, "key_column", "left").fillna(0)


def date_time_rejects(date_details: DataFrame) -> DataFrame:
    """Sale-time rows the date-time load leaves out, with the first failing step."""
    checked = loads.date_time_checks(date_details)
    failed = checked.where(F.col("_reason").isNotNull()).select("row_label", "date_uuid",
                                                                 F.col("_reason").alias("reason"))
    passing = checked.where(F.col("_reason").isNull())
    winners = passing.groupBy("date_uuid").agg(F.min("row_label").alias("row_label")).select("row_label")
    duplicates = (passing.join(winners, "row_label", "left_anti")
                  .select("row_label", "date_uuid", F.lit("duplicate_uuid").alias("reason")))
    return failed.unionByName(duplicates)


def store_rejects(fetched: DataFrame, keep_missing: bool = False) -> DataFrame:
    """Fetched stores the store load leaves out, with the first failing step."""
    reason = (F.when(F.col("address").isNull(), "address_missing")
              .when(F.col("locality").isNull(), "locality_missing")
              .when(F.col("store_code").isNull(), "store_code_missing"))
    early = fetched.select("store_number", "store_code", reason.alias("reason")).where(F.col("reason").isNotNull())
    steps = loads.store_steps(fetched)
    winners = loads.store_winners(steps)
    duplicates = (steps.join(winners.select("store_number"), "store_number", "left_anti")
                  .select("store_number", "store_code", F.lit("duplicate_code").alias("reason")))
    outside = (winners.where(~coordinates_valid(F.col("latitude"), F.col("longitude"), keep_missing))
               .select("store_number", "store_code", F.lit("coordinates_invalid").alias("reason")))
    return early.unionByName(duplicates).unionByName(outside)


def late_rows(date_details: DataFrame, delay_seconds: int = DEFAULT_DELAY_SECONDS,
              block_size: int = 1 << 20, year_limit: int = loads.YEAR_LIMIT) -> DataFrame:
    """Rows whose sale time lies more than ``delay_seconds`` behind the newest earlier one.

    A row has a sale time when its year, month and day are integer text of a
    real date before ``year_limit`` and its time is ``HH:mm:ss``.  Other rows,
    such as bad copies dated years ahead, neither count as late nor move the
    newest time forward.
    """
    integer = r"\A[0-9]+\z"
    parts = {c: F.when(F.col(c).rlike(integer), F.col(c).try_cast("int")) for c in ("year", "month", "day")}
    sale_time = assemble_timestamp(parts["year"], parts["month"], parts["day"], "timestamp", STRICT_CLOCK_TIME)
    sale_time = F.when(parts["year"] < year_limit, sale_time)
    timed = date_details.select("row_label", "date_uuid", sale_time.alias("sale_time"))
    with_max = running_max_before(timed, "row_label", "sale_time", block_size, "_newest")
    lateness = seconds_between("sale_time", "_newest")
    return (with_max.where(lateness > delay_seconds)
            .select("row_label", "date_uuid", "sale_time", lateness.cast("bigint").alias("lateness_seconds")))


# --- jobs -----------------------------------------------------------------

def check_product_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each product identifier is unique after cleaning."""
    listing = tables.read_source(spark, source_dir, tables.PRODUCT_LISTING)
    return check_unique(loads.product_rows_before_check(listing), loads.PRODUCT_IDENTIFIERS)


def count_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows beyond the first per natural key of every raw source."""
    wh = Warehouse(spark, source_dir)
    parts = []
    for table, key in NATURAL_KEYS:
        df = wh.card_rows if table == tables.CARD_PAGES else wh.raw(table)
        parts.append(count_duplicates(df, key).select(F.lit(table).alias("table_name"),
                                                    F.lit(key).alias("key_column"), "*"))
    return _union(parts)


def longest_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest value of every text column of the raw sources."""
    parts = [longest_of(tables.read_source(spark, source_dir, t), t, tables.SOURCE_ORDER[t])
             for t in (tables.USERS, tables.STORE_REPLIES, tables.PRODUCT_LISTING, tables.ORDERS,
                       tables.DATE_DETAILS)]
    return _union(parts)


def card_number_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid, invalid and missing card numbers in the orders and the card documents."""
    wh = Warehouse(spark, source_dir)
    return card_quality(wh.raw(tables.ORDERS), tables.ORDERS).unionByName(
        card_quality(wh.card_rows, tables.CARD_PAGES))


def missing_card_placeholders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card numbers orders use that the card documents lack."""
    wh = Warehouse(spark, source_dir)
    return missing_cards(wh.orders, wh.cleaned_card_rows)


def orphan_order_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many cleaned orders point to no row of each dimension."""
    wh = Warehouse(spark, source_dir)
    dims = [("product_code", wh.products), ("store_code", wh.stores), ("date_uuid", wh.dates),
            ("user_uuid", wh.users), ("card_number", wh.cleaned_card_rows)]
    return orphan_counts_all(wh.orders, dims)


def reject_date_details(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the sale-time rows the date-time load leaves out, with the first failing step, beside its table."""
    rejects = date_time_rejects(tables.read_source(spark, source_dir, tables.DATE_DETAILS))
    return replace_table(rejects, f"{warehouse_dir(spark, warehouse).rstrip('/')}/dim_date_times_rejected")


def reject_store_details(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the fetched stores the store load leaves out, with the first failing step, beside its table."""
    rejects = store_rejects(Warehouse(spark, source_dir).fetched_stores)
    return replace_table(rejects, f"{warehouse_dir(spark, warehouse).rstrip('/')}/dim_store_details_rejected")


def convert_product_weights(spark: SparkSession, source_dir: str, unit_aware: bool = False) -> DataFrame:
    """Every catalogue weight text converted to kilograms."""
    listing = tables.read_source(spark, source_dir, tables.PRODUCT_LISTING)
    convert = weight_to_kg_unit_aware if unit_aware else weight_to_kg
    return listing.select("csv_row", "weight", convert("weight").alias("converted_weight"))


def profile_null_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls and null-like text tokens of every raw column."""
    return _union([null_profile(tables.read_source(spark, source_dir, t), t) for t in tables.RAW_SOURCES])


def title_case_store_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fetched store type in title case."""
    fetched = Warehouse(spark, source_dir).fetched_stores
    return fetched.select("store_number", "store_type", title_case("store_type").alias("store_type_title"))


def late_sale_times(spark: SparkSession, source_dir: str, delay_seconds: int = DEFAULT_DELAY_SECONDS) -> DataFrame:
    """Sale-time rows arriving more than ``delay_seconds`` behind the newest sale time seen."""
    return late_rows(tables.read_source(spark, source_dir, tables.DATE_DETAILS), delay_seconds)
