"""Loading the sources from their own formats into the named tables that analysts query."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.plans import loads
from tillroll.session import warehouse_dir
from tillroll.sources.documents import read_document_tables
from tillroll.sources.files import PRODUCT_TEXT_COLUMNS, read_csv, read_json_table
from tillroll.sources.sinks import name_table, read_table, replace_table

SALES_DATABASE = "sales_data"


@dataclass
class SalesSources:
    """Where each source is found: the database of users and orders, files, documents and service replies.

    ``database`` is a ``JdbcSource`` or ``CatalogSource``; ``extractor`` turns the
    bytes of a card document into its pages; ``replies`` is the table in which
    fetched replies are landed.
    """

    database: object
    products: str
    date_times: str
    cards: str
    extractor: Callable
    replies: str


def load_sales_data(spark: SparkSession, sources: SalesSources, database: str = SALES_DATABASE,
                    warehouse: str | None = None) -> DataFrame:
    """Load all six tables, let their names in ``database`` read them, and return how full their columns are.

    Product identifiers are checked first, so repeated ones leave every table as it
    was.  Each name moves to its new version only once that is written whole.
    """
    target = f"{warehouse_dir(spark, warehouse).rstrip('/')}/{database}"
    products = loads.checked_products(read_csv(spark, sources.products, PRODUCT_TEXT_COLUMNS))
    replies = read_table(spark, sources.replies)
    if replies is None:
        raise ValueError(f"no replies have been landed at {sources.replies}")

    def write(name: str, df: DataFrame) -> DataFrame:
        written = replace_table(df, f"{target}/{name}")
        name_table(spark, f"{target}/{name}", database, name)
        return written

    orders = write("orders_table", loads.clean_orders(sources.database.read(spark, tables.ORDERS)))
    cards = read_document_tables(spark, sources.cards, sources.extractor)
    users = loads.clean_users(sources.database.read(spark, tables.USERS)).select(*loads.USER_COLUMNS)
    written = {
        "orders_table": orders,
        "dim_card_details": write("dim_card_details", loads.clean_cards(cards, orders)),
        "dim_users": write("dim_users", users),
        "dim_products": write("dim_products", products),
        "dim_date_times": write("dim_date_times", loads.clean_date_times(read_json_table(spark, sources.date_times))),
        "dim_store_details": write("dim_store_details", loads.clean_stores(loads.fetched_stores(replies))),
    }
    found = [column_counts(df, name) for name, df in written.items()]
    out = found[0]
    for df in found[1:]:
        out = out.union(df)
    return out


def column_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of a table: its rows, its non-NULL values and its distinct ones.

    Values are counted per column first, so neither a very frequent value nor a
    column of distinct ones gathers in one task.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in df.columns])).alias("_cell")
    counts = (df.select(cells).groupBy("_cell.column_name", "_cell.value").agg(F.count("*").alias("_n"))
              .groupBy("column_name").agg(F.sum("_n").alias("row_count"),
                                          F.sum(F.when(F.col("value").isNotNull(), F.col("_n"))).alias("filled_count"),
                                          F.count("value").alias("distinct_count")))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(counts, "column_name", "left").fillna(0).select(
        F.lit(table_name).alias("table_name"), "column_name", "row_count", "filled_count", "distinct_count")
