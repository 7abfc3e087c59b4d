"""The star schema: cleaned tables, built lazily from the sources or read back.

``Warehouse`` gives every report the cleaned tables it needs.  Built from
the landed sources, each table is a lazy plan (Catalyst prunes what a report
does not use); built from a written warehouse, each is a Parquet scan.
``build_sales_warehouse`` runs the six loads and writes the star schema.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.plans import loads
from tillroll.session import warehouse_dir
from tillroll.sources.sinks import read_table, write_counted

DIMENSIONS = {
    "dim_users": "users",
    "dim_card_details": "cards",
    "dim_store_details": "stores",
    "dim_products": "products",
    "orders_table": "orders",
    "dim_date_times": "dates",
}


class Warehouse:
    """Cleaned tables of one set of sources (lazy plans)."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def raw(self, name: str) -> DataFrame:
        return tables.read_source(self.spark, self.source_dir, name)

    @cached_property
    def users(self) -> DataFrame:
        return loads.clean_users(self.raw(tables.USERS)).select(*loads.USER_COLUMNS)

    @cached_property
    def orders(self) -> DataFrame:
        return loads.clean_orders(self.raw(tables.ORDERS))

    @cached_property
    def card_rows(self) -> DataFrame:
        """Card-document rows aligned by header, text unchanged, with positions."""
        return loads.card_rows(self.raw(tables.CARD_PAGES))

    @cached_property
    def cleaned_card_rows(self) -> DataFrame:
        """Cleaned card rows before placeholders, keeping document positions."""
        return loads.clean_card_rows(self.card_rows)

    @cached_property
    def cards(self) -> DataFrame:
        return loads.clean_cards(self.card_rows, self.orders)

    @cached_property
    def fetched_stores(self) -> DataFrame:
        return loads.fetched_stores(self.raw(tables.STORE_REPLIES))

    @cached_property
    def stores(self) -> DataFrame:
        return loads.clean_stores(self.fetched_stores)

    @cached_property
    def stores_keep_missing(self) -> DataFrame:
        return loads.clean_stores(self.fetched_stores, keep_missing=True)

    @cached_property
    def products(self) -> DataFrame:
        return loads.clean_products(self.raw(tables.PRODUCT_LISTING))

    @cached_property
    def dates(self) -> DataFrame:
        return loads.clean_date_times(self.raw(tables.DATE_DETAILS))


class WrittenWarehouse(Warehouse):
    """The tables of a warehouse written by ``build_sales_warehouse``.

    The six star-schema tables are read as written; views that the star
    schema does not hold (card rows with their document positions, fetched
    stores) still come from the landed sources in ``source_dir``.
    """

    def __init__(self, spark: SparkSession, path: str, source_dir: str | None = None):
        super().__init__(spark, source_dir or path)
        self.path = path.rstrip("/")

    def _table(self, name: str) -> DataFrame:
        table = read_table(self.spark, f"{self.path}/{name}")
        if table is None:
            raise ValueError(f"{self.path} holds no table {name}")
        return table

    @cached_property
    def users(self) -> DataFrame:
        return self._table("dim_users")

    @cached_property
    def orders(self) -> DataFrame:
        return self._table("orders_table")

    @cached_property
    def cards(self) -> DataFrame:
        return self._table("dim_card_details")

    @cached_property
    def stores(self) -> DataFrame:
        return self._table("dim_store_details")

    @cached_property
    def products(self) -> DataFrame:
        return self._table("dim_products")

    @cached_property
    def dates(self) -> DataFrame:
        return self._table("dim_date_times")


def open_warehouse(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> Warehouse:
    """The written warehouse at ``warehouse`` when given, else lazy plans over the sources."""
    if warehouse:
        return WrittenWarehouse(spark, warehouse, source_dir)
    return Warehouse(spark, source_dir)


def build_sales_warehouse(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run the six loads and write the star schema; one row per table with its row count.

    The product identifiers are checked before anything is written, so a
    failed check leaves every table as it was.  Orders are written first and
    the card placeholders are derived from the written fact table.
    """
    target = warehouse_dir(spark, warehouse).rstrip("/")
    raw = Warehouse(spark, source_dir)
    products = loads.checked_products(raw.raw(tables.PRODUCT_LISTING))

    def orders_then_cards() -> list[tuple[str, int]]:
        rows = write_counted(raw.orders, f"{target}/orders_table")
        cards = loads.clean_cards(raw.card_rows, read_table(spark, f"{target}/orders_table"))
        return [("orders_table", rows), ("dim_card_details", write_counted(cards, f"{target}/dim_card_details"))]

    def one(name: str, df: DataFrame):
        return lambda: [(name, write_counted(df, f"{target}/{name}"))]

    work = [orders_then_cards, one("dim_users", raw.users), one("dim_store_details", raw.stores),
            one("dim_products", products), one("dim_date_times", raw.dates)]
    # The loads are independent Spark jobs; submitting them together lets the
    # scheduler run them side by side on a cluster.
    with ThreadPoolExecutor(max_workers=len(work)) as pool:
        counts = [row for rows in pool.map(lambda job: job(), work) for row in rows]
    return (spark.createDataFrame(counts, "table_name string, row_count bigint")
            .orderBy(F.col("table_name")))
