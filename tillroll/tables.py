"""Names and readers of the raw sources as they are landed."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

USERS = "legacy_users"
CARD_PAGES = "card_pages"
STORE_REPLIES = "store_replies"
PRODUCT_LISTING = "product_listing"
ORDERS = "orders_table"
DATE_DETAILS = "date_details"

RAW_SOURCES = (USERS, CARD_PAGES, STORE_REPLIES, PRODUCT_LISTING, ORDERS, DATE_DETAILS)

# Column giving each raw source's arrival order (its first, unique column;
# store replies are ordered by key, then arrival time).
SOURCE_ORDER = {
    USERS: ["index"],
    CARD_PAGES: ["doc_path", "page", "row"],
    STORE_REPLIES: ["store_number", "fetched_at"],
    PRODUCT_LISTING: ["csv_row"],
    ORDERS: ["level_0"],
    DATE_DETAILS: ["row_label"],
}


def table_path(source_dir: str, name: str) -> str:
    return posixpath.join(source_dir.rstrip("/"), f"{name}.parquet")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed raw table (Parquet) from ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


def source_files(spark: SparkSession, source_dir: str, name: str) -> list[str]:
    """The data files of one landed raw table, each with its modification time and length."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = fs.getFileStatus(path).getPath().toUri().getPath()
    found, listing = [], fs.listFiles(path, True)
    while listing.hasNext():
        file = listing.next()
        inside = file.getPath().toUri().getPath()[len(root):]
        if not any(part.startswith(("_", ".")) and "=" not in part for part in inside.split("/")):
            found.append(f"{name}{inside} {file.getModificationTime()} {file.getLen()}")
    return sorted(found)
