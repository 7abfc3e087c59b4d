"""Every version of each store's record, with the period in which it was valid."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.session import job_dir
from tillroll.sources.service import STORE_FIELDS, all_successful_bodies
from tillroll.sources.sinks import merge_latest, replace_table

# What makes a version: all fields of a reply but its row number and the key.
VERSION_FIELDS = [f for f in STORE_FIELDS if f not in ("index", "store_code")]


def store_versions(replies: DataFrame) -> DataFrame:
    """The versions told by parsed replies (``store_code``, ``fetched_at``, ``store_number`` and the fields).

    A reply opens a version if it differs from the store's reply before it; a
    return to earlier values is a new version.
    """
    in_order = Window.partitionBy("store_code").orderBy("fetched_at", "store_number")
    fields = F.struct(*VERSION_FIELDS)
    before = F.lag(fields).over(in_order)
    opened = replies.withColumn("_new", before.isNull() | ~before.eqNullSafe(fields)).where("_new")
    return opened.select(
        "store_code", F.row_number().over(in_order).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_order).alias("valid_to"), *VERSION_FIELDS)


def merge_store_history(replies: DataFrame, target: str) -> DataFrame:
    """Merge service replies into the history at ``target`` and return all versions.

    All successful replies are kept beside the history, also those that changed
    nothing: a reply that arrives late can come between two equal ones and split
    their version.  So the history is the same for every order and split of the
    replies, and merging some of them again changes nothing.
    """
    parsed = all_successful_bodies(replies).where(F.col("store_code").isNotNull()).drop("index")
    known = merge_latest(parsed, posixpath.join(target, "replies"), ["store_number", "fetched_at"], ["fetched_at"])
    return replace_table(store_versions(known), posixpath.join(target, "versions"))


def store_details_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge the landed store replies into the table of store versions and return it."""
    replies = tables.read_source(spark, source_dir, tables.STORE_REPLIES)
    return merge_store_history(replies, target or job_dir(spark, "store_history", source_dir))
