"""Linking user accounts that belong to one person.

Accounts are linked by a shared e-mail address (trimmed, lower case) or a
shared phone number (its ASCII digits, at least seven).  Clusters are the connected
components, over any number of links: every account is tied to the smallest
account of each of its contacts, never to all that share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import digits_only, strip_outer
from tillroll.operators.components import connected_components
from tillroll.plans.warehouse import open_warehouse

MIN_PHONE_DIGITS = 7


def contact_edges(users: DataFrame) -> DataFrame:
    """(user_uuid, contact) pairs: one per usable e-mail address and phone number."""
    email = F.lower(strip_outer("email_address"))
    phone = digits_only("phone_number")
    emails = users.select("user_uuid", F.concat(F.lit("e:"), email).alias("contact")).where(
        email.isNotNull() & (email != ""))
    phones = users.select("user_uuid", F.concat(F.lit("p:"), phone).alias("contact")).where(
        F.length(phone) >= MIN_PHONE_DIGITS)
    return emails.unionByName(phones).distinct()


def connected_accounts(users: DataFrame) -> DataFrame:
    """user_uuid, cluster_id (smallest account id of its component) and cluster_size."""
    accounts = users.select("user_uuid").where(F.col("user_uuid").isNotNull()).distinct()
    edges = contact_edges(users).where(F.col("user_uuid").isNotNull())
    first = edges.groupBy("contact").agg(F.min("user_uuid").alias("first"))
    groups = connected_components(edges.join(first, "contact"), "user_uuid", "first")
    labels = accounts.join(groups.withColumnRenamed("node", "user_uuid"), "user_uuid", "left").select(
        "user_uuid", F.coalesce("component", "user_uuid").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("user_uuid", F.col("label").alias("cluster_id"), "cluster_size")


def user_identity_clusters(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Accounts grouped into clusters of one person via shared e-mails or phones."""
    return connected_accounts(open_warehouse(spark, source_dir, warehouse).users)
