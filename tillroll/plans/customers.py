"""What customers buy together, and how long they keep buying."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import assemble_date
from tillroll.plans.warehouse import open_warehouse
from tillroll.session import cut_lineage

# Products of one customer that are paired in one step.
BLOCK = 256
# Pairs of products that one task forms or counts, about.
TASK_PAIRS = 1_000_000


def count_common_customers(bought: DataFrame, block: int = BLOCK, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Distinct customers who bought both products, for each pair ``product_code`` < ``other_code``.

    ``bought`` holds each (user_uuid, product_code) once.  A customer's products
    are cut into blocks and every two blocks meet under a key of their own, so
    the pairs of a customer who bought nearly everything are formed by many
    tasks.  Pairs are counted where they are formed before they are shuffled.
    They can be far more than the rows of ``bought``, so their number, not the
    size of the input, decides over how many tasks they are spread.
    """
    size = F.count(F.lit(1))
    baskets = bought.groupBy("user_uuid").agg(size.alias("_size"), F.ceil(size / block).alias("_blocks"))
    pairs = baskets.agg(F.sum(F.col("_size").cast("double") * (F.col("_size") - 1) / 2)).first()[0] or 0
    tasks = max(bought.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs / task_pairs))
    # One customer's rows are spread before they are repeated for each block.
    placed = (bought.join(baskets, "user_uuid").repartition(tasks, "user_uuid", "product_code")
              .withColumn("_own", F.pmod(F.xxhash64("product_code"), F.col("_blocks"))))
    meeting = placed.withColumn("_met", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1))).select(
        "user_uuid", "product_code", "_own", F.least("_own", "_met").alias("_a"), F.greatest("_own", "_met").alias("_b"))
    # Several slices for each task, so that tasks get about equally many.
    sliced = meeting.withColumn("_slice", F.pmod(F.xxhash64("user_uuid", "_a", "_b"), F.lit(16 * tasks)))
    of = lambda side: F.collect_list(F.when(F.col("_own") == F.col(side), F.col("product_code")))
    met = sliced.repartition(tasks, "_slice").groupBy("_slice", "user_uuid", "_a", "_b").agg(
        of("_a").alias("_left"), of("_b").alias("_right"))
    formed = (met.select("_slice", "_a", "_b", "_right", F.explode("_left").alias("_one"))
              .select("_slice", "_a", "_b", "_one", F.explode("_right").alias("_two"))
              .where((F.col("_a") < F.col("_b")) | (F.col("_one") < F.col("_two"))))
    counted = formed.groupBy("_slice", F.least("_one", "_two").alias("product_code"),
                             F.greatest("_one", "_two").alias("other_code")).agg(F.count(F.lit(1)).alias("_customers"))
    return counted.repartition(tasks, "product_code", "other_code").groupBy("product_code", "other_code").agg(
        F.sum("_customers").alias("common_customers"))


def companions(orders: DataFrame, products: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """For each product, the ``k`` others that most of its customers also bought; ties go to the smaller code."""
    bought = cut_lineage(orders.where(F.col("user_uuid").isNotNull()).select("user_uuid", "product_code").distinct()
                         .join(products.select("product_code"), "product_code", "left_semi"))
    pair = lambda a, b: F.struct(F.col(a).alias("product_code"), F.col(b).alias("also_bought_code"))
    both_ways = count_common_customers(bought, block).select(
        F.explode(F.array(pair("product_code", "other_code"), pair("other_code", "product_code"))).alias("_pair"),
        "common_customers").select("_pair.*", "common_customers")
    order = Window.partitionBy("product_code").orderBy(F.desc("common_customers"), "also_bought_code")
    best = both_ways.withColumn("companion_rank", F.row_number().over(order)).where(F.col("companion_rank") <= k)
    buyers = bought.groupBy("product_code").agg(F.count(F.lit(1)).alias("_buyers"))
    return best.join(buyers, "product_code").select(
        "product_code", "companion_rank", "also_bought_code", "common_customers",
        (F.col("common_customers") / F.col("_buyers")).alias("share_of_customers"))


def cohort_retention(orders: DataFrame, users: DataFrame, dates: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who bought again in each later month.

    Every customer is reduced to the set of months with a purchase, which
    gives the cohort and all later activity in one shuffle.  A cohort's size is
    its activity in month 0.
    """
    month = F.trunc(assemble_date("year", "month", "day"), "month")
    sale_months = dates.select("date_uuid", month.alias("_month")).where(F.col("_month").isNotNull())
    per_customer = (orders.join(sale_months, "date_uuid").groupBy("user_uuid")
                    .agg(F.collect_set("_month").alias("_months"))
                    .join(users.select("user_uuid"), "user_uuid", "left_semi"))
    active = per_customer.select(F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("_month"))
    since = (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    counted = active.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def also_bought_products(spark: SparkSession, source_dir: str, k: int = 5, warehouse: str | None = None) -> DataFrame:
    """For every product, the other products that most of its customers also bought."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return companions(wh.orders, wh.products, k)


def customer_cohort_retention(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Share of customers who still buy in each month after their first purchase."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return cohort_retention(wh.orders, wh.users, wh.dates)
