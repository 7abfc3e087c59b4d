"""Analytic building blocks shared by the reports.

Revenue is always the product's price times the ordered quantity.  Orders
are aggregated to (product, grouping keys) before the price is joined in:
popular products then arrive at the product join as one row per group
rather than one row per order, so a product holding a third of all orders
cannot overload one task, and fewer rows cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def line_revenue(price: Column, quantity: Column) -> Column:
    """Revenue of an order line: price times quantity, in exact decimal."""
    return price * quantity


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join a dimension on its key; with ``inner``, orphan and NULL keys drop out."""
    return fact.join(dim, key, how)


def join_star(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Join the fact to several dimensions in turn, each on its own key."""
    for dim, key in dims:
        fact = join_dimension(fact, dim, key)
    return fact


def count_by(df: DataFrame, keys: Sequence[str], col: str, alias: str) -> DataFrame:
    """Non-NULL values of ``col`` per group (the NULL group of a key counted on itself gives 0)."""
    return df.groupBy(*keys).agg(F.count(col).alias(alias))


def sum_by(df: DataFrame, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Sums of columns or expressions per group; an all-NULL group gives NULL."""
    return df.groupBy(*keys).agg(*[F.sum(expr).alias(name) for name, expr in measures.items()])


def grand_total(df: DataFrame, sums: dict[str, Column] | None = None,
                means: dict[str, Column] | None = None) -> DataFrame:
    """One row of whole-table sums and means."""
    aggs = [F.sum(e).alias(n) for n, e in (sums or {}).items()]
    aggs += [F.avg(e).alias(n) for n, e in (means or {}).items()]
    return df.agg(*aggs)


def filter_groups(grouped: DataFrame, cond: Column) -> DataFrame:
    """Keep groups whose aggregate or key satisfies ``cond`` (SQL HAVING)."""
    return grouped.where(cond)


def mean_interval(df: DataFrame, keys: Sequence[str], col: str, alias: str) -> DataFrame:
    """Average of an interval column per group."""
    return df.groupBy(*keys).agg(F.avg(col).alias(alias))


def sort_rows(df: DataFrame, by: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort by (column, descending) pairs; NULL sorts as the largest value either way."""
    order = [F.col(c).desc_nulls_first() if desc else F.col(c).asc_nulls_last() for c, desc in by]
    return df.orderBy(*order)


def revenue_by(lines: DataFrame, products: DataFrame, keys: Sequence[str],
               price_col: str = "product_price") -> DataFrame:
    """Per ``keys``: total_sales, units, qty_rows and order_count of lines matching a product.

    ``lines`` holds ``product_code``, ``product_quantity`` and ``keys``;
    lines without a matching product drop out (inner join).  Summing
    price x (summed quantity) per product equals summing price x quantity
    per line, exactly, because prices are decimals and constant per product.
    """
    qty = F.col("product_quantity")
    per_product = lines.groupBy("product_code", *keys).agg(
        F.sum(qty).alias("_units"), F.count(qty).alias("_qty_rows"), F.count(F.lit(1)).alias("_lines"))
    priced = join_dimension(per_product, products.select("product_code", price_col), "product_code")
    return priced.groupBy(*keys).agg(
        F.sum(line_revenue(F.col(price_col), F.col("_units"))).cast("decimal(38,2)").alias("total_sales"),
        F.sum("_units").alias("units"),
        F.sum("_qty_rows").alias("qty_rows"),
        F.sum("_lines").alias("order_count"))


def attach_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the columns of a one-row total to every row.

    Each column becomes a scalar subquery: Spark computes the total once and
    inlines its value, so no join is planned.
    """
    return df.withColumns({c: total.select(c).scalar() for c in total.columns})


def percent_of(part: Column, whole: Column) -> Column:
    """part / whole * 100 as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(part.cast("double"), F.when(whole != 0, whole.cast("double"))) * 100.0


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a single take-ordered step)."""
    return df.orderBy(*order).limit(k)


def next_event(df: DataFrame, group: Sequence[str], time_col: str, bucket: Column,
                  next_col: str = "next_value") -> DataFrame:
    """Add the next larger ``time_col`` within ``group`` (NULL for the last).

    Rows are distinct per (group, time).  Instead of one window partition per
    group, the window runs per (group, bucket) and the last row of each
    bucket takes the first value of the next non-empty bucket, found on the
    small per-bucket table.  A window partition holds one bucket's distinct
    times: with hour buckets and times to the second, at most 3,600 rows.
    """
    keyed = df.withColumn("_bucket", bucket)
    local = keyed.withColumn(
        "_local_next", F.lead(time_col).over(Window.partitionBy(*group, "_bucket").orderBy(time_col)))
    firsts = keyed.groupBy(*group, "_bucket").agg(F.min(time_col).alias("_first"))
    following = firsts.withColumn(
        "_following", F.lead("_first").over(Window.partitionBy(*group).orderBy("_bucket"))).drop("_first")
    joined = local.join(following, [*group, "_bucket"], "left")
    return (joined.withColumn(next_col, F.coalesce(F.col("_local_next"), F.col("_following")))
            .drop("_bucket", "_local_next", "_following"))


def previous_row(df: DataFrame, group: Sequence[str], order: Sequence[str], bucket: Column,
                 out_col: str = "previous") -> DataFrame:
    """Add the row before, as a struct of the ``order`` columns, within ``group`` (NULL for the first).

    ``bucket`` never decreases along ``order``.  The window runs per (group,
    bucket), and the first row of a bucket takes the last row of the bucket
    before it from a table with one row per bucket, so that a group with very
    many rows is spread over tasks.
    """
    row = F.struct(*order)
    keyed = df.withColumn("_bucket", bucket)
    local = keyed.withColumn("_local", F.lag(row).over(Window.partitionBy(*group, "_bucket").orderBy(*order)))
    lasts = keyed.groupBy(*group, "_bucket").agg(F.max(row).alias("_last"))
    carried = lasts.withColumn(
        "_carried", F.lag("_last").over(Window.partitionBy(*group).orderBy("_bucket"))).drop("_last")
    return (local.join(carried, [*group, "_bucket"], "left")
            .withColumn(out_col, F.coalesce("_local", "_carried")).drop("_bucket", "_local", "_carried"))


def running_max_before(df: DataFrame, order_col: str, value_col: str, block_size: int = 1 << 20,
                       out_col: str = "max_before") -> DataFrame:
    """Add the largest ``value_col`` among rows earlier in ``order_col`` order.

    ``order_col`` is unique.  Rows are cut into blocks of ``block_size``
    consecutive order values: the window runs inside each block, and the
    carry from earlier blocks comes from a per-block table, one row per
    block, so no task ever holds more than one block.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / block_size))
    inside = blocked.withColumn(
        "_inside", F.max(value_col).over(Window.partitionBy("_block").orderBy(order_col)
                                         .rowsBetween(Window.unboundedPreceding, -1)))
    per_block = blocked.groupBy("_block").agg(F.max(value_col).alias("_block_max"))
    carry = per_block.withColumn(
        "_carry", F.max("_block_max").over(Window.orderBy("_block")
                                           .rowsBetween(Window.unboundedPreceding, -1))).drop("_block_max")
    joined = inside.join(carry, "_block", "left")
    return (joined.withColumn(out_col, F.greatest(F.col("_inside"), F.col("_carry")))
            .drop("_block", "_inside", "_carry"))


def rank_descending(df: DataFrame, group: str, value: str, out_col: str = "rank", buckets: int = 64) -> DataFrame:
    """Add 1 + the number of rows of the same ``group`` with a strictly larger ``value``.

    NULL values rank after all others, equal among themselves; NULL groups
    form one group.  Ties are first collapsed to distinct values; each
    group's values are cut into ``buckets`` quantile ranges (a table of at
    most groups x buckets split points), ranked inside their range, and
    shifted by the count of larger values in earlier ranges.  No task holds
    more than one range of one group's distinct values.
    """
    g, v = F.col(group), F.col(value)
    # A group key without NULLs, so that plain equi-joins keep the NULL group.
    base = df.withColumn("_gk", F.struct(g.isNull().alias("n"), F.coalesce(g.cast("string"), F.lit("")).alias("k")))
    counts = base.where(v.isNotNull()).groupBy("_gk", value).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / buckets for i in range(1, buckets)]
    if probs:
        split_values = F.array_sort(F.array_distinct(F.percentile_approx(v.cast("double"), probs, 10000)))
    else:
        split_values = F.array().cast("array<double>")
    splits = counts.groupBy("_gk").agg(split_values.alias("_s"))
    placed = (counts.join(splits, "_gk")
              .withColumn("_b", F.size(F.filter("_s", lambda s: s > v.cast("double")))).drop("_s"))
    inside = placed.withColumn(
        "_larger_inside",
        F.sum("_n").over(Window.partitionBy("_gk", "_b").orderBy(v.desc())
                         .rangeBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n"))
    before = placed.groupBy("_gk", "_b").agg(F.sum("_n").alias("_bn")).withColumn(
        "_larger_before",
        F.coalesce(F.sum("_bn").over(Window.partitionBy("_gk").orderBy(F.col("_b"))
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_bn")
    ranked = inside.join(before, ["_gk", "_b"]).select(
        F.col("_gk").alias("_gk2"), v.alias("_rv"), (F.col("_larger_inside") + F.col("_larger_before") + 1).alias("_r"))
    non_null = base.groupBy("_gk").agg(F.count(value).alias("_non_null")).withColumnRenamed("_gk", "_gk3")
    joined = (base.join(ranked, (F.col("_gk") == F.col("_gk2")) & (v == F.col("_rv")), "left")
              .join(non_null, F.col("_gk") == F.col("_gk3")))
    rank = F.when(v.isNull(), F.col("_non_null") + 1).otherwise(F.col("_r"))
    return joined.withColumn(out_col, rank.cast("int")).drop("_gk", "_gk2", "_gk3", "_rv", "_r", "_non_null")
