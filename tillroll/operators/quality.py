"""Data checks over whole tables.

Each check is one aggregation pass with partial aggregation: per-column
results are computed side by side in a single ``agg`` and only then turned
into one row per column, so no check multiplies the table's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tillroll.functions.text import strip_outer

# Text that stands for a missing value, compared after trimming, any case.
NULL_LIKE = ("", "null", "n/a", "na", "nan", "none")


def count_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct keys (NULL is one key) and rows beyond the first per key."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                        F.count(F.lit(1)).alias("distinct_keys"))
            .withColumn("extra_rows", F.col("row_count") - F.col("distinct_keys")))


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: rows, distinct values (NULL counted as one), duplicates, unique flag."""
    parts = []
    for c in cols:
        per_value = df.groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_value.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                                   F.count(F.lit(1)).alias("distinct_count"))
                     .select(F.lit(c).alias("column_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    dup = F.col("row_count") - F.col("distinct_count")
    return out.select("column_name", "row_count", "distinct_count",
                      dup.alias("duplicate_count"), (dup == 0).alias("is_unique"))


def longest_values(df: DataFrame, table_name: str, order_by: Sequence[str]) -> DataFrame:
    """Longest value of every string column and the first value of that length.

    One global aggregate: for each column ``max(length)`` and a ``min_by``
    keyed on (negated length, table order), so the longest value that comes
    first in the table wins.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    order = [F.col(o) for o in order_by]
    aggs = []
    for i, c in enumerate(text_cols):
        v = F.col(c)
        rank = F.when(v.isNotNull(), F.struct(-F.length(v), *order))
        aggs += [F.max(F.length(v)).alias(f"_len{i}"), F.min_by(v, rank).alias(f"_val{i}")]
    if not aggs:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, max_length int, longest_value string")
    one_row = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"_len{i}").cast("int").alias("max_length"),
                              F.col(f"_val{i}").alias("longest_value"))
                     for i, c in enumerate(text_cols)])
    return (one_row.select(F.inline(rows))
            .select(F.lit(table_name).alias("table_name"), "column_name", "max_length", "longest_value"))


def null_profile(df: DataFrame, table_name: str, tokens: Sequence[str] = NULL_LIKE) -> DataFrame:
    """Per column: rows, NULLs and null-like text tokens, in one pass.

    For string columns a token is a value equal, after trimming outer white
    space and ignoring case, to one of ``tokens``; for arrays of strings a
    value counts when it holds such an element or a NULL.
    """
    token_list = F.array(*[F.lit(t) for t in tokens])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"_null{i}"))
        if isinstance(f.dataType, StringType):
            is_token = F.array_contains(token_list, F.lower(strip_outer(c)))
            aggs.append(F.count_if(F.coalesce(is_token, F.lit(False))).alias(f"_tok{i}"))
        elif isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StringType):
            holds = F.exists(c, lambda x: x.isNull() | F.array_contains(token_list, F.lower(strip_outer(x))))
            aggs.append(F.count_if(F.coalesce(holds, F.lit(False))).alias(f"_tok{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_tok{i}"))
    one_row = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                              F.col(f"_null{i}").cast("bigint").alias("null_count"),
                              F.col(f"_tok{i}").cast("bigint").alias("token_count"))
                     for i, f in enumerate(df.schema.fields)])
    return (one_row.select(F.col("_rows").alias("row_count"), F.inline(rows))
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    "row_count", "null_count", "token_count"))
