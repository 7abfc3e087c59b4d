"""Cleaning steps: each takes a DataFrame and returns a new one.

Columns a step does not name pass through unchanged.  "First" always means
first in an explicit order given by the caller, never whatever order a
partition happens to hold.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import is_ascii_digits

# Cell texts a CSV reader treats as missing.
NULL_TOKENS = ("", "N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "None")


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns, failing if one of them is missing."""
    cols = list(cols)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.drop(*cols)


def drop_incomplete(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a NULL in any column (bar ``ignore``)."""
    return df.na.drop("any", subset=[c for c in df.columns if c not in ignore])


def require_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``."""
    return df.na.drop("any", subset=list(cols))


def filter_range(df: DataFrame, col: str, lo, hi, closed: str = "both") -> DataFrame:
    """Keep rows whose value lies in the range; NULL never does."""
    c = F.col(col)
    lower = c >= lo if closed in ("both", "left") else c > lo
    upper = c <= hi if closed in ("both", "right") else c < hi
    return df.where(lower & upper)


def coordinates_valid(lat: Column, lon: Column, keep_missing: bool = False) -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180].

    NULL fails, unless ``keep_missing``: then a NULL coordinate passes and
    only a present, out-of-range one fails.
    """
    lat_ok = lat.between(-90, 90)
    lon_ok = lon.between(-180, 180)
    if keep_missing:
        lat_ok = lat.isNull() | lat_ok
        lon_ok = lon.isNull() | lon_ok
    return F.coalesce(lat_ok & lon_ok, F.lit(False))


def filter_coordinates(df: DataFrame, lat: str = "latitude", lon: str = "longitude",
                       keep_missing: bool = False) -> DataFrame:
    return df.where(coordinates_valid(F.col(lat), F.col(lon), keep_missing))


def filter_allowed(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    return df.where(F.col(col).isin(list(values)))


def filter_length(df: DataFrame, col: str, n: int) -> DataFrame:
    """Keep values of exactly ``n`` characters."""
    return df.where(F.length(col) == n)


def card_number_length(c: Column) -> Column:
    """Characters of a card number, ignoring spaces and hyphens."""
    return F.length(F.translate(c, " -", ""))


def filter_card_length(df: DataFrame, col: str = "card_number", lo: int = 13, hi: int = 19,
                       length_col: str = "card_number_length") -> DataFrame:
    """Add the card number's length (spaces and hyphens ignored) and keep lo..hi; the number is unchanged."""
    return df.withColumn(length_col, card_number_length(F.col(col))).where(F.col(length_col).between(lo, hi))


def flag_digits(df: DataFrame, col: str, flag: str) -> DataFrame:
    """Add ``flag``: true for non-empty all-ASCII-digit text, false otherwise (NULL included)."""
    return df.withColumn(flag, is_ascii_digits(F.col(col)))


def null_unless(df: DataFrame, col: str, cond: Column) -> DataFrame:
    """Set ``col`` to NULL where ``cond`` does not hold; the row stays."""
    return df.withColumn(col, F.when(cond, F.col(col)))


def fill_constant(df: DataFrame, col: str, value) -> DataFrame:
    """Replace NULLs in ``col`` with a constant."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns (numbers truncate toward zero); values that do not fit become NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def flag_and_null_invalid_cards(df: DataFrame, col: str = "card_number",
                                flag: str = "is_card_number_valid") -> DataFrame:
    """Flag card numbers that are all ASCII digits; set the others to NULL."""
    return null_unless(flag_digits(df, col, flag), col, F.col(flag))


def sales_channel(store_code: Column, prefix: str = "WEB") -> Column:
    """'web' for codes starting with ``prefix`` (case-sensitive), else 'offline'."""
    return F.when(store_code.startswith(prefix), "web").when(store_code.isNotNull(), "offline")


def add_sales_channel(df: DataFrame, prefix: str = "WEB", col: str = "web_or_offline") -> DataFrame:
    return df.withColumn(col, sales_channel(F.col("store_code"), prefix))


def impute_mean(df: DataFrame, col: str) -> DataFrame:
    """Replace NULLs with the mean of the non-NULL values.

    The mean is a global aggregate (partial on every partition) used as a
    scalar subquery: Spark computes it once and inlines the value, no join.
    """
    return df.withColumn(col, F.coalesce(F.col(col), df.agg(F.avg(col)).scalar()))


def null_tokens(df: DataFrame, cols: Sequence[str] | None = None,
                tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Turn cells that are exactly one of ``tokens`` into NULL (string columns)."""
    string_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    cols = [c for c in (cols or df.columns) if c in string_cols]
    return df.withColumns({c: F.when(~F.col(c).isin(list(tokens)), F.col(c)) for c in cols})


def distinct_rows(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Remove rows equal in every column but ``ignore``; NULLs compare equal.

    Hash aggregation with map-side combining, so heavily repeated rows
    collapse before the shuffle.
    """
    keep = [c for c in df.columns if c not in ignore]
    return df.select(*keep).distinct()


def dedup_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per key in ``order_by`` order; NULL keys form one group.

    Expressed as ``min_by`` over a packed row, which Spark aggregates
    partially before the shuffle: a key holding a third of all rows is
    reduced to one candidate per partition instead of being sorted in one
    task, as a ``row_number`` window would.
    """
    others = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_by])
    firsts = df.groupBy(*keys).agg(F.min_by(F.struct(*others), order).alias("_first"))
    return firsts.select(*keys, "_first.*").select(*df.columns)


def last_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the last row per key in ``order_by`` order (newest wins)."""
    others = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_by])
    lasts = df.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_last"))
    return lasts.select(*keys, "_last.*").select(*df.columns)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union-all aligned by column name; absent columns become NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def add_missing_keys(dim: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Append key-only placeholder rows for keys used elsewhere but absent from ``dim``."""
    wanted = keys_df.select(key).where(F.col(key).isNotNull()).distinct()
    missing = wanted.join(dim.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    placeholders = missing.select(*[F.col(key) if c == key
                                    else F.lit(None).cast(dim.schema[c].dataType).alias(c)
                                    for c in dim.columns])
    return dim.unionByName(placeholders)
