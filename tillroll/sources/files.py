"""File layouts of the catalogue (CSV) and the sale times (column-wise JSON)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from tillroll.operators.cleaning import NULL_TOKENS, null_tokens
from tillroll.sources.sinks import claim_table, mark_table

PRODUCT_TEXT_COLUMNS = ("product_name", "product_price", "weight", "category", "EAN",
                        "date_added", "uuid", "removed", "product_code")
DATE_TEXT_COLUMNS = ("timestamp", "month", "year", "day", "time_period", "date_uuid")

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header; quote fields when needed, double quotes, NULL as empty.

    Outer white space is written as it is (Spark would trim it by default).
    Files written earlier to ``path`` by this library are replaced.
    """
    claim_table(df.sparkSession, path)
    (df.write.mode("overwrite")
     .options(**_CSV_OPTIONS)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").option("emptyValue", "")
     .csv(path))
    mark_table(df.sparkSession, path)


def read_csv(spark: SparkSession, path: str, columns: Sequence[str],
             tokens: Sequence[str] = NULL_TOKENS, key: str | None = "csv_row", multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header under a fixed all-text schema.

    Quoted fields may hold commas, doubled quotes and, with ``multi_line``, line
    breaks; without it, a large file is shared by many tasks.  Cells
    exactly equal to one of ``tokens`` read as NULL.  ``key``, when given, is
    the leading row-position column and is read as a number.
    """
    names = ([key] if key else []) + list(columns)
    schema = StructType([StructField(n, StringType()) for n in names])
    df = (spark.read.options(**_CSV_OPTIONS).option("multiLine", str(multi_line).lower())
          .option("mode", "PERMISSIVE").option("nullValue", None)
          .schema(schema).csv(path))
    df = null_tokens(df, list(columns), tokens)
    if key:
        df = df.withColumn(key, F.col(key).try_cast("bigint"))
    return df


def write_column_json(df: DataFrame, path: str, label: str = "row_label",
                      columns: Sequence[str] = DATE_TEXT_COLUMNS, rows_per_document: int = 1000) -> None:
    """Write rows as JSON documents laid out column by column.

    Each document is ``{column: {label: value}}`` for a run of at most
    ``rows_per_document`` consecutive labels (so each document is bounded);
    documents are written one per line over several files.
    """
    run = F.floor(F.col(label) / rows_per_document)
    entries = [F.map_from_entries(F.collect_list(F.struct(F.col(label).cast("string"), F.col(c)))).alias(c)
               for c in columns]
    docs = df.groupBy(run.alias("_run")).agg(*entries)
    claim_table(df.sparkSession, path)
    docs.select(F.to_json(F.struct(*columns)).alias("value")).write.mode("overwrite").text(path)
    mark_table(df.sparkSession, path)


def read_json_table(spark: SparkSession, path: str, label: str = "row_label",
                    columns: Sequence[str] = DATE_TEXT_COLUMNS, multi_line: bool = False,
                    orient: str = "columns") -> DataFrame:
    """Read sale-time JSON into one row per label, whichever layout it uses.

    ``orient="columns"``: documents ``{column: {label: value}}``.  Every
    column is read as a map from label to text, so values (the time of day
    included) stay exactly as written.  The cells of each document are then
    grouped by label, so a large document is shared by many tasks.
    ``orient="records"``: one object per row (see ``read_json_records``).
    """
    if orient == "records":
        return read_json_records(spark, path, columns, label, multi_line)
    if orient != "columns":
        raise ValueError(f"unknown JSON layout {orient!r}; expected 'columns' or 'records'")
    schema = StructType([StructField(c, MapType(StringType(), StringType())) for c in columns])
    docs = (spark.read.schema(schema).option("multiLine", str(multi_line).lower()).json(path)
            .withColumn("_document", F.monotonically_increasing_id()))
    named = F.explode(F.array(*[F.struct(F.lit(k).alias("column"), F.col(c).alias("cells")) for k, c in enumerate(columns)]))
    cells = (docs.select("_document", named.alias("_part"))
             .select("_document", "_part.column", F.explode("_part.cells").alias("_label", "value")))
    rows = cells.groupBy("_document", "_label").agg(
        *[F.max(F.when(F.col("column") == k, F.col("value"))).alias(c) for k, c in enumerate(columns)])
    return rows.select(F.col("_label").try_cast("bigint").alias(label), *columns)


def read_json_records(spark: SparkSession, path: str, columns: Sequence[str] = DATE_TEXT_COLUMNS,
                      label: str | None = "row_label", multi_line: bool = False) -> DataFrame:
    """Read JSON laid out as records (one object per row, or arrays of them) under a fixed text schema.

    Values are kept as text (numbers become their text, the time of day is
    never parsed); ``label``, when given, is read as a number.
    """
    names = ([label] if label else []) + list(columns)
    schema = StructType([StructField(n, StringType()) for n in names])
    df = spark.read.schema(schema).option("multiLine", str(multi_line).lower()).json(path)
    if label:
        df = df.withColumn(label, F.col(label).try_cast("bigint"))
    return df
