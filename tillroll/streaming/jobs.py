"""Streaming versions of the order, store and sale-time loads and reports.

Dimensions that a stream joins are written once when it starts, not cleaned
again in every micro-batch.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.functions.dates import assemble_date, assemble_timestamp, ntz_as_utc_instant, utc_instant_as_ntz
from tillroll.operators.cleaning import drop_columns, flag_and_null_invalid_cards, sales_channel
from tillroll.plans import loads
from tillroll.plans.ingest import merge_store_replies
from tillroll.sources.sinks import claim_table, mark_table, merge_latest, read_table, replace_table
from tillroll.plans.warehouse import Warehouse
from tillroll.session import cut_lineage, job_dir

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_OPTIONS = {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
                   "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}
DEFAULT_WATERMARK = "1 day"


def _join(base: str, name: str) -> str:
    return posixpath.join(base.rstrip("/"), name)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, spilling, checkpointed) unless configured.

    The state's rows are not counted, which would cost a look-up before each write.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    for option, value in ROCKSDB_OPTIONS.items():
        if spark.conf.get(option, None) is None:
            spark.conf.set(option, value)


def stream_path(spark: SparkSession, path: str) -> str:
    """A folder streams the files arriving in it; a single file is named by an exact glob."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and not fs.getFileStatus(hadoop_path).isDirectory():
        parent, name = posixpath.split(path.rstrip("/"))
        return f"{parent}/{{{name}}}"
    return path


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream (oldest files first)."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(stream_path(spark, path))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, path)
    return write


def clean_order_stream(orders: DataFrame) -> DataFrame:
    """Orders cleaned as the batch load does; repeated rows (in any micro-batch) pass once.

    Deduplication keeps every distinct row seen so far in the state store.
    """
    distinct = drop_columns(orders, loads.ORDER_DROPPED).dropDuplicates()
    return flag_and_null_invalid_cards(distinct).select(*loads.ORDER_COLUMNS)


# --- orders -------------------------------------------------------------------

def stream_orders_to_fact(spark: SparkSession, source: str, target: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Append cleaned, deduplicated orders arriving under ``source`` to the fact table."""
    use_rocksdb_state(spark)
    schema = spark.read.parquet(source).schema
    cleaned = clean_order_stream(read_stream(spark, source, schema, max_files))
    _run(cleaned.writeStream.format("parquet").outputMode("append").option("path", target), checkpoint)
    return spark.read.parquet(target)


def stream_monthly_revenue(spark: SparkSession, source: str, products: DataFrame, dates: DataFrame,
                           results: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Monthly units and revenue kept current as orders arrive; the results table is rewritten per batch."""
    use_rocksdb_state(spark)
    schema = spark.read.parquet(source).schema
    cleaned = clean_order_stream(read_stream(spark, source, schema, max_files))
    joined = (cleaned.join(cut_lineage(products.select("product_code", "product_price")), "product_code")
              .join(cut_lineage(dates.select("date_uuid", "year", "month")), "date_uuid"))
    per_month = joined.groupBy("year", "month").agg(
        F.sum("product_quantity").cast("bigint").alias("units"),
        F.sum(F.col("product_price") * F.col("product_quantity")).cast("decimal(38,2)").alias("total_sales"))
    _run(per_month.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(results)), checkpoint)
    return read_table(spark, results)


def stream_daily_channels(spark: SparkSession, source: str, dates: DataFrame, results: str,
                          checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Daily orders and units per sales channel kept current as orders arrive."""
    use_rocksdb_state(spark)
    schema = spark.read.parquet(source).schema
    cleaned = clean_order_stream(read_stream(spark, source, schema, max_files))
    days = dates.select("date_uuid", assemble_date("year", "month", "day").alias("sale_date"))
    dated = cleaned.join(cut_lineage(days.where(F.col("sale_date").isNotNull())), "date_uuid")
    per_day = dated.groupBy("sale_date", sales_channel(F.col("store_code")).alias("channel")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("product_quantity").cast("bigint").alias("units"))
    _run(per_day.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(results)), checkpoint)
    return read_table(spark, results)


def stream_hourly_counts(spark: SparkSession, source: str, dates: DataFrame, target: str, checkpoint: str,
                         watermark: str = DEFAULT_WATERMARK, max_files: int | None = None) -> DataFrame:
    """Hourly order counts by sale time; rows later than the watermark are dropped.

    Each order takes its sale time from the date-time dimension.  Counts are
    kept in state per hour and every micro-batch merges the hours it changed
    into the results table (the latest batch wins per hour), so the table
    always holds every hour seen.  An order arriving after the watermark has
    passed its hour no longer changes that hour.
    """
    use_rocksdb_state(spark)
    schema = spark.read.parquet(source).schema
    cleaned = clean_order_stream(read_stream(spark, source, schema, max_files))
    sale_time = assemble_timestamp("year", "month", "day", "timestamp")
    times = cut_lineage(dates.select("date_uuid", ntz_as_utc_instant(sale_time).alias("event_time")))
    timed = cleaned.join(times, "date_uuid")
    hourly = (timed.where(F.col("event_time").isNotNull()).withWatermark("event_time", watermark)
              .groupBy(F.window("event_time", "1 hour")).agg(
                  F.count(F.lit(1)).alias("order_count"),
                  F.sum("product_quantity").cast("bigint").alias("units")))
    out = hourly.select(utc_instant_as_ntz(F.col("window.start")).alias("hour_start"),
                        utc_instant_as_ntz(F.col("window.end")).alias("hour_end"), "order_count", "units")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.withColumn("_batch", F.lit(batch_id)), target, ["hour_start"], ["_batch"])

    _run(out.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return read_table(spark, target).drop("_batch")


# --- stores -------------------------------------------------------------------

def stream_store_records(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    """Merge each micro-batch of store replies into the current store table."""
    schema = spark.read.parquet(source).schema

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_store_replies(batch, target)

    _run(read_stream(spark, source, schema, max_files).writeStream.foreachBatch(merge), checkpoint)
    return read_table(spark, target)


# --- sale times ---------------------------------------------------------------

def mark_first_arrivals(rows: DataFrame) -> DataFrame:
    """Add ``reason`` to one micro-batch: NULL for the row that is kept of each new sale id, else ``duplicate_uuid``.

    ``rows`` holds, besides the sale-time rows, one row with ``_new`` set for each
    sale id that no earlier micro-batch had.  The lowest row label of a new id is kept.
    """
    order = Window.partitionBy("date_uuid").orderBy(F.desc("_new"), "row_label")
    after_mark = F.coalesce(F.lag("_new").over(order), F.lit(False))
    return (rows.withColumn("reason", F.when(~after_mark, "duplicate_uuid"))
            .where(~F.col("_new")).drop("_new"))


def stream_sale_times(spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str,
                      max_files: int | None = None) -> DataFrame:
    """Clean sale-time rows as they arrive; the first arrival of each sale id wins.

    Seen sale ids live in the state store.  Rows failing a check, and later
    rows of a kept id, go to the quarantine table with their reason.
    """
    use_rocksdb_state(spark)
    schema = spark.read.parquet(source).schema
    checked = loads.date_time_checks(read_stream(spark, source, schema, max_files))
    passing = checked.where(F.col("_reason").isNull()).drop("_reason").select(
        *loads.DATE_COLUMNS, "row_label")
    # Spark's own deduplication keeps the seen ids and passes each new one once
    new_ids = passing.select("date_uuid").dropDuplicates().withColumn("_new", F.lit(True))
    arrived = passing.withColumn("_new", F.lit(False)).unionByName(new_ids, allowMissingColumns=True)
    failed = checked.where(F.col("_reason").isNotNull()).select(
        "row_label", "date_uuid", F.col("_reason").alias("reason"))

    claim_table(spark, target)
    claim_table(spark, _join(quarantine, "dup"))

    def write(arrived_rows: DataFrame, batch_id: int) -> None:
        batch = mark_first_arrivals(arrived_rows).persist()
        kept = batch.where(F.col("reason").isNull()).select(*loads.DATE_COLUMNS)
        dupes = batch.where(F.col("reason").isNotNull()).select("row_label", "date_uuid", "reason")
        kept.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target)
        dupes.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(_join(quarantine, "dup"))
        mark_table(spark, target)
        mark_table(spark, _join(quarantine, "dup"))
        batch.unpersist()

    _run(arrived.writeStream.foreachBatch(write), _join(checkpoint, "kept"))
    _run(failed.writeStream.format("parquet").outputMode("append").option("path", _join(quarantine, "failed")),
         _join(checkpoint, "failed"))
    return spark.read.parquet(target).select(*loads.DATE_COLUMNS)


# --- orders and sale times together ---------------------------------------------

def stream_orders_with_times(spark: SparkSession, orders: str, date_details: str, base: str,
                             max_files: int | None = None) -> DataFrame:
    """Join orders with their sale times while both arrive, whichever comes first.

    Sale times are first cleaned into a table of their own, in which the first
    arrival of each sale id wins; that table and the orders are then joined as
    streams.  Both sides stay in the state store without a time limit, so no
    sale is given up as late.  Each match is appended once, also after a restart.
    """
    order_schema = spark.read.parquet(orders).schema
    times = _join(base, "times")
    stream_sale_times(spark, date_details, times, _join(base, "quarantine"), _join(base, "times_checkpoint"), max_files)
    # A batch of sale times repeated after a crash comes in new files with the same rows.
    dated = read_stream(spark, times, spark.read.parquet(times).schema, max_files).select(
        "date_uuid", assemble_timestamp("year", "month", "day", "timestamp").alias("sale_time")).where(
        F.col("date_uuid").isNotNull()).dropDuplicates(["date_uuid"])
    cleaned = clean_order_stream(read_stream(spark, orders, order_schema, max_files).where(F.col("date_uuid").isNotNull()))
    sales = cleaned.join(dated, "date_uuid").select(
        "index", "date_uuid", "sale_time", "user_uuid", "store_code", "product_code", "product_quantity")
    target = _join(base, "sales")
    _run(sales.writeStream.format("parquet").outputMode("append").option("path", target), _join(base, "sales_checkpoint"))
    return spark.read.schema(sales.schema).parquet(target)


# --- jobs over the landed sources -------------------------------------------------

def _stream_dir(spark: SparkSession, name: str, source_dir: str, streamed: str, *joined: str) -> str:
    """The folder in which a stream over a landed table keeps its results and checkpoint.

    Files arriving in a folder continue its stream.  A table landed as a single
    file is replaced under the same name, which a stream takes for a file it has
    read, so every landing of it, or of a table joined to it, starts a new stream.
    """
    source = tables.table_path(source_dir, streamed)
    if stream_path(spark, source) == source:
        return job_dir(spark, name, source_dir)
    files = [file for table in (streamed, *joined) for file in tables.source_files(spark, source_dir, table)]
    return job_dir(spark, name, "\n".join([source_dir, *files]))


def stream_clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the order stream into the fact table, going on where the last run stopped."""
    base = _stream_dir(spark, "stream_clean_orders", source_dir, tables.ORDERS)
    return stream_orders_to_fact(spark, tables.table_path(source_dir, tables.ORDERS),
                                 _join(base, "fact"), _join(base, "checkpoint"))


def stream_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue kept current from the order stream."""
    wh = Warehouse(spark, source_dir)
    base = _stream_dir(spark, "stream_revenue_by_month", source_dir, tables.ORDERS, tables.PRODUCT_LISTING,
                       tables.DATE_DETAILS)
    return stream_monthly_revenue(spark, tables.table_path(source_dir, tables.ORDERS), wh.products, wh.dates,
                                  _join(base, "results"), _join(base, "checkpoint"))


def stream_daily_channel_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily orders and units per sales channel from the order stream."""
    wh = Warehouse(spark, source_dir)
    base = _stream_dir(spark, "stream_daily_channel_sales", source_dir, tables.ORDERS, tables.DATE_DETAILS)
    return stream_daily_channels(spark, tables.table_path(source_dir, tables.ORDERS), wh.dates,
                                 _join(base, "results"), _join(base, "checkpoint"))


def stream_hourly_sales_watermarked(spark: SparkSession, source_dir: str,
                                    watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Hourly order counts by sale time, late rows beyond the watermark dropped."""
    wh = Warehouse(spark, source_dir)
    base = _stream_dir(spark, "stream_hourly_sales", source_dir, tables.ORDERS, tables.DATE_DETAILS)
    return stream_hourly_counts(spark, tables.table_path(source_dir, tables.ORDERS), wh.dates,
                                _join(base, "hourly"), _join(base, "checkpoint"), watermark)


def stream_store_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current record of each store, maintained from the reply stream."""
    base = _stream_dir(spark, "stream_store_latest", source_dir, tables.STORE_REPLIES)
    return stream_store_records(spark, tables.table_path(source_dir, tables.STORE_REPLIES),
                                _join(base, "stores"), _join(base, "checkpoint"))


def stream_date_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale-time rows cleaned as they arrive into the date-time dimension."""
    base = _stream_dir(spark, "stream_date_times", source_dir, tables.DATE_DETAILS)
    return stream_sale_times(spark, tables.table_path(source_dir, tables.DATE_DETAILS), _join(base, "dim"),
                             _join(base, "quarantine"), _join(base, "checkpoint"))


def stream_dated_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with their sale times, from the order stream and the sale-time stream."""
    base = _stream_dir(spark, "stream_dated_sales", source_dir, tables.ORDERS, tables.DATE_DETAILS)
    return stream_orders_with_times(spark, tables.table_path(source_dir, tables.ORDERS),
                                    tables.table_path(source_dir, tables.DATE_DETAILS), base)
