"""Streams that stop and restart give the batch loads' results."""

import os
import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.plans import loads
from tillroll.plans.warehouse import Warehouse
from tillroll.streaming import jobs


def split_into_files(df, order_col, folder, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one sub-folder per arrival."""
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    width = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}")
        df.where((F.col(order_col) >= lo + i * width) & (F.col(order_col) < lo + (i + 1) * width)) \
            .coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def arrive(paths, inbox):
    """Move prepared files into the stream's inbox, stamped with increasing arrival times."""
    import time
    os.makedirs(inbox, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(inbox, f"{os.path.basename(p)}-{name}")
                os.replace(os.path.join(p, name), target)
                now = time.time() + arrive.clock
                arrive.clock += 2
                os.utime(target, (now, now))


arrive.clock = 0


def test_clean_orders_stream_survives_restart(spark, sf001, scratch):
    base = os.path.join(scratch, f"stream-{uuid.uuid4().hex}")
    orders = tables.read_source(spark, sf001, tables.ORDERS)
    parts = split_into_files(orders, "level_0", os.path.join(base, "staged"), 4)
    inbox = os.path.join(base, "inbox")
    arrive(parts[:2], inbox)
    target, checkpoint = os.path.join(base, "fact"), os.path.join(base, "checkpoint")
    jobs.stream_orders_to_fact(spark, inbox, target, checkpoint, max_files=1)
    arrive(parts[2:], inbox)
    out = jobs.stream_orders_to_fact(spark, inbox, target, checkpoint, max_files=1)
    expected = sorted((tuple(r) for r in loads.clean_orders(orders).collect()), key=repr)
    assert sorted((tuple(r) for r in out.select(*loads.ORDER_COLUMNS).collect()), key=repr) == expected


def test_a_file_landed_anew_is_streamed_anew(spark, sf001, scratch):
    source = os.path.join(scratch, f"landed-{uuid.uuid4().hex}")
    os.makedirs(source)
    rows = pq.read_table(tables.table_path(sf001, tables.ORDERS)).slice(0, 400)
    for part in (rows.slice(0, 200), rows, rows):
        pq.write_table(part, tables.table_path(source, tables.ORDERS))
        expected = loads.clean_orders(tables.read_source(spark, source, tables.ORDERS)).collect()
        got = jobs.stream_clean_orders(spark, source).select(*loads.ORDER_COLUMNS).collect()
        assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, expected), key=repr)


def test_sale_time_stream_matches_batch_load(spark, sf001, scratch):
    base = os.path.join(scratch, f"stream-{uuid.uuid4().hex}")
    details = tables.read_source(spark, sf001, tables.DATE_DETAILS)
    parts = split_into_files(details, "row_label", os.path.join(base, "staged"), 3)
    inbox = os.path.join(base, "inbox")
    arrive(parts, inbox)
    out = jobs.stream_sale_times(spark, inbox, os.path.join(base, "dim"), os.path.join(base, "quarantine"),
                                 os.path.join(base, "checkpoint"), max_files=1)
    expected = sorted((tuple(r) for r in loads.clean_date_times(details).collect()), key=repr)
    assert sorted((tuple(r) for r in out.collect()), key=repr) == expected


def test_monthly_revenue_stream_matches_batch(spark, sf001):
    from tillroll.plans.insights import month_revenue
    wh = Warehouse(spark, sf001)
    streamed = {(r.year, r.month): r.total_sales for r in jobs.stream_revenue_by_month(spark, sf001).collect()}
    batch = {(r.year, r.month): r.total_sales for r in month_revenue(wh.orders, wh.products, wh.dates).collect()}
    assert streamed == batch


def test_store_stream_matches_merge(spark, sf001):
    from tillroll.plans.ingest import upsert_store_details
    streamed = sorted((tuple(r) for r in jobs.stream_store_latest(spark, sf001).collect()), key=repr)
    merged = sorted((tuple(r) for r in upsert_store_details(spark, sf001).collect()), key=repr)
    assert streamed == merged


def test_first_arrival_streams_chunks(spark):
    columns = ["timestamp", "month", "year", "day", "time_period", "date_uuid", "row_label", "_new"]
    schema = "timestamp string, month int, year int, day int, time_period string, date_uuid string, row_label long, _new boolean"

    def decide(labels, new):
        rows = [("10:00:00", 1, 2020, 1, "Morning", "x", label, False) for label in labels]
        marks = [(*[None] * 5, "x", None, True)] if new else []
        out = jobs.mark_first_arrivals(spark.createDataFrame(rows + marks, schema).repartition(3))
        assert out.columns == [*columns[:-1], "reason"]
        return [(r.row_label, r.reason) for r in out.orderBy("row_label").collect()]

    assert decide([9, 7, 3, 12, 5], new=True) == [(3, None), *((label, "duplicate_uuid") for label in (5, 7, 9, 12))]
    assert decide([1], new=False) == [(1, "duplicate_uuid")]


def test_sale_ids_seen_before_a_restart_go_to_quarantine(spark, scratch):
    base = os.path.join(scratch, f"stream-{uuid.uuid4().hex}")
    inbox, quarantine = os.path.join(base, "inbox"), os.path.join(base, "quarantine")
    schema = "row_label long, timestamp string, month string, year string, day string, time_period string, date_uuid string"
    # made-up sale times: repeated ids, also without one, within and across arrivals
    arrivals = [[(4, "a"), (2, "a"), (3, None), (5, None)], [(1, "a"), (6, "b"), (7, None), (8, "b")]]
    for k, rows in enumerate(arrivals):
        staged = os.path.join(base, f"part-{k}")
        spark.createDataFrame([(label, f"10:00:0{label}", "1", "2020", "1", "Morning", key) for label, key in rows], schema) \
            .coalesce(1).write.parquet(staged)
        arrive([staged], inbox)
        out = jobs.stream_sale_times(spark, inbox, os.path.join(base, "dim"), quarantine, os.path.join(base, "checkpoint"))
    assert {(r.date_uuid, r.timestamp[-1]) for r in out.collect()} == {("a", "2"), (None, "3"), ("b", "6")}
    assert out.count() == 3
    again = spark.read.parquet(os.path.join(quarantine, "dup")).collect()
    assert sorted(r.row_label for r in again) == [1, 4, 5, 7, 8]


def test_hourly_counts_with_and_without_late_rows(spark, sf001, scratch):
    from tillroll.functions.dates import assemble_timestamp
    base = os.path.join(scratch, f"stream-{uuid.uuid4().hex}")
    wh = Warehouse(spark, sf001)
    orders = tables.read_source(spark, sf001, tables.ORDERS)
    parts = split_into_files(orders, "level_0", os.path.join(base, "staged"), 3)
    sale = assemble_timestamp("year", "month", "day", "timestamp")
    batch = (wh.orders.join(wh.dates.select("date_uuid", sale.alias("t")), "date_uuid").where(F.col("t").isNotNull())
             .groupBy(F.date_trunc("hour", "t").alias("hour_start")).agg(F.count(F.lit(1)).alias("n")))
    expected = {r.hour_start: r.n for r in batch.collect()}
    # In order: every row is on time.
    arrive(parts, os.path.join(base, "inbox"))
    generous = jobs.stream_hourly_counts(spark, os.path.join(base, "inbox"), wh.dates, os.path.join(base, "all"),
                                         os.path.join(base, "cp-all"), watermark="36500 days", max_files=1)
    assert {r.hour_start: r.order_count for r in generous.collect()} == expected
    # The first third of the orders arrives last, behind a one-hour watermark: most of it is dropped.
    staged = split_into_files(orders, "level_0", os.path.join(base, "staged-late"), 3)
    late_inbox = os.path.join(base, "late-inbox")
    arrive(staged[1:], late_inbox)
    arrive(staged[:1], late_inbox)
    strict = jobs.stream_hourly_counts(spark, late_inbox, wh.dates, os.path.join(base, "strict"),
                                       os.path.join(base, "cp-strict"), watermark="1 hour", max_files=1)
    got = {r.hour_start: r.order_count for r in strict.collect()}
    assert all(got[h] <= expected[h] for h in got)
    assert sum(got.values()) < sum(expected.values())


def test_store_stream_survives_restart(spark, sf001, scratch):
    from tillroll.plans.ingest import merge_store_replies
    base = os.path.join(scratch, f"stream-{uuid.uuid4().hex}")
    replies = tables.read_source(spark, sf001, tables.STORE_REPLIES).withColumn(
        "_order", F.unix_micros(F.col("fetched_at").cast("timestamp")))
    parts = split_into_files(replies, "_order", os.path.join(base, "staged"), 3)
    inbox = os.path.join(base, "inbox")
    arrive(parts[:2], inbox)
    target, checkpoint = os.path.join(base, "stores"), os.path.join(base, "checkpoint")
    jobs.stream_store_records(spark, inbox, target, checkpoint, max_files=1)
    arrive(parts[2:], inbox)
    streamed = jobs.stream_store_records(spark, inbox, target, checkpoint, max_files=1)
    expected = merge_store_replies(replies.drop("_order"), os.path.join(base, "batch"))
    cols = expected.columns
    assert sorted(map(tuple, streamed.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, expected.collect()), key=repr)


def test_sales_are_dated_whichever_stream_is_ahead(spark, sf001, scratch):
    """Either stream first, cut differently, stopped in between, and with rows that arrive again."""
    orders, details = (tables.read_source(spark, sf001, t) for t in (tables.ORDERS, tables.DATE_DETAILS))
    time = jobs.assemble_timestamp("year", "month", "day", "timestamp").alias("sale_time")
    columns = ["index", "date_uuid", "sale_time", "user_uuid", "store_code", "product_code", "product_quantity"]
    expected = loads.clean_orders(orders).join(loads.clean_date_times(details).select("date_uuid", time), "date_uuid").select(columns)
    expected = sorted((tuple(r) for r in expected.collect()), key=repr)
    for order_parts, time_parts, orders_first in ((3, 2, True), (2, 3, False)):
        base = os.path.join(scratch, f"stream-{uuid.uuid4().hex}")
        sides = [(split_into_files(orders, "level_0", os.path.join(base, "staged-orders"), order_parts), os.path.join(base, "orders")),
                 (split_into_files(details, "row_label", os.path.join(base, "staged-times"), time_parts), os.path.join(base, "times-inbox"))]
        ahead, behind = sides if orders_first else sides[::-1]
        arrive(ahead[0], ahead[1])
        arrive(behind[0][:1], behind[1])
        run = lambda: jobs.stream_orders_with_times(spark, sides[0][1], sides[1][1], os.path.join(base, "job"), max_files=1)
        first = run().count()
        assert 0 < first < len(expected)
        arrive(behind[0][1:], behind[1])
        again = os.path.join(base, "again")
        orders.limit(500).coalesce(1).write.parquet(again)
        arrive([again], sides[0][1])
        assert sorted((tuple(r) for r in run().select(columns).collect()), key=repr) == expected
