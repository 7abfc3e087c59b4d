"""Sources, merges and restartable loads: round trips and batch independence."""

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.plans import ingest, loads
from tillroll.sources.documents import read_document_tables
from tillroll.sources.files import (DATE_TEXT_COLUMNS, PRODUCT_TEXT_COLUMNS, read_json_table, read_csv,
                                    write_column_json, write_csv)
from tillroll.sources.service import fetch_records, latest_successes, pending_keys


def fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")


def rows_of(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_restart_load_equals_one_pass(spark, sf001, scratch):
    orders = tables.read_source(spark, sf001, tables.ORDERS)
    expected = rows_of(loads.clean_orders(orders), loads.ORDER_COLUMNS)
    target = fresh(scratch, "batched")
    assert ingest.load_orders_in_batches(orders, target, batches=6, stop_after=2) is None
    assert ingest.load_orders_in_batches(orders, target, batches=6, stop_after=1) is None
    done = ingest.load_orders_in_batches(orders, target, batches=6)
    assert rows_of(done, loads.ORDER_COLUMNS) == expected


def test_restart_load_takes_rows_without_and_below_the_reached_level(spark, sf001, scratch):
    orders = tables.read_source(spark, sf001, tables.ORDERS).limit(300).localCheckpoint()
    low, high = orders.agg(F.min("level_0"), F.max("level_0")).first()
    middle = (low + high) // 2
    level = F.when(F.col("level_0") % 5 > 0, F.col("level_0"))  # every fifth row loses its number for the test
    orders = orders.withColumn("level_0", level)
    target = fresh(scratch, "gaps")
    first = orders.where(F.col("level_0") > middle)
    for part in (first, orders, orders):
        got = ingest.load_orders_in_batches(part, target, batches=3)
        assert rows_of(got, loads.ORDER_COLUMNS) == rows_of(loads.clean_orders(part), loads.ORDER_COLUMNS)
    unnumbered = orders.where(F.col("level_0").isNull())
    for part in (unnumbered, unnumbered.limit(0)):
        got = ingest.load_orders_in_batches(part, fresh(scratch, "unnumbered"))
        assert rows_of(got, loads.ORDER_COLUMNS) == rows_of(loads.clean_orders(part), loads.ORDER_COLUMNS)


def test_restart_load_starts_anew_when_the_source_was_replaced(spark, sf001, scratch):
    orders = tables.read_source(spark, sf001, tables.ORDERS).limit(300).localCheckpoint()
    source = fresh(scratch, "landed")
    path = tables.table_path(source, tables.ORDERS)
    low, high = orders.agg(F.min("level_0"), F.max("level_0")).first()
    late, early = (orders.where(c) for c in (F.col("level_0") > (low + high) // 2, F.col("level_0") <= (low + high) // 2))
    for part, mode, expected in ((late, "overwrite", late), (early, "overwrite", early), (late, "append", orders)):
        part.write.mode(mode).parquet(path)
        before = ingest._order_target(spark, source)
        got = ingest.restart_order_load(spark, source)
        assert rows_of(got, loads.ORDER_COLUMNS) == rows_of(loads.clean_orders(expected), loads.ORDER_COLUMNS)
        assert ingest._order_target(spark, source) == before


def test_order_merge_independent_of_batches(spark, sf001, scratch):
    orders = tables.read_source(spark, sf001, tables.ORDERS)
    one = rows_of(ingest.merge_orders(orders, fresh(scratch, "m1"), batches=1), loads.ORDER_COLUMNS)
    five = rows_of(ingest.merge_orders(orders, fresh(scratch, "m5"), batches=5), loads.ORDER_COLUMNS)
    assert one == five
    assert len({r[0] for r in one}) == len(one)


def test_store_merge_is_idempotent(spark, sf001, scratch):
    replies = tables.read_source(spark, sf001, tables.STORE_REPLIES)
    target = fresh(scratch, "stores")
    first = rows_of(ingest.merge_store_replies(replies, target, batches=3), ["store_code", "store_number"])
    again = rows_of(ingest.merge_store_replies(replies, target, batches=1), ["store_code", "store_number"])
    assert first == again


def fake_service(url, headers, timeout):
    """Made-up store service for the test: store 3 always fails, store 5 fails once."""
    key = int(url.rsplit("/", 1)[1])
    if key == 3:
        return 404, '{"message": "Store not found"}'
    if key == 5 and not headers.get("retried"):
        headers["retried"] = "1"
        return 503, None
    return 200, json.dumps({"index": key, "store_code": f"S-{key}", "address": "x"})


def test_fetch_retries_and_side_output(spark):
    keys = spark.range(8).withColumnRenamed("id", "store_number")
    replies = fetch_records(keys, "http://service/stores/{key}", transport=fake_service, backoff=0.0,
                            partitions=2).cache()
    ok = {r.store_number: r.store_code for r in latest_successes(replies).collect()}
    assert ok == {k: f"S-{k}" for k in range(8) if k != 3}
    failed = pending_keys(replies).collect()
    assert [(r.store_number, r.last_status, r.attempts) for r in failed] == [(3, 404, 1)]


def text_pages(content: bytes):
    """Decode a made-up document format: pages split by form feeds, cells by '|'."""
    return [[line.split("|") for line in page.splitlines() if line]
            for page in content.decode("utf-8").split("\f")]


def test_document_tables_align_by_header(spark, scratch):
    folder = fresh(scratch, "docs")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("card_number|expiry_date|card_provider|date_payment_confirmed\n1|01/30|Visa|2020-01-01\n"
                "\fcard_number|expiry_date|card_provider|date_payment_confirmed\n2|02/30\n")
    with open(os.path.join(folder, "b.txt"), "w") as f:
        f.write("card_provider|card_number|date_payment_confirmed|expiry_date\nAmex|3|2021-01-01|03/30|extra\n")
    got = {r.card_number: r for r in read_document_tables(spark, folder, text_pages).collect()}
    assert got["1"].card_provider == "Visa" and got["1"].page == 0 and got["1"].row == 1
    assert got["2"].expiry_date == "02/30" and got["2"].card_provider is None and got["2"].page == 1
    assert got["3"].card_provider == "Amex" and got["3"].expiry_date == "03/30"


def test_csv_round_trip_with_odd_values(spark, scratch):
    # Odd rows made up for the test: commas, doubled quotes, line breaks, padding and null tokens.
    rows = [(0, 'Lamp, "deluxe"', "£1,200.00", "1kg", "homeware", "1", "2020-01-01", "u", "Removed", "P0"),
            (1, "  padded  ", "N/A", "", "line\nbreak", None, "NULL", "u", "nan", "P1")]
    df = spark.createDataFrame(rows, "csv_row bigint, " + ", ".join(f"{c} string" for c in PRODUCT_TEXT_COLUMNS))
    folder = fresh(scratch, "csv")
    write_csv(df, folder)
    got = {r.csv_row: r for r in read_csv(spark, folder, PRODUCT_TEXT_COLUMNS).collect()}
    assert got[0].product_name == 'Lamp, "deluxe"' and got[0].product_price == "£1,200.00"
    assert got[1].product_name == "  padded  " and got[1].category == "line\nbreak"
    assert got[1].product_price is None and got[1].weight is None and got[1].date_added is None
    assert got[1].removed is None and got[1].EAN is None


def test_column_json_round_trip(spark, sf001, scratch):
    details = tables.read_source(spark, sf001, tables.DATE_DETAILS)
    folder = fresh(scratch, "json")
    write_column_json(details, folder, rows_per_document=700)
    back = read_json_table(spark, folder)
    cols = ["row_label", *DATE_TEXT_COLUMNS]
    assert rows_of(back, cols) == rows_of(details, cols)


def test_tables_never_replace_foreign_folders(spark, scratch):
    import pytest
    from tillroll.sources.sinks import replace_table
    folder = fresh(scratch, "foreign")
    os.makedirs(folder)
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("kept\n")
    df = spark.range(3)
    with pytest.raises(ValueError):
        replace_table(df, folder)
    assert os.path.exists(os.path.join(folder, "notes.txt"))
    own = fresh(scratch, "own")
    replace_table(df, own)
    assert replace_table(spark.range(5), own).count() == 5


def flaky_service(url, headers, timeout):
    """Made-up store service for the test: store 3 is not found yet."""
    key = int(url.rsplit("/", 1)[1])
    if key == 3:
        return 404, '{"message": "Store not found"}'
    return 200, json.dumps({"index": key, "store_code": f"S-{key}", "address": "x"})


def healed_service(url, headers, timeout):
    """Made-up store service for the test: every store answers."""
    key = int(url.rsplit("/", 1)[1])
    return 200, json.dumps({"index": key, "store_code": f"S-{key}", "address": "y"})


def test_fetch_resumes_with_keys_that_never_succeeded(spark, scratch):
    keys = spark.range(6).withColumnRenamed("id", "store_number")
    landed = fresh(scratch, "replies")
    first = ingest.fetch_and_land(spark, keys, "http://service/stores/{key}", landed, transport=flaky_service,
                                  partitions=2, backoff=0.0)
    assert first.count() == 6
    assert [r.store_number for r in pending_keys(first).collect()] == [3]
    second = ingest.fetch_and_land(spark, keys, "http://service/stores/{key}", landed, transport=healed_service,
                                   partitions=2, backoff=0.0)
    assert second.count() == 7
    assert pending_keys(second).count() == 0
    latest = {r.store_number: r.address for r in latest_successes(second).collect()}
    assert latest == {0: "x", 1: "x", 2: "x", 3: "y", 4: "x", 5: "x"}


def breaking_service(url, headers, timeout):
    """Made-up store service for the test: the call for store 17 ends the whole fetch."""
    if url.endswith("/17"):
        raise RuntimeError("the fetch was stopped")
    return flaky_service(url, headers, timeout)


def test_stopped_fetch_keeps_the_replies_of_finished_blocks(spark, scratch):
    keys = spark.range(10, 30).withColumnRenamed("id", "store_number")
    landed = fresh(scratch, "stopped")
    options = {"partitions": 2, "backoff": 0.0, "block_size": 4}
    with pytest.raises(Exception, match="the fetch was stopped"):
        ingest.fetch_and_land(spark, keys, "http://service/stores/{key}", landed, transport=breaking_service, **options)
    before = {r.store_number for r in spark.read.parquet(landed).collect()}
    assert before and 17 not in before
    after = ingest.fetch_and_land(spark, keys, "http://service/stores/{key}", landed, transport=healed_service, **options)
    assert after.count() == 20  # no key was called again after its success
    latest = {r.store_number: r.address for r in latest_successes(after).collect()}
    assert latest == {key: "x" if key in before else "y" for key in range(10, 30)}


def test_json_records_round_trip(spark, sf001, scratch):
    from tillroll.sources.files import read_json_table
    details = tables.read_source(spark, sf001, tables.DATE_DETAILS)
    folder = fresh(scratch, "records")
    details.write.json(folder)
    back = read_json_table(spark, folder, orient="records")
    cols = ["row_label", *DATE_TEXT_COLUMNS]
    assert rows_of(back, cols) == rows_of(details, cols)


def test_batches_compare_rows_before_blanking_cards(spark, scratch):
    # Made-up order rows for the test; each level_0 lands in its own batch.
    schema = ("level_0 bigint, index bigint, date_uuid string, first_name string, last_name string, "
              "user_uuid string, card_number string, store_code string, product_code string, col_1 double, "
              "product_quantity bigint")
    rows = [(0, 1, "d", "a", "b", None, "??1", "S", "P", None, 1),
            (1, 1, "d", "A ", "b", None, "??1", "S", "P", None, 1),
            (2, 1, "d", "a", "b", None, "??2", "S", "P", None, 1),
            (3, 2, None, "a", "b", "u", "123", "S", None, None, None),
            (4, 2, None, "z", "y", "u", "123", "S", None, None, None)]
    orders = spark.createDataFrame(rows, schema)
    got = ingest.load_orders_in_batches(orders, fresh(scratch, "batches"), batches=5)
    expected = loads.clean_orders(orders)
    assert rows_of(got, loads.ORDER_COLUMNS) == rows_of(expected, loads.ORDER_COLUMNS)
    assert got.count() == 3


def test_whole_stored_orders_are_not_shuffled_for_a_later_batch(spark, scratch):
    base = os.path.join(scratch, f"orders-{uuid.uuid4().hex}")
    # made-up orders: each number comes again in the second half, one of them changed
    rows = [(k, k % 50, "d", None, "u", "4111", "s", "p", None, 1 + (k == 99)) for k in range(100)]
    orders = spark.createDataFrame(rows, "level_0 long, index long, date_uuid string, first_name string, user_uuid string, "
                                         "card_number string, store_code string, product_code string, col_1 string, "
                                         "product_quantity long").withColumn("last_name", F.lit(None).cast("string"))
    ingest.load_orders_in_batches(orders, base, batches=2, stop_after=1)
    hashed = orders.select(*ingest.ORDER_DEDUP_COLUMNS).withColumn(
        ingest.ROW_HASH, F.xxhash64(*ingest.ORDER_DEDUP_COLUMNS))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        new = ingest._not_in_earlier_batches(spark, hashed, base, 1)
        assert [(r["index"], r.product_quantity) for r in new.collect()] == [(49, 2)]
        plan = new._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("BroadcastHashJoin") == 3 and plan.count("SortMergeJoin") == 1
    assert ingest.load_orders_in_batches(orders, base, batches=2).count() == 51
