import datetime as dt
import json
import posixpath
import random

import pytest
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.plans import checks, history, ingest, loads
from tillroll.plans.sales_data import column_counts
from tillroll.sources.files import read_json_table, write_column_json
from tillroll.sources.sinks import merge_latest, name_table, read_table, replace_table, table_versions


def test_a_name_moves_to_each_new_version(spark, scratch):
    path = posixpath.join(scratch, "named")
    replace_table(spark.range(3), path)
    name_table(spark, path, "shop", "numbers")
    replace_table(spark.range(5), path)
    assert spark.sql("SELECT count(*) FROM shop.numbers").first()[0] == 3  # until the name moves
    name_table(spark, path, "shop", "numbers")
    assert spark.sql("SELECT count(*) FROM shop.numbers").first()[0] == 5
    with pytest.raises(Exception, match="stop"):
        replace_table(spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("stop"))).alias("id")), path)
    name_table(spark, path, "shop", "numbers")
    assert spark.sql("SELECT count(*) FROM shop.numbers").first()[0] == 5 and read_table(spark, path).count() == 5
    assert len(table_versions(spark, path)) == 2
    replace_table(spark.range(2).withColumnRenamed("id", "other"), path)
    with pytest.raises(ValueError, match="columns"):
        name_table(spark, path, "shop", "numbers")
    other = posixpath.join(scratch, "other")
    replace_table(spark.range(1), other)
    with pytest.raises(ValueError, match="refusing"):
        name_table(spark, other, "shop", "numbers")


def test_orders_merge_into_the_loaded_table(spark, sf001, scratch):
    warehouse = posixpath.join(scratch, "shared")
    loaded = loads.load_orders(spark, sf001, warehouse)
    raw = tables.read_source(spark, sf001, tables.ORDERS)
    merged = ingest.merge_orders(raw, f"{warehouse}/orders_table", batches=2)
    own = ingest.merge_orders(raw, f"{warehouse}/orders_by_index")
    assert merged.columns == loaded.columns
    assert merged.exceptAll(own).isEmpty() and own.exceptAll(merged).isEmpty()
    again = merge_latest(spark.createDataFrame([], "index long, level_0 long"), f"{warehouse}/orders_table", ["index"], ["level_0"])
    assert again.count() == merged.count()


def test_counts_of_columns(spark):
    rows = [(1, "a", None), (2, "a", None), (2, None, None), (3, "A", None)]
    df = spark.createDataFrame(rows, "n int, t string, nothing double")
    found = {r.column_name: tuple(r)[2:] for r in column_counts(df, "made").collect()}
    assert found == {"n": (4, 4, 3), "t": (4, 3, 2), "nothing": (4, 0, 0)}
    assert {tuple(r)[2:] for r in column_counts(df.limit(0), "made").collect()} == {(0, 0, 0)}


def test_a_large_json_document_is_read_in_proportion(spark, scratch):
    columns = ["month", "time_period"]
    rows = spark.range(200_000).selectExpr("id as row_label", "if(id % 9 = 0, null, string(id)) as month", "'x' as time_period")
    path = posixpath.join(scratch, "large-json")
    write_column_json(rows, path, columns=columns, rows_per_document=200_000)
    found = read_json_table(spark, path, columns=columns)
    assert found.count() == 200_000 and found.exceptAll(rows).isEmpty()


def test_every_order_key_has_a_row_without_orders(spark):
    orders = spark.createDataFrame([], "product_code string, store_code string, product_quantity long")
    dims = [(k, spark.createDataFrame([("a",)], f"{k} string")) for k in ("product_code", "store_code")]
    found = {tuple(r) for r in checks.orphan_counts_all(orders, dims).collect()}
    assert found == {("product_code", 0, 0, 0, 0), ("store_code", 0, 0, 0, 0)}


def made_up_replies():
    """Invented replies: changes, returns to earlier values, failures, a code under two keys, junk."""
    draw, start = random.Random(6), dt.datetime(2025, 7, 1)
    rows = []
    for k in range(160):
        body = json.dumps({"index": k, "store_code": f"S{draw.randrange(4)}", "staff_numbers": str(draw.randrange(2)),
                           "locality": draw.choice([None, "Ulm"])})
        body = draw.choice([body] * 8 + ['{"index": 1}', "junk"])
        rows.append((draw.randrange(9), start + dt.timedelta(hours=k // 2, minutes=k % 2), draw.choice([200] * 5 + [500]), body))
    return rows


def versions_by_hand(rows):
    found, last = [], {}
    for number, at, status, body in sorted(rows, key=lambda r: (r[1], r[0])):
        fields = json.loads(body) if status == 200 and body.startswith("{") else {}
        code = fields.get("store_code")
        if code:
            now = (fields["staff_numbers"], fields["locality"])
            if code not in last or last[code][0] != now:
                if code in last:
                    last[code][1][3] = at
                last[code] = (now, [code, last[code][1][1] + 1 if code in last else 1, at, None, *now])
                found.append(last[code][1])
    return sorted(map(tuple, found), key=repr)


def test_history_is_the_same_for_every_order_and_split_of_replies(spark, scratch):
    rows = made_up_replies()
    schema = "store_number long, fetched_at timestamp, status int, body string"
    for seed, parts in enumerate((1, 2, 4)):
        random.Random(seed).shuffle(rows)
        target = posixpath.join(scratch, f"history-{parts}")
        for part in range(parts):
            some = spark.createDataFrame(rows[part::parts], schema)
            found = history.merge_store_history(some, target)
        found = history.merge_store_history(some, target)  # once more: nothing changes
        kept = found.select("store_code", "version", "valid_from", "valid_to", "staff_numbers", "locality").collect()
        assert sorted(map(tuple, kept), key=repr) == versions_by_hand(rows)
