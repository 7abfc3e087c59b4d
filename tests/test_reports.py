"""Reports against brute-force restatements in plain Python."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators.analytics import next_event, running_max_before
from tillroll.plans import checks, reports
from tillroll.plans.warehouse import Warehouse


def test_mean_gap_case(spark):
    rows = [("10:00:00", 1, 2020, 5), ("10:00:00", 1, 2020, 5), ("11:00:00", 1, 2020, 5), ("14:00:00", 1, 2020, 5),
            ("09:00:00", 1, 2019, 5)]
    dates = spark.createDataFrame(rows, "timestamp string, month int, year int, day int")
    got = reports.longest_mean_gaps(dates).collect()
    assert [(r.year, r.avg_time_difference_seconds) for r in got] == [(2020, 7200.0)]


def test_gaps_match_brute_force(spark, sf001):
    wh = Warehouse(spark, sf001)
    times = reports.distinct_sale_times(wh.dates)
    got = {(r.year, r.sale_time): r.n for r in
           next_event(times, ["year"], "sale_time", F.date_trunc("day", "sale_time"), "n").collect()}
    by_year = {}
    for (year, t) in got:
        by_year.setdefault(year, []).append(t)
    for year, ts in by_year.items():
        ts.sort()
        for a, b in zip(ts, ts[1:] + [None]):
            assert got[(year, a)] == b


def test_gap_mean_equals_mean_of_gaps(spark, sf001):
    wh = Warehouse(spark, sf001)
    fast = {r.year: r.avg_time_difference_seconds for r in reports.longest_mean_gaps(wh.dates, k=100).collect()}
    gaps = reports.gaps_between_sales(wh.dates).where(F.col("gap_seconds").isNotNull())
    slow = {r.year: r.m for r in gaps.groupBy("year").agg(F.avg("gap_seconds").alias("m")).collect()}
    assert fast.keys() == slow.keys()
    for y in fast:
        assert fast[y] == pytest.approx(slow[y])


def test_running_max_matches_brute_force(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/date_details.parquet")
    small_blocks = checks.late_rows(raw, 86400, block_size=997).collect()
    one_block = checks.late_rows(raw, 86400, block_size=1 << 30).collect()
    assert sorted(small_blocks) == sorted(one_block)
    df = spark.createDataFrame([(i, (i * 7919) % 101) for i in range(500)], "seq bigint, v int")
    got = {r.seq: r.m for r in running_max_before(df, "seq", "v", 37, "m").collect()}
    best = None
    for i in range(500):
        assert got[i] == best
        v = (i * 7919) % 101
        best = v if best is None else max(best, v)


def test_share_denominator_keeps_unknown_stores(spark):
    orders = spark.createDataFrame([("L", "P", 6), ("O", "P", 2), ("X", "P", 2)],
                                   "store_code string, product_code string, product_quantity bigint")
    products = spark.createDataFrame([("P", 10)], "product_code string, p int").select(
        "product_code", F.col("p").cast("decimal(18,2)").alias("product_price"))
    stores = spark.createDataFrame([("L", "Local"), ("O", "Outlet")], "store_code string, store_type string")
    got = {r.store_type: r.percentage_of_total_sales for r in
           reports.store_type_shares(orders, products, stores).collect()}
    assert got == {"Local": pytest.approx(60.0), "Outlet": pytest.approx(20.0)}


def test_null_country_counts_zero(spark):
    stores = spark.createDataFrame([("GB", "a"), (None, "b"), ("GB", "c")], "country_code string, locality string")
    got = {r.country_code: r.total_no_stores for r in reports.count_stores_by_country(stores).collect()}
    assert got == {"GB": 2, None: 0}


def test_top_months_put_null_revenue_first(spark):
    orders = spark.createDataFrame([("d1", "P", 1), ("d2", "Q", 1)],
                                   "date_uuid string, product_code string, product_quantity bigint")
    products = spark.createDataFrame([("P", None), ("Q", 5)], "product_code string, p int").select(
        "product_code", F.col("p").cast("decimal(18,2)").alias("product_price"))
    dates = spark.createDataFrame([("d1", 2020, 1), ("d2", 2020, 2)], "date_uuid string, year int, month int")
    got = [(r.month, r.total_sales) for r in reports.best_months(orders, products, dates).collect()]
    assert got[0] == (1, None) and got[1][0] == 2


def test_hot_store_does_not_change_channel_totals(spark):
    rows = [("WEB-1" if i % 3 == 0 else f"S-{i % 5}", "P", i % 4) for i in range(3000)]
    orders = spark.createDataFrame(rows, "store_code string, product_code string, product_quantity bigint")
    stores = spark.createDataFrame([("WEB-1", "Web portal", "GB", "x", 1)] +
                                   [(f"S-{k}", "Local", "GB", "x", 1) for k in range(5)],
                                   "store_code string, store_type string, country_code string, locality string, "
                                   "staff_numbers int")
    got = {r.web_or_offline: (r.number_of_sales, r.product_quantity_count)
           for r in reports.channel_sales(orders, stores).collect()}
    web = [q for s, _, q in rows if s == "WEB-1"]
    off = [q for s, _, q in rows if s != "WEB-1"]
    assert got == {"web": (len(web), sum(web)), "offline": (len(off), sum(off))}


def test_both_mean_gap_forms_agree(spark, sf001):
    wh = Warehouse(spark, sf001)
    fast = {r.year: r.avg_time_difference_seconds for r in reports.longest_mean_gaps(wh.dates, k=1000).collect()}
    slow = {r.year: r.avg_time_difference.total_seconds() for r in reports.mean_gaps_by_window(wh.dates).collect()}
    assert fast.keys() == slow.keys()
    for y in fast:
        assert fast[y] == pytest.approx(slow[y], abs=1e-3)


def test_unknown_dataset_raises(spark, sf001):
    from tillroll.plans import loads
    with pytest.raises(ValueError):
        loads.load_dataset(spark, "nope", sf001)
    with pytest.raises(ValueError):
        loads.land_raw(spark, "orders", sf001)


def test_reports_read_the_written_warehouse(spark, sf001, scratch):
    import os
    from tillroll.plans import insights
    from tillroll.plans.warehouse import build_sales_warehouse
    target = os.path.join(scratch, "written-warehouse")
    build_sales_warehouse(spark, sf001, target).collect()
    for job in (reports.sales_share_by_store_type, reports.top_sales_year_months, reports.sale_gap_by_year,
                insights.cross_border_sales, insights.customer_order_summary):
        from_sources = sorted(map(tuple, job(spark, sf001).collect()), key=repr)
        from_tables = sorted(map(tuple, job(spark, sf001, warehouse=target).collect()), key=repr)
        assert from_sources == from_tables, job.__name__


def test_bucketed_rank_matches_definition(spark):
    import random
    rnd = random.Random(3)
    rows = [(rnd.choice(["GB", "DE", None]), f"S{i}", rnd.choice([None, 1, 2, 2, 3, 5, 8, 8, 8]) if i % 7 else
             rnd.randint(0, 40)) for i in range(400)]
    from tillroll.operators.analytics import rank_descending
    df = spark.createDataFrame(rows, "country_code string, store_code string, total_sales int")
    for buckets in (1, 4, 64):
        got = {r.store_code: r.sales_rank for r in
               rank_descending(df, "country_code", "total_sales", "sales_rank", buckets).collect()}
        for c, code, v in rows:
            same = [w for cc, _, w in rows if cc == c]
            expected = 1 + sum(1 for w in same if w is not None and (v is None or w > v))
            assert got[code] == expected, (buckets, code)


def test_late_rows_match_brute_force(spark, sf001):
    import datetime as dt
    import re
    raw = spark.read.parquet(f"{sf001}/date_details.parquet")
    newest, expected = None, {}
    for r in sorted(raw.collect(), key=lambda r: r.row_label):
        t = None
        parts_ok = all(re.fullmatch(r"[0-9]+", x or "") for x in (r.year, r.month, r.day))
        if parts_ok and int(r.year) < 2025 and re.fullmatch(r"[0-9]{2}:[0-9]{2}:[0-9]{2}", r.timestamp or ""):
            try:
                t = dt.datetime.strptime(f"{int(r.year):04d}-{int(r.month):02d}-{int(r.day):02d} {r.timestamp}",
                                         "%Y-%m-%d %H:%M:%S")
            except ValueError:
                t = None
        if t is not None:
            if newest is not None and (newest - t).total_seconds() > 86400:
                expected[r.row_label] = int((newest - t).total_seconds())
            newest = t if newest is None else max(newest, t)
    got = {r.row_label: r.lateness_seconds for r in checks.late_rows(raw).collect()}
    assert got == expected


def test_dataset_dispatch_runs_the_named_load(spark, sf001, scratch):
    import os
    from tillroll.plans import loads
    target = os.path.join(scratch, "dispatch-warehouse")
    by_name = loads.load_dataset(spark, "users", sf001, target)
    direct = loads.clean_users(spark.read.parquet(f"{sf001}/legacy_users.parquet"))
    assert by_name.count() == direct.count()
    assert loads.land_raw(spark, "store_details", sf001, target).count() > 0
