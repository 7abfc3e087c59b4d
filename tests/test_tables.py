from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tillroll.functions.numbers import coerce_number, parse_price
from tillroll.plans import checks, ingest, loads
from tillroll.plans.identity import connected_accounts
from tillroll.sources.sinks import read_table, replace_table


def test_a_failed_write_keeps_the_table_and_can_be_repeated(spark, scratch):
    path = f"{scratch}/kept"
    broken = spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        replace_table(broken, path)
    first = replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        replace_table(broken, path)
    assert read_table(spark, path).count() == 3
    assert replace_table(spark.range(7), path).count() == 7
    assert first.count() == 3 and read_table(spark, path).count() == 7


def test_loads_side_by_side_return_their_own_rows(spark, sf001, scratch):
    jobs = [loads.load_store_details, loads.load_store_details_keep_missing] * 2
    with ThreadPoolExecutor(4) as pool:
        counts = list(pool.map(lambda job: job(spark, sf001, f"{scratch}/siblings").count(), jobs))
    alone = [job(spark, sf001, f"{scratch}/alone").count() for job in jobs[:2]]
    assert counts == alone * 2


def test_a_restarted_order_load_takes_in_new_orders(spark, sf001, scratch):
    orders = spark.read.parquet(f"{sf001}/orders_table.parquet")
    middle = orders.approxQuantile("level_0", [0.6], 0.01)[0]
    target = f"{scratch}/restarted"
    assert ingest.load_orders_in_batches(orders.where(F.col("level_0") < middle), target, 4, stop_after=2) is None
    loaded = ingest.load_orders_in_batches(orders, target, batches=3)
    expected = loads.clean_orders(orders).select(loaded.columns)
    assert loaded.exceptAll(expected).isEmpty() and expected.exceptAll(loaded).isEmpty()


def test_rejected_and_loaded_sale_times_are_all_rows(spark, sf001, scratch):
    checks.reject_date_details(spark, sf001, f"{scratch}/rejects")
    rejected = read_table(spark, f"{scratch}/rejects/dim_date_times_rejected").count()
    kept = loads.load_date_times(spark, sf001, f"{scratch}/rejects").count()
    assert rejected + kept == spark.read.parquet(f"{sf001}/date_details.parquet").count()


def test_accounts_are_linked_over_a_long_chain(spark):
    users = [(f"u{k:03}", f"mail{k // 2}@example.com", f"{(k + 1) // 2:09}") for k in range(260)]
    table = spark.createDataFrame([*users, ("alone", None, None)], "user_uuid string, email_address string, phone_number string")
    found = {r.user_uuid: (r.cluster_id, r.cluster_size) for r in connected_accounts(table).collect()}
    assert found.pop("alone") == ("alone", 1)
    assert set(found.values()) == {("u000", 260)}


def test_numbers_beyond_a_double_are_null_and_prices_round_once(spark):
    row = spark.range(1).select(coerce_number(F.lit("1e999")), coerce_number(F.lit("-2.5")),
                                parse_price(F.lit("£1.00499999999999")), parse_price(F.lit("£1.005"))).first()
    assert [str(value) for value in row] == ["None", "-2.5", "1.00", "1.01"]
