"""Cleaners on small hand-built tables (the step order matters)."""

import json

import pytest
from pyspark.sql import functions as F

from tillroll.operators.cleaning import add_missing_keys, dedup_first
from tillroll.plans import loads
from tillroll.sources.service import latest_successes


def _reply(code, address, lon, lat, locality="Town", staff="5", opening="2001-02-03", store_type=" outlet "):
    return json.dumps({"index": 0, "address": address, "longitude": lon, "lat": None, "locality": locality,
                       "store_code": code, "staff_numbers": staff, "opening_date": opening,
                       "store_type": store_type, "latitude": lat, "country_code": "GB", "continent": "Europe"})


def test_store_step_order(spark):
    import datetime as dt
    # Made-up store service replies for the test.
    rows = [(0, "A", "set", "10", "50"), (1, "A", "set", "20", "50"), (2, "B", "set", "N/A", "90"),
            (3, "C", None, "170", "50"), (4, "D", "set", "30", "91"), (5, "D", "set", "40", "50"),
            (6, "WEB-1", "set", None, None)]
    replies = spark.createDataFrame(
        [(n, dt.datetime(2025, 7, 1), 200, _reply(code, addr, lon, lat)) for n, code, addr, lon, lat in rows],
        "store_number bigint, fetched_at timestamp_ntz, status int, body string")
    fetched = latest_successes(replies)
    out = {r.store_code: r for r in loads.clean_stores(fetched).collect()}
    assert sorted(out) == ["A", "B"]
    assert out["B"].longitude == pytest.approx(25.0)
    assert out["A"].longitude == 10.0 and out["A"].store_type == "Outlet"
    kept = {r.store_code for r in loads.clean_stores(fetched, keep_missing=True).collect()}
    assert kept == {"A", "B", "WEB-1"}


def test_card_placeholders(spark):
    cards = spark.createDataFrame([("111",), ("222",)], "card_number string").select(
        "card_number", F.lit(None).cast("date").alias("expiry_date"), F.lit("Visa").alias("card_provider"),
        F.lit(None).cast("date").alias("date_payment_confirmed"), F.lit(True).alias("is_card_number_valid"))
    used = spark.createDataFrame([("222",), ("333",), ("333",), (None,)], "card_number string")
    got = sorted(add_missing_keys(cards, used, "card_number").collect(), key=lambda r: r.card_number)
    assert [r.card_number for r in got] == ["111", "222", "333"]
    assert got[2].card_provider is None and got[2].is_card_number_valid is None


def test_orders_distinct_before_blanking_cards(spark):
    # A made-up order row and two variants of it for the test.
    base = {"level_0": 0, "index": 1, "date_uuid": "d", "first_name": "Ann", "last_name": "Lee", "user_uuid": "u",
            "card_number": "??1", "store_code": "S", "product_code": "P", "col_1": None, "product_quantity": 1}
    rows = [dict(base), dict(base, level_0=1, first_name="ANN "), dict(base, level_0=2, card_number="??2")]
    schema = ("level_0 bigint, index bigint, date_uuid string, first_name string, last_name string, "
              "user_uuid string, card_number string, store_code string, product_code string, col_1 double, "
              "product_quantity bigint")
    df = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    got = loads.clean_orders(df).collect()
    assert len(got) == 2
    assert all(r.card_number is None and r.is_card_number_valid is False for r in got)


def test_orders_fail_on_missing_column(spark):
    df = spark.createDataFrame([(1,)], "index bigint")
    with pytest.raises(ValueError):
        loads.clean_orders(df)


def test_date_times_first_valid_row_wins(spark):
    rows = [(0, "10:00:00", "13", "2020", "5", "Morning", "X"), (1, "10:00:00", "07", "2020", "5", "morning", "X"),
            (2, "11:00:00", "7", "2025", "5", "Evening", "Y"), (3, "11:00:00", "7", "2024.9", "5", "Late_Hours", "Z"),
            (4, "11:00:00", "7", "2024", "5", " Midday", "W")]
    df = spark.createDataFrame(rows, "row_label bigint, timestamp string, month string, year string, day string, "
                                     "time_period string, date_uuid string")
    got = {r.date_uuid: r for r in loads.clean_date_times(df).collect()}
    assert sorted(got) == ["X", "Z"]
    assert got["X"].month == 7 and got["X"].time_period == "Morning"
    assert got["Z"].year == 2024 and got["Z"].time_period == "Late_hours"


def test_products_fail_on_repeated_identifier(spark):
    cols = ["csv_row", "product_name", "product_price", "weight", "category", "EAN", "date_added", "uuid",
            "removed", "product_code"]
    u = "00000000-0000-0000-0000-000000000001"
    # Made-up catalogue rows for the test.
    rows = [(0, "a", "£1.00", "1kg", "x", "E1", "2020-01-01", u, "Still_available", "P1"),
            (1, "a", "£1.00", "1kg", "x", "E1", "2020-01-01", u, "Still_available", "P1"),
            (2, "b", "£2.00", "2kg", "x", "E1", "2020-01-01", "short", "Still_available", "P2")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'csv_row' else 'string'}" for c in cols))
    with pytest.raises(loads.IdentifierError):
        loads.checked_products(df)
    ok = loads.checked_products(df.where(F.col("csv_row") < 2)).collect()
    assert len(ok) == 1 and ok[0].uuid_length == 36


def test_users_keep_first_and_fix_case(spark):
    cols = ["index", "first_name", "last_name", "date_of_birth", "company", "email_address", "address", "country",
            "country_code", "phone_number", "join_date", "user_uuid"]
    u = "00000000-0000-0000-0000-000000000001"
    # Made-up user accounts for the test (names, phone numbers and ids are invented).
    rows = [(0, "mary", "ANN", "1990-03-07", "c", "e", "a", "UK", "gb", "+441234567890", "junk", u),
            (1, "x", "y", "1990-03-07", "c", "e", "a", "UK", "gb", "1", "2020-01-01", u),
            (2, "z", "q", "1990-03-07", "c", "e", "a", "UK", "gb", "1", "2020-01-01", "short"),
            (3, "z", None, "1990-03-07", "c", "e", "a", "UK", "gb", "1", "2020-01-01", "x" * 36)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'index' else 'string'}" for c in cols))
    got = loads.clean_users(df).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["index"], r.first_name, r.last_name, r.country_code, r.phone_number, r.join_date) == (
        0, "Mary", "Ann", "GB", "+44 (123) 456 7890", None)


def test_dedup_first_handles_null_key_and_hot_key(spark):
    rows = [(i, "hot" if i % 3 else None, i) for i in range(300)]
    df = spark.createDataFrame(rows, "seq int, k string, v int").repartition(7)
    got = {r.k: r.v for r in dedup_first(df, ["k"], ["seq"]).collect()}
    assert got == {"hot": 1, None: 0}
