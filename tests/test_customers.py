"""Customer and card jobs against plain Python, with one customer or card behind a third of all rows."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tillroll.plans import card_travel, customers
from tillroll.plans.warehouse import Warehouse


def plain_companions(bought, k=5):
    baskets, buyers, common = defaultdict(set), Counter(), defaultdict(Counter)
    for user, product in bought:
        baskets[user].add(product)
    for basket in baskets.values():
        buyers.update(basket)
        for a, b in combinations(basket, 2):
            common[a][b] += 1
            common[b][a] += 1
    return {(a, rank, b, n, n / buyers[a]) for a, others in common.items()
            for rank, (b, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:k], 1)}


@pytest.mark.parametrize("block", [3, 256])
def test_companions_count_every_customer(spark, block):
    draw = random.Random(5)
    bought = [("all", f"p{i}") for i in range(40)] + [(f"u{draw.randrange(25)}", f"p{draw.randrange(45)}") for _ in range(80)]
    orders = spark.createDataFrame(bought * 2 + [(None, "p1"), ("u1", None), ("u1", "gone")], "user_uuid string, product_code string")
    products = spark.createDataFrame([(f"p{i}",) for i in range(45)], "product_code string")
    found = customers.companions(orders, products, block=block).collect()
    assert {tuple(r) for r in found} == plain_companions(bought) and len(found) == len(plain_companions(bought))
    assert customers.companions(orders.limit(0), products).collect() == []


def test_pairs_are_spread_by_their_number(spark):
    bought = spark.range(60).selectExpr("'all' as user_uuid", "concat('p', id) as product_code")
    pairs = customers.count_common_customers(bought, block=8, task_pairs=100)
    per_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 60 * 59 // 2 and len(per_task) > 12 and max(per_task) < 250


def test_companions_of_all_products(spark, sf001):
    wh = Warehouse(spark, sf001)
    known = {r.product_code for r in wh.products.collect()}
    bought = {(r.user_uuid, r.product_code) for r in wh.orders.collect() if r.user_uuid and r.product_code in known}
    assert {tuple(r) for r in customers.also_bought_products(spark, sf001).collect()} == plain_companions(bought)


def test_cohorts_equal_a_plain_count(spark):
    draw = random.Random(6)
    dates = [(f"d{i}", draw.choice([2019, 2020]), draw.randint(1, 12), draw.randint(1, 31)) for i in range(300)]
    orders = [(None if i % 50 == 9 else "hot" if i % 3 == 0 else f"u{draw.randrange(40)}", f"d{draw.randrange(310)}") for i in range(600)]
    users = ["hot"] + [f"u{i}" for i in range(35)]
    months = {}
    for key, year, month, day in dates:
        try:
            months[key] = dt.date(year, month, day).replace(day=1)
        except ValueError:  # such as 31 April
            pass
    active = defaultdict(set)
    for user, key in orders:
        if user in users and key in months:
            active[user].add(months[key])
    counts = Counter((min(m), (x.year - min(m).year) * 12 + x.month - min(m).month) for m in active.values() for x in m)
    expected = {(c, s, counts[c, 0], n, n / counts[c, 0]) for (c, s), n in counts.items()}
    found = customers.cohort_retention(
        spark.createDataFrame(orders, "user_uuid string, date_uuid string"),
        spark.createDataFrame([(u,) for u in users], "user_uuid string"),
        spark.createDataFrame(dates, "date_uuid string, year int, month int, day int")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def km(a, b):
    (p, l), (q, m) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1, h)))


def plain_moves(uses, places, speed=900):
    by_card = defaultdict(set)
    for card, time, store in uses:
        by_card[card].add((time, store))
    found = {}
    for card, events in by_card.items():
        events = sorted(events)
        for (t0, s0), (t1, s1) in zip(events, events[1:]):
            if s0 != s1 and km(places[s0], places[s1]) > speed * (t1 - t0).total_seconds() / 3600:
                found[card, t1, s1] = (t0, s0, km(places[s0], places[s1]))
    return found


def check_moves(rows, expected):
    found = {(r.card_number, r.sale_time, r.store_code): (r.previous_sale_time, r.previous_store_code, r.distance_km) for r in rows}
    assert len(rows) == len(found) and found.keys() == expected.keys()
    for key, (time, store, distance) in expected.items():
        assert found[key][:2] == (time, store) and found[key][2] == pytest.approx(distance)


def test_moves_equal_a_plain_scan(spark):
    draw = random.Random(7)
    places = {"a": (51.5, -0.1), "b": (48.1, 11.6), "c": (40.7, -74.0), "d": (51.5, -0.1), "e": (51.6, -0.2)}
    start = dt.datetime(2020, 2, 28, 22)
    uses = [("hot" if i % 3 == 0 else f"card{draw.randrange(30)}", start + dt.timedelta(minutes=10 * draw.randrange(900)), draw.choice("abcde"))
            for i in range(900)]
    uses += [("twice", start, "a"), ("twice", start, "c"), ("near", start, "a"), ("near", start, "d")]
    stores = spark.createDataFrame([(k, *v) for k, v in places.items()], "store_code string, latitude double, longitude double")
    rows = spark.createDataFrame(uses, "card_number string, sale_time timestamp_ntz, store_code string").distinct().join(stores, "store_code")
    expected = plain_moves(uses, places)
    assert ("twice", start, "c") in expected and ("near", start, "d") not in expected
    check_moves(card_travel.impossible_moves(rows).collect(), expected)


def test_moves_of_all_cards(spark, sf001):
    wh = Warehouse(spark, sf001)
    numeric = {r.store_number for r in wh.fetched_stores.where("try_cast(longitude as double) is not null").collect()}
    codes = {r.store_code for r in wh.fetched_stores.collect() if r.store_number in numeric}
    places = {r.store_code: (r.latitude, r.longitude) for r in wh.stores.collect() if r.store_code in codes}
    times = {}
    for r in wh.dates.collect():
        try:
            times[r.date_uuid] = dt.datetime(r.year, r.month, r.day, *map(int, r.timestamp.split(":")))
        except ValueError:  # an impossible date
            pass
    uses = [(r.card_number, times[r.date_uuid], r.store_code) for r in wh.orders.collect()
            if r.card_number and r.date_uuid in times and r.store_code in places]
    check_moves(card_travel.impossible_card_travel(spark, sf001).collect(), plain_moves(uses, places))
