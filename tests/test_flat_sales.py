from collections import defaultdict

import pytest

from tillroll.plans import flat_sales, loads
from tillroll.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def sales(spark, sf001):
    return flat_sales.publish_flat_sales(spark, sf001)


def test_every_order_has_one_row_with_its_attributes(spark, sf001, sales):
    wh = Warehouse(spark, sf001)
    look = lambda df, key, *cols: {r[key]: tuple(r[c] for c in cols) for r in df.collect()}
    stores = look(wh.stores_keep_missing, "store_code", "country_code", "store_type")
    users = look(wh.users, "user_uuid", "country_code")
    products = look(wh.products, "product_code", "product_name", "category", "product_price")
    expected = []
    for o in wh.orders.collect():
        name, category, price = products.get(o.product_code, (None,) * 3)
        revenue = None if price is None or o.product_quantity is None else price * o.product_quantity
        expected.append((o["index"], o.user_uuid, *users.get(o.user_uuid, (None,)), o.store_code,
                         *stores.get(o.store_code, (None,) * 2), o.product_code, name, category, price, revenue))
    found = sales.select("index", "user_uuid", "user_country", "store_code", "store_country", "store_type", "product_code",
                         "product_name", "category", "product_price", "revenue").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert {r.channel for r in sales.where("store_code is null").collect()} <= {None}
    assert sales.where("sale_time is not null and card_provider is not null").count() > sales.count() / 2


def test_subtotals_equal_separate_sums(sales):
    groups = defaultdict(lambda: [0, None, set(), None])
    for row in sales.collect():
        for level in range(8):
            key = tuple((None, True) if level >> k & 1 else (row[c], False) for k, c in enumerate(flat_sales.LEVELS))
            group = groups[key]
            group[0] += 1
            group[1] = group[1] if row.product_quantity is None else (group[1] or 0) + row.product_quantity
            group[2] |= {row.user_uuid} - {None}
            group[3] = group[3] if row.revenue is None else (group[3] or 0) + row.revenue
    expected = {(*(v for v, _ in key), *(f for _, f in key), n, units, len(buyers), revenue)
                for key, (n, units, buyers, revenue) in groups.items()}
    found = flat_sales.summarise_sales(sales).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert flat_sales.summarise_sales(sales.limit(0)).collect() == []


def test_each_buyer_is_marked_once_for_every_level(spark):
    rows = [(c, t, k, u) for u in ("a", "b", None) for c in ("GB", None) for t in ("Local", "Outlet", None) for k in ("toys", None)
            if (u, t) != ("b", "Outlet")]
    marked = flat_sales.mark_buyers(spark.createDataFrame(rows, [*flat_sales.LEVELS, "user_uuid"])).collect()
    assert sorted((tuple(r[:4]) for r in marked), key=repr) == sorted(rows, key=repr)
    for level in range(8):
        kept = lambda r: (r[3], *(None if level >> 2 - i & 1 else (r[i],) for i in range(3)))
        assert sorted((kept(r) for r in marked if r["_buyers"][level]), key=repr) == sorted({kept(r) for r in rows if r[3]}, key=repr)


def test_missing_keys_are_spread_over_tasks(spark):
    fact = spark.range(1000).selectExpr("id as index", "if(id < 10, string(id), null) as code")
    dimension = spark.createDataFrame([("1", "one"), (None, "none")], "code string, name string")
    joined = flat_sales.join_outer(fact, dimension, "code")
    assert joined.count() == 1000 and [r["index"] for r in joined.where("name is not null").collect()] == [1]


def test_a_repeated_product_code_stops_a_report(spark, sf001):
    listing = spark.read.parquet(f"{sf001}/product_listing.parquet")
    code = loads.clean_products(listing).first().product_code
    copy = listing.where(listing.product_code == code).limit(1).selectExpr(
        *[c if c != "product_price" else "'£1.11' as product_price" for c in listing.columns])
    with pytest.raises(Exception, match="product code repeats"):
        loads.clean_products(listing.union(copy)).select("product_price").collect()
