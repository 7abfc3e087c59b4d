"""The load audit explains every source row and agrees with the loads."""

from collections import defaultdict

from tillroll import tables
from tillroll.plans import audit, checks
from tillroll.plans.warehouse import Warehouse


def test_counts_add_up_to_the_sources_and_the_loads(spark, sf001):
    wh = Warehouse(spark, sf001)
    found = defaultdict(dict)
    for row in audit.audit_warehouse_loads(spark, sf001).collect():
        assert row.outcome not in found[row.source] and row.row_count > 0
        found[row.source][row.outcome] = row.row_count
    totals = {name: wh.raw(name).count() for name in tables.RAW_SOURCES}
    totals[tables.CARD_PAGES] = wh.card_rows.count()
    totals[tables.STORE_REPLIES] = wh.raw(tables.STORE_REPLIES).select("store_number").distinct().count()
    assert {name: sum(outcomes.values()) for name, outcomes in found.items()} == totals
    kept = {tables.USERS: wh.users, tables.CARD_PAGES: wh.cleaned_card_rows, tables.STORE_REPLIES: wh.stores,
            tables.PRODUCT_LISTING: wh.products, tables.ORDERS: wh.orders, tables.DATE_DETAILS: wh.dates}
    assert {name: outcomes["kept"] for name, outcomes in found.items()} == {name: df.count() for name, df in kept.items()}
    for name, rejects in ((tables.DATE_DETAILS, checks.date_time_rejects(wh.raw(tables.DATE_DETAILS))),
                          (tables.STORE_REPLIES, checks.store_rejects(wh.fetched_stores))):
        reasons = {r.reason: r["count"] for r in rejects.groupBy("reason").count().collect()}
        assert reasons == {k: n for k, n in found[name].items() if k not in ("kept", "fetch_failed")}


def test_each_user_row_leaves_at_its_first_failing_step(spark):
    long, short = "u" * 36, "u" * 35
    users = spark.createDataFrame([(1, long), (2, long), (3, long), (4, short), (5, short), (6, None), (None, long)],
                                  "index bigint, user_uuid string")
    assert {tuple(r) for r in audit.user_outcomes(users).collect()} == {
        ("kept", 1), ("duplicate_uuid", 3), ("uuid_length", 1), ("value_missing", 2)}
    assert audit.user_outcomes(users.limit(0)).collect() == []
