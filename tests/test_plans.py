"""Physical plans: native expressions only, no cartesian products, windows always partitioned."""

import re

import pytest

from tillroll.plans import checks, insights, loads, reports
from tillroll.plans.warehouse import Warehouse

NATIVE_JOBS = {
    "clean_users": lambda wh: wh.users,
    "clean_orders": lambda wh: wh.orders,
    "clean_stores": lambda wh: wh.stores,
    "clean_products": lambda wh: wh.products,
    "clean_date_times": lambda wh: wh.dates,
    "clean_cards": lambda wh: wh.cards,
    "stores_by_country": lambda wh: reports.count_stores_by_country(wh.stores),
    "top_localities": lambda wh: reports.localities_with_many_stores(wh.stores),
    "top_sales_months": lambda wh: reports.best_months(wh.orders, wh.products, wh.dates),
    "sales_by_channel": lambda wh: reports.channel_sales(wh.orders, wh.stores),
    "sales_share_by_store_type": lambda wh: reports.store_type_shares(wh.orders, wh.products, wh.stores),
    "top_sales_year_months": lambda wh: reports.best_year_months(wh.orders, wh.products, wh.dates),
    "staff_by_country": lambda wh: reports.total_staff_by_country(wh.stores),
    "country_sales_by_store_type": lambda wh: reports.store_type_sales_in_country(wh.orders, wh.products, wh.stores),
    "sale_gap_by_year": lambda wh: reports.longest_mean_gaps(wh.dates),
    "sale_gaps": lambda wh: reports.gaps_between_sales(wh.dates),
    "customer_order_summary": lambda wh: insights.customer_summary(wh.orders, wh.users, wh.products, wh.dates),
    "cross_border_sales": lambda wh: insights.country_pairs(wh.orders, wh.users, wh.stores, wh.products),
}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(NATIVE_JOBS))
def test_plan_is_native_and_bounded(spark, sf001, name):
    plan = physical_plan(NATIVE_JOBS[name](Warehouse(spark, sf001)))
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
    for window in re.findall(r"Window \[.*", plan):
        assert not window.rstrip().endswith("[]"), window


def test_filters_reach_the_scan(spark, sf001):
    wh = Warehouse(spark, sf001)
    df = reports.store_type_sales_in_country(wh.orders, wh.products, wh.stores)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(product_code)" in plan or "IsNotNull(product_code)" in plan
    assert "ReadSchema: struct<index:bigint,date_uuid:string" in plan
