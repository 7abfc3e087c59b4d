"""Jobs against their DuckDB restatements over the same raw tables (sf0.01)."""

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pytest

from tillroll import tables
from tillroll.plans import checks, duckdb_sql as sql, geography, identity, ingest, insights, loads, reports
from tillroll.plans.warehouse import build_sales_warehouse
from tillroll.streaming import jobs as streams

CASES = {
    "load_users": (loads.load_users, sql.LOAD_USERS_SQL),
    "load_orders": (loads.load_orders, sql.LOAD_ORDERS_SQL),
    "load_store_details": (loads.load_store_details, sql.LOAD_STORE_DETAILS_SQL),
    "load_store_details_keep_missing": (loads.load_store_details_keep_missing, sql.LOAD_STORE_DETAILS_KEEP_MISSING_SQL),
    "load_products": (loads.load_products, sql.LOAD_PRODUCTS_SQL),
    "load_date_times": (loads.load_date_times, sql.LOAD_DATE_TIMES_SQL),
    "fetch_store_details": (ingest.fetch_store_details, sql.FETCH_STORE_DETAILS_SQL),
    "stores_by_country": (reports.stores_by_country, sql.STORES_BY_COUNTRY_SQL),
    "top_localities": (reports.top_localities, sql.TOP_LOCALITIES_SQL),
    "staff_by_country": (reports.staff_by_country, sql.STAFF_BY_COUNTRY_SQL),
    "add_sales_channel": (reports.add_sales_channel, sql.ADD_SALES_CHANNEL_SQL),
    "sales_by_channel": (reports.sales_by_channel, sql.SALES_BY_CHANNEL_SQL),
    "sales_by_channel_keep_web": (reports.sales_by_channel_keep_web, sql.SALES_BY_CHANNEL_KEEP_WEB_SQL),
    "top_sales_months": (reports.top_sales_months, sql.TOP_SALES_MONTHS_SQL),
    "top_sales_year_months": (reports.top_sales_year_months, sql.TOP_SALES_YEAR_MONTHS_SQL),
    "sales_share_by_store_type": (reports.sales_share_by_store_type, sql.SALES_SHARE_BY_STORE_TYPE_SQL),
    "country_sales_by_store_type": (reports.country_sales_by_store_type, sql.COUNTRY_SALES_BY_STORE_TYPE_SQL),
    "sale_gaps": (reports.sale_gaps, sql.SALE_GAPS_SQL),
    "sale_gap_by_year": (reports.sale_gap_by_year, sql.SALE_GAP_BY_YEAR_SQL),
    "revenue_by_store": (insights.revenue_by_store, sql.REVENUE_BY_STORE_SQL),
    "revenue_by_country_month": (insights.revenue_by_country_month, sql.REVENUE_BY_COUNTRY_MONTH_SQL),
    "web_share_by_month": (insights.web_share_by_month, sql.WEB_SHARE_BY_MONTH_SQL),
    "top_products_by_revenue": (insights.top_products_by_revenue, sql.TOP_PRODUCTS_BY_REVENUE_SQL),
    "revenue_by_category": (insights.revenue_by_category, sql.REVENUE_BY_CATEGORY_SQL),
    "sales_by_time_period": (insights.sales_by_time_period, sql.SALES_BY_TIME_PERIOD_SQL),
    "revenue_per_staff_member": (insights.revenue_per_staff_member, sql.REVENUE_PER_STAFF_MEMBER_SQL),
    "year_over_year_monthly_revenue": (insights.year_over_year_monthly_revenue, sql.YEAR_OVER_YEAR_MONTHLY_REVENUE_SQL),
    "monthly_revenue_running_total": (insights.monthly_revenue_running_total, sql.MONTHLY_REVENUE_RUNNING_TOTAL_SQL),
    "store_rank_within_country": (insights.store_rank_within_country, sql.STORE_RANK_WITHIN_COUNTRY_SQL),
    "new_users_by_join_month": (insights.new_users_by_join_month, sql.NEW_USERS_BY_JOIN_MONTH_SQL),
    "store_openings_by_year": (insights.store_openings_by_year, sql.STORE_OPENINGS_BY_YEAR_SQL),
    "removed_products_still_sold": (insights.removed_products_still_sold, sql.REMOVED_PRODUCTS_STILL_SOLD_SQL),
    "busiest_hours": (insights.busiest_hours, sql.BUSIEST_HOURS_SQL),
    "repeat_customer_rate_by_country": (insights.repeat_customer_rate_by_country, sql.REPEAT_CUSTOMER_RATE_BY_COUNTRY_SQL),
    "cross_border_sales": (insights.cross_border_sales, sql.CROSS_BORDER_SALES_SQL),
    "check_product_identifiers": (checks.check_product_identifiers, sql.CHECK_PRODUCT_IDENTIFIERS_SQL),
    "convert_product_weights": (checks.convert_product_weights, sql.CONVERT_PRODUCT_WEIGHTS_SQL),
    "resume_store_fetch": (ingest.resume_store_fetch, sql.RESUME_STORE_FETCH_SQL),
    "reject_date_details": (checks.reject_date_details, sql.REJECT_DATE_DETAILS_SQL),
    "restart_order_load": (ingest.restart_order_load, sql.LOAD_ORDERS_SQL),
    "read_card_documents": (ingest.read_card_documents, sql.READ_CARD_DOCUMENTS_SQL),
    "load_card_details": (loads.load_card_details, sql.LOAD_CARD_DETAILS_SQL),
    "load_card_details_strict": (loads.load_card_details_strict, sql.LOAD_CARD_DETAILS_STRICT_SQL),
    "missing_card_placeholders": (checks.missing_card_placeholders, sql.MISSING_CARD_PLACEHOLDERS_SQL),
    "card_number_quality": (checks.card_number_quality, sql.CARD_NUMBER_QUALITY_SQL),
    "revenue_by_card_provider": (insights.revenue_by_card_provider, sql.REVENUE_BY_CARD_PROVIDER_SQL),
    "orders_with_expired_cards": (insights.orders_with_expired_cards, sql.ORDERS_WITH_EXPIRED_CARDS_SQL),
    "count_duplicate_keys": (checks.count_duplicate_keys, sql.COUNT_DUPLICATE_KEYS_SQL),
    "orphan_order_keys": (checks.orphan_order_keys, sql.ORPHAN_ORDER_KEYS_SQL),
    "longest_values": (checks.longest_values, sql.LONGEST_VALUES_SQL),
    "profile_null_rates": (checks.profile_null_rates, sql.PROFILE_NULL_RATES_SQL),
    "reject_store_details": (checks.reject_store_details, sql.REJECT_STORE_DETAILS_SQL),
    "late_sale_times": (checks.late_sale_times, sql.LATE_SALE_TIMES_SQL),
    "upsert_store_details": (ingest.upsert_store_details, sql.UPSERT_STORE_DETAILS_SQL),
    "upsert_orders_by_index": (ingest.upsert_orders_by_index, sql.UPSERT_ORDERS_BY_INDEX_SQL),
    "stream_daily_channel_sales": (streams.stream_daily_channel_sales, sql.STREAM_DAILY_CHANNEL_SALES_SQL),
    "customer_order_summary": (insights.customer_order_summary, sql.CUSTOMER_ORDER_SUMMARY_SQL),
    "user_age_at_join": (insights.user_age_at_join, sql.USER_AGE_AT_JOIN_SQL),
    "build_sales_warehouse": (build_sales_warehouse, sql.BUILD_SALES_WAREHOUSE_SQL),
    "snapshot_source_database": (ingest.snapshot_source_database, sql.SNAPSHOT_SOURCE_DATABASE_SQL),
    "title_case_store_types": (checks.title_case_store_types, sql.TITLE_CASE_STORE_TYPES_SQL),
    "nearest_store": (geography.nearest_store, sql.NEAREST_STORE_SQL),
    "user_identity_clusters": (identity.user_identity_clusters, sql.USER_IDENTITY_CLUSTERS_SQL),
}


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sf001, name):
    job, statement = CASES[name]
    df = job(spark, sf001)
    con = duckdb.connect()
    for t in tables.RAW_SOURCES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    cur = con.execute(statement)
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in cur.description]
    assert _rows(df.collect()) == _rows(cur.fetchall())
