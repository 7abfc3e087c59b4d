"""The same questions written as DuckDB SQL over the raw source tables.

Each statement restates one job independently of Spark, so the tests can
compare results.  The raw tables are expected as views under their own
names (legacy_users, card_pages, store_replies, product_listing,
orders_table, date_details).
"""

# Decimal text with optional sign, fraction, exponent and outer spaces.
_NUM = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"


def _num(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {_NUM}) THEN TRY_CAST(trim({col}) AS DOUBLE) END"


def _cap(col: str) -> str:
    return f"upper(substr({col}, 1, 1)) || lower(substr({col}, 2))"


def _strip(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


_FORMATS = ["%Y-%m-%d", "%Y/%m/%d", "%Y %B %d", "%B %Y %d", "%m/%d/%Y", "%d %B %Y"]


def _mixed_date(col: str) -> str:
    return "CAST(coalesce(" + ", ".join(f"try_strptime({col}, '{f}')" for f in _FORMATS) + ") AS DATE)"


def _format_index(col: str) -> str:
    return "CASE " + " ".join(f"WHEN try_strptime({col}, '{f}') IS NOT NULL THEN {i}"
                              for i, f in enumerate(_FORMATS)) + " END"


def _with_format(col: str, idx: str) -> str:
    return ("CASE " + " ".join(f"WHEN {idx} = {i} THEN CAST(try_strptime({col}, '{f}') AS DATE)"
                               for i, f in enumerate(_FORMATS))
            + f" WHEN {idx} IS NULL THEN {_mixed_date(col)} END")


_STORE_FIELDS = ["address", "longitude", "lat", "locality", "store_code", "staff_numbers", "opening_date",
                 "store_type", "latitude", "country_code", "continent"]

FETCHED_STORES_CTE = """
replies_ok AS (
  SELECT store_number, fetched_at, body,
         row_number() OVER (PARTITION BY store_number ORDER BY fetched_at DESC) AS rn
  FROM store_replies WHERE status = 200),
fetched AS (
  SELECT store_number, fetched_at,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.index') AS BIGINT) END AS "index",
""" + ",\n".join(f"         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.{f}') END AS {f}"
                 for f in _STORE_FIELDS) + """
  FROM replies_ok WHERE rn = 1)"""


def _stores_cte(keep_missing: bool) -> str:
    coords = ("(lat_p IS NULL OR lat_p BETWEEN -90 AND 90) AND (lon_f IS NULL OR lon_f BETWEEN -180 AND 180)"
              if keep_missing else "lat_p BETWEEN -90 AND 90 AND lon_f BETWEEN -180 AND 180")
    return FETCHED_STORES_CTE + f""",
s1 AS (SELECT *, {_num('longitude')} AS lon_p, {_num('latitude')} AS lat_p, {_num('staff_numbers')} AS staff_p
       FROM fetched WHERE address IS NOT NULL),
s2 AS (SELECT *, coalesce(lon_p, (SELECT avg(lon_p) FROM s1)) AS lon_f FROM s1
       WHERE locality IS NOT NULL AND store_code IS NOT NULL),
s_fmt AS (SELECT {_format_index('opening_date')} AS f FROM s2 WHERE opening_date IS NOT NULL
          ORDER BY store_number LIMIT 1),
s3 AS (SELECT *, {_with_format('opening_date', '(SELECT f FROM s_fmt)')} AS opening_p,
              TRY_CAST(trunc(coalesce(staff_p, 0)) AS INTEGER) AS staff_i,
              row_number() OVER (PARTITION BY store_code ORDER BY store_number) AS rn_code
       FROM s2),
dim_store_details AS (
  SELECT "index", address, lon_f AS longitude, lat, locality, store_code, staff_i AS staff_numbers,
         opening_p AS opening_date, {_cap(_strip('store_type'))} AS store_type, lat_p AS latitude,
         country_code, continent
  FROM s3 WHERE rn_code = 1 AND {coords})"""


STORES_CTE = _stores_cte(False)
STORES_KEEP_MISSING_CTE = _stores_cte(True)

_PRODUCT_TEXT = ["product_name", "product_price", "weight", "category", '"EAN"', "date_added", "uuid", "removed",
                 "product_code"]
_TOKENS = "('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')"
_BARE = r"'^([0-9]+\.?[0-9]*|\.[0-9]+)$'"
_KEPT = "regexp_replace(lower(weight), '[^0-9gk.]', '', 'g')"
_WEIGHT = (f"CASE WHEN contains({_KEPT}, 'kg') THEN "
           f"(CASE WHEN regexp_matches(replace({_KEPT}, 'kg', ''), {_BARE}) THEN CAST(replace({_KEPT}, 'kg', '') AS DOUBLE) END) "
           f"ELSE (CASE WHEN regexp_matches(replace({_KEPT}, 'g', ''), {_BARE}) THEN CAST(replace({_KEPT}, 'g', '') AS DOUBLE) / 1000 END) END")
_PRICE_TEXT = "replace(product_price, '£', '')"
_PRICE = (rf"CAST(round(CASE WHEN regexp_matches({_PRICE_TEXT}, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$') "
          f"THEN TRY_CAST(trim({_PRICE_TEXT}) AS DECIMAL(38,10)) END, 2) AS DECIMAL(18,2))")

PRODUCTS_BEFORE_CHECK_CTE = """
p0 AS (SELECT csv_row, """ + ", ".join(f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END AS {c}"
                                       for c in _PRODUCT_TEXT) + """ FROM product_listing),
p1 AS (SELECT *, """ + _WEIGHT + """ AS converted_weight FROM p0),
p2 AS (SELECT * FROM p1 WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in ["csv_row", *_PRODUCT_TEXT, "converted_weight"]) + """),
p3 AS (SELECT DISTINCT lower(""" + _strip("product_name") + """) AS product_name, """ + _PRICE + """ AS product_price,
              weight, lower(""" + _strip("category") + """) AS category, "EAN", """ + _mixed_date("date_added") + """ AS date_added,
              uuid, removed, product_code, converted_weight FROM p2)"""

PRODUCTS_CTE = PRODUCTS_BEFORE_CHECK_CTE + """,
dim_products AS (SELECT product_name, product_price, weight, category, "EAN", date_added, uuid, removed, product_code,
                        converted_weight, CAST(length(uuid) AS INTEGER) AS uuid_length
                 FROM p3 WHERE length(uuid) = 36)"""

ORDERS_CTE = """
o0 AS (SELECT DISTINCT "index", date_uuid, user_uuid, card_number, store_code, product_code, product_quantity
       FROM orders_table),
dim_orders AS (
  SELECT "index", date_uuid, user_uuid, CASE WHEN valid THEN card_number END AS card_number, store_code, product_code,
         product_quantity, valid AS is_card_number_valid
  FROM (SELECT *, coalesce(regexp_matches(card_number, '^[0-9]+$'), false) AS valid FROM o0))"""

DATES_CTE = f"""
d1 AS (SELECT row_label, "timestamp", date_uuid, {_num('"month"')} AS m, {_num('"year"')} AS y,
              {_num('"day"')} AS d, {_cap('time_period')} AS tp FROM date_details),
d2 AS (SELECT *, row_number() OVER (PARTITION BY date_uuid ORDER BY row_label) AS rn FROM d1
       WHERE m BETWEEN 1 AND 12 AND y >= 0 AND y < 2025 AND d BETWEEN 1 AND 31
         AND tp IN ('Morning', 'Midday', 'Evening', 'Late_hours')),
dim_date_times AS (
  SELECT "timestamp", CAST(trunc(m) AS INTEGER) AS "month", CAST(trunc(y) AS INTEGER) AS "year",
         CAST(trunc(d) AS INTEGER) AS "day", tp AS time_period, date_uuid FROM d2 WHERE rn = 1)"""

_USER_COLS = ["\"index\"", "first_name", "last_name", "date_of_birth", "company", "email_address", "address",
              "country", "country_code", "phone_number", "join_date", "user_uuid"]

USERS_CTE = """
u1 AS (SELECT *, row_number() OVER (PARTITION BY user_uuid ORDER BY "index") AS rn FROM legacy_users
       WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in _USER_COLS) + """),
dim_users AS (
  SELECT "index", """ + _cap("first_name") + """ AS first_name, """ + _cap("last_name") + """ AS last_name,
         """ + _mixed_date("date_of_birth") + """ AS date_of_birth, company, email_address, address, country,
         upper(country_code) AS country_code,
         regexp_replace(phone_number, '^\\+?([0-9]{2})([0-9]{3})([0-9]{3})([0-9]{4})$', '+\\1 (\\2) \\3 \\4') AS phone_number,
         """ + _mixed_date("join_date") + """ AS join_date, user_uuid
  FROM u1 WHERE rn = 1 AND length(user_uuid) = 36)"""

SALE_TIME = ("CASE WHEN regexp_matches(\"timestamp\", '^[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?$') "
             "THEN TRY_CAST(printf('%04d-%02d-%02d ', \"year\", \"month\", \"day\") || \"timestamp\" AS TIMESTAMP) END")

_REVENUE = "p.product_price * o.product_quantity"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


LOAD_USERS_SQL = _with(USERS_CTE) + "SELECT * FROM dim_users"
LOAD_ORDERS_SQL = _with(ORDERS_CTE) + "SELECT * FROM dim_orders"
LOAD_STORE_DETAILS_SQL = _with(STORES_CTE) + "SELECT * FROM dim_store_details"
LOAD_STORE_DETAILS_KEEP_MISSING_SQL = _with(STORES_KEEP_MISSING_CTE) + "SELECT * FROM dim_store_details"
LOAD_PRODUCTS_SQL = _with(PRODUCTS_CTE) + "SELECT * FROM dim_products"
LOAD_DATE_TIMES_SQL = _with(DATES_CTE) + "SELECT * FROM dim_date_times"
FETCH_STORE_DETAILS_SQL = _with(FETCHED_STORES_CTE) + "SELECT * FROM fetched"

STORES_BY_COUNTRY_SQL = _with(STORES_CTE) + """
SELECT country_code, COUNT(country_code) AS total_no_stores FROM dim_store_details
GROUP BY country_code ORDER BY total_no_stores DESC, country_code"""

TOP_LOCALITIES_SQL = _with(STORES_CTE) + """
SELECT locality, COUNT(locality) AS "count" FROM dim_store_details GROUP BY locality
HAVING COUNT(locality) >= 10 ORDER BY "count" DESC, locality"""

STAFF_BY_COUNTRY_SQL = _with(STORES_CTE) + """
SELECT CAST(SUM(staff_numbers) AS BIGINT) AS total_staff, country_code FROM dim_store_details
GROUP BY country_code ORDER BY total_staff DESC NULLS FIRST, country_code"""

ADD_SALES_CHANNEL_SQL = _with(STORES_CTE) + """
SELECT store_code, store_type, country_code, locality, staff_numbers,
       CASE WHEN starts_with(store_code, 'WEB') THEN 'web' WHEN store_code IS NOT NULL THEN 'offline' END AS web_or_offline
FROM dim_store_details"""

_CHANNEL_SALES = """
SELECT CAST(COUNT(o.product_quantity) AS BIGINT) AS number_of_sales,
       CAST(SUM(o.product_quantity) AS BIGINT) AS product_quantity_count,
       CASE WHEN starts_with(s.store_code, 'WEB') THEN 'web' ELSE 'offline' END AS web_or_offline
FROM dim_orders o JOIN dim_store_details s ON o.store_code = s.store_code
GROUP BY 3 ORDER BY product_quantity_count NULLS LAST, web_or_offline"""

SALES_BY_CHANNEL_SQL = _with(STORES_CTE, ORDERS_CTE) + _CHANNEL_SALES
SALES_BY_CHANNEL_KEEP_WEB_SQL = _with(STORES_KEEP_MISSING_CTE, ORDERS_CTE) + _CHANNEL_SALES

TOP_SALES_MONTHS_SQL = _with(PRODUCTS_CTE, ORDERS_CTE, DATES_CTE) + f"""
SELECT CAST(SUM({_REVENUE}) AS DECIMAL(38,2)) AS total_sales, d."month"
FROM dim_orders o JOIN dim_products p ON o.product_code = p.product_code
JOIN dim_date_times d ON o.date_uuid = d.date_uuid
GROUP BY d."month" ORDER BY total_sales DESC NULLS FIRST, d."month" LIMIT 6"""

TOP_SALES_YEAR_MONTHS_SQL = _with(PRODUCTS_CTE, ORDERS_CTE, DATES_CTE) + f"""
SELECT CAST(SUM({_REVENUE}) AS DECIMAL(38,2)) AS total_sales, d."year", d."month"
FROM dim_orders o JOIN dim_products p ON o.product_code = p.product_code
JOIN dim_date_times d ON o.date_uuid = d.date_uuid
GROUP BY d."year", d."month" ORDER BY total_sales DESC NULLS FIRST, d."year", d."month" LIMIT 10"""

SALES_SHARE_BY_STORE_TYPE_SQL = _with(STORES_CTE, PRODUCTS_CTE, ORDERS_CTE) + f"""
, total AS (SELECT SUM({_REVENUE}) AS overall FROM dim_orders o JOIN dim_products p ON o.product_code = p.product_code)
SELECT s.store_type, CAST(SUM({_REVENUE}) AS DECIMAL(38,2)) AS total_sales,
       CAST(SUM({_REVENUE}) AS DOUBLE) / CAST(NULLIF(MAX(total.overall), 0) AS DOUBLE) * 100 AS percentage_of_total_sales
FROM dim_orders o JOIN dim_store_details s ON o.store_code = s.store_code
JOIN dim_products p ON o.product_code = p.product_code, total
GROUP BY s.store_type ORDER BY total_sales DESC NULLS FIRST, s.store_type"""

COUNTRY_SALES_BY_STORE_TYPE_SQL = _with(STORES_CTE, PRODUCTS_CTE, ORDERS_CTE) + f"""
SELECT CAST(SUM({_REVENUE}) AS DECIMAL(38,2)) AS total_sales, s.store_type, 'DE' AS country_code
FROM dim_orders o JOIN dim_products p ON o.product_code = p.product_code
JOIN dim_store_details s ON o.store_code = s.store_code
WHERE s.country_code = 'DE'
GROUP BY s.store_type ORDER BY total_sales NULLS LAST, s.store_type"""

SALE_GAPS_SQL = _with(DATES_CTE) + f"""
, times AS (SELECT DISTINCT "year", sale_time FROM (SELECT "year", {SALE_TIME} AS sale_time FROM dim_date_times)
            WHERE sale_time IS NOT NULL)
SELECT "year", sale_time, next_sale_time,
       date_diff('microsecond', sale_time, next_sale_time) / 1e6 AS gap_seconds
FROM (SELECT *, lead(sale_time) OVER (PARTITION BY "year" ORDER BY sale_time) AS next_sale_time FROM times)"""

SALE_GAP_BY_YEAR_SQL = _with(DATES_CTE) + f"""
, times AS (SELECT DISTINCT "year", sale_time FROM (SELECT "year", {SALE_TIME} AS sale_time FROM dim_date_times)
            WHERE sale_time IS NOT NULL),
gaps AS (SELECT "year", date_diff('microsecond', sale_time,
                lead(sale_time) OVER (PARTITION BY "year" ORDER BY sale_time)) / 1e6 AS gap FROM times)
SELECT "year", AVG(gap) AS avg_time_difference_seconds FROM gaps WHERE gap IS NOT NULL
GROUP BY "year" ORDER BY avg_time_difference_seconds DESC, "year" LIMIT 5"""

REVENUE_BY_STORE_SQL = _with(STORES_CTE, PRODUCTS_CTE, ORDERS_CTE) + f"""
SELECT s.store_code, s.country_code, s.store_type, CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(SUM(o.product_quantity) AS BIGINT) AS units, CAST(SUM({_REVENUE}) AS DECIMAL(38,2)) AS total_sales
FROM dim_orders o JOIN dim_products p ON o.product_code = p.product_code
JOIN dim_store_details s ON o.store_code = s.store_code
GROUP BY s.store_code, s.country_code, s.store_type"""

REVENUE_BY_COUNTRY_MONTH_SQL = _with(STORES_CTE, PRODUCTS_CTE, ORDERS_CTE, DATES_CTE) + f"""
SELECT s.country_code, d."year", d."month", CAST(SUM(o.product_quantity) AS BIGINT) AS units,
       CAST(SUM({_REVENUE}) AS DECIMAL(38,2)) AS total_sales
FROM dim_orders o JOIN dim_products p ON o.product_code = p.product_code
JOIN dim_store_details s ON o.store_code = s.store_code
JOIN dim_date_times d ON o.date_uuid = d.date_uuid
GROUP BY s.country_code, d."year", d."month\""""

WEB_SHARE_BY_MONTH_SQL = _with(PRODUCTS_CTE, ORDERS_CTE, DATES_CTE) + f"""
, per AS (SELECT d."year", d."month",
                 CAST(coalesce(SUM(CASE WHEN starts_with(o.store_code, 'WEB') THEN {_REVENUE} END), 0) AS DECIMAL(38,2)) AS web_sales,
                 CAST(coalesce(SUM({_REVENUE}), 0) AS DECIMAL(38,2)) AS all_sales
          FROM dim_orders o JOIN dim_products p ON o.product_code = p.product_code
          JOIN dim_date_times d ON o.date_uuid = d.date_uuid GROUP BY d."year", d."month")
SELECT "year", "month", web_sales, all_sales,
       CAST(web_sales AS DOUBLE) / CAST(NULLIF(all_sales, 0) AS DOUBLE) * 100 AS web_share_pct FROM per"""

TOP_PRODUCTS_BY_REVENUE_SQL = _with(PRODUCTS_CTE, ORDERS_CTE) + f"""
SELECT p.product_code, p.product_name, p.category, CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(SUM(o.product_quantity) AS BIGINT) AS units, CAST(SUM({_REVENUE}) AS DECIMAL(38,2)) AS total_sales
FROM dim_orders o JOIN dim_products p ON o.product_code = p.product_code
GROUP BY p.product_code, p.product_name, p.category
ORDER BY total_sales DESC NULLS LAST, p.product_code LIMIT 10"""

REVENUE_BY_CATEGORY_SQL = _with(PRODUCTS_CTE, ORDERS_CTE) + f"""
, per AS (SELECT p.category, CAST(SUM(o.product_quantity) AS BIGINT) AS units,
                 CAST(SUM({_REVENUE}) AS DECIMAL(38,2)) AS total_sales
          FROM dim_orders o JOIN dim_products p ON o.product_code = p.product_code GROUP BY p.category)
SELECT category, units, total_sales,
       CAST(total_sales AS DOUBLE) / CAST(NULLIF((SELECT SUM(total_sales) FROM per), 0) AS DOUBLE) * 100 AS share_pct
FROM per"""

SALES_BY_TIME_PERIOD_SQL = _with(PRODUCTS_CTE, ORDERS_CTE, DATES_CTE) + f"""
SELECT d.time_period, CAST(COUNT(*) AS BIGINT) AS order_count, CAST(SUM(o.product_quantity) AS BIGINT) AS units,
       CAST(SUM({_REVENUE}) AS DECIMAL(38,2)) AS total_sales
FROM dim_orders o JOIN dim_date_times d ON o.date_uuid = d.date_uuid
LEFT JOIN dim_products p ON o.product_code = p.product_code
GROUP BY d.time_period"""

REVENUE_PER_STAFF_MEMBER_SQL = _with(STORES_CTE, PRODUCTS_CTE, ORDERS_CTE) + f"""
, per AS (SELECT s.store_code, s.staff_numbers, CAST(SUM({_REVENUE}) AS DECIMAL(38,2)) AS total_sales
          FROM dim_orders o JOIN dim_products p ON o.product_code = p.product_code
          JOIN dim_store_details s ON o.store_code = s.store_code GROUP BY s.store_code, s.staff_numbers)
SELECT store_code, staff_numbers, total_sales,
       CASE WHEN staff_numbers <> 0 THEN CAST(total_sales AS DOUBLE) / staff_numbers END AS sales_per_staff FROM per"""

_MONTHLY = f"""
, monthly AS (SELECT d."year", d."month", CAST(SUM({_REVENUE}) AS DECIMAL(38,2)) AS total_sales
              FROM dim_orders o JOIN dim_products p ON o.product_code = p.product_code
              JOIN dim_date_times d ON o.date_uuid = d.date_uuid GROUP BY d."year", d."month")"""

YEAR_OVER_YEAR_MONTHLY_REVENUE_SQL = _with(PRODUCTS_CTE, ORDERS_CTE, DATES_CTE) + _MONTHLY + """
SELECT a."year", a."month", a.total_sales, b.total_sales AS previous_year_sales,
       CASE WHEN b.total_sales <> 0 THEN CAST(a.total_sales - b.total_sales AS DOUBLE) / CAST(b.total_sales AS DOUBLE) * 100 END AS growth_pct
FROM monthly a LEFT JOIN monthly b ON b."year" = a."year" - 1 AND b."month" = a."month\""""

MONTHLY_REVENUE_RUNNING_TOTAL_SQL = _with(PRODUCTS_CTE, ORDERS_CTE, DATES_CTE) + _MONTHLY + """
SELECT "year", "month", total_sales,
       CAST(SUM(total_sales) OVER (PARTITION BY "year" ORDER BY "month" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS running_total
FROM monthly"""

STORE_RANK_WITHIN_COUNTRY_SQL = _with(STORES_CTE, PRODUCTS_CTE, ORDERS_CTE) + f"""
, per AS (SELECT s.store_code, s.country_code, CAST(SUM({_REVENUE}) AS DECIMAL(38,2)) AS total_sales
          FROM dim_orders o JOIN dim_products p ON o.product_code = p.product_code
          JOIN dim_store_details s ON o.store_code = s.store_code GROUP BY s.store_code, s.country_code)
SELECT country_code, store_code, total_sales,
       CAST(rank() OVER (PARTITION BY country_code ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM per"""

NEW_USERS_BY_JOIN_MONTH_SQL = _with(USERS_CTE) + """
SELECT CAST(year(join_date) AS INTEGER) AS "year", CAST(month(join_date) AS INTEGER) AS "month",
       CAST(COUNT(*) AS BIGINT) AS user_count
FROM dim_users GROUP BY 1, 2"""

STORE_OPENINGS_BY_YEAR_SQL = _with(STORES_CTE) + """
SELECT CAST(year(opening_date) AS INTEGER) AS "year", store_type, CAST(COUNT(*) AS BIGINT) AS store_count,
       CAST(SUM(staff_numbers) AS BIGINT) AS total_staff
FROM dim_store_details GROUP BY 1, 2"""

REMOVED_PRODUCTS_STILL_SOLD_SQL = _with(PRODUCTS_CTE, ORDERS_CTE) + """
SELECT p.product_code, p.product_name, CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(SUM(o.product_quantity) AS BIGINT) AS units
FROM dim_products p JOIN dim_orders o ON o.product_code = p.product_code
WHERE p.removed = 'Removed' GROUP BY p.product_code, p.product_name"""

BUSIEST_HOURS_SQL = _with(ORDERS_CTE, DATES_CTE) + """
, h AS (SELECT o.product_quantity,
               CASE WHEN strpos(d."timestamp", ':') > 0 THEN TRY_CAST(split_part(d."timestamp", ':', 1) AS INTEGER) END AS hr
        FROM dim_orders o JOIN dim_date_times d ON o.date_uuid = d.date_uuid)
SELECT CASE WHEN hr BETWEEN 0 AND 23 THEN hr END AS "hour", CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(SUM(product_quantity) AS BIGINT) AS units
FROM h GROUP BY 1"""

REPEAT_CUSTOMER_RATE_BY_COUNTRY_SQL = _with(USERS_CTE, ORDERS_CTE) + """
, per AS (SELECT u.user_uuid, u.country_code, COUNT(DISTINCT o."index") AS n
          FROM dim_users u JOIN dim_orders o ON o.user_uuid = u.user_uuid GROUP BY u.user_uuid, u.country_code)
SELECT country_code, CAST(COUNT(*) AS BIGINT) AS buyers, CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_buyers,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS DOUBLE) / COUNT(*) AS repeat_rate
FROM per GROUP BY country_code"""

CROSS_BORDER_SALES_SQL = _with(USERS_CTE, STORES_CTE, PRODUCTS_CTE, ORDERS_CTE) + f"""
SELECT u.country_code AS user_country, s.country_code AS store_country, CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(SUM(o.product_quantity) AS BIGINT) AS units, CAST(SUM({_REVENUE}) AS DECIMAL(38,2)) AS total_sales
FROM dim_orders o JOIN dim_users u ON o.user_uuid = u.user_uuid
JOIN dim_store_details s ON o.store_code = s.store_code
JOIN dim_products p ON o.product_code = p.product_code
GROUP BY 1, 2"""

CHECK_PRODUCT_IDENTIFIERS_SQL = _with(PRODUCTS_BEFORE_CHECK_CTE) + """
SELECT column_name, row_count, distinct_count, row_count - distinct_count AS duplicate_count,
       row_count = distinct_count AS is_unique
FROM (SELECT 'uuid' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
             CAST(COUNT(DISTINCT uuid) + MAX(CASE WHEN uuid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM p3
      UNION ALL
      SELECT 'EAN', COUNT(*), COUNT(DISTINCT "EAN") + MAX(CASE WHEN "EAN" IS NULL THEN 1 ELSE 0 END) FROM p3
      UNION ALL
      SELECT 'product_code', COUNT(*), COUNT(DISTINCT product_code) + MAX(CASE WHEN product_code IS NULL THEN 1 ELSE 0 END) FROM p3)"""

CONVERT_PRODUCT_WEIGHTS_SQL = f"""
SELECT csv_row, weight, {_WEIGHT} AS converted_weight FROM product_listing"""

RESUME_STORE_FETCH_SQL = """
SELECT store_number, CAST(COUNT(*) AS BIGINT) AS attempts, CAST(arg_max(status, fetched_at) AS INTEGER) AS last_status,
       MAX(fetched_at) AS last_fetched_at
FROM store_replies GROUP BY store_number HAVING COUNT(*) FILTER (WHERE status = 200) = 0"""

REJECT_DATE_DETAILS_SQL = f"""
WITH d1 AS (SELECT row_label, date_uuid, {_num('"month"')} AS m, {_num('"year"')} AS y, {_num('"day"')} AS d,
                   {_cap('time_period')} AS tp FROM date_details),
r AS (SELECT row_label, date_uuid,
             CASE WHEN NOT coalesce(m BETWEEN 1 AND 12, false) THEN 'month_invalid'
                  WHEN NOT coalesce(y >= 0 AND y < 2025, false) THEN 'year_invalid'
                  WHEN NOT coalesce(d BETWEEN 1 AND 31, false) THEN 'day_invalid'
                  WHEN NOT coalesce(tp IN ('Morning', 'Midday', 'Evening', 'Late_hours'), false) THEN 'period_invalid'
             END AS reason FROM d1)
SELECT row_label, date_uuid, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT row_label, date_uuid, 'duplicate_uuid' FROM
  (SELECT *, row_number() OVER (PARTITION BY date_uuid ORDER BY row_label) AS rn FROM r WHERE reason IS NULL)
WHERE rn > 1"""


# --- card documents ------------------------------------------------------------

_CARD_FIELDS = ["card_number", "expiry_date", "card_provider", "date_payment_confirmed"]

CARD_ROWS_CTE = """
hdr AS (SELECT doc_path, page, cells AS header FROM card_pages WHERE "row" = 0),
card_rows AS (
  SELECT c.doc_path, c.page, c."row",
""" + ",\n".join(f"         CASE WHEN coalesce(list_position(h.header, '{f}'), 0) > 0 "
                 f"THEN c.cells[list_position(h.header, '{f}')] END AS {f}" for f in _CARD_FIELDS) + """
  FROM card_pages c LEFT JOIN hdr h ON c.doc_path = h.doc_path AND c.page = h.page WHERE c."row" > 0)"""

_EXPIRY = ("CASE WHEN regexp_matches(expiry_date, '^[0-9]{2}/[0-9]{2}$') "
           "AND CAST(substr(expiry_date, 1, 2) AS INTEGER) BETWEEN 1 AND 12 "
           "THEN make_date(CASE WHEN CAST(substr(expiry_date, 4, 2) AS INTEGER) >= 69 "
           "THEN 1900 + CAST(substr(expiry_date, 4, 2) AS INTEGER) ELSE 2000 + CAST(substr(expiry_date, 4, 2) AS INTEGER) END, "
           "CAST(substr(expiry_date, 1, 2) AS INTEGER), 1) END")

CLEAN_CARD_ROWS_CTE = CARD_ROWS_CTE + f""",
c_fmt AS (SELECT {_format_index('date_payment_confirmed')} AS f FROM card_rows
          WHERE date_payment_confirmed IS NOT NULL ORDER BY doc_path, page, "row" LIMIT 1),
card_parsed AS (
  SELECT doc_path, page, "row", card_number AS raw_card_number,
         coalesce(regexp_matches(card_number, '^[0-9]+$'), false) AS is_card_number_valid,
         {_EXPIRY} AS expiry_date, card_provider,
         {_with_format('date_payment_confirmed', '(SELECT f FROM c_fmt)')} AS date_payment_confirmed
  FROM card_rows),
clean_card_rows AS (
  SELECT doc_path, page, "row", CASE WHEN is_card_number_valid THEN raw_card_number END AS card_number,
         expiry_date, card_provider, date_payment_confirmed, is_card_number_valid, raw_card_number
  FROM card_parsed)"""

READ_CARD_DOCUMENTS_SQL = _with(CARD_ROWS_CTE) + "SELECT * FROM card_rows"

LOAD_CARD_DETAILS_SQL = _with(CLEAN_CARD_ROWS_CTE, ORDERS_CTE) + """
SELECT card_number, expiry_date, card_provider, date_payment_confirmed, is_card_number_valid FROM clean_card_rows
UNION ALL
SELECT DISTINCT card_number, NULL, NULL, NULL, NULL FROM dim_orders
WHERE card_number IS NOT NULL
  AND card_number NOT IN (SELECT card_number FROM clean_card_rows WHERE card_number IS NOT NULL)"""

LOAD_CARD_DETAILS_STRICT_SQL = _with(CLEAN_CARD_ROWS_CTE) + """
SELECT * FROM (
  SELECT raw_card_number AS card_number, expiry_date, card_provider, date_payment_confirmed,
         CAST(length(replace(replace(raw_card_number, ' ', ''), '-', '')) AS INTEGER) AS card_number_length
  FROM clean_card_rows)
WHERE card_number_length BETWEEN 13 AND 19 AND card_number IS NOT NULL AND expiry_date IS NOT NULL
  AND card_provider IS NOT NULL AND date_payment_confirmed IS NOT NULL"""

MISSING_CARD_PLACEHOLDERS_SQL = _with(CLEAN_CARD_ROWS_CTE, ORDERS_CTE) + """
SELECT card_number, CAST(COUNT(*) AS BIGINT) AS order_count FROM dim_orders
WHERE card_number IS NOT NULL
  AND card_number NOT IN (SELECT card_number FROM clean_card_rows WHERE card_number IS NOT NULL)
GROUP BY card_number"""

_VALID = "coalesce(regexp_matches(card_number, '^[0-9]+$'), false)"

CARD_NUMBER_QUALITY_SQL = _with(CARD_ROWS_CTE) + f"""
SELECT 'orders_table' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE {_VALID}) AS BIGINT) AS valid_count,
       CAST(COUNT(*) FILTER (WHERE card_number IS NOT NULL AND NOT {_VALID}) AS BIGINT) AS invalid_count,
       CAST(COUNT(*) FILTER (WHERE card_number IS NULL) AS BIGINT) AS null_count FROM orders_table
UNION ALL
SELECT 'card_pages', COUNT(*), COUNT(*) FILTER (WHERE {_VALID}),
       COUNT(*) FILTER (WHERE card_number IS NOT NULL AND NOT {_VALID}),
       COUNT(*) FILTER (WHERE card_number IS NULL) FROM card_rows"""

REVENUE_BY_CARD_PROVIDER_SQL = _with(CLEAN_CARD_ROWS_CTE, PRODUCTS_CTE, ORDERS_CTE) + f"""
, providers AS (SELECT card_number, card_provider FROM
    (SELECT *, row_number() OVER (PARTITION BY card_number ORDER BY doc_path, page, "row") AS rn
     FROM clean_card_rows WHERE card_number IS NOT NULL) WHERE rn = 1)
SELECT c.card_provider, CAST(COUNT(*) AS BIGINT) AS order_count, CAST(SUM(o.product_quantity) AS BIGINT) AS units,
       CAST(SUM({_REVENUE}) AS DECIMAL(38,2)) AS total_sales
FROM dim_orders o JOIN providers c ON o.card_number = c.card_number
JOIN dim_products p ON o.product_code = p.product_code
GROUP BY c.card_provider"""

ORDERS_WITH_EXPIRED_CARDS_SQL = _with(CLEAN_CARD_ROWS_CTE, ORDERS_CTE, DATES_CTE) + """
, expiry AS (SELECT card_number, expiry_date FROM
    (SELECT *, row_number() OVER (PARTITION BY card_number ORDER BY doc_path, page, "row") AS rn
     FROM clean_card_rows WHERE card_number IS NOT NULL AND expiry_date IS NOT NULL) WHERE rn = 1),
sold AS (SELECT o."index", o.card_number,
                TRY_CAST(printf('%04d-%02d-%02d', d."year", d."month", d."day") AS DATE) AS sale_date
         FROM dim_orders o JOIN dim_date_times d ON o.date_uuid = d.date_uuid)
SELECT s."index", s.card_number, s.sale_date, e.expiry_date
FROM sold s JOIN expiry e ON s.card_number = e.card_number
WHERE s.sale_date > last_day(e.expiry_date)"""

# --- data checks -------------------------------------------------------------------

_NATURAL_KEYS = [("legacy_users", '"user_uuid"', "legacy_users"), ("orders_table", '"index"', "orders_table"),
                 ("date_details", "date_uuid", "date_details"), ("product_listing", "product_code", "product_listing"),
                 ("store_replies", "store_number", "store_replies"), ("card_pages", "card_number", "card_rows")]

COUNT_DUPLICATE_KEYS_SQL = _with(CARD_ROWS_CTE) + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k.strip(chr(34))}' AS key_column, CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"CAST(COUNT(DISTINCT {k}) + MAX(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys, "
    f"CAST(COUNT(*) - COUNT(DISTINCT {k}) - MAX(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS extra_rows "
    f"FROM {src}" for t, k, src in _NATURAL_KEYS)

ORPHAN_ORDER_KEYS_SQL = _with(USERS_CTE, STORES_CTE, PRODUCTS_CTE, ORDERS_CTE, DATES_CTE, CLEAN_CARD_ROWS_CTE) + \
    "\nUNION ALL\n".join(
        f"""SELECT '{k}' AS key_column, CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(COUNT(*) FILTER (WHERE o.{k} IS NULL) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE o.{k} IS NOT NULL AND o.{k} NOT IN (SELECT {k} FROM {dim} WHERE {k} IS NOT NULL)) AS BIGINT) AS orphan_count,
       CAST(coalesce(SUM(o.product_quantity) FILTER (WHERE o.{k} IS NOT NULL AND o.{k} NOT IN (SELECT {k} FROM {dim} WHERE {k} IS NOT NULL)), 0) AS BIGINT) AS orphan_units
FROM dim_orders o"""
        for k, dim in [("product_code", "dim_products"), ("store_code", "dim_store_details"),
                       ("date_uuid", "dim_date_times"), ("user_uuid", "dim_users"), ("card_number", "clean_card_rows")])

_TEXT_COLUMNS = {
    "legacy_users": (['"index"'], ["first_name", "last_name", "date_of_birth", "company", "email_address", "address",
                                   "country", "country_code", "phone_number", "join_date", "user_uuid"]),
    "store_replies": (["store_number", "fetched_at"], ["body"]),
    "product_listing": (["csv_row"], ["product_name", "product_price", "weight", "category", '"EAN"', "date_added",
                                      "uuid", "removed", "product_code"]),
    "orders_table": (["level_0"], ["date_uuid", "first_name", "last_name", "user_uuid", "card_number", "store_code",
                                   "product_code"]),
    "date_details": (["row_label"], ['"timestamp"', '"month"', '"year"', '"day"', "time_period", "date_uuid"]),
}

LONGEST_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c.strip(chr(34))}' AS column_name,
       (SELECT CAST(max(length({c})) AS INTEGER) FROM {t}) AS max_length,
       (SELECT {c} FROM {t} WHERE {c} IS NOT NULL ORDER BY length({c}) DESC, {', '.join(order)} LIMIT 1) AS longest_value"""
    for t, (order, cols) in _TEXT_COLUMNS.items() for c in cols)

_ALL_COLUMNS = {
    "legacy_users": ([], ['"index"'], _TEXT_COLUMNS["legacy_users"][1]),
    "card_pages": (["cells"], ["doc_path", "page", '"row"'], []),
    "store_replies": ([], ["store_number", "fetched_at", "status"], ["body"]),
    "product_listing": ([], ["csv_row"], _TEXT_COLUMNS["product_listing"][1]),
    "orders_table": ([], ["level_0", '"index"', "col_1", "product_quantity"], _TEXT_COLUMNS["orders_table"][1]),
    "date_details": ([], ["row_label"], _TEXT_COLUMNS["date_details"][1]),
}
_LIKE_NULL = "('', 'null', 'n/a', 'na', 'nan', 'none')"


def _profile(table: str, col: str, kind: str) -> str:
    if kind == "text":
        tokens = rf"COUNT(*) FILTER (WHERE lower(regexp_replace({col}, '^\s+|\s+$', '', 'g')) IN {_LIKE_NULL})"
    elif kind == "cells":
        tokens = (rf"COUNT(*) FILTER (WHERE len(list_filter({col}, lambda x: x IS NULL OR "
                  rf"lower(regexp_replace(x, '^\s+|\s+$', '', 'g')) IN {_LIKE_NULL})) > 0)")
    else:
        tokens = "0"
    return (f"SELECT '{table}' AS table_name, '{col.strip(chr(34))}' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, "
            f"CAST(COUNT(*) - COUNT({col}) AS BIGINT) AS null_count, CAST({tokens} AS BIGINT) AS token_count FROM {table}")


PROFILE_NULL_RATES_SQL = "\nUNION ALL\n".join(
    _profile(t, c, kind) for t, (cells, plain, text) in _ALL_COLUMNS.items()
    for kind, cols in (("cells", cells), ("plain", plain), ("text", text)) for c in cols)

REJECT_STORE_DETAILS_SQL = _with(STORES_CTE) + """
SELECT store_number, store_code,
       CASE WHEN address IS NULL THEN 'address_missing' WHEN locality IS NULL THEN 'locality_missing'
            ELSE 'store_code_missing' END AS reason
FROM fetched WHERE address IS NULL OR locality IS NULL OR store_code IS NULL
UNION ALL
SELECT store_number, store_code, 'duplicate_code' FROM s3 WHERE rn_code > 1
UNION ALL
SELECT store_number, store_code, 'coordinates_invalid' FROM s3
WHERE rn_code = 1 AND NOT coalesce(lat_p BETWEEN -90 AND 90 AND lon_f BETWEEN -180 AND 180, false)"""

LATE_SALE_TIMES_SQL = """
WITH t AS (
  SELECT row_label, date_uuid,
         CASE WHEN regexp_matches("year", '^[0-9]+$') AND regexp_matches("month", '^[0-9]+$')
                   AND regexp_matches("day", '^[0-9]+$') AND regexp_matches("timestamp", '^[0-9]{2}:[0-9]{2}:[0-9]{2}$')
                   AND TRY_CAST("year" AS INTEGER) BETWEEN 0 AND 2024
              THEN TRY_CAST(printf('%04d-%02d-%02d ', TRY_CAST("year" AS INTEGER), TRY_CAST("month" AS INTEGER),
                                   TRY_CAST("day" AS INTEGER)) || "timestamp" AS TIMESTAMP) END AS sale_time
  FROM date_details),
m AS (SELECT *, max(sale_time) OVER (ORDER BY row_label ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM t)
SELECT row_label, date_uuid, sale_time, CAST(trunc(date_diff('microsecond', sale_time, newest) / 1e6) AS BIGINT) AS lateness_seconds
FROM m WHERE date_diff('microsecond', sale_time, newest) / 1e6 > 86400"""

# --- merges, streams, warehouse ----------------------------------------------------------

UPSERT_STORE_DETAILS_SQL = """
WITH parsed AS (
  SELECT store_number, fetched_at,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.index') AS BIGINT) END AS "index",
""" + ",\n".join(f"         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.{f}') END AS {f}"
                 for f in _STORE_FIELDS) + """
  FROM store_replies WHERE status = 200),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_code ORDER BY fetched_at DESC, store_number DESC) AS rn
           FROM parsed WHERE store_code IS NOT NULL)
SELECT store_code, store_number, fetched_at, "index", address, longitude, lat, locality, staff_numbers, opening_date,
       store_type, latitude, country_code, continent
FROM ranked WHERE rn = 1"""

UPSERT_ORDERS_BY_INDEX_SQL = """
WITH ranked AS (SELECT *, coalesce(regexp_matches(card_number, '^[0-9]+$'), false) AS valid,
                       row_number() OVER (PARTITION BY "index" ORDER BY level_0 DESC) AS rn FROM orders_table)
SELECT "index", date_uuid, user_uuid, CASE WHEN valid THEN card_number END AS card_number, store_code, product_code,
       product_quantity, valid AS is_card_number_valid
FROM ranked WHERE rn = 1"""

STREAM_REVENUE_BY_MONTH_SQL = _with(PRODUCTS_CTE, ORDERS_CTE, DATES_CTE) + f"""
SELECT d."year", d."month", CAST(SUM(o.product_quantity) AS BIGINT) AS units,
       CAST(SUM({_REVENUE}) AS DECIMAL(38,2)) AS total_sales
FROM dim_orders o JOIN dim_products p ON o.product_code = p.product_code
JOIN dim_date_times d ON o.date_uuid = d.date_uuid GROUP BY d."year", d."month\""""

STREAM_DAILY_CHANNEL_SALES_SQL = _with(ORDERS_CTE, DATES_CTE) + """
, dated AS (SELECT o.*, TRY_CAST(printf('%04d-%02d-%02d', d."year", d."month", d."day") AS DATE) AS sale_date
            FROM dim_orders o JOIN dim_date_times d ON o.date_uuid = d.date_uuid)
SELECT sale_date, CASE WHEN starts_with(store_code, 'WEB') THEN 'web' WHEN store_code IS NOT NULL THEN 'offline' END AS channel,
       CAST(COUNT(*) AS BIGINT) AS order_count, CAST(SUM(product_quantity) AS BIGINT) AS units
FROM dated WHERE sale_date IS NOT NULL GROUP BY 1, 2"""

CUSTOMER_ORDER_SUMMARY_SQL = _with(USERS_CTE, PRODUCTS_CTE, ORDERS_CTE, DATES_CTE) + f"""
SELECT o.user_uuid, CAST(COUNT(*) AS BIGINT) AS order_count, CAST(SUM(o.product_quantity) AS BIGINT) AS units,
       CAST(SUM({_REVENUE}) AS DECIMAL(38,2)) AS total_sales,
       MIN({SALE_TIME.replace('"year"', 'd."year"').replace('"month"', 'd."month"').replace('"day"', 'd."day"').replace('"timestamp"', 'd."timestamp"')}) AS first_sale,
       MAX({SALE_TIME.replace('"year"', 'd."year"').replace('"month"', 'd."month"').replace('"day"', 'd."day"').replace('"timestamp"', 'd."timestamp"')}) AS last_sale
FROM dim_orders o JOIN dim_users u ON o.user_uuid = u.user_uuid
LEFT JOIN dim_products p ON o.product_code = p.product_code
LEFT JOIN dim_date_times d ON o.date_uuid = d.date_uuid
GROUP BY o.user_uuid"""

USER_AGE_AT_JOIN_SQL = _with(USERS_CTE) + """
, aged AS (SELECT country_code,
                  year(join_date) - year(date_of_birth)
                  - CASE WHEN month(join_date) > month(date_of_birth)
                           OR (month(join_date) = month(date_of_birth) AND day(join_date) >= day(date_of_birth))
                         THEN 0 ELSE 1 END AS age
           FROM dim_users WHERE date_of_birth IS NOT NULL AND join_date IS NOT NULL AND join_date >= date_of_birth)
SELECT country_code, CAST(COUNT(*) AS BIGINT) AS user_count, CAST(MIN(age) AS INTEGER) AS min_age,
       CAST(MAX(age) AS INTEGER) AS max_age, AVG(age) AS avg_age
FROM aged GROUP BY country_code"""

BUILD_SALES_WAREHOUSE_SQL = _with(USERS_CTE, STORES_CTE, PRODUCTS_CTE, ORDERS_CTE, DATES_CTE, CLEAN_CARD_ROWS_CTE) + """
SELECT 'dim_card_details' AS table_name, CAST(
  (SELECT COUNT(*) FROM clean_card_rows) +
  (SELECT COUNT(DISTINCT card_number) FROM dim_orders WHERE card_number IS NOT NULL
     AND card_number NOT IN (SELECT card_number FROM clean_card_rows WHERE card_number IS NOT NULL)) AS BIGINT) AS row_count
UNION ALL SELECT 'dim_date_times', (SELECT COUNT(*) FROM dim_date_times)
UNION ALL SELECT 'dim_products', (SELECT COUNT(*) FROM dim_products)
UNION ALL SELECT 'dim_store_details', (SELECT COUNT(*) FROM dim_store_details)
UNION ALL SELECT 'dim_users', (SELECT COUNT(*) FROM dim_users)
UNION ALL SELECT 'orders_table', (SELECT COUNT(*) FROM dim_orders)"""

SNAPSHOT_SOURCE_DATABASE_SQL = """
SELECT 'legacy_users' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, 12 AS column_count FROM legacy_users
UNION ALL
SELECT 'orders_table', COUNT(*), 11 FROM orders_table"""

TITLE_CASE_STORE_TYPES_SQL = _with(FETCHED_STORES_CTE) + r"""
SELECT store_number, store_type,
       CASE WHEN store_type IS NOT NULL THEN array_to_string(list_transform(
           regexp_extract_all(store_type, '(\p{L}+|\P{L}+)'),
           lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(substr(x, 1, 1)) || lower(substr(x, 2)) ELSE x END),
           '') END AS store_type_title
FROM fetched"""

NEAREST_STORE_SQL = _with(STORES_CTE) + """
, pairs AS (
  SELECT a.store_code, b.store_code AS other,
         2 * 6371.0088 * asin(sqrt(least(1.0,
             pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
             + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS distance_km
  FROM dim_store_details a JOIN dim_store_details b ON a.store_code <> b.store_code
  WHERE a.latitude IS NOT NULL AND a.longitude IS NOT NULL AND b.latitude IS NOT NULL AND b.longitude IS NOT NULL)
SELECT store_code, other AS nearest_store_code, distance_km FROM
  (SELECT *, row_number() OVER (PARTITION BY store_code ORDER BY distance_km, other) AS rn FROM pairs)
WHERE rn = 1"""

USER_IDENTITY_CLUSTERS_SQL = "WITH RECURSIVE" + _with(USERS_CTE)[len("WITH"):] + r"""
, contacts AS (
  SELECT user_uuid, 'e:' || lower(regexp_replace(email_address, '^\s+|\s+$', '', 'g')) AS c FROM dim_users
  WHERE lower(regexp_replace(email_address, '^\s+|\s+$', '', 'g')) <> ''
  UNION
  SELECT user_uuid, 'p:' || regexp_replace(phone_number, '[^0-9]', '', 'g') FROM dim_users
  WHERE length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 7),
edges AS (SELECT DISTINCT a.user_uuid AS u, b.user_uuid AS v FROM contacts a JOIN contacts b ON a.c = b.c),
reach(u, l) AS (
  SELECT user_uuid, user_uuid FROM dim_users
  UNION
  SELECT e.v, r.l FROM reach r JOIN edges e ON r.u = e.u),
labels AS (SELECT u AS user_uuid, min(l) AS cluster_id FROM reach GROUP BY u)
SELECT user_uuid, cluster_id, CAST(COUNT(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size FROM labels"""

# --- single steps on the landed sources -------------------------------------------------

_ORDER_KEEP = '"index", date_uuid, user_uuid, card_number, store_code, product_code, product_quantity'
_ORDER_ALL = 'level_0, "index", date_uuid, first_name, last_name, user_uuid, card_number, store_code, product_code, col_1, product_quantity'

DROP_COLUMNS_SQL = f"SELECT {_ORDER_KEEP} FROM orders_table"
DISTINCT_ROWS_SQL = f"SELECT DISTINCT {_ORDER_KEEP} FROM orders_table"
DROP_INCOMPLETE_SQL = "SELECT * FROM legacy_users WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in _USER_COLS)
FILTER_LENGTH_SQL = "SELECT * FROM legacy_users WHERE length(user_uuid) = 36"
FLAG_DIGITS_SQL = (f"SELECT {_ORDER_ALL}, coalesce(regexp_matches(card_number, '^[0-9]+$'), false) AS is_card_number_valid "
                   "FROM orders_table")
NULL_UNLESS_SQL = (f"SELECT {_ORDER_ALL.replace('card_number', 'CASE WHEN coalesce(regexp_matches(card_number, ' + chr(39) + '^[0-9]+$' + chr(39) + '), false) THEN card_number END AS card_number')}, "
                   "coalesce(regexp_matches(card_number, '^[0-9]+$'), false) AS is_card_number_valid FROM orders_table")
DEDUP_FIRST_SQL = """
SELECT row_label, "timestamp", "month", "year", "day", time_period, date_uuid FROM
  (SELECT *, row_number() OVER (PARTITION BY date_uuid ORDER BY row_label) AS rn FROM date_details) WHERE rn = 1"""
CAPITALIZE_SQL = (f'SELECT "index", first_name, last_name, {_cap("first_name")} AS first_name_clean, '
                  f'{_cap("last_name")} AS last_name_clean FROM legacy_users')
FORMAT_PHONE_SQL = ("SELECT \"index\", phone_number, regexp_replace(phone_number, "
                    "'^\\+?([0-9]{2})([0-9]{3})([0-9]{3})([0-9]{4})$', '+\\1 (\\2) \\3 \\4') AS phone_number_clean "
                    "FROM legacy_users")
PARSE_PRICE_SQL = f"SELECT csv_row, product_price, {_PRICE} AS price FROM product_listing"
COUNT_BY_SQL = _with(ORDERS_CTE) + "SELECT store_code, CAST(COUNT(product_quantity) AS BIGINT) AS orders FROM dim_orders GROUP BY store_code"
SUM_BY_SQL = _with(ORDERS_CTE) + ("SELECT store_code, product_code, CAST(SUM(product_quantity) AS BIGINT) AS units "
                                  "FROM dim_orders GROUP BY store_code, product_code")
GRAND_TOTAL_SQL = _with(ORDERS_CTE) + ("SELECT CAST(SUM(product_quantity) AS BIGINT) AS units, "
                                       "AVG(product_quantity) AS mean_units FROM dim_orders")

_DATE_ALL = 'row_label, "timestamp", "month", "year", "day", time_period, date_uuid'

FILTER_RANGE_SQL = (f"SELECT {_DATE_ALL}, month_number FROM (SELECT *, {_num(chr(34) + 'month' + chr(34))} AS month_number "
                    "FROM date_details) WHERE month_number BETWEEN 1 AND 12")
FILTER_ALLOWED_SQL = (f"SELECT * FROM (SELECT row_label, \"timestamp\", \"month\", \"year\", \"day\", "
                      f"{_cap('time_period')} AS time_period, date_uuid FROM date_details) "
                      "WHERE time_period IN ('Morning', 'Midday', 'Evening', 'Late_hours')")
CAST_COLUMNS_SQL = ("SELECT row_label, \"timestamp\", " + ", ".join(
    f"TRY_CAST(trunc({_num(chr(34) + c + chr(34))}) AS INTEGER) AS \"{c}\"" for c in ("month", "year", "day"))
    + ", time_period, date_uuid FROM date_details")
PARSE_MIXED_DATES_SQL = (f"SELECT \"index\", date_of_birth, join_date, {_mixed_date('date_of_birth')} AS birth, "
                         f"{_mixed_date('join_date')} AS joined FROM legacy_users")
PARSE_EXPIRY_SQL = _with(CARD_ROWS_CTE) + f"SELECT doc_path, page, \"row\", expiry_date, {_EXPIRY} AS expires FROM card_rows"
ASSEMBLE_TIMESTAMP_SQL = _with(DATES_CTE) + f"SELECT date_uuid, {SALE_TIME} AS sale_time FROM dim_date_times"
NORMALIZE_TEXT_SQL = (f"SELECT csv_row, lower({_strip('product_name')}) AS product_name, "
                      f"lower({_strip('category')}) AS category FROM product_listing")
LINE_REVENUE_SQL = _with(PRODUCTS_CTE, ORDERS_CTE) + f"""
SELECT o."index", o.product_code, o.product_quantity, {_REVENUE} AS revenue
FROM dim_orders o JOIN dim_products p ON o.product_code = p.product_code"""
JOIN_STAR_SQL = _with(PRODUCTS_CTE, ORDERS_CTE, DATES_CTE) + """
SELECT o.date_uuid, o.product_code, o."index", o.user_uuid, o.card_number, o.store_code, o.product_quantity,
       o.is_card_number_valid, p.product_price, d."year", d."month", d."day"
FROM dim_orders o JOIN dim_products p ON o.product_code = p.product_code
JOIN dim_date_times d ON o.date_uuid = d.date_uuid"""
REQUIRE_VALUES_SQL = _with(FETCHED_STORES_CTE) + \
    "SELECT * FROM fetched WHERE address IS NOT NULL AND locality IS NOT NULL AND store_code IS NOT NULL"
COERCE_NUMBER_SQL = _with(FETCHED_STORES_CTE) + (
    f"SELECT store_number, {_num('longitude')} AS longitude, {_num('latitude')} AS latitude, "
    f"{_num('staff_numbers')} AS staff_numbers FROM fetched")
