"""The results of some queries stated in DuckDB SQL, used to test them.

Each constant is a complete query over the raw tables registered as views
under their own names (shop_orders, order_items, stocks, customers,
rate_payloads, ...).  Only queries whose result plain SQL can state exactly
have one; title case, first-row-in-file rules and estimates do not.
"""

from __future__ import annotations

_TOKENS = "('', 'NULL', 'null', 'None', 'none', 'N/A', 'n/a')"
_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?'"


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END"


def _ts(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_ISO}) THEN TRY_CAST({c} AS TIMESTAMP) END"


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _r2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


_CLEAN_ORDERS_CTE = f"""
o_tok AS (
  SELECT order_id, customer_id, coalesce(order_status, 1) AS order_status,
         {_tok('order_date')} AS order_date, {_tok('required_date')} AS required_date,
         {_tok('shipped_date')} AS shipped_date, store_id, staff_id, extraction_date
  FROM shop_orders
),
o_unique AS (
  SELECT DISTINCT * FROM o_tok
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
    AND store_id IS NOT NULL AND staff_id IS NOT NULL
),
o_parsed AS (
  SELECT order_id, customer_id, order_status, {_ts('order_date')} AS order_date,
         {_ts('required_date')} AS required_date, {_ts('shipped_date')} AS shipped_date,
         store_id, staff_id, extraction_date
  FROM o_unique
),
clean_orders AS (
  SELECT * FROM o_parsed
  WHERE order_date BETWEEN TIMESTAMP '2015-01-01 00:00:00' AND TIMESTAMP '2020-12-31 00:00:00'
    AND order_status IN (1, 2, 3, 4)
)"""

_CLEAN_ITEMS_CTE = f"""
i_tok AS (
  SELECT order_id, item_id, product_id, {_nan('quantity')} AS quantity,
         {_nan('list_price')} AS list_price, coalesce({_nan('discount')}, 0.0) AS discount,
         extraction_date
  FROM order_items
),
i_unique AS (
  SELECT DISTINCT * FROM i_tok
  WHERE order_id IS NOT NULL AND item_id IS NOT NULL AND product_id IS NOT NULL
    AND quantity IS NOT NULL AND list_price IS NOT NULL
),
clean_order_items AS (
  SELECT * FROM i_unique
  WHERE list_price BETWEEN 0.01 AND 100000 AND discount BETWEEN 0 AND 1
    AND quantity BETWEEN 1 AND 1000
)"""

_RATES_CTE = """
valid AS (
  SELECT payload_id, fetched_at, provider, CASE WHEN json_valid(body) THEN body END AS b
  FROM rate_payloads
),
usable AS (
  SELECT payload_id, fetched_at, provider, b FROM valid
  WHERE b IS NOT NULL AND json_type(b) = 'OBJECT' AND json_type(b, '$.conversion_rates') = 'OBJECT'
    AND (SELECT count(*) FROM json_each(b, '$.conversion_rates')) > 0
),
entries AS (
  SELECT u.payload_id, u.fetched_at, u.provider, e.key AS currency_code,
         CAST(e.value AS DOUBLE) AS rate_to_usd
  FROM usable u, json_each(u.b, '$.conversion_rates') e
  WHERE e.type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
),
chosen AS (
  SELECT payload_id FROM usable ORDER BY fetched_at DESC, payload_id DESC LIMIT 1
),
fallback(currency_code, rate_to_usd) AS (
  VALUES ('USD', 1.0), ('EGP', 48.65), ('EUR', 0.92), ('GBP', 0.79), ('SAR', 3.75), ('AED', 3.67)
),
rates AS (
  SELECT currency_code, rate_to_usd, payload_id FROM entries WHERE payload_id IN (SELECT payload_id FROM chosen)
  UNION ALL
  SELECT currency_code, CAST(rate_to_usd AS DOUBLE), CAST(NULL AS BIGINT) FROM fallback
  WHERE NOT EXISTS (SELECT 1 FROM chosen)
)"""

_FACT_CTE = f"""{_CLEAN_ORDERS_CTE},{_CLEAN_ITEMS_CTE},{_RATES_CTE},
egp AS (SELECT coalesce(max(rate_to_usd), 1.0) AS rate FROM rates WHERE currency_code = 'EGP'),
priced AS (
  SELECT order_id, item_id, product_id, quantity, discount, list_price AS list_price_usd,
         {_r2('list_price * egp.rate')} AS list_price_EGP,
         {_r2('list_price * quantity * (1.0 - discount)')} AS final_price_usd,
         {_r2('list_price * egp.rate * quantity * (1.0 - discount)')} AS final_price_EGP
  FROM clean_order_items, egp
),
order_keys AS (
  SELECT DISTINCT order_id, customer_id, store_id, staff_id, order_date FROM clean_orders
),
fact_sales AS (
  SELECT p.order_id, p.item_id, CAST(strftime(k.order_date, '%Y%m%d') AS INTEGER) AS date_id,
         k.customer_id, p.product_id, k.store_id, k.staff_id, p.quantity, p.list_price_usd,
         p.discount, p.final_price_usd, p.final_price_EGP
  FROM priced p LEFT JOIN order_keys k ON p.order_id = k.order_id
)"""

_DELIVERY_CTE = f"""{_CLEAN_ORDERS_CTE},
delivery AS (
  SELECT order_id, store_id, order_date, required_date, shipped_date,
         CAST(floor((epoch(shipped_date) - epoch(order_date)) / 86400) AS BIGINT) AS latency_days,
         coalesce(shipped_date > required_date, false) AS is_late_delivery,
         CASE WHEN shipped_date IS NULL THEN 'Not Shipped'
              WHEN coalesce(shipped_date > required_date, false) THEN 'Late'
              ELSE 'On-Time' END AS delivery_status
  FROM clean_orders
)"""

_MONEY = "CAST(sum(CAST({c} AS DECIMAL(18,2))) AS DOUBLE)"
_PERIOD = "make_date(CAST(date_id // 10000 AS INTEGER), CAST((date_id // 100) % 100 AS INTEGER), 1)"

CLEAN_ORDERS_SQL = f"WITH {_CLEAN_ORDERS_CTE} SELECT * FROM clean_orders"

CLEAN_ORDER_ITEMS_SQL = f"WITH {_CLEAN_ITEMS_CTE} SELECT * FROM clean_order_items"

CLEAN_STOCKS_SQL = """
SELECT DISTINCT store_id, product_id, quantity FROM stocks
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
"""

NULL_TOKEN_CLEANUP_SQL = f"""
SELECT customer_id, {_tok('first_name')} AS first_name, {_tok('last_name')} AS last_name,
       {_tok('phone')} AS phone, {_tok('email')} AS email, {_tok('street')} AS street,
       {_tok('city')} AS city, {_tok('state')} AS state, {_tok('zip_code')} AS zip_code
FROM customers
"""

_AUDIT_TABLES = {
    "orders": ("shop_orders", ["order_id", "customer_id", "order_status", "order_date", "required_date",
                               "shipped_date", "store_id", "staff_id", "extraction_date"],
               ["order_date", "required_date", "shipped_date"], []),
    "order_items": ("order_items", ["order_id", "item_id", "product_id", "quantity", "list_price",
                                    "discount", "extraction_date"], [], ["quantity", "list_price", "discount"]),
    "customers": ("customers", ["customer_id", "first_name", "last_name", "phone", "email", "street",
                                "city", "state", "zip_code"],
                  ["first_name", "last_name", "phone", "email", "street", "city", "state", "zip_code"], []),
    "products": ("products", ["product_id", "product_name", "brand_id", "category_id", "model_year",
                              "list_price"], ["product_name", "list_price"], []),
    "brands": ("brands", ["brand_id", "brand_name"], ["brand_name"], []),
    "categories": ("categories", ["category_id", "category_name"], ["category_name"], []),
    "stores": ("stores", ["store_id", "store_name", "phone", "email", "street", "city", "state",
                          "zip_code"], ["store_name", "phone", "email", "street", "city", "state", "zip_code"], []),
    "staffs": ("staffs", ["staff_id", "first_name", "last_name", "email", "phone", "active", "store_id",
                          "manager_id"], ["first_name", "last_name", "email", "phone"], []),
    "stocks": ("stocks", ["store_id", "product_id", "quantity"], [], []),
}


def _audit_part(dataset: str, table: str, cols, texts, floats) -> str:
    parts = []
    for c in cols:
        if c in texts:
            cond = f"{c} IS NULL OR {c} IN {_TOKENS}"
        elif c in floats:
            cond = f"{c} IS NULL OR isnan({c})"
        else:
            cond = f"{c} IS NULL"
        parts.append(
            f"SELECT '{dataset}' AS dataset, '{c}' AS column_name, "
            f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS null_cells FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


NULL_CELL_AUDIT_SQL = "\nUNION ALL\n".join(
    _audit_part(d, t, c, s, f) for d, (t, c, s, f) in _AUDIT_TABLES.items()
)

EXTRACTION_TIME_DECODE_SQL = """
SELECT order_id, extraction_date,
       CASE WHEN abs(extraction_date) <= 9223372036 THEN make_timestamp(extraction_date * 1000000) END
         AS extraction_time
FROM shop_orders
"""

RATES_REFRESH_SQL = f"WITH {_RATES_CTE} SELECT currency_code, rate_to_usd, payload_id FROM rates"

RATE_HISTORY_SQL = f"""WITH {_RATES_CTE}
SELECT payload_id, fetched_at, provider, currency_code, rate_to_usd FROM entries
"""

PRICE_CONVERSION_SQL = f"WITH {_FACT_CTE} SELECT * FROM priced"

FACT_SALES_SQL = f"WITH {_FACT_CTE} SELECT * FROM fact_sales"

MONTHLY_REVENUE_SQL = f"""WITH {_FACT_CTE}
SELECT {_PERIOD} AS period, {_MONEY.format(c='final_price_usd')} AS revenue
FROM fact_sales WHERE date_id IS NOT NULL GROUP BY 1 ORDER BY 1
"""

MONTHLY_REVENUE_LOCAL_CURRENCY_SQL = f"""WITH {_FACT_CTE}
SELECT {_PERIOD} AS period, {_MONEY.format(c='final_price_usd')} AS revenue_usd,
       {_MONEY.format(c='final_price_EGP')} AS revenue_egp, count(*) AS lines
FROM fact_sales WHERE date_id IS NOT NULL GROUP BY 1 ORDER BY 1
"""

YEARLY_REVENUE_SQL = f"""WITH {_FACT_CTE}
SELECT CAST(date_id // 10000 AS INTEGER) AS year, {_MONEY.format(c='final_price_usd')} AS revenue
FROM fact_sales WHERE date_id IS NOT NULL GROUP BY 1 ORDER BY 1
"""

YEARLY_REVENUE_GROWTH_SQL = f"""WITH {_FACT_CTE},
yearly AS (
  SELECT CAST(date_id // 10000 AS INTEGER) AS year, {_MONEY.format(c='final_price_usd')} AS revenue
  FROM fact_sales WHERE date_id IS NOT NULL GROUP BY 1
)
SELECT y.year, y.revenue, p.revenue AS previous_revenue,
       CASE WHEN p.revenue <> 0 THEN 100.0 * (y.revenue - p.revenue) / p.revenue END AS growth_pct
FROM yearly y LEFT JOIN yearly p ON p.year = y.year - 1 ORDER BY y.year
"""

STORE_MONTHLY_REVENUE_SQL = f"""WITH {_FACT_CTE}
SELECT store_id, {_PERIOD} AS period, {_MONEY.format(c='final_price_usd')} AS revenue,
       count(DISTINCT order_id) AS orders
FROM fact_sales WHERE store_id IS NOT NULL AND date_id IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

DELIVERY_METRICS_SQL = f"WITH {_DELIVERY_CTE} SELECT * FROM delivery"

LATE_DELIVERY_RATE_SQL = f"""WITH {_DELIVERY_CTE}
SELECT count(*) AS orders, count(*) FILTER (WHERE is_late_delivery) AS late_orders,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE is_late_delivery) / count(*) END AS late_pct
FROM delivery
"""

MONTHLY_LATE_RATE_BY_STORE_SQL = f"""WITH {_DELIVERY_CTE}
SELECT store_id, CAST(date_trunc('month', order_date) AS DATE) AS period, count(*) AS orders,
       count(*) FILTER (WHERE is_late_delivery) AS late_orders,
       100.0 * count(*) FILTER (WHERE is_late_delivery) / count(*) AS late_pct
FROM delivery GROUP BY 1, 2 ORDER BY 1, 2
"""

STORE_LATENCY_STATS_SQL = f"""WITH {_DELIVERY_CTE}
SELECT store_id, count(*) AS shipped_orders, avg(latency_days) AS avg_latency_days,
       min(latency_days) AS min_latency_days, max(latency_days) AS max_latency_days
FROM delivery WHERE latency_days IS NOT NULL AND store_id IS NOT NULL GROUP BY 1 ORDER BY 1
"""

REPEAT_CUSTOMER_RATE_SQL = f"""WITH {_CLEAN_ORDERS_CTE},
per AS (
  SELECT year(order_date) AS year, customer_id, count(DISTINCT order_id) AS n
  FROM clean_orders WHERE customer_id IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(year AS INTEGER) AS year, count(*) AS customers,
       count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       100.0 * count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_pct
FROM per GROUP BY 1 ORDER BY 1
"""

ORDER_VALUE_BANDS_SQL = f"""WITH {_FACT_CTE},
per AS (
  SELECT order_id, {_PERIOD} AS period, sum(CAST(final_price_usd AS DECIMAL(18,2))) AS v
  FROM fact_sales WHERE date_id IS NOT NULL GROUP BY 1, 2
)
SELECT period,
       CASE WHEN v >= 0 AND v < 100 THEN '0-100' WHEN v >= 100 AND v < 500 THEN '100-500'
            WHEN v >= 500 AND v < 1000 THEN '500-1000' WHEN v >= 1000 AND v < 5000 THEN '1000-5000'
            WHEN v >= 5000 THEN '5000+' ELSE 'negative' END AS band,
       count(*) AS orders, CAST(sum(v) AS DOUBLE) AS revenue
FROM per GROUP BY 1, 2 ORDER BY 1, 2
"""

# White space stripped around a price before it is parsed: the characters
# Python's str.isspace() accepts, as code points.
_WS_CODES = (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197,
             8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288)
_WS = " || ".join(f"chr({c})" for c in _WS_CODES)
_NUMBER = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"

# dataset: (table, string columns, floating columns, all columns, fills, critical, validator)
_LEDGER_SPECS = {
    "orders": ("shop_orders", ["order_date", "required_date", "shipped_date"], [],
               ["order_id", "customer_id", "order_status", "order_date", "required_date", "shipped_date",
                "store_id", "staff_id", "extraction_date"],
               {"order_status": "1"}, ["order_id", "customer_id", "order_date", "store_id", "staff_id"],
               f"{_ts('order_date')} BETWEEN TIMESTAMP '2015-01-01 00:00:00' AND TIMESTAMP '2020-12-31 00:00:00' "
               "AND order_status IN (1, 2, 3, 4)"),
    "order_items": ("order_items", [], ["quantity", "list_price", "discount"],
                    ["order_id", "item_id", "product_id", "quantity", "list_price", "discount", "extraction_date"],
                    {"discount": "0.0"}, ["order_id", "item_id", "product_id", "quantity", "list_price"],
                    "list_price BETWEEN 0.01 AND 100000 AND discount BETWEEN 0 AND 1 AND quantity BETWEEN 1 AND 1000"),
    "customers": ("customers", ["first_name", "last_name", "phone", "email", "street", "city", "state", "zip_code"], [],
                  ["customer_id", "first_name", "last_name", "phone", "email", "street", "city", "state", "zip_code"],
                  {c: "'unknown'" for c in ["phone", "street", "city", "state", "zip_code"]},
                  ["customer_id", "email"], "TRUE"),
    "products": ("products", ["product_name", "list_price"], [],
                 ["product_id", "product_name", "brand_id", "category_id", "model_year", "list_price"], {},
                 ["product_id", "product_name", "list_price"],
                 f"CASE WHEN regexp_full_match(trim(list_price, {_WS}), {_NUMBER}) "
                 f"THEN TRY_CAST(trim(list_price, {_WS}) AS DOUBLE) END BETWEEN 0.01 AND 100000"),
    "brands": ("brands", ["brand_name"], [], ["brand_id", "brand_name"], {}, ["brand_id", "brand_name"], "TRUE"),
    "categories": ("categories", ["category_name"], [], ["category_id", "category_name"], {},
                   ["category_id", "category_name"], "TRUE"),
    "stores": ("stores", ["store_name", "phone", "email", "street", "city", "state", "zip_code"], [],
               ["store_id", "store_name", "phone", "email", "street", "city", "state", "zip_code"],
               {c: "'unknown'" for c in ["phone", "email", "zip_code"]}, ["store_id", "store_name"], "TRUE"),
    "staffs": ("staffs", ["first_name", "last_name", "email", "phone"], [],
               ["staff_id", "first_name", "last_name", "email", "phone", "active", "store_id", "manager_id"],
               {"last_name": "'unknown'", "phone": "'unknown'"}, ["staff_id", "email"], "TRUE"),
    "stocks": ("stocks", [], [], ["store_id", "product_id", "quantity"], {}, ["store_id", "product_id", "quantity"],
               "TRUE"),
}


def _filled_select(dataset: str) -> str:
    """SELECT of a raw table's rows with null markers as NULL and fills applied."""
    table, texts, floats, cols, fills, _, _ = _LEDGER_SPECS[dataset]

    def raw(c: str) -> str:
        if c in texts:
            return _tok(c)
        if c in floats:
            return _nan(c)
        return c

    filled = ", ".join(f"coalesce({raw(c)}, {fills[c]}) AS {c}" if c in fills else f"{raw(c)} AS {c}" for c in cols)
    return f"SELECT {filled} FROM {table}"


def _ledger_part(dataset: str) -> str:
    table, texts, floats, cols, fills, critical, valid = _LEDGER_SPECS[dataset]

    def raw(c: str) -> str:
        if c in texts:
            return _tok(c)
        if c in floats:
            return _nan(c)
        return c

    filled = ", ".join(f"coalesce({raw(c)}, {fills[c]}) AS {c}" if c in fills else f"{raw(c)} AS {c}" for c in cols)
    crit = " AND ".join(f"{c} IS NOT NULL" for c in critical)
    key = cols[0]
    return f"""
SELECT '{dataset}' AS dataset, CAST({key} AS BIGINT) AS record_key, 'null' AS reason
FROM (SELECT {filled} FROM {table}) WHERE NOT ({crit})
UNION ALL
SELECT '{dataset}', CAST({key} AS BIGINT), 'duplicate'
FROM (SELECT {key}, unnest(range(n - 1)) FROM (
  SELECT *, count(*) AS n FROM (SELECT {filled} FROM {table}) WHERE {crit} GROUP BY ALL))
UNION ALL
SELECT '{dataset}', CAST({key} AS BIGINT), 'domain'
FROM (SELECT DISTINCT * FROM (SELECT {filled} FROM {table}) WHERE {crit})
WHERE NOT coalesce({valid}, false)"""


REJECTED_ROWS_LEDGER_SQL = "\nUNION ALL\n".join(_ledger_part(d) for d in _LEDGER_SPECS)

LOCAL_CUSTOMER_RATE_SQL = f"""WITH {_CLEAN_ORDERS_CTE},
cust AS (SELECT DISTINCT * FROM ({_filled_select('customers')}) WHERE customer_id IS NOT NULL AND email IS NOT NULL),
stor AS (SELECT DISTINCT * FROM ({_filled_select('stores')}) WHERE store_id IS NOT NULL AND store_name IS NOT NULL),
loc AS (
  SELECT upper(trim(c.state, {_WS})) AS cs, upper(trim(s.state, {_WS})) AS ss
  FROM clean_orders o LEFT JOIN cust c ON o.customer_id = c.customer_id LEFT JOIN stor s ON o.store_id = s.store_id
)
SELECT count(*) AS rows, count(*) FILTER (WHERE cs = ss) AS local_rows,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE cs = ss) / count(*) END AS local_pct
FROM loc
"""

def _counters(dataset: str) -> str:
    """Null cells (after markers, before fills) and duplicates removed of a dataset."""
    table, texts, floats, cols, fills, critical, _ = _LEDGER_SPECS[dataset]

    def is_null(c: str) -> str:
        if c in texts:
            return f"({c} IS NULL OR {c} IN {_TOKENS})"
        if c in floats:
            return f"({c} IS NULL OR isnan({c}))"
        return f"{c} IS NULL"

    nulls = " + ".join(f"CAST({is_null(c)} AS BIGINT)" for c in cols)
    crit = " AND ".join(f"{c} IS NOT NULL" for c in critical)
    return f"""SELECT (SELECT sum({nulls}) FROM {table}) AS nulls,
  (SELECT count(*) FROM ({_filled_select(dataset)}) WHERE {crit})
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({_filled_select(dataset)}) WHERE {crit})) AS dups"""


HEADLINE_KPIS_SQL = f"""WITH {_FACT_CTE},
counters AS (
  {" UNION ALL ".join(_counters(d) for d in _LEDGER_SPECS)}
  UNION ALL
  SELECT (SELECT count(*) FILTER (WHERE currency_code IS NULL) + count(*) FILTER (WHERE rate_to_usd IS NULL)
                 + count(*) FILTER (WHERE payload_id IS NULL) FROM rates),
         (SELECT count(*) FROM rates WHERE currency_code IS NOT NULL AND rate_to_usd IS NOT NULL)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM rates WHERE currency_code IS NOT NULL AND rate_to_usd IS NOT NULL))
)
SELECT
  (SELECT CAST(coalesce(sum(CAST(final_price_usd AS DECIMAL(18,2))), 0) AS DOUBLE) FROM fact_sales) AS total_revenue,
  (SELECT count(DISTINCT order_id) FROM clean_orders) AS orders,
  (SELECT count(*) FROM fact_sales) AS fact_rows,
  (SELECT CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE coalesce(shipped_date > required_date, false)) / count(*) END
   FROM clean_orders) AS late_pct,
  (SELECT CAST(sum(dups) AS BIGINT) FROM counters) AS duplicates_removed,
  (SELECT CAST(sum(nulls) AS BIGINT) FROM counters) AS null_cells
"""

SQL_BY_QUERY = {
    "clean_orders": CLEAN_ORDERS_SQL,
    "clean_order_items": CLEAN_ORDER_ITEMS_SQL,
    "clean_stocks": CLEAN_STOCKS_SQL,
    "null_token_cleanup": NULL_TOKEN_CLEANUP_SQL,
    "null_cell_audit": NULL_CELL_AUDIT_SQL,
    "extraction_time_decode": EXTRACTION_TIME_DECODE_SQL,
    "rates_refresh": RATES_REFRESH_SQL,
    "rate_history": RATE_HISTORY_SQL,
    "price_conversion": PRICE_CONVERSION_SQL,
    "fact_sales": FACT_SALES_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "monthly_revenue_local_currency": MONTHLY_REVENUE_LOCAL_CURRENCY_SQL,
    "yearly_revenue": YEARLY_REVENUE_SQL,
    "yearly_revenue_growth": YEARLY_REVENUE_GROWTH_SQL,
    "store_monthly_revenue": STORE_MONTHLY_REVENUE_SQL,
    "delivery_metrics": DELIVERY_METRICS_SQL,
    "late_delivery_rate": LATE_DELIVERY_RATE_SQL,
    "monthly_late_rate_by_store": MONTHLY_LATE_RATE_BY_STORE_SQL,
    "store_latency_stats": STORE_LATENCY_STATS_SQL,
    "repeat_customer_rate": REPEAT_CUSTOMER_RATE_SQL,
    "order_value_bands": ORDER_VALUE_BANDS_SQL,
    "rejected_rows_ledger": REJECTED_ROWS_LEDGER_SQL,
    "local_customer_rate": LOCAL_CUSTOMER_RATE_SQL,
    "headline_kpis": HEADLINE_KPIS_SQL,
}
