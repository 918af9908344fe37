"""Reference SQL (DuckDB dialect) stating what the retail jobs return.

Each constant computes one job's result from the raw exports, registered as
views under their table names.  The tests run the job on Spark and the SQL
on DuckDB and compare the two results as multisets.  The SQL is written
independently of the Spark code (window functions instead of aggregations,
different formulations of the type 2 history) so that the two check each
other.

DuckDB upper-cases ``ß`` to ``ẞ`` where Spark gives ``SS``; ``U()`` below
maps it back.
"""

from __future__ import annotations

# Order-time text to a UTC instant, NULL for anything malformed.
ORDER_TIME = """CASE
  WHEN substr({c}, 1, 4) <> '0000' AND regexp_full_match({c},
       '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
    THEN TRY_CAST({c} AS TIMESTAMPTZ)
  WHEN substr({c}, 1, 4) <> '0000' AND regexp_full_match({c},
       '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
    THEN TRY_CAST({c} || '+00:00' AS TIMESTAMPTZ)
END"""


def _t(c: str) -> str:
    return ORDER_TIME.format(c=c)


def _u(c: str) -> str:
    """Trimmed (spaces only) and upper-cased with Spark's mapping of ß."""
    return f"replace(upper(trim({c}, ' ')), 'ẞ', 'SS')"


DIM_CUSTOMERS_SQL = """
SELECT customer_id, customer_name, city, exported_at, source_file,
       md5(coalesce(customer_name, '') || '||' || coalesce(city, '')) AS row_hash
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC NULLS LAST,
        source_file DESC NULLS LAST, customer_name DESC NULLS LAST, city DESC NULLS LAST) AS rn
      FROM crm_customers WHERE customer_id IS NOT NULL)
WHERE rn = 1
"""

DIM_PRODUCTS_SQL = """
SELECT product_id, product_name, category, price, exported_at, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY exported_at DESC NULLS LAST,
        source_file DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST,
        price DESC NULLS LAST) AS rn
      FROM erp_products WHERE product_id IS NOT NULL)
WHERE rn = 1
"""

PARSED_ORDERS = f"""
SELECT order_id, customer_id, {_t('order_date')} AS order_date, items, received_at, source_file
FROM web_orders
"""

CLEAN_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_date, items, received_at, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, customer_id, order_date
        ORDER BY received_at ASC NULLS FIRST, source_file ASC NULLS FIRST, items ASC NULLS FIRST) AS rn
      FROM ({PARSED_ORDERS}) WHERE order_id IS NOT NULL)
WHERE rn = 1
"""

CLEAN_ORDERS_BY_ID_SQL = f"""
SELECT order_id, customer_id, order_date, items, received_at, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY order_id
        ORDER BY received_at ASC NULLS FIRST, source_file ASC NULLS FIRST, order_date ASC NULLS LAST,
                 customer_id ASC NULLS LAST, items ASC NULLS FIRST) AS rn
      FROM ({PARSED_ORDERS}) WHERE order_id IS NOT NULL)
WHERE rn = 1
"""

ORDER_LINES_SQL = f"""
SELECT CASE WHEN item.product_id IS NULL THEN CAST(order_id AS VARCHAR)
            ELSE CAST(order_id AS VARCHAR) || '-' || item.product_id END AS order_item_pk,
       order_id, customer_id, order_date, item.product_id AS product_id, item.quantity AS quantity
FROM (SELECT order_id, customer_id, order_date, unnest(items) AS item FROM ({CLEAN_ORDERS_SQL}))
"""

FACT_SALES_SQL = f"""
SELECT order_item_pk, order_id, order_date, customer_id, product_id, quantity
FROM ({ORDER_LINES_SQL}) l
WHERE product_id IN (SELECT product_id FROM erp_products WHERE product_id IS NOT NULL)
"""

ORPHAN_ORDER_LINES_SQL = f"""
SELECT * FROM ({ORDER_LINES_SQL}) l
WHERE product_id IS NULL
   OR product_id NOT IN (SELECT product_id FROM erp_products WHERE product_id IS NOT NULL)
"""

def _arrivals(key: str, *sources: tuple[str, str]) -> str:
    rows = " UNION ALL ".join(f"SELECT {key} AS k, {at} AS arrived_at FROM {table}" for table, at in sources)
    return f"SELECT k, min(arrived_at) AS arrived_at FROM ({rows}) GROUP BY k"


LATE_ARRIVING_SALES_SQL = f"""
SELECT CASE WHEN item.product_id IS NULL THEN CAST(order_id AS VARCHAR)
            ELSE CAST(order_id AS VARCHAR) || '-' || item.product_id END AS order_item_pk,
       order_id, order_date, customer_id, item.product_id AS product_id, item.quantity AS quantity,
       CASE WHEN p.k IS NOT NULL AND c.k IS NOT NULL
            THEN greatest(received_at, p.arrived_at, c.arrived_at) END AS ready_at,
       CASE WHEN p.k IS NULL AND c.k IS NULL THEN 'both' WHEN p.k IS NULL THEN 'product'
            WHEN c.k IS NULL THEN 'customer' END AS waits_for
FROM (SELECT *, unnest(items) AS item FROM ({CLEAN_ORDERS_SQL})) o
LEFT JOIN ({_arrivals(_u('product_id'), ('erp_products', 'exported_at'), ('product_updates', 'sent_at'))}) p
  ON p.k = {_u('item.product_id')}
LEFT JOIN ({_arrivals('customer_id', ('crm_customers', 'exported_at'), ('customer_updates', 'sent_at'))}) c
  ON c.k = o.customer_id
"""

SERVED = f"""
SELECT f.*, c.customer_name, c.city, p.product_name, p.category, p.price
FROM ({FACT_SALES_SQL}) f
JOIN ({DIM_CUSTOMERS_SQL}) c ON f.customer_id = c.customer_id
JOIN ({DIM_PRODUCTS_SQL}) p ON f.product_id = p.product_id
"""

SALES_PERFORMANCE_SQL = f"""
SELECT order_id AS Order_Number, order_date AS Order_Date,
       substr(customer_name, 1, 3) || '***' AS Masked_Customer_Name,
       city AS Delivery_City, product_name AS Product_Name, category AS Product_Category,
       quantity AS Units_Sold, CAST(quantity * price AS DOUBLE) AS Total_Revenue
FROM ({SERVED})
"""

SERVING_VIEW_BY_ROLE_SQL = f"""
SELECT order_id AS Order_Number, order_date AS Order_Date,
       substr(customer_name, 1, 3) || '***' AS Customer_Name,
       city AS Delivery_City, product_name AS Product_Name, category AS Product_Category,
       quantity AS Units_Sold, CAST(quantity * price AS DOUBLE) AS Total_Revenue
FROM ({SERVED})
"""

MASKED_CUSTOMER_DIRECTORY_SQL = f"""
SELECT customer_id,
       CASE WHEN customer_name IS NULL THEN NULL
            WHEN length(customer_name) <= 3 THEN '***'
            ELSE substr(customer_name, 1, 3) || '***' END AS masked_name,
       city
FROM ({DIM_CUSTOMERS_SQL})
"""

SALES_SUMMARY_CATEGORY_MONTH_SQL = f"""
SELECT category, CAST(date_trunc('month', timezone('UTC', order_date)) AS DATE) AS order_month,
       count(*) AS lines, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * CAST(price AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
FROM ({SERVED})
GROUP BY ALL
"""

SALES_SUMMARY_CITY_SQL = f"""
SELECT city, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * CAST(price AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
FROM ({SERVED})
GROUP BY city
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM ({FACT_SALES_SQL})),
totals AS (SELECT product_id, count(*) AS product_orders FROM baskets GROUP BY product_id)
SELECT a.product_id, CAST(row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) AS INTEGER) AS companion_rank,
       b.product_id AS companion_id, count(*) AS orders_together, any_value(product_orders) AS product_orders
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
JOIN totals t ON t.product_id = a.product_id
GROUP BY a.product_id, b.product_id QUALIFY companion_rank <= 5
"""

# Every month's totals counted anew from all that had arrived by then.
CITY_SALES_BY_MONTH_END_SQL = f"""
WITH cutoffs AS (SELECT unnest(generate_series(TIMESTAMPTZ '2025-02-01 00:00:00+00', TIMESTAMPTZ '2027-01-01 00:00:00+00',
                                               INTERVAL 1 MONTH)) AS cutoff),
states AS (
  SELECT customer_id, city, customer_name, NULL AS sent_at FROM ({DIM_CUSTOMERS_SQL})
  UNION ALL SELECT customer_id, city, customer_name, sent_at FROM customer_updates WHERE customer_id IS NOT NULL),
homes AS (
  SELECT cutoff, customer_id, city FROM cutoffs JOIN states ON sent_at IS NULL OR sent_at < cutoff
  QUALIFY row_number() OVER (PARTITION BY cutoff, customer_id
    ORDER BY sent_at DESC NULLS LAST, customer_name DESC NULLS LAST, city DESC NULLS LAST) = 1),
order_items AS (SELECT order_id, customer_id, received_at, unnest(items) AS item FROM ({CLEAN_ORDERS_SQL}))
SELECT cutoff, city, count(*) AS lines, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       CAST(sum(item.quantity) AS BIGINT) AS units,
       CAST(sum(item.quantity * CAST(price AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
FROM order_items JOIN ({DIM_PRODUCTS_SQL}) p ON p.product_id = item.product_id JOIN homes USING (customer_id)
WHERE received_at < cutoff
GROUP BY cutoff, city
"""

DISTINCT_ORDER_ROWS_SQL = "SELECT DISTINCT * FROM web_orders"

DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT customer_id, count(*) AS row_count FROM crm_customers GROUP BY customer_id HAVING count(*) > 1
"""

DUPLICATE_KEY_COUNTS_SQL = """
SELECT 'crm_customers' AS table_name, 'customer_id' AS key_column,
       CAST(count(*) AS BIGINT) AS duplicated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT count(*) AS n FROM crm_customers GROUP BY customer_id HAVING count(*) > 1)
UNION ALL
SELECT 'erp_products', 'product_id', count(*), coalesce(sum(n - 1), 0)
FROM (SELECT count(*) AS n FROM erp_products GROUP BY product_id HAVING count(*) > 1)
UNION ALL
SELECT 'web_orders', 'order_id', count(*), coalesce(sum(n - 1), 0)
FROM (SELECT count(*) AS n FROM web_orders GROUP BY order_id HAVING count(*) > 1)
"""


def _profile(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for name, is_text in columns:
        blank = f"count(*) FILTER (WHERE trim({name}, ' \t\n') = '')" if is_text else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
            f"CAST(count(*) FILTER (WHERE {name} IS NULL) AS BIGINT) AS null_count, "
            f"CAST({blank} AS BIGINT) AS blank_count, CAST(count(DISTINCT {name}) AS BIGINT) AS distinct_count "
            f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


BRONZE_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join([
    _profile("crm_customers", [("customer_id", False), ("customer_name", True), ("city", True),
                               ("exported_at", False), ("source_file", True)]),
    _profile("erp_products", [("product_id", True), ("product_name", True), ("category", True),
                              ("price", False), ("exported_at", False), ("source_file", True)]),
    _profile("web_orders", [("order_id", False), ("customer_id", False), ("order_date", True),
                            ("items", False), ("received_at", False), ("source_file", True)]),
])

ORDER_ITEM_PK_COLLISIONS_SQL = f"""
SELECT order_item_pk, count(*) AS row_count, count(DISTINCT order_date) AS distinct_dates
FROM ({FACT_SALES_SQL}) GROUP BY order_item_pk HAVING count(*) > 1
"""

PRODUCT_KEY_COLLISIONS_SQL = f"""
SELECT {_u('product_id')} AS normalised_key, count(DISTINCT product_id) AS raw_variants,
       min(product_id) AS min_raw_id, max(product_id) AS max_raw_id
FROM erp_products WHERE product_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT product_id) > 1
"""

ENFORCE_ORDER_SCHEMA_SQL = f"""
SELECT order_id, customer_id, {_t('order_date')} AS order_date, items, received_at, source_file,
  CASE WHEN order_id IS NULL THEN 'null_order_id'
       WHEN order_date IS NULL THEN 'missing_order_date'
       WHEN {_t('order_date')} IS NULL THEN 'bad_order_date'
       WHEN items IS NULL OR len(items) = 0 THEN 'no_items'
       WHEN len(list_filter(items, lambda i: i IS NULL OR i.product_id IS NULL OR i.quantity IS NULL
                                       OR i.quantity < 1)) > 0 THEN 'bad_line'
  END AS reason
FROM web_orders
"""

EXPORT_CUSTOMERS_CSV_SQL = "SELECT customer_id, customer_name, city, exported_at, source_file FROM crm_customers"
EXPORT_PRODUCTS_PARQUET_SQL = "SELECT * FROM erp_products"
EXPORT_ORDERS_JSON_SQL = "SELECT * FROM web_orders"

COMBINE_CUSTOMER_SOURCES_SQL = """
SELECT customer_id, customer_name, city, exported_at AS changed_at, CAST(NULL AS INTEGER) AS batch_no,
       'snapshot' AS origin FROM crm_customers
UNION ALL
SELECT customer_id, customer_name, city, sent_at, batch_no, 'batch' FROM customer_updates
"""

APPEND_BATCH_BY_POSITION_SQL = """
SELECT customer_id, customer_name, city FROM customer_updates WHERE batch_no IN (1, 2)
"""

CLONE_DIMENSION_SQL = DIM_CUSTOMERS_SQL

ADD_TRACKING_COLUMNS_SQL = f"""
SELECT customer_id, customer_name, city, row_hash, CAST(NULL AS VARCHAR) AS previous_city,
       CAST(NULL AS BOOLEAN) AS is_current, CAST(NULL AS TIMESTAMPTZ) AS start_date,
       CAST(NULL AS TIMESTAMPTZ) AS end_date
FROM ({DIM_CUSTOMERS_SQL})
"""

# ------------------------------------------------------------------- SCD

BATCH1 = """
SELECT customer_id, customer_name, city,
       md5(coalesce(customer_name, '') || '||' || coalesce(city, '')) AS row_hash
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sent_at DESC NULLS LAST,
        customer_name DESC NULLS LAST, city DESC NULLS LAST) AS rn
      FROM customer_updates WHERE batch_no = 1 AND customer_id IS NOT NULL)
WHERE rn = 1
"""

DIM = f"SELECT customer_id, customer_name, city, row_hash FROM ({DIM_CUSTOMERS_SQL})"

FIRST_LOAD = "TIMESTAMPTZ '2024-12-31 00:00:00+00'"
BATCH1_TS = "(SELECT max(sent_at) FROM customer_updates WHERE batch_no = 1)"

CLASSIFY_CHANGES_SQL = f"""
SELECT b.customer_id, b.customer_name, b.city, b.row_hash, d.row_hash AS old_row_hash,
       CASE WHEN d.row_hash IS NULL THEN 'new' WHEN d.row_hash <> b.row_hash THEN 'changed'
            ELSE 'unchanged' END AS change_kind
FROM ({BATCH1}) b LEFT JOIN ({DIM}) d USING (customer_id)
"""

FIRST_MERGE_INTO_EMPTY_TARGET_SQL = BATCH1

SCD0_CUSTOMERS_SQL = f"""
SELECT * FROM ({DIM})
UNION ALL
SELECT b.* FROM ({BATCH1}) b WHERE b.customer_id NOT IN (SELECT customer_id FROM ({DIM}))
"""

SCD1_CUSTOMERS_SQL = f"""
SELECT d.customer_id,
       CASE WHEN b.row_hash <> d.row_hash THEN b.customer_name ELSE d.customer_name END AS customer_name,
       CASE WHEN b.row_hash <> d.row_hash THEN b.city ELSE d.city END AS city,
       coalesce(b.row_hash, d.row_hash) AS row_hash
FROM ({DIM}) d LEFT JOIN ({BATCH1}) b USING (customer_id)
UNION ALL
SELECT b.* FROM ({BATCH1}) b WHERE b.customer_id NOT IN (SELECT customer_id FROM ({DIM}))
"""

SCD1_ALWAYS_CUSTOMERS_SQL = f"""
SELECT d.customer_id,
       CASE WHEN b.customer_id IS NOT NULL THEN b.customer_name ELSE d.customer_name END AS customer_name,
       CASE WHEN b.customer_id IS NOT NULL THEN b.city ELSE d.city END AS city,
       coalesce(b.row_hash, d.row_hash) AS row_hash
FROM ({DIM}) d LEFT JOIN ({BATCH1}) b USING (customer_id)
UNION ALL
SELECT b.* FROM ({BATCH1}) b WHERE b.customer_id NOT IN (SELECT customer_id FROM ({DIM}))
"""

SCD3_CUSTOMERS_SQL = f"""
SELECT d.customer_id,
       CASE WHEN b.row_hash <> d.row_hash THEN b.customer_name ELSE d.customer_name END AS customer_name,
       CASE WHEN b.row_hash <> d.row_hash THEN b.city ELSE d.city END AS city,
       CASE WHEN b.row_hash <> d.row_hash AND b.city IS DISTINCT FROM d.city THEN d.city END AS previous_city,
       coalesce(b.row_hash, d.row_hash) AS row_hash
FROM ({DIM}) d LEFT JOIN ({BATCH1}) b USING (customer_id)
UNION ALL
SELECT customer_id, customer_name, city, NULL, row_hash FROM ({BATCH1})
WHERE customer_id NOT IN (SELECT customer_id FROM ({DIM}))
"""

SCD3_BY_VALUE_CUSTOMERS_SQL = f"""
SELECT d.customer_id,
       CASE WHEN b.customer_id IS NOT NULL THEN b.customer_name ELSE d.customer_name END AS customer_name,
       CASE WHEN b.customer_id IS NOT NULL THEN b.city ELSE d.city END AS current_city,
       CASE WHEN b.customer_id IS NOT NULL AND b.city IS DISTINCT FROM d.city THEN d.city END AS previous_city
FROM ({DIM}) d LEFT JOIN ({BATCH1}) b USING (customer_id)
UNION ALL
SELECT customer_id, customer_name, city, NULL FROM ({BATCH1})
WHERE customer_id NOT IN (SELECT customer_id FROM ({DIM}))
"""

SCD2_INIT_CUSTOMERS_SQL = f"""
SELECT *, TRUE AS is_current, {FIRST_LOAD} AS start_date, CAST(NULL AS TIMESTAMPTZ) AS end_date FROM ({DIM})
"""


def _scd2_one(changed: str) -> str:
    return f"""
SELECT d.customer_id, d.customer_name, d.city, d.row_hash,
       NOT coalesce({changed}, FALSE) AS is_current, {FIRST_LOAD} AS start_date,
       CASE WHEN {changed} THEN {BATCH1_TS} END AS end_date
FROM ({DIM}) d LEFT JOIN ({BATCH1}) b USING (customer_id)
UNION ALL
SELECT b.customer_id, b.customer_name, b.city, b.row_hash, TRUE, {BATCH1_TS}, NULL
FROM ({DIM}) d JOIN ({BATCH1}) b USING (customer_id) WHERE {changed}
UNION ALL
SELECT customer_id, customer_name, city, row_hash, TRUE, {BATCH1_TS}, NULL FROM ({BATCH1})
WHERE customer_id NOT IN (SELECT customer_id FROM ({DIM}))
"""


SCD2_CUSTOMERS_SQL = _scd2_one("b.row_hash <> d.row_hash")
SCD2_BY_VALUE_CUSTOMERS_SQL = _scd2_one(
    "(b.customer_id IS NOT NULL AND (b.customer_name IS DISTINCT FROM d.customer_name"
    " OR b.city IS DISTINCT FROM d.city))")

SCD2_STAGE_CHANGES_SQL = f"""
SELECT b.customer_id AS merge_key, b.*, TRUE AS is_current, {BATCH1_TS} AS start_date,
       CAST(NULL AS TIMESTAMPTZ) AS end_date
FROM ({BATCH1}) b LEFT JOIN ({DIM}) d USING (customer_id)
WHERE d.customer_id IS NULL OR d.row_hash <> b.row_hash
UNION ALL
SELECT NULL, b.*, TRUE, {BATCH1_TS}, NULL
FROM ({BATCH1}) b JOIN ({DIM}) d USING (customer_id) WHERE d.row_hash <> b.row_hash
"""

# Every batch, one row per (key, batch); a version opens wherever the row
# fingerprint differs from the key's previous input row.
ALL_BATCHES = """
SELECT customer_id, customer_name, city,
       md5(coalesce(customer_name, '') || '||' || coalesce(city, '')) AS row_hash, batch_no AS seq, ts
FROM (SELECT *, max(sent_at) OVER (PARTITION BY batch_no) AS ts,
             row_number() OVER (PARTITION BY customer_id, batch_no ORDER BY sent_at DESC NULLS LAST,
               customer_name DESC NULLS LAST, city DESC NULLS LAST) AS rn
      FROM customer_updates)
WHERE rn = 1 AND customer_id IS NOT NULL
"""

SCD2_ALL_BATCHES_SQL = f"""
WITH seq AS (
  SELECT customer_id, customer_name, city, row_hash, 0 AS seq, {FIRST_LOAD} AS ts FROM ({DIM})
  UNION ALL
  SELECT customer_id, customer_name, city, row_hash, seq, ts FROM ({ALL_BATCHES})
), marked AS (
  SELECT *, lag(row_hash) OVER (PARTITION BY customer_id ORDER BY seq) AS prev FROM seq
), versions AS (
  SELECT * FROM marked WHERE prev IS NULL OR prev <> row_hash
)
SELECT customer_id, customer_name, city, row_hash,
       lead(ts) OVER (PARTITION BY customer_id ORDER BY seq) IS NULL AS is_current,
       ts AS start_date, lead(ts) OVER (PARTITION BY customer_id ORDER BY seq) AS end_date
FROM versions
"""

SCD2_POINT_IN_TIME_SQL = f"""
SELECT customer_id, customer_name, city, start_date FROM ({SCD2_ALL_BATCHES_SQL})
WHERE start_date <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND (end_date IS NULL OR TIMESTAMPTZ '2026-01-01 00:00:00+00' < end_date)
"""

SALES_AS_OF_CUSTOMER_VERSION_SQL = f"""
SELECT f.order_item_pk, f.order_id, f.order_date, f.customer_id, f.product_id, f.quantity,
       h.customer_name AS name_at_order, h.city AS city_at_order, h.start_date AS version_start
FROM ({FACT_SALES_SQL}) f
LEFT JOIN ({SCD2_ALL_BATCHES_SQL}) h
  ON f.customer_id = h.customer_id AND h.start_date <= f.order_date
 AND (h.end_date IS NULL OR f.order_date < h.end_date)
"""

# ------------------------------------------------------------------ vault

HUB_CUSTOMER_SQL = f"""
SELECT sha256(CAST(customer_id AS VARCHAR)) AS customer_hash_key, customer_id,
       {FIRST_LOAD} AS load_datetime, 'CRM' AS record_source
FROM crm_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

HUB_PRODUCT_SQL = f"""
SELECT sha256({_u('product_id')}) AS product_hash_key, min(product_id) AS product_id,
       {FIRST_LOAD} AS load_datetime, 'ERP' AS record_source
FROM erp_products WHERE product_id IS NOT NULL GROUP BY 1
"""

SAT_CUSTOMER_DETAILS_SQL = f"""
SELECT sha256(CAST(customer_id AS VARCHAR)) AS customer_hash_key, customer_name, city,
       {FIRST_LOAD} AS load_datetime, 'CRM' AS record_source
FROM ({DIM_CUSTOMERS_SQL})
"""

SAT_PRODUCT_DETAILS_SQL = f"""
SELECT product_hash_key, product_name, category, price, {FIRST_LOAD} AS load_datetime, 'ERP' AS record_source
FROM (SELECT sha256({_u('product_id')}) AS product_hash_key, *,
        row_number() OVER (PARTITION BY {_u('product_id')} ORDER BY exported_at DESC NULLS LAST,
          source_file DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST,
          price DESC NULLS LAST) AS rn
      FROM erp_products WHERE product_id IS NOT NULL)
WHERE rn = 1
"""

RAW_LINES = """
SELECT order_id, customer_id, order_date, item.product_id AS product_id, item.quantity AS quantity
FROM (SELECT order_id, customer_id, order_date, unnest(items) AS item FROM web_orders)
"""

LINK_HASH = (f"sha256(coalesce({_u('CAST(order_id AS VARCHAR)')}, '') || '||' || "
             f"coalesce({_u('CAST(customer_id AS VARCHAR)')}, '') || '||' || coalesce({_u('product_id')}, ''))")

LINK_ORDER_SQL = f"""
SELECT {LINK_HASH} AS link_order_hash_key, min(order_id) AS order_id,
       min(sha256(CAST(customer_id AS VARCHAR))) AS customer_hash_key,
       min(sha256({_u('product_id')})) AS product_hash_key,
       {FIRST_LOAD} AS load_datetime, 'WEB_SHOP' AS record_source
FROM ({RAW_LINES}) GROUP BY 1
"""

SAT_LINK_ORDER_DETAILS_SQL = f"""
SELECT DISTINCT {LINK_HASH} AS link_order_hash_key, {_t('order_date')} AS order_date, quantity,
       {FIRST_LOAD} AS load_datetime, 'WEB_SHOP' AS record_source
FROM ({RAW_LINES})
"""

VAULT_ORPHAN_LINKS_SQL = f"""
SELECT link_order_hash_key, order_id, 'customer' AS side, customer_hash_key AS missing_hash_key
FROM ({LINK_ORDER_SQL}) WHERE customer_hash_key IS NOT NULL
  AND customer_hash_key NOT IN (SELECT customer_hash_key FROM ({HUB_CUSTOMER_SQL}))
UNION ALL
SELECT link_order_hash_key, order_id, 'product', product_hash_key
FROM ({LINK_ORDER_SQL}) l
WHERE NOT EXISTS (SELECT 1 FROM ({HUB_PRODUCT_SQL}) h WHERE h.product_hash_key = l.product_hash_key)
"""


SALES_RECONCILIATION_SQL = f"""
WITH ranked AS (
  SELECT row_number() OVER () AS row_id, *, row_number() OVER (PARTITION BY order_id, customer_id, order_date
        ORDER BY received_at ASC NULLS FIRST, source_file ASC NULLS FIRST, items ASC NULLS FIRST) AS rn
  FROM ({PARSED_ORDERS})),
exploded AS (
  SELECT row_id, order_id, customer_id, rn, 1 AS line, unnest(items) AS item FROM ranked WHERE len(items) > 0
  UNION ALL SELECT row_id, order_id, customer_id, rn, 0, NULL FROM ranked WHERE items IS NULL OR len(items) = 0),
judged AS (
  SELECT row_id, line, item.quantity AS quantity, CASE
      WHEN order_id IS NULL THEN 'null_order_id'
      WHEN rn > 1 THEN 'repeated_order'
      WHEN line = 0 THEN 'no_lines'
      WHEN NOT EXISTS (SELECT 1 FROM erp_products p WHERE p.product_id = item.product_id) THEN 'unknown_product'
      WHEN NOT EXISTS (SELECT 1 FROM crm_customers c WHERE c.customer_id = exploded.customer_id) THEN 'unknown_customer'
      ELSE 'served' END AS outcome
  FROM exploded)
SELECT o.outcome, count(DISTINCT row_id) AS order_rows, CAST(coalesce(sum(line), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM (SELECT unnest(['null_order_id', 'repeated_order', 'unknown_product', 'unknown_customer', 'served', 'no_lines']) AS outcome) o
LEFT JOIN judged USING (outcome) GROUP BY 1
"""


def load_all() -> dict[str, str]:
    """Query name -> reference SQL, for every job this module states."""
    return {
        "dim_customers": DIM_CUSTOMERS_SQL,
        "dim_products": DIM_PRODUCTS_SQL,
        "clean_orders": CLEAN_ORDERS_SQL,
        "clean_orders_by_id": CLEAN_ORDERS_BY_ID_SQL,
        "order_lines": ORDER_LINES_SQL,
        "fact_sales": FACT_SALES_SQL,
        "late_arriving_sales": LATE_ARRIVING_SALES_SQL,
        "orphan_order_lines": ORPHAN_ORDER_LINES_SQL,
        "sales_performance": SALES_PERFORMANCE_SQL,
        "serving_view_by_role": SERVING_VIEW_BY_ROLE_SQL,
        "masked_customer_directory": MASKED_CUSTOMER_DIRECTORY_SQL,
        "sales_summary_category_month": SALES_SUMMARY_CATEGORY_MONTH_SQL,
        "sales_summary_city": SALES_SUMMARY_CITY_SQL,
        "city_sales_by_month_end": CITY_SALES_BY_MONTH_END_SQL,
        "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
        "sales_reconciliation": SALES_RECONCILIATION_SQL,
        "distinct_order_rows": DISTINCT_ORDER_ROWS_SQL,
        "duplicate_customer_ids": DUPLICATE_CUSTOMER_IDS_SQL,
        "duplicate_key_counts": DUPLICATE_KEY_COUNTS_SQL,
        "bronze_quality_profile": BRONZE_QUALITY_PROFILE_SQL,
        "order_item_pk_collisions": ORDER_ITEM_PK_COLLISIONS_SQL,
        "product_key_collisions": PRODUCT_KEY_COLLISIONS_SQL,
        "enforce_order_schema": ENFORCE_ORDER_SCHEMA_SQL,
        "export_customers_csv": EXPORT_CUSTOMERS_CSV_SQL,
        "export_products_parquet": EXPORT_PRODUCTS_PARQUET_SQL,
        "export_orders_json": EXPORT_ORDERS_JSON_SQL,
        "combine_customer_sources": COMBINE_CUSTOMER_SOURCES_SQL,
        "append_batch_by_position": APPEND_BATCH_BY_POSITION_SQL,
        "clone_dimension": CLONE_DIMENSION_SQL,
        "add_tracking_columns": ADD_TRACKING_COLUMNS_SQL,
        "classify_changes": CLASSIFY_CHANGES_SQL,
        "first_merge_into_empty_target": FIRST_MERGE_INTO_EMPTY_TARGET_SQL,
        "scd0_customers": SCD0_CUSTOMERS_SQL,
        "scd1_customers": SCD1_CUSTOMERS_SQL,
        "scd1_always_customers": SCD1_ALWAYS_CUSTOMERS_SQL,
        "scd3_customers": SCD3_CUSTOMERS_SQL,
        "scd3_by_value_customers": SCD3_BY_VALUE_CUSTOMERS_SQL,
        "scd2_init_customers": SCD2_INIT_CUSTOMERS_SQL,
        "scd2_customers": SCD2_CUSTOMERS_SQL,
        "scd2_by_value_customers": SCD2_BY_VALUE_CUSTOMERS_SQL,
        "scd2_stage_changes": SCD2_STAGE_CHANGES_SQL,
        "scd2_all_batches": SCD2_ALL_BATCHES_SQL,
        "scd2_point_in_time": SCD2_POINT_IN_TIME_SQL,
        "scd2_history_backfill": SCD2_ALL_BATCHES_SQL,
        "sales_as_of_customer_version": SALES_AS_OF_CUSTOMER_VERSION_SQL,
        "hub_customer": HUB_CUSTOMER_SQL,
        "hub_product": HUB_PRODUCT_SQL,
        "sat_customer_details": SAT_CUSTOMER_DETAILS_SQL,
        "sat_product_details": SAT_PRODUCT_DETAILS_SQL,
        "link_order": LINK_ORDER_SQL,
        "sat_link_order_details": SAT_LINK_ORDER_DETAILS_SQL,
        "vault_orphan_links": VAULT_ORPHAN_LINKS_SQL,
    }
