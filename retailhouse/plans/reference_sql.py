"""Reference SQL (DuckDB, over the landed tables by name) for the jobs in ``plans.jobs``.

The warehouse after one full load is spelled out as common table
expressions (``FULL_LOAD_STATE``): uncleaned staging copies, the product
dimension upserted and given placeholders, placeholder stores, every date
the feeds use.  A dimension step that must fail (a NULL store id or a NULL
date) leaves its dimension as given and the facts that need it unloaded.
"""

from __future__ import annotations

FULL_LOAD_STATE = """
stg_sales AS (SELECT CAST(date AS DATE) AS sale_date, store_id, product_id, qty, revenue FROM sales_generated),
stg_comp AS (SELECT CAST(date AS DATE) AS check_date, competitor, product_id, price FROM competitors_api),
stg_rates AS (SELECT date AS rate_date, currency, rate FROM currency_rates),
stg_products AS (SELECT DISTINCT product_id, product_name, category, brand FROM products_catalog),
stg_promos AS (SELECT promo_id, product_id, start_date, end_date, discount, description FROM promotions_api),
upserted AS (
  SELECT product_id, product_name, category, brand FROM dim_product
  WHERE product_id NOT IN (SELECT product_id FROM stg_products)
  UNION ALL SELECT * FROM stg_products),
used AS (SELECT product_id FROM stg_sales UNION SELECT product_id FROM stg_comp UNION SELECT product_id FROM stg_promos),
d_product AS (
  SELECT * FROM upserted
  UNION ALL SELECT product_id, 'Unknown', 'Unknown', 'Unknown' FROM used
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM upserted)),
store_ok AS (SELECT count(*) = 0 AS ok FROM stg_sales WHERE store_id IS NULL),
d_store AS (
  SELECT store_id, store_name, region FROM dim_store
  UNION ALL
  SELECT DISTINCT store_id, 'Unknown', 'Unknown' FROM stg_sales
  WHERE (SELECT ok FROM store_ok) AND store_id NOT IN (SELECT store_id FROM dim_store)),
all_dates AS (
  SELECT sale_date AS d FROM stg_sales UNION ALL SELECT check_date FROM stg_comp
  UNION ALL SELECT rate_date FROM stg_rates UNION ALL SELECT start_date FROM stg_promos
  UNION ALL SELECT end_date FROM stg_promos),
date_ok AS (SELECT count(*) = 0 AS ok FROM all_dates WHERE d IS NULL),
d_date AS (
  SELECT date_id, year, month, week, day, is_holiday FROM dim_date
  UNION ALL
  SELECT DISTINCT d, CAST(year(d) AS INT), CAST(month(d) AS INT), CAST(weekofyear(d) AS INT), CAST(day(d) AS INT),
         FALSE
  FROM all_dates WHERE (SELECT ok FROM date_ok) AND d IS NOT NULL AND d NOT IN (SELECT date_id FROM dim_date)),
loads_ok AS (SELECT (SELECT ok FROM store_ok) AND (SELECT ok FROM date_ok) AS ok),
f_sales AS (SELECT sale_date AS date_id, store_id, product_id, qty, revenue FROM stg_sales
            WHERE (SELECT ok FROM loads_ok)),
f_comp AS (SELECT * FROM stg_comp WHERE (SELECT ok FROM loads_ok)),
f_rates AS (SELECT * FROM stg_rates WHERE (SELECT ok FROM date_ok)),
f_promos AS (
  SELECT * FROM fct_promotions
  WHERE NOT (SELECT ok FROM date_ok) OR promo_id NOT IN (SELECT promo_id FROM stg_promos)
  UNION ALL SELECT * FROM stg_promos WHERE (SELECT ok FROM date_ok))
"""

FCT_SALES_AFTER_FULL_LOAD_SQL = f"WITH {FULL_LOAD_STATE} SELECT * FROM f_sales"
FCT_COMPETITORS_AFTER_FULL_LOAD_SQL = f"WITH {FULL_LOAD_STATE} SELECT * FROM f_comp"
FCT_CURRENCY_AFTER_FULL_LOAD_SQL = f"WITH {FULL_LOAD_STATE} SELECT * FROM f_rates"

PROMOTIONS_UPSERTED_SQL = f"""
WITH {FULL_LOAD_STATE}
SELECT * FROM fct_promotions WHERE promo_id NOT IN (SELECT promo_id FROM stg_promos)
UNION ALL SELECT * FROM stg_promos
"""

PROMOTIONS_INSERTED_SQL = """
SELECT * FROM fct_promotions
UNION ALL
SELECT DISTINCT promo_id, product_id, start_date, end_date, discount, description FROM promotions_api
WHERE promo_id NOT IN (SELECT promo_id FROM fct_promotions)
"""

SALES_STAR_VIEW_SQL = f"""
WITH {FULL_LOAD_STATE}
SELECT f.date_id, f.store_id, f.product_id, f.qty, f.revenue, d.year, d.month, d.week, d.day, d.is_holiday,
       s.store_name, s.region, p.product_name, p.category, p.brand
FROM f_sales f LEFT JOIN d_date d ON d.date_id = f.date_id LEFT JOIN d_store s ON s.store_id = f.store_id
LEFT JOIN d_product p ON p.product_id = f.product_id
"""

REVENUE_BY_CATEGORY_MONTH_SQL = f"""
WITH {FULL_LOAD_STATE}
SELECT d.year, d.month, p.category, CAST(sum(f.revenue) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(f.qty) AS BIGINT) AS qty, count(*) AS lines
FROM f_sales f LEFT JOIN d_date d ON d.date_id = f.date_id LEFT JOIN d_product p ON p.product_id = f.product_id
GROUP BY 1, 2, 3
"""

REVENUE_BY_REGION_WEEK_SQL = f"""
WITH {FULL_LOAD_STATE}
SELECT d.year, d.week, s.region, CAST(sum(f.revenue) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(f.qty) AS BIGINT) AS qty, count(*) AS lines
FROM f_sales f LEFT JOIN d_date d ON d.date_id = f.date_id LEFT JOIN d_store s ON s.store_id = f.store_id
GROUP BY 1, 2, 3
"""

DAILY_STORE_PRODUCT_SALES_SQL = f"""
WITH {FULL_LOAD_STATE}
SELECT date_id, store_id, product_id, CAST(sum(qty) AS BIGINT) AS qty, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue,
       count(*) AS lines
FROM f_sales GROUP BY 1, 2, 3
"""

TOP_PRODUCTS_BY_MONTH_SQL = f"""
WITH {FULL_LOAD_STATE},
monthly AS (SELECT CAST(year(date_id) AS INT) AS year, CAST(month(date_id) AS INT) AS month, product_id,
                   CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
            FROM f_sales WHERE product_id IS NOT NULL AND revenue IS NOT NULL GROUP BY 1, 2, 3),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY revenue DESC, product_id) AS INT)
                  AS rank FROM monthly)
SELECT year, month, rank, product_id, revenue FROM ranked WHERE rank <= 10
"""

LATEST_SALES_SNAPSHOT_SQL = f"WITH {FULL_LOAD_STATE} SELECT * FROM f_sales"

FULL_RELOAD_RERUN_SQL = f"""
WITH {FULL_LOAD_STATE}
SELECT 'dim_product' AS "table", (SELECT count(*) FROM d_product) AS row_count
UNION ALL SELECT 'dim_store', (SELECT count(*) FROM d_store)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM d_date)
UNION ALL SELECT 'fct_sales', 2 * (SELECT count(*) FROM f_sales)
UNION ALL SELECT 'fct_sales_history', 2 * (SELECT count(*) FROM f_sales)
UNION ALL SELECT 'fct_competitors', 2 * (SELECT count(*) FROM f_comp)
UNION ALL SELECT 'fct_currency', 2 * (SELECT count(*) FROM f_rates)
UNION ALL SELECT 'fct_promotions', (SELECT count(*) FROM f_promos)
"""

FULL_RELOAD_SQL = f"""
WITH {FULL_LOAD_STATE},
ok AS (SELECT (SELECT ok FROM store_ok) AS store_ok, (SELECT ok FROM date_ok) AS date_ok)
SELECT 'sales_stg' AS "table", (SELECT count(*) FROM stg_sales) AS rows_written, 'ok' AS status
UNION ALL SELECT 'competitors_stg', (SELECT count(*) FROM stg_comp), 'ok'
UNION ALL SELECT 'currency_stg', (SELECT count(*) FROM stg_rates), 'ok'
UNION ALL SELECT 'products_stg', (SELECT count(*) FROM products_catalog), 'ok'
UNION ALL SELECT 'promotions_stg', (SELECT count(*) FROM stg_promos), 'ok'
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM stg_products) + (SELECT count(*) FROM d_product)
                 - (SELECT count(*) FROM upserted), 'ok'
UNION ALL SELECT 'dim_store', CASE WHEN (SELECT store_ok FROM ok)
                 THEN (SELECT count(*) FROM d_store) - (SELECT count(*) FROM dim_store) ELSE 0 END,
                 CASE WHEN (SELECT store_ok FROM ok) THEN 'ok' ELSE 'failed' END
UNION ALL SELECT 'dim_date', CASE WHEN (SELECT date_ok FROM ok)
                 THEN (SELECT count(*) FROM d_date) - (SELECT count(*) FROM dim_date) ELSE 0 END,
                 CASE WHEN (SELECT date_ok FROM ok) THEN 'ok' ELSE 'failed' END
UNION ALL SELECT 'fct_sales', (SELECT count(*) FROM f_sales),
                 CASE WHEN (SELECT ok FROM loads_ok) THEN 'ok' ELSE 'skipped' END
UNION ALL SELECT 'fct_sales_history', (SELECT count(*) FROM f_sales),
                 CASE WHEN (SELECT ok FROM loads_ok) THEN 'ok' ELSE 'skipped' END
UNION ALL SELECT 'fct_competitors', (SELECT count(*) FROM f_comp),
                 CASE WHEN (SELECT ok FROM loads_ok) THEN 'ok' ELSE 'skipped' END
UNION ALL SELECT 'fct_currency', (SELECT count(*) FROM f_rates),
                 CASE WHEN (SELECT date_ok FROM ok) THEN 'ok' ELSE 'skipped' END
UNION ALL SELECT 'fct_promotions', CASE WHEN (SELECT date_ok FROM ok) THEN (SELECT count(*) FROM stg_promos) ELSE 0 END,
                 CASE WHEN (SELECT date_ok FROM ok) THEN 'ok' ELSE 'skipped' END
"""

WAREHOUSE_INTEGRITY_AUDIT_SQL = f"""
WITH {FULL_LOAD_STATE},
f_hist AS (SELECT * FROM f_sales)
SELECT 'pk:dim_product' AS "constraint",
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM d_product GROUP BY product_id
        HAVING count(*) > 1 OR product_id IS NULL)) AS violations
UNION ALL SELECT 'pk:dim_store', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM d_store
        GROUP BY store_id HAVING count(*) > 1 OR store_id IS NULL))
UNION ALL SELECT 'pk:dim_date', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM d_date
        GROUP BY date_id HAVING count(*) > 1 OR date_id IS NULL))
UNION ALL SELECT 'pk:fct_sales_history', 0
UNION ALL SELECT 'pk:fct_promotions', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM f_promos
        GROUP BY promo_id HAVING count(*) > 1 OR promo_id IS NULL))
UNION ALL SELECT 'fk:fct_sales.date_id', (SELECT count(*) FROM f_sales WHERE date_id IS NOT NULL
        AND date_id NOT IN (SELECT date_id FROM d_date))
UNION ALL SELECT 'fk:fct_sales.store_id', (SELECT count(*) FROM f_sales WHERE store_id IS NOT NULL
        AND store_id NOT IN (SELECT store_id FROM d_store))
UNION ALL SELECT 'fk:fct_sales.product_id', (SELECT count(*) FROM f_sales WHERE product_id IS NOT NULL
        AND product_id NOT IN (SELECT product_id FROM d_product))
UNION ALL SELECT 'fk:fct_sales_history.date_id', (SELECT count(*) FROM f_hist WHERE date_id IS NOT NULL
        AND date_id NOT IN (SELECT date_id FROM d_date))
UNION ALL SELECT 'fk:fct_sales_history.store_id', (SELECT count(*) FROM f_hist WHERE store_id IS NOT NULL
        AND store_id NOT IN (SELECT store_id FROM d_store))
UNION ALL SELECT 'fk:fct_sales_history.product_id', (SELECT count(*) FROM f_hist WHERE product_id IS NOT NULL
        AND product_id NOT IN (SELECT product_id FROM d_product))
UNION ALL SELECT 'fk:fct_competitors.check_date', (SELECT count(*) FROM f_comp WHERE check_date IS NOT NULL
        AND check_date NOT IN (SELECT date_id FROM d_date))
UNION ALL SELECT 'fk:fct_competitors.product_id', (SELECT count(*) FROM f_comp WHERE product_id IS NOT NULL
        AND product_id NOT IN (SELECT product_id FROM d_product))
UNION ALL SELECT 'fk:fct_currency.rate_date', (SELECT count(*) FROM f_rates WHERE rate_date IS NOT NULL
        AND rate_date NOT IN (SELECT date_id FROM d_date))
UNION ALL SELECT 'fk:fct_promotions.product_id', (SELECT count(*) FROM f_promos WHERE product_id IS NOT NULL
        AND product_id NOT IN (SELECT product_id FROM d_product))
"""

DAILY_STAGING_REFRESH_SQL = """
SELECT 'sales_stg' AS "table",
       (SELECT count(*) FROM (SELECT DISTINCT CAST(date AS DATE), store_id, product_id, qty, revenue
                              FROM sales_generated)) AS rows_written, 'ok' AS status
UNION ALL SELECT 'competitors_stg', (SELECT count(*) FROM (SELECT DISTINCT CAST(date AS DATE), trim(competitor, ' '),
                              product_id, price FROM competitors_api)), 'ok'
UNION ALL SELECT 'currency_stg', (SELECT count(*) FROM (SELECT DISTINCT date, currency, rate FROM currency_rates)), 'ok'
UNION ALL SELECT 'products_stg', (SELECT count(*) FROM (SELECT DISTINCT product_id, trim(product_name, ' '),
                              coalesce(category, 'Unknown'), brand FROM products_catalog)), 'ok'
UNION ALL SELECT 'promotions_stg', (SELECT count(*) FROM (SELECT DISTINCT * FROM promotions_api)), 'ok'
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT CAST(NULL AS BIGINT) AS promo_id, 'null' AS reason, count(*) AS n FROM promotions_api
WHERE promo_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT promo_id, 'repeated', count(*) FROM promotions_api WHERE promo_id IS NOT NULL GROUP BY promo_id
HAVING count(*) > 1
UNION ALL
SELECT promo_id, 'exists', count(*) FROM promotions_api
WHERE promo_id IN (SELECT promo_id FROM fct_promotions) GROUP BY promo_id
"""

_CLEAN_BATCHES = """
s AS (SELECT DISTINCT CAST(date AS DATE) AS sale_date, store_id, product_id, qty, revenue FROM sales_generated),
c AS (SELECT DISTINCT CAST(date AS DATE) AS check_date, trim(competitor, ' ') AS competitor, product_id, price
      FROM competitors_api),
r AS (SELECT DISTINCT date AS rate_date, currency, rate FROM currency_rates),
p AS (SELECT DISTINCT * FROM promotions_api)"""

CHECK_FOREIGN_KEYS_SQL = f"""
WITH {_CLEAN_BATCHES},
sales_fk AS (
  SELECT 'sale_date' AS "column", CAST(sale_date AS VARCHAR) AS value, count(*) AS n FROM s
  WHERE sale_date IS NOT NULL AND sale_date NOT IN (SELECT date_id FROM dim_date) GROUP BY sale_date
  UNION ALL
  SELECT 'store_id', CAST(store_id AS VARCHAR), count(*) FROM s
  WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM dim_store) GROUP BY store_id
  UNION ALL
  SELECT 'product_id', CAST(product_id AS VARCHAR), count(*) FROM s
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product) GROUP BY product_id)
SELECT 'fct_sales' AS fact, "column", value, n FROM sales_fk
UNION ALL SELECT 'fct_sales_history', "column", value, n FROM sales_fk
UNION ALL SELECT 'fct_competitors', 'check_date', CAST(check_date AS VARCHAR), count(*) FROM c
  WHERE check_date IS NOT NULL AND check_date NOT IN (SELECT date_id FROM dim_date) GROUP BY check_date
UNION ALL SELECT 'fct_competitors', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM c
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product) GROUP BY product_id
UNION ALL SELECT 'fct_currency', 'rate_date', CAST(rate_date AS VARCHAR), count(*) FROM r
  WHERE rate_date IS NOT NULL AND rate_date NOT IN (SELECT date_id FROM dim_date) GROUP BY rate_date
UNION ALL SELECT 'fct_promotions', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM p
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product) GROUP BY product_id
"""

QUARANTINE_INVALID_SALES_SQL = """
WITH d AS (
  SELECT product_id FROM dim_product
  UNION SELECT product_id FROM products_catalog),
l AS (SELECT CAST(date AS DATE) AS sale_date, store_id, product_id, qty, revenue FROM sales_generated)
SELECT sale_date, store_id, product_id, qty, revenue,
       nullif(concat_ws(',',
         CASE WHEN store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM dim_store) THEN 'unknown_store' END,
         CASE WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM d) THEN 'unknown_product' END),
         '') AS reason
FROM l
"""

# Column lists of the raw landing tables, for the profile.
PROFILED_COLUMNS = {
    "sales_generated": ["date", "store_id", "product_id", "qty", "revenue"],
    "competitors_api": ["date", "competitor", "product_id", "price"],
    "currency_rates": ["date", "currency", "rate"],
    "products_catalog": ["product_id", "product_name", "category", "brand"],
    "promotions_api": ["promo_id", "product_id", "start_date", "end_date", "discount", "description"],
    "raw_sales": ["id", "source", "data", "created_at"],
    "api_payloads": ["payload_id", "feed", "fetched_at", "body"],
}

RAW_FEED_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS \"table\", '{column}' AS \"column\", count(*) AS rows, "
    f"count(*) - count(\"{column}\") AS nulls, count(DISTINCT \"{column}\") AS distinct_values FROM {table}"
    for table, cols in PROFILED_COLUMNS.items() for column in cols)

DAILY_WAREHOUSE_LOAD_SQL = """
WITH s AS (SELECT DISTINCT CAST(date AS DATE) AS sale_date, store_id, product_id, qty, revenue FROM sales_generated),
c AS (SELECT DISTINCT CAST(date AS DATE) AS check_date, trim(competitor, ' ') AS competitor, product_id, price
      FROM competitors_api),
r AS (SELECT DISTINCT date AS rate_date, currency, rate FROM currency_rates),
p AS (SELECT DISTINCT product_id, trim(product_name, ' ') AS product_name, coalesce(category, 'Unknown') AS category,
             brand FROM products_catalog),
pr AS (SELECT DISTINCT * FROM promotions_api),
new_products AS (SELECT DISTINCT product_id FROM p WHERE product_id NOT IN (SELECT product_id FROM dim_product)),
d_product AS (SELECT product_id FROM dim_product UNION ALL SELECT product_id FROM new_products),
date_ok AS (SELECT count(*) = 0 AS ok FROM s WHERE sale_date IS NULL),
new_dates AS (SELECT DISTINCT sale_date AS d FROM s WHERE sale_date IS NOT NULL
              AND sale_date NOT IN (SELECT date_id FROM dim_date)),
d_date AS (SELECT date_id AS d FROM dim_date UNION ALL SELECT d FROM new_dates),
sales_orphans AS (SELECT count(*) AS n FROM s WHERE (sale_date IS NOT NULL AND sale_date NOT IN (SELECT d FROM d_date))
                  OR (store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM dim_store))
                  OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM d_product))),
comp_orphans AS (SELECT count(*) AS n FROM c WHERE (check_date IS NOT NULL AND check_date NOT IN (SELECT d FROM d_date))
                 OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM d_product))),
rate_orphans AS (SELECT count(*) AS n FROM r WHERE rate_date IS NOT NULL AND rate_date NOT IN (SELECT d FROM d_date)),
new_promos AS (SELECT * FROM pr WHERE promo_id NOT IN (SELECT promo_id FROM fct_promotions)),
promo_orphans AS (SELECT count(*) AS n FROM new_promos
                  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM d_product)),
facts AS (
  SELECT 'fct_sales' AS "table", (SELECT count(*) FROM s) AS n, (SELECT n FROM sales_orphans) AS orphans
  UNION ALL SELECT 'fct_sales_history', (SELECT count(*) FROM s), (SELECT n FROM sales_orphans)
  UNION ALL SELECT 'fct_competitors', (SELECT count(*) FROM c), (SELECT n FROM comp_orphans)
  UNION ALL SELECT 'fct_currency', (SELECT count(*) FROM r), (SELECT n FROM rate_orphans)
  UNION ALL SELECT 'fct_promotions', (SELECT count(*) FROM new_promos), (SELECT n FROM promo_orphans))
SELECT 'dim_product' AS "table", (SELECT count(*) FROM new_products) AS rows_written, 'ok' AS status
UNION ALL
SELECT 'dim_date', CASE WHEN (SELECT ok FROM date_ok) THEN (SELECT count(*) FROM new_dates) ELSE 0 END,
       CASE WHEN (SELECT ok FROM date_ok) THEN 'ok' ELSE 'failed' END
UNION ALL
SELECT "table",
       CASE WHEN NOT (SELECT ok FROM date_ok) OR orphans > 0 THEN 0 ELSE n END,
       CASE WHEN NOT (SELECT ok FROM date_ok) THEN 'skipped' WHEN orphans > 0 THEN 'refused' ELSE 'ok' END
FROM facts
"""
