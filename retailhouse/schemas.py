"""Column layouts of every table the warehouse holds.

Layers follow the loads: ``raw`` holds feeds as they land, ``staging`` the
rebuilt inputs of a load, ``dwh`` the star schema.  Keys are listed with
each table; only key columns are non-nullable in meaning, though Spark does
not enforce it - the checks in ``operators.quality`` do.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# DDL of each table, by "layer.table".
TABLES: dict[str, str] = {
    "raw.sales_generated": "date timestamp_ntz, store_id bigint, product_id bigint, qty int, revenue decimal(18,2)",
    "raw.competitors_api": "date timestamp_ntz, competitor string, product_id bigint, price decimal(18,2)",
    "raw.currency_rates": "date date, currency string, rate decimal(18,6)",
    "raw.products_catalog": "product_id bigint, product_name string, category string, brand string",
    "raw.promotions_api": ("promo_id bigint, product_id bigint, start_date date, end_date date, "
                           "discount decimal(5,2), description string"),
    "raw.raw_sales": "id bigint, source string, data string, created_at timestamp",
    "raw.api_payloads": "payload_id bigint, feed string, fetched_at timestamp, body string",
    "raw.payload_quarantine": "payload_id bigint, feed string, reason string",
    # Drawn sale lines, competitor quotes and promotion plans before the catalog's prices and titles are applied.
    "raw.sale_draws": ("line_id bigint, payload_id bigint, date timestamp_ntz, store_id bigint, product_id bigint, "
                       "qty int, price_delta decimal(9,6)"),
    "raw.quote_draws": ("quote_id bigint, payload_id bigint, date timestamp_ntz, competitor string, "
                        "product_id bigint, factor decimal(9,6)"),
    "raw.promotion_plans": ("plan_id bigint, payload_id bigint, product_id bigint, run_date date, days_back int, "
                            "duration_days int, discount decimal(8,6)"),
    "raw.draw_quarantine": "feed string, id bigint",
    "staging.sales_stg": "sale_date date, store_id bigint, product_id bigint, qty int, revenue decimal(18,2)",
    "staging.competitors_stg": "check_date date, competitor string, product_id bigint, price decimal(18,2)",
    "staging.currency_stg": "rate_date date, currency string, rate decimal(18,6)",
    "staging.products_stg": "product_id bigint, product_name string, category string, brand string",
    "staging.promotions_stg": ("promo_id bigint, product_id bigint, start_date date, end_date date, "
                               "discount decimal(5,2), description string"),
    "staging.sales": ("id bigint, sale_date date, sku string, store_id string, qty int, "
                      "price decimal(12,2), created_at timestamp"),
    "staging.csv_quarantine": "id bigint, pos int, fields array<string>",
    "staging.loaded_csv_files": "sha256 string, id bigint",
    "staging.sales_quarantine": ("sale_date date, store_id bigint, product_id bigint, qty int, "
                                 "revenue decimal(18,2), reason string"),
    "dwh.dim_product": "product_id bigint, product_name string, category string, brand string",
    "dwh.dim_store": "store_id bigint, store_name string, region string",
    "dwh.dim_date": "date_id date, year int, month int, week int, day int, is_holiday boolean",
    "dwh.fct_sales": "date_id date, store_id bigint, product_id bigint, qty int, revenue decimal(18,2)",
    "dwh.fct_sales_history": ("history_id bigint, date_id date, store_id bigint, product_id bigint, qty int, "
                              "revenue decimal(18,2), load_timestamp timestamp_ntz"),
    "dwh.fct_currency": "rate_date date, currency string, rate decimal(18,6)",
    "dwh.fct_competitors": "check_date date, competitor string, product_id bigint, price decimal(18,2)",
    "dwh.fct_promotions": ("promo_id bigint, product_id bigint, start_date date, end_date date, "
                           "discount decimal(5,2), description string"),
    # Running results kept current by streams.
    "dwh.daily_store_revenue": "sale_date date, store_id bigint, lines bigint, qty bigint, revenue decimal(28,2)",
    "dwh.latest_competitor_price": ("competitor string, product_id bigint, checked_at timestamp_ntz, "
                                    "price decimal(18,2)"),
}

# Primary keys the warehouse declares.
PRIMARY_KEYS: dict[str, list[str]] = {
    "raw.products_catalog": ["product_id"],
    "raw.promotions_api": ["promo_id"],
    "raw.raw_sales": ["id"],
    "raw.api_payloads": ["payload_id"],
    "staging.sales": ["id"],
    "dwh.dim_product": ["product_id"],
    "dwh.dim_store": ["store_id"],
    "dwh.dim_date": ["date_id"],
    "dwh.fct_sales_history": ["history_id"],
    "dwh.fct_promotions": ["promo_id"],
}

# Foreign keys: fact table -> list of (fact column, dimension table, dimension key).
FOREIGN_KEYS: dict[str, list[tuple[str, str, str]]] = {
    "dwh.fct_sales": [("date_id", "dwh.dim_date", "date_id"), ("store_id", "dwh.dim_store", "store_id"),
                      ("product_id", "dwh.dim_product", "product_id")],
    "dwh.fct_sales_history": [("date_id", "dwh.dim_date", "date_id"), ("store_id", "dwh.dim_store", "store_id"),
                              ("product_id", "dwh.dim_product", "product_id")],
    "dwh.fct_competitors": [("check_date", "dwh.dim_date", "date_id"),
                            ("product_id", "dwh.dim_product", "product_id")],
    "dwh.fct_currency": [("rate_date", "dwh.dim_date", "date_id")],
    "dwh.fct_promotions": [("product_id", "dwh.dim_product", "product_id")],
}

# Columns that the loads number on from the highest id a table holds.
ID_COLUMNS = {"raw.raw_sales": "id", "raw.promotions_api": "promo_id", "staging.sales": "id",
              "dwh.fct_sales_history": "history_id"}

# Text columns with a length limit in the table definition.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "raw.currency_rates": {"currency": 10},
    "raw.raw_sales": {"source": 255},
    "staging.currency_stg": {"currency": 10},
    "staging.sales": {"sku": 128, "store_id": 64},
    "dwh.fct_currency": {"currency": 10},
}


def schema(table: str) -> StructType:
    """The StructType of a table."""
    return StructType.fromDDL(TABLES[table])


def columns(table: str) -> list[str]:
    return [f.name for f in schema(table).fields]
