"""Load scenarios: cleaning rules, re-runs, conflicts, atomic publishing, restarts and batches."""

import pytest

from starmart.operators.clean import clean_sales
from starmart.operators.load import LoadError, load_star, load_summary
from starmart.sources.warehouse import Warehouse

# Made-up sales rows in the export's text layout.
BASE = {
    "line_id": "1", "invoice_id": "100", "sale_date": "2016-02-01", "ship_date": "2016-02-03", "product_id": "10",
    "product": "Lamp", "brand": "Cobalto", "hub": "Recife", "latitude": "-8,04983", "longitude": "-34,87031",
    "seller_id": "7", "seller_first_name": "Ana", "seller_last_name": "Paz", "birth_date": "1990-12-31",
    "market": "Brasil", "customer_id": "1", "customer": "Acme", "country": "Brasil", "quantity": "2",
    "unit_price": "10,00", "unit_cost": "6,00",
}
PRODUCTS = [("10", "Lamp", "1", "5"), ("11", "Desk", "1", "0")]


def products(spark, rows=PRODUCTS):
    return spark.createDataFrame(rows, "product_id string, product string, brand_id string, stock string")


def counts(wh):
    return {r.table_name: r.row_count for r in load_summary(wh.star()).collect()}


def test_sf001_load_matches_counts(spark, data_root):
    import os
    src = os.path.join(data_root, "sf0.01")
    from compare import assert_same
    from starmart import jobs
    from starmart.plans.reports_sql import LOAD_SUMMARY_SQL
    assert assert_same(jobs.load_summary(spark, src), src, LOAD_SUMMARY_SQL) == 7


def test_odd_tables_load_or_fail_cleanly(spark, data_root, scratch):
    import os
    src = os.path.join(data_root, "odd")
    wh = Warehouse(spark, scratch)
    try:
        load_star(wh, spark.read.parquet(f"{src}/raw_sales.parquet"), spark.read.parquet(f"{src}/raw_products.parquet"))
    except LoadError:
        assert wh.current() is None
    else:
        assert wh.table("lines").count() > 0
