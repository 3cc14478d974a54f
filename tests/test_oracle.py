"""Every job with reference SQL against DuckDB over the same input tables (sf0.01)."""

import os

import pytest
from compare import assert_same

from starmart import jobs
from starmart.operators import changes_sql, load_sql
from starmart.plans import dashboards_sql, extras_sql, insights_sql, orders_sql, reports_sql


def _pairs():
    pairs = {}
    for module in (reports_sql, orders_sql, load_sql, extras_sql, insights_sql, changes_sql, dashboards_sql):
        for const in dir(module):
            if not const.endswith("_SQL"):
                continue
            name = const[: -len("_SQL")].lower()
            if hasattr(jobs, name):
                pairs[name] = getattr(module, const)
    pairs["clean_sales"] = load_sql.CLEAN_SALES_SQL_QUERY
    pairs["load_star"] = pairs["reload_star"] = reports_sql.LOAD_SUMMARY_SQL
    return pairs


PAIRS = _pairs()


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, data_root, name):
    src = os.path.join(data_root, "sf0.01")
    assert_same(getattr(jobs, name)(spark, src), src, PAIRS[name])


@pytest.mark.parametrize("name", ["order_baskets", "price_point_sales", "customer_order_counts", "staff_full_join",
                                  "seller_roster", "distinct_colors", "territory_revenue",
                                  "region_group_revenue", "document_product_demand", "clean_sales",
                                  "duplicate_product_ids", "orphan_requests", "mean_stock", "products_above_mean_stock",
                                  "load_conflicts", "rejected_sales_rows", "line_history"])
def test_exercise_jobs_on_odd_rows(spark, data_root, name):
    src = os.path.join(data_root, "odd")
    assert_same(getattr(jobs, name)(spark, src), src, PAIRS[name])


def test_approximate_customers_within_five_percent(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    exact = {r.market_id: r.customers for r in jobs.market_sales(spark, src).collect()}
    approx = {r.market_id: r.customers for r in jobs.approx_market_customers(spark, src).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v
