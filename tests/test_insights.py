"""The forecast, the catalogue clean-up, appends that must not repeat a key, and typed table exports."""

import datetime as dt
import getpass
import os

import pytest
from golden import golden_star
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import jobs
from starmart.operators.load import LoadError
from starmart.operators.rows import append_to_table
from starmart.plans.insights import forecast_daily_invoices, products_bought_together
from starmart.sources import Warehouse


def test_forecast_is_near_the_held_out_days_and_ignores_them(spark, data_root):
    star = jobs.published_star(spark, os.path.join(data_root, "sf0.01"))
    rows = forecast_daily_invoices(star).collect()
    latest = max(r.sale_date for r in rows)
    start = latest - dt.timedelta(27)
    markets = {r.market_id for r in rows}
    assert len(rows) == 28 * len(markets) and min(r.sale_date for r in rows) == start
    before = star.invoices.where(F.col("sale_date").between(F.lit(start - dt.timedelta(28)), F.lit(start - dt.timedelta(1))))
    mean = {r.market_id: r["count"] / 28 for r in before.groupBy("market_id").count().collect()}
    error = sum(abs(r.forecast - r.invoices) for r in rows)
    assert error <= 1.1 * sum(abs(mean.get(r.market_id, 0) - r.invoices) for r in rows)
    # Other values on the held-out days: only the last day keeps its invoices.
    other = star.replace(invoices=star.invoices.where((F.col("sale_date") < F.lit(start)) | (F.col("sale_date") == F.lit(latest))))
    again = {(r.market_id, r.sale_date): r.forecast for r in forecast_daily_invoices(other).collect()}
    assert again == pytest.approx({(r.market_id, r.sale_date): r.forecast for r in rows})


def test_forecast_without_history(spark, data_root):
    star = jobs.published_star(spark, os.path.join(data_root, "sf0.001"))
    assert forecast_daily_invoices(star.replace(invoices=star.invoices.limit(0))).count() == 0
    day = star.invoices.agg(F.min("sale_date")).first()[0]
    short = star.invoices.where(F.col("sale_date") < F.lit(day + dt.timedelta(60)))
    assert all(r.forecast >= 0 for r in forecast_daily_invoices(star.replace(invoices=short)).collect())


def test_dead_products_are_deleted_once_and_signed(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    star = jobs.published_star(spark, source)
    sold = {r[0] for r in star.lines.select("product_id").distinct().collect()}
    dead = {p.product_id for p in star.products.collect() if p.product_id not in sold and (p.stock or 0) <= 0}
    began = dt.datetime.now()
    log = jobs.delete_dead_products(spark, source).collect()
    assert {r.product_id for r in log} == dead and len({r.audit_id for r in log}) == len(dead) > 0
    assert {r.actor for r in log} == {getpass.getuser()}
    assert all(r.note is None and r.status == "Eliminado" for r in log)
    assert len({r.logged_at for r in log}) == 1 and began <= log[0].logged_at <= dt.datetime.now()


def test_append_adds_all_rows_or_none(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    append_to_table(wh, "products", spark.createDataFrame([(1, "a")], "product_id long, product string"))
    for ids in ([2, 1], [3, 3]):
        with pytest.raises(LoadError):
            append_to_table(wh, "products", spark.createDataFrame([(i,) for i in ids], "product_id long"))
    assert [tuple(r) for r in wh.table("products").collect()] == [(1, "a", None, None)]


def test_pairs_of_a_popular_product_do_not_meet_in_one_task(spark):
    star = golden_star(spark)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        pairs = products_bought_together(star)
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert plan.count("BroadcastHashJoin") == 2
        assert [tuple(r) for r in pairs.collect()] == [(10, 11, 1, pytest.approx(1 * 5 / (3 * 2)))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
