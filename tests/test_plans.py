"""Plan shape: filters reach the scan, only the request replay runs Python, no window over sale lines."""

import os

from golden import golden_star
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.load import by_month
from starmart.plans.dashboards import invoice_sums
from starmart.sources.layout import read_bucketed, table_name, write_bucketed


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_the_invoice_scan(spark, data_root):
    text = plan(jobs.monthly_profit(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date,2016-01-01), LessThan(sale_date,2016-04-01)" in text


def test_reports_read_only_needed_columns(spark, data_root):
    text = plan(jobs.monthly_profit(spark, os.path.join(data_root, "sf0.01")))
    assert "ReadSchema: struct<invoice_id:bigint,quantity:int,unit_price:decimal(18,2),unit_cost:decimal(18,2)>" in text
    assert "ReadSchema: struct<invoice_id:bigint,sale_date:date>" in text


def test_reports_stay_in_the_jvm(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    for name in ("product_margin", "seller_pareto", "market_performance", "segment_summary", "brand_inventory"):
        text = plan(getattr(jobs, name)(spark, src))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_no_unpartitioned_window_over_lines(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    df = jobs.seller_pareto(spark, src)
    physical = df._jdf.queryExecution().executedPlan()
    text = physical.toString()
    # Windows without a partition key sit above the per-seller aggregate, never next to a lines scan.
    for chunk in text.split("Window [")[1:]:
        head = chunk.split("\n")[0]
        assert "line_id" not in head


def test_tables_in_equal_buckets_join_without_a_shuffle(spark, scratch):
    star = golden_star(spark)
    months = F.date_format("sale_date", "yyyyMM").cast("int")
    invoices = write_bucketed(star.invoices.withColumn("sale_month", months), f"{scratch}/invoices", "sale_month", "invoice_id", 4)
    lines = write_bucketed(by_month(star.lines, star.invoices), f"{scratch}/lines", "sale_month", "invoice_id", 4)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sums = invoice_sums(invoices, lines)
        assert "Exchange" not in sums._jdf.queryExecution().executedPlan().toString()
        assert {(r.invoice_id, r.lines, r.units) for r in sums.collect()} == {
            (100, 1, 2), (101, 1, 1), (102, 1, 5), (103, 1, 1), (104, 2, 11), (105, 0, 0)
        }
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    february = lines.where("sale_month = 201602")
    assert "PartitionFilters: [isnotnull(sale_month" in february._jdf.queryExecution().executedPlan().toString()
    # A later session doesn't know the table yet; dropping it from the catalog leaves the files.
    stored, columns = lines.collect(), ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lines.schema)
    spark.sql(f"DROP TABLE {table_name(f'{scratch}/lines')}")
    again = read_bucketed(spark, f"{scratch}/lines", columns, "sale_month", "invoice_id", 4)
    assert set(again.select(*lines.columns).collect()) == set(stored)
