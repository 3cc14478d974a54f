"""SQL users: temporary views of the star, SQL functions, appends with defaults, the comma CSV reader."""

import datetime as dt
import os
from decimal import Decimal as D

from golden import golden_star
from pyspark.sql import functions as F

from starmart.functions.sql import register_sql_functions
from starmart.operators.rows import append_rows


def test_sql_functions_and_views(spark):
    register_sql_functions(spark)
    golden_star(spark).register_views("g_")
    got = spark.sql(
        "SELECT line_id, line_profit(unit_price, unit_cost, quantity) AS p, currency_text(-1234.5) AS t, "
        "add_two_integers(quantity, NULL) AS n FROM g_lines WHERE line_id = 1"
    ).collect()[0]
    assert (got.p, got.t, got.n) == (D("8.00"), "-$1,234.50", None)
    ages = spark.sql("SELECT age_on(birth_date, DATE'2017-02-28') AS a FROM g_sellers WHERE seller_id = 2").collect()
    assert ages[0].a == 28


def test_append_rows_fills_defaults(spark):
    star = golden_star(spark)
    new = spark.createDataFrame([(16, "Vase")], "product_id bigint, product string")
    out = append_rows(star.products, new, {"stock": F.lit(0)})
    row = [r for r in out.collect() if r.product_id == 16][0]
    assert (row.product, row.brand_id, row.stock) == ("Vase", None, 0)
    assert out.count() == 7


def test_timestamp_default_is_local_time(spark):
    from starmart.operators.rows import current_time_default
    value = spark.range(1).select(current_time_default().alias("t")).collect()[0].t
    assert isinstance(value, dt.datetime)


def test_clustered_copy_has_disjoint_date_ranges(spark, scratch):
    import glob

    import pyarrow.parquet as pq

    from starmart.sources.layout import write_clustered

    # Made-up invoices spread over a year, written in random order.
    import random
    rnd = random.Random(7)
    rows = [(i, dt.date(2016, 1, 1) + dt.timedelta(days=rnd.randrange(366)), 1, 1, 1) for i in range(5000)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "invoice_id bigint, sale_date date, seller_id bigint, customer_id bigint, market_id bigint")
    stored = write_clustered(df.repartition(8), os.path.join(scratch, "by_date"), ["sale_date", "invoice_id"], partitions=6)
    assert sorted(stored.collect()) == sorted(df.collect())
    ranges = []
    for f in glob.glob(os.path.join(scratch, "by_date", "*.parquet")):
        meta = pq.ParquetFile(f).metadata
        col = [meta.row_group(0).column(j).path_in_schema for j in range(meta.num_columns)].index("sale_date")
        st = [meta.row_group(g).column(col).statistics for g in range(meta.num_row_groups)]
        ranges.append((min(s.min for s in st), max(s.max for s in st)))
    ranges.sort()
    assert len(ranges) > 1
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    march = stored.where((F.col("sale_date") >= dt.date(2016, 3, 1)) & (F.col("sale_date") < dt.date(2016, 4, 1)))
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date,2016-03-01)" in march._jdf.queryExecution().executedPlan().toString()


def test_distinct_values_drops_nulls(spark):
    from starmart.plans.orders import distinct_values

    df = spark.createDataFrame([("Black",), (None,), ("Black",), ("red",)], "color string")
    assert sorted(r.color for r in distinct_values(df, "color").collect()) == ["Black", "red"]
