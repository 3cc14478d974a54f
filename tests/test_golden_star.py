"""Reports over the small hand-made star, with their exact expected rows and order."""

from decimal import Decimal as D

from golden import golden_star

from starmart.plans import reports


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_product_margin(spark):
    got = rows(reports.product_margin(golden_star(spark)), "product", "mean_price", "mean_cost", "mean_difference", "margin_pct")
    assert got == [
        ("Lamp", D("15.00"), D("7.00"), D("8.00"), D("53.33")),
        ("Desk", D("4.00"), D("2.25"), D("1.75"), D("43.75")),
        ("Gift", D("0.00"), D("3.00"), D("-3.00"), None),
    ]


def test_brand_inventory_cost_counts_stock_once(spark):
    got = rows(reports.brand_inventory_cost(golden_star(spark)), "brand", "total_stock", "mean_cost", "inventory_value")
    assert got == [("Cobalto", 13, D("5.10"), D("66.30")), ("Vela", None, D("3.00"), None)]


def test_monthly_profit(spark):
    got = rows(reports.monthly_profit(golden_star(spark)), "month_name", "revenue", "cost", "profit")
    assert got == [("January", D("20.00"), D("12.00"), D("8.00")), ("February", D("95.00"), D("53.00"), D("42.00"))]


def test_brand_margin_weighted_and_zero_revenue(spark):
    got = rows(reports.brand_margin(golden_star(spark)), "brand", "revenue", "cost", "profit", "margin_pct")
    assert got == [
        ("Cobalto", D("115.00"), D("62.00"), D("53.00"), D("46.09")),
        ("Vela", D("0.00"), D("3.00"), D("-3.00"), None),
    ]


def test_market_comparison_uses_invoice_market(spark):
    got = rows(reports.market_comparison(golden_star(spark)), "market", "invoices", "customers", "profit", "profit_share_pct")
    assert got == [("Brasil", 3, 1, D("43.00"), D("86.00")), ("España", 2, 1, D("7.00"), D("14.00"))]


def test_seller_activity_threshold(spark):
    got = rows(reports.seller_activity(golden_star(spark), more_than=1), "seller", "market", "invoices", "mean_ticket", "profit")
    assert got == [("Ana Paz", "Brasil", 3, D("25.00"), D("30.00"))]


def test_customer_segment_counts(spark):
    assert rows(reports.customer_segment_counts(golden_star(spark)), "segment", "customers") == [("Nuevos", 2)]


def test_segment_limits(spark):
    from starmart.schema import INVOICES
    invoices = []
    next_id = 1000
    for customer, count in ((1, 4), (2, 5), (3, 19)):
        for _ in range(count):
            invoices.append((next_id, __import__("datetime").date(2016, 1, 1), 1, customer, 1))
            next_id += 1
    star = golden_star(spark, invoices=invoices, lines=[])
    extra = star.customers.sparkSession.createDataFrame([(4, "Big", None)], star.customers.schema)
    more = [(next_id + i, __import__("datetime").date(2016, 1, 2), 1, 4, 1) for i in range(20)]
    star = star.replace(customers=star.customers.unionByName(extra),
                        invoices=star.invoices.unionByName(spark.createDataFrame(more, INVOICES)))
    got = dict(rows(reports.customer_segments(star), "customer_id", "segment"))
    assert got == {1: "Nuevos", 2: "STANDARD", 3: "STANDARD", 4: "PREMIUM"}


def test_daily_profit_trend(spark):
    got = rows(reports.daily_profit_trend(golden_star(spark)), "sale_date", "profit", "previous_profit", "trend")
    assert [(str(a), b, c, t) for a, b, c, t in got] == [
        ("2016-02-01", D("10.00"), None, "—"),
        ("2016-02-03", D("10.00"), D("10.00"), "Se Mantuvo"),
        ("2016-02-04", D("-3.00"), D("10.00"), "Bajó"),
        ("2016-02-29", D("25.00"), D("-3.00"), "Subió"),
    ]


def test_seller_pareto_ties_share_cumulative(spark):
    got = rows(reports.seller_pareto(golden_star(spark)), "rank", "seller", "profit", "share_pct", "cumulative_pct")
    assert got == [
        (1, "Ana Paz", D("30.00"), D("60.00"), D("60.00")),
        (2, "Leo Sol", D("10.00"), D("20.00"), D("100.00")),
        (3, "Sam Rey", D("10.00"), D("20.00"), D("100.00")),
    ]


def test_mean_stock_truncates_and_includes_equal(spark):
    star = golden_star(spark)
    assert reports.mean_stock(star.products).collect()[0][0] == 3
    got = sorted(r[0] for r in reports.products_above_mean_stock(star.products).collect())
    assert got == [10, 13, 15]


def test_mean_stock_negative_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, "a", None, -5), (2, "b", None, -2), (3, "c", None, None)],
                               "product_id bigint, product string, brand_id bigint, stock int")
    assert reports.mean_stock(df).collect()[0][0] == -3


def test_segment_summary_merges_namesakes(spark):
    got = rows(reports.segment_summary(golden_star(spark), "stand"), "segment", "customers", "invoices", "revenue")
    assert got == [("Standard", 1, 5, "$115.00")]


def test_calendar_covers_every_day(spark):
    cal = reports.calendar_dimension(golden_star(spark).invoices).collect()
    assert len(cal) == 31
    assert str(cal[0]["date"]) == "2016-01-31" and str(cal[-1]["date"]) == "2016-03-01"
    assert cal[0]["day_name"] == "Sunday" and cal[1]["month_name"] == "February"


def test_seller_age_leap_day(spark):
    import datetime as dt
    star = golden_star(spark)
    ages = dict(rows(reports.seller_age(star, dt.date(2017, 2, 28)), "seller", "age"))
    assert ages["Leo Sol"] == 28
    ages = dict(rows(reports.seller_age(star, dt.date(2017, 3, 1)), "seller", "age"))
    assert ages["Leo Sol"] == 29
    ages = dict(rows(reports.seller_age(star, dt.date(2016, 12, 31)), "seller", "age"))
    assert ages["Ana Paz"] == 26


def test_supplier_cost_increase_rejects_unknown_initial(spark):
    import pytest
    with pytest.raises(ValueError):
        reports.supplier_cost_increase(golden_star(spark), initial="Q")


def test_supplier_cost_increase_rounds_terms_separately(spark):
    got = rows(reports.supplier_cost_increase(golden_star(spark), initial="c"), "product_id", "current_cost", "new_cost")
    assert sorted(got) == [(10, D("7.00"), D("8.40")), (11, D("2.25"), D("2.70"))]


def test_brand_stock_status_counts_brands_without_products(spark):
    star = golden_star(spark)
    got = rows(reports.brand_stock_status(star, minimum=10), "brand", "total_stock", "status")
    assert sorted(got) == [("Cobalto", 13, "Suficiente"), ("Vela", 0, "Crítico"), ("Zenit", 3, "Crítico")]


def test_customer_mean_ticket(spark):
    got = dict(rows(reports.customer_mean_ticket(golden_star(spark)), "customer_id", "mean_ticket"))
    assert got == {1: D("31.67"), 2: D("10.00"), 3: None}
