"""Sales with all subtotals."""

import itertools
import random
import re

from golden import GOLDEN, d, golden_star

from starmart.plans.dashboards import sales_subtotals


def test_subtotals_count_invoices_and_customers_once_in_each_group(spark):
    rnd = random.Random(4)  # made-up sales
    invoices = [(i, d(f"2016-0{rnd.randint(1, 3)}-0{rnd.randint(1, 9)}"), 1, rnd.randint(1, 6), rnd.choice([1, 2, None])) for i in range(80)]
    invoices = [(i, day, seller, None if customer == 6 else customer, market) for i, day, seller, customer, market in invoices]
    price = GOLDEN["lines"][0][5]
    lines = [(n, d("2016-03-05"), rnd.randrange(80), rnd.choice([10, 12, 14, 99]), rnd.randint(1, 5), price, price) for n in range(200)]
    got = sales_subtotals(golden_star(spark, invoices=invoices, lines=lines))
    brand, header = {p[0]: p[2] for p in GOLDEN["products"]}, {i[0]: i for i in invoices}
    expected = {}
    for line in lines:
        _, day, _, customer, market = header[line[2]]
        values = (day.replace(day=1), market, brand.get(line[3]))
        for by in itertools.product((True, False), repeat=3):
            group = expected.setdefault((*by, *(v if b else None for b, v in zip(by, values))), (set(), set(), []))
            group[0].add(line[2])
            group[1].update({customer} - {None})
            group[2].append(line[4])
    rows = {tuple(r[:6]): (r.invoices, r.customers, r.units) for r in got.collect()}
    assert rows == {key: (len(i), len(c), sum(units)) for key, (i, c, units) in expected.items()}
    # The rows that are repeated for each subset have no customers any more.
    expand = re.search(r"Expand .*", got._jdf.queryExecution().optimizedPlan().toString())[0]
    assert "customer_id" not in expand
