"""A small hand-made star with ties, zero prices, namesakes and gaps.

All names, places and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from starmart.schema import ALL_TABLES, Star


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


GOLDEN = {
    "markets": [(1, "Brasil"), (2, "España"), (3, "México")],
    "customers": [(1, "Acme", "Brasil"), (2, "Acme", "España"), (3, "Idle", "México")],
    "brands": [
        (1, "Cobalto", "Recife", D("-8"), D("-35")),
        (2, "Vela", "Vigo", D("42"), D("-9")),
        (3, "Zenit", "León", D("21"), D("-102")),
    ],
    "products": [(10, "Lamp", 1, 5), (11, "Desk", 1, 0), (12, "Gift", 2, None), (13, "Rug", 1, 8),
                 (14, "Pin", 3, 0), (15, "Cup", 3, 3)],
    "sellers": [(1, "Ana Paz", d("1990-12-31"), 1), (2, "Leo Sol", d("1988-02-29"), 2),
                (3, "Sam Rey", d("1995-06-01"), 1)],
    "invoices": [(100, d("2016-01-31"), 1, 1, 1), (101, d("2016-02-01"), 2, 1, 1), (102, d("2016-02-03"), 3, 2, 2),
                 (103, d("2016-02-04"), 1, 2, 2), (104, d("2016-02-29"), 1, 1, 1), (105, d("2016-03-01"), 2, 2, 2)],
    "lines": [
        (1, d("2016-03-05"), 100, 10, 2, D("10.00"), D("6.00")),
        (2, d("2016-03-05"), 101, 10, 1, D("20.00"), D("10.00")),
        (3, d("2016-03-05"), 102, 11, 5, D("4.00"), D("2.00")),
        (4, d("2016-03-05"), 103, 12, 1, D("0.00"), D("3.00")),
        (5, d("2016-03-05"), 104, 11, 10, D("4.00"), D("2.50")),
        (6, d("2016-03-05"), 104, 10, 1, D("15.00"), D("5.00")),
    ],
    "audit": [],
}


def golden_star(spark, **overrides) -> Star:
    rows = {**GOLDEN, **overrides}
    return Star(**{name: spark.createDataFrame(rows[name], ALL_TABLES[name][0]) for name in ALL_TABLES})
