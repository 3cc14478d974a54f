"""The delivery stream: restarts, repeats, and a stop at the first contradicting delivery."""

import datetime as dt

import pytest

from starmart.operators.load import LoadError
from starmart.sources import Warehouse
from starmart.streaming import run_delivery_stream
from starmart.streaming.deliveries import DELIVERY_SCHEMA


def _row(day, line, quantity):
    # Lines made up for the test: only the day, the line id and the quantity matter.
    return dt.date(2017, 11, day), str(line), "2017-12-01", "7", "8", quantity, "1,50", "1"


def test_deliveries_stop_at_the_first_contradiction(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")

    def land(*rows):
        spark.createDataFrame(rows, DELIVERY_SCHEMA).write.mode("append").parquet(f"{scratch}/landing")

    def run():
        run_delivery_stream(spark, f"{scratch}/landing", wh, f"{scratch}/checkpoint")

    def stored():
        return {(r.line_id, r.quantity, r.first_delivered.day) for r in wh.table("delivered_lines").collect()}

    land(_row(1, 1, "5"), _row(1, 2, "x"), _row(2, 1, " 5"), _row(2, 2, "6"))
    run()
    assert stored() == {(1, 5, 1), (2, 6, 2)}
    # Day 4 changes line 1 and repeats a new line with another value; day 3 is fine, day 5 comes too late.
    land(_row(3, 3, "1"), _row(3, 2, "6"), _row(4, 1, "9"), _row(4, 4, "1"), _row(4, 4, "2"), _row(5, 5, "1"), _row(5, 3, "8"))
    for _ in range(2):
        with pytest.raises(LoadError, match=r"delivery of 2017-11-04: 2 lines differ .*\(1, 4\)"):
            run()
        assert stored() == {(1, 5, 1), (2, 6, 2), (3, 1, 3)}
