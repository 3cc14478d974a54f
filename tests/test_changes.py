"""Change scenarios on the hand-made star, and the request replay against a plain Python replay."""

import datetime as dt
import os
import random
from decimal import Decimal as D

import pytest
from golden import golden_star

from starmart.operators import changes
from starmart.operators.checks import validate_star
from starmart.operators.replay import _accepted
from starmart.sources.warehouse import ConcurrentChange, Warehouse

REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, action string, product_id bigint, quantity int, "
    "unit_price decimal(18,2), unit_cost decimal(18,2), actor string"
)


def requests(spark, rows):
    # Made-up product requests: one per (id, action, product, quantity), a minute apart.
    t0 = dt.datetime(2017, 11, 1, 9, 0)
    full = [
        (rid, t0 + dt.timedelta(minutes=rid), action, pid, qty, D("9.99") if action == "SELL" else None,
         D("5.00") if action == "SELL" else None, "tester")
        for rid, action, pid, qty in rows
    ]
    return spark.createDataFrame(full, REQUEST_SCHEMA)


def ids(df):
    return sorted(r["product_id"] for r in df.collect())


def test_guarded_delete_blocks_stocked_product(spark):
    star = golden_star(spark)
    result = changes.delete_products_guarded(star, spark.createDataFrame([(13,)], "product_id bigint"))
    log = result.outcome.collect()
    assert [(r.product_id, r.status, r.operation) for r in log] == [(13, "Bloqueado", "DELETE - BLOQUEADO")]
    assert "8" in log[0].note
    assert 13 in ids(result.star.products)


def test_guarded_delete_removes_unstocked_product(spark):
    result = changes.delete_products_guarded(golden_star(spark), spark.createDataFrame([(14,)], "product_id bigint"))
    assert [(r.product_id, r.status) for r in result.outcome.collect()] == [(14, "Eliminado")]
    assert 14 not in ids(result.star.products)


def test_guarded_delete_is_one_statement(spark):
    result = changes.delete_products_guarded(golden_star(spark), spark.createDataFrame([(13,), (14,)], "product_id bigint"))
    assert [r.product_id for r in result.outcome.collect()] == [13]
    assert {13, 14} <= set(ids(result.star.products))


def test_audited_delete_nulls_line_products_and_next_gate_fails(spark):
    result = changes.delete_products_audited(golden_star(spark), spark.createDataFrame([(12,)], "product_id bigint"), actor="tienda\\admin")
    log = result.outcome.collect()
    assert [(r.product_id, r.product, r.stock, r.status, r.actor) for r in log] == [(12, "Gift", None, "Eliminado", "tienda\\admin")]
    line4 = [r for r in result.star.lines.collect() if r.line_id == 4][0]
    assert line4.product_id is None
    gate = {r.rule: r.violations for r in validate_star(result.star).collect()}
    assert gate["line_without_product"] == 1


def test_register_sales_is_sequential_per_product(spark):
    star = golden_star(spark)
    req = requests(spark, [(1, "SELL", 10, 4), (2, "SELL", 10, 3), (3, "SELL", 10, 1), (4, "SELL", 12, 7), (5, "SELL", 99, 1),
                           (6, "SELL", 15, 0), (7, "SELL", 15, None)])
    result = changes.register_sales(star, req)
    got = {r.request_id: (r.accepted, r.stock_after) for r in result.outcome.collect()}
    assert got == {1: (True, 1), 2: (False, 1), 3: (True, 0), 4: (True, None), 5: (False, None),
                   6: (False, 3), 7: (False, 3)}
    stock = {r.product_id: r.stock for r in result.star.products.collect()}
    assert stock[10] == 0 and stock[12] is None and stock[15] == 3
    assert result.star.invoices.count() == 6 + 3 and result.star.lines.count() == 6 + 3
    assert result.star.lines.select("line_id").distinct().count() == 9


def test_retire_products_outcomes(spark):
    star = golden_star(spark)
    result = changes.retire_products(star, spark.createDataFrame([(99,), (10,), (14,), (15,)], "product_id bigint"))
    got = dict((r.product_id, r.outcome) for r in result.outcome.collect())
    # 14 and 15 are unsold; 15 has stock, so the guarded delete of both is blocked.
    assert got == {99: "unknown", 10: "has_sales", 14: "blocked", 15: "blocked"}


def test_adjust_stock_may_go_negative(spark):
    star = golden_star(spark)
    req = requests(spark, [(1, "SELL", 10, 4), (2, "SELL", 10, 3), (3, "SELL", 12, 2), (4, "SELL", 99, 1), (5, "SELL", 11, -1)])
    got = {r.product_id: r.stock for r in changes.adjust_stock(star.products, req).collect()}
    assert got[10] == -2 and got[12] is None and got[11] == 0 and 99 not in got


def test_reprice_brand_rounds_half_up(spark):
    result = changes.reprice_brand(golden_star(spark), "Cobalto", D("0.125"))
    got = {r.line_id: r.unit_price for r in result.outcome.collect()}
    assert got[1] == D("11.25") and got[3] == D("4.50") and got[4] == D("0.00")


def test_key_changes_refuse_and_set_null(spark):
    star = golden_star(spark)
    moved = changes.apply_key_changes(star, "brands", spark.createDataFrame([(1, 7)], "old_key bigint, new_key bigint"), "brand_id")
    brands = {r.brand_id for r in moved.star.brands.collect()}
    assert brands == {7, 2, 3}
    assert {r.product_id for r in moved.star.products.collect() if r.brand_id is None} == {10, 11, 13}
    with pytest.raises(changes.KeyChangeRefused):
        changes.apply_key_changes(star, "customers", spark.createDataFrame([(1, None)], "old_key bigint, new_key bigint"), "customer_id")


def test_key_changes_refuse_taken_and_repeated_keys(spark):
    star = golden_star(spark)
    for pairs in ([(1, 2)], [(1, 7), (1, 8)], [(1, 7), (2, 7)]):
        with pytest.raises(changes.KeyChangeRefused):
            changes.apply_key_changes(star, "brands", spark.createDataFrame(pairs, "old_key bigint, new_key bigint"), "brand_id")
    swap = spark.createDataFrame([(1, 2), (2, 1)], "old_key bigint, new_key bigint")
    swapped = changes.apply_key_changes(star, "brands", swap, "brand_id").star.brands
    assert {(r.brand_id, r.brand) for r in swapped.collect()} == {(2, "Cobalto"), (1, "Vela"), (3, "Zenit")}


def test_of_two_changes_from_one_version_the_second_fails(spark, scratch):
    wh = Warehouse(spark, scratch)
    first, second = wh.begin(), wh.begin()
    markets = golden_star(spark).markets
    first.replace("markets", markets)
    second.replace("markets", markets.limit(1))
    first.commit()
    with pytest.raises(ConcurrentChange):
        second.commit()
    assert wh.table("markets").count() == 3
    wh.begin()  # a change that dies doesn't block later ones
    wh.begin().commit()


def test_a_change_worked_out_before_another_was_published_fails(spark, scratch):
    wh = stored_star(spark, scratch)
    req = requests(spark, [(1, "SELL", 10, 1)])
    early, late = (changes.register_sales(wh.star(), req) for _ in range(2))
    changes.publish_changes(wh, early)
    with pytest.raises(ConcurrentChange):
        changes.publish_changes(wh, late)
    assert wh.table("lines").count() == 7


def _python_replay(products, sold, reqs):
    """Plain sequential replay used as the reference for the distributed one."""
    state = {pid: [True, stock, pid in sold] for pid, stock in products.items()}
    out = {}
    for rid, at, action, pid, qty in sorted(reqs, key=lambda r: (r[1], r[0])):
        if pid is None:
            continue
        s = state.get(pid)
        if s is None or not s[0]:
            out[rid] = ("refused" if action == "SELL" else "unknown", None)
            continue
        if action == "SELL":
            if qty is None or qty <= 0 or (s[1] is not None and s[1] < qty):
                outcome = "refused"
            else:
                outcome = "accepted"
                s[2] = True
                if s[1] is not None:
                    s[1] -= qty
        elif action == "RETIRE" and s[2]:
            outcome = "has_sales"
        elif s[1] is not None and s[1] > 0:
            outcome = "blocked"
        else:
            outcome = "deleted"
            s[0] = False
        out[rid] = (outcome, s[1] if (s[0] or outcome == "deleted") else None)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_matches_plain_python_on_request_table(spark, data_root, scale):
    from starmart.operators.clean import type_products
    src = os.path.join(data_root, scale)
    raw_products = spark.read.parquet(f"{src}/raw_products.parquet")
    typed = type_products(raw_products).dropDuplicates(["product_id"])
    from starmart.schema import ALL_TABLES, Star
    empty = {n: spark.createDataFrame([], ALL_TABLES[n][0]) for n in ALL_TABLES}
    star = Star(**{**empty, "products": typed})
    reqs = spark.read.parquet(f"{src}/product_requests.parquet")
    got = {r.request_id: (r.outcome, r.stock_after) for r in changes.replay_requests(star, reqs).collect()}
    products = {r.product_id: r.stock for r in typed.collect()}
    plain = _python_replay(products, set(), [(r.request_id, r.requested_at, r.action, r.product_id, r.quantity)
                                             for r in reqs.collect()])
    assert got == plain


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_replay_matches_plain_python_with_a_hot_product(spark, seed):
    """Made-up requests: one product holds most of them and spans several range partitions."""
    import random

    from starmart.schema import ALL_TABLES, Star

    rnd = random.Random(seed)
    products = {1: 40, 2: None, 3: 0, 4: -5, 5: 300, 6: 7}
    sold = {5} if seed % 2 else {6}
    actions = ["SELL"] * 12 + ["DELETE", "RETIRE"]
    reqs = []
    t0 = dt.datetime(2017, 11, 1)
    for rid in range(1, 1501):
        pid = 5 if rnd.random() < 0.6 else rnd.choice([1, 2, 3, 4, 6, 99])
        action = rnd.choice(actions) if rnd.random() < 0.995 else "DELETE"
        qty = rnd.choice([None, 0, -1] + list(range(1, 12)) + [50, 500]) if action == "SELL" else None
        at = t0 + dt.timedelta(seconds=rnd.randrange(0, 5000))
        reqs.append((rid, at, action, pid, qty))
    empty = {n: spark.createDataFrame([], ALL_TABLES[n][0]) for n in ALL_TABLES}
    prod_df = spark.createDataFrame([(p, f"p{p}", None, s) for p, s in products.items()], ALL_TABLES["products"][0])
    line_rows = [(100 + p, dt.date(2016, 1, 1), 1, p, 1, D("1.00"), D("1.00")) for p in sold]
    star = Star(**{**empty, "products": prod_df, "lines": spark.createDataFrame(line_rows, ALL_TABLES["lines"][0])})
    req_df = spark.createDataFrame(
        [(r, a, act, p, q) for r, a, act, p, q in reqs],
        "request_id bigint, requested_at timestamp_ntz, action string, product_id bigint, quantity int",
    )
    got = {r.request_id: (r.outcome, r.stock_after) for r in changes.replay_requests(star, req_df).collect()}
    assert got == _python_replay(products, sold, reqs)


def stored_star(spark, folder):
    """The golden star in a warehouse, its lines stored by month."""
    from starmart.operators.load import by_month
    from starmart.schema import ALL_TABLES

    wh, star = Warehouse(spark, folder), golden_star(spark)
    tx = wh.begin()
    for name in ALL_TABLES:
        tx.replace(name, by_month(star.lines, star.invoices) if name == "lines" else star.table(name))
    tx.commit()
    return wh


def chosen(spark, *keys):
    return spark.createDataFrame([(k,) for k in keys], "product_id bigint")


def test_changes_to_products_write_no_lines(spark, scratch):
    wh = stored_star(spark, scratch)
    before = wh.current().tables["lines"]
    plain = golden_star(spark)
    # The same changes to the tables in memory show what the stored lines have to read like.
    for change in (
        lambda star: changes.reprice_brand(star, "Cobalto", D("0.125")),
        lambda star: changes.delete_products_audited(star, chosen(spark, 12)),
        lambda star: changes.reprice_brand(star, "Cobalto", D("-0.5")),
        lambda star: changes.apply_key_changes(star, "products", spark.createDataFrame([(10, 77)], "old_key bigint, new_key bigint"), "product_id"),
    ):
        changes.publish_changes(wh, change(wh.star()))
        plain = change(plain).star
        assert wh.current().tables["lines"] == before
        assert set(wh.table("lines").collect()) == set(plain.lines.select(*wh.table("lines").columns).collect())
    # New sales are stored as they are, whatever happened to their product before.
    changes.publish_changes(wh, changes.register_sales(wh.star(), requests(spark, [(1, "SELL", 77, 1)])))
    after = wh.current().tables["lines"]
    assert after[:-1] == before
    now = set(wh.table("lines").collect())
    assert len(now) == 7 and 77 in {r.product_id for r in now}
    changes.settle_lines(wh)
    assert set(wh.table("lines").collect()) == now
    assert "product_changes" not in wh.current().tables and not set(after) & set(wh.current().tables["lines"])


def test_undone_deletes_bring_products_and_lines_back(spark, scratch):
    wh = stored_star(spark, scratch)
    products, lines = set(wh.table("products").collect()), {r.line_id: r for r in wh.table("lines").collect()}
    deleted = changes.delete_products_audited(wh.star(), chosen(spark, 10, 14))
    changes.publish_changes(wh, deleted)
    changes.publish_changes(wh, changes.reprice_brand(wh.star(), "Cobalto", D("1")))
    stored = wh.current().tables["lines"]
    changes.undo_product_deletes(wh, deleted.outcome)
    assert wh.current().tables["lines"] == stored and set(wh.table("products").collect()) == products
    assert wh.table("audit").count() == 2
    cobalto = {r.product_id for r in products if r.brand_id == 1} - {10}
    for r in wh.table("lines").collect():
        old = lines[r.line_id]
        assert r == old if r.product_id not in cobalto else (r.product_id, r.unit_price) == (old.product_id, 2 * old.unit_price)
    with pytest.raises(changes.UndoRefused):
        changes.undo_product_deletes(wh, deleted.outcome)
    changes.publish_changes(wh, changes.delete_products_audited(wh.star(), chosen(spark, 14)))
    changes.settle_lines(wh)
    with pytest.raises(changes.UndoRefused):
        changes.undo_product_deletes(wh, deleted.outcome.where("product_id = 14"))


def test_a_period_reads_only_its_own_line_files(spark, scratch):
    wh = stored_star(spark, scratch)
    months = {r.sale_date.year * 100 + r.sale_date.month for r in wh.table("invoices").collect()}
    first = min(months)
    files = wh.star(months=(first, first)).lines.inputFiles()
    assert files and all(f"sale_month={first}/" in f or "HIVE_DEFAULT" in f for f in files)
    assert len(files) < len(wh.table("lines").inputFiles())


def test_sales_of_a_product_come_to_its_task_in_blocks(spark):
    rnd = random.Random(5)  # made-up sales: product, place, quantity, stock
    places = sorted(rnd.sample(range(3 << 33, (3 << 33) + 3000), 1500))
    rows = [(p, m, rnd.choice([1, 3, 40, 2**31 - 1]), {1: 900, 2: 2**31 - 1}[p]) for p in (1, 2) for m in places]
    left, expected = {1: 900, 2: 2**31 - 1}, set()
    for product, place, quantity, _ in rows:
        if quantity <= left[product]:
            left[product] -= quantity
            expected.add((product, place))
    accepted = _accepted(spark.createDataFrame(rows, "product_id long, _mid long, _vq long, _sc long").repartition(5))
    assert {tuple(r) for r in accepted.collect()} == expected
    assert "collect_list" in accepted._jdf.queryExecution().optimizedPlan().toString()
