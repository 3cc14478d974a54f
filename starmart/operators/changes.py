"""Batch changes to the star: sales against stock, guarded deletes with an audit log,
stock adjustment, repricing, retirements and key changes with cascading rules.

Each change takes the current :class:`~starmart.schema.Star` and a DataFrame
of requests, and returns the changed tables together with an outcome
DataFrame; :func:`publish_changes` stores them as one new warehouse version.

Requests of one product apply in time order; :mod:`starmart.operators.replay`
computes their outcomes with range-partitioned prefix sums, so even a product
holding most of the requests is spread over many tasks.  Everything else (new
keys, stock updates, nulling line products, audit rows) is plain DataFrame work.
"""

from __future__ import annotations

import datetime as _dt
import getpass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import max_key, number_rows
from starmart.operators.load import STORED_ORDER, broadcast_if_small, by_month
from starmart.operators.replay import replay_requests
from starmart.schema import AUDIT, PRODUCTS, Star, conform
from starmart.sources.line_changes import PRICED, REMOVED, RESTORED, product_changes, scaled
from starmart.sources.warehouse import Snapshot, Warehouse

PRODUCT_TABLE = "products"
# Audit wording: operations and statuses written to the log.
DELETE_OPERATION = "DELETE"
BLOCKED_OPERATION = "DELETE - BLOQUEADO"
DELETED_STATUS = "Eliminado"
BLOCKED_STATUS = "Bloqueado"


def _signed(actor: str | None, at: _dt.datetime | None) -> tuple[str, _dt.datetime]:
    """Who makes a change and when: the session's user and the current time unless given."""
    return actor or getpass.getuser(), at or _dt.datetime.now()


class ChangeResult(NamedTuple):
    """The star after a change, the change's outcome rows, and how to store it.

    ``changed`` tables are rewritten whole; ``appended`` rows become new
    segments of their tables; the lines of ``removed_products`` lose their
    product, and ``repriced`` (product ids, factor) scales their lines' prices.
    Neither writes any line: lines are read with the changes to their products.
    """

    star: Star
    outcome: DataFrame
    changed: tuple[str, ...]
    appended: dict[str, DataFrame] | None = None
    removed_products: DataFrame | None = None
    repriced: tuple[DataFrame, Decimal] | None = None


def publish_changes(warehouse: Warehouse, result: ChangeResult) -> Snapshot:
    """Store ``result`` as one new version: rewrites, appended segments and changes to products.

    Fails with :class:`ConcurrentChange` if another change was published since
    the star that ``result`` was worked out from was read.
    """
    tx = warehouse.begin(result.star.version)
    for name in result.changed:
        tx.replace(name, result.star.table(name))
    removed = result.removed_products
    if removed is not None:
        tx.append("product_changes", product_changes(removed, tx.version, REMOVED))
    if result.repriced is not None:
        products, factor = result.repriced
        tx.append("product_changes", product_changes(products, tx.version, PRICED, factor))
    for name, rows in (result.appended or {}).items():
        if name == "lines" and removed is not None:
            rows = _null_line_products(rows, removed)
        tx.append(name, rows)
    return tx.commit()


def settle_lines(warehouse: Warehouse) -> Snapshot:
    """Rewrite the sale lines as they read now, by month, and forget the changes to products before.

    Reading gets a little dearer with each change, so run this now and then,
    for example after closing a month.  Deletes before it can't be undone.
    """
    tx = warehouse.begin()
    tx.replace("lines", by_month(tx.table("lines"), tx.table("invoices")), STORED_ORDER["lines"])
    tx.tables.pop("product_changes", None)
    return tx.commit()


# --- audit rows ------------------------------------------------------------------

def audit_rows(
    products: DataFrame, existing_audit: DataFrame, operation: str, status: str, actor: str, at: _dt.datetime,
    note: Column | None = None,
) -> DataFrame:
    """Audit rows for the given product rows, with new ids after the log's current maximum."""
    rows = products.select(
        F.lit(at).cast("timestamp_ntz").alias("logged_at"),
        F.lit(PRODUCT_TABLE).alias("table_name"),
        F.lit(operation).alias("operation"),
        "product_id", "product", "brand_id", "stock",
        F.lit(actor).alias("actor"),
        F.lit(status).alias("status"),
        (note if note is not None else F.lit(None).cast("string")).alias("note"),
    )
    numbered = number_rows(rows, [F.col("product_id")], "audit_id", start=max_key(existing_audit, "audit_id"))
    # Stored once: the rows that a change returns are those that it publishes.
    return conform(numbered, AUDIT).checkpoint()


def _null_line_products(lines: DataFrame, removed: DataFrame) -> DataFrame:
    """Set product_id to NULL on the lines of the removed products (ON DELETE SET NULL)."""
    gone = broadcast_if_small(removed.select(F.col("product_id").alias("_gone"), F.lit(True).alias("_is_gone")))
    joined = lines.join(gone, lines["product_id"] == gone["_gone"], "left")
    return joined.select(
        "line_id", "ship_date", "invoice_id",
        F.when(F.col("_is_gone"), F.lit(None).cast("bigint")).otherwise(F.col("product_id")).alias("product_id"),
        "quantity", "unit_price", "unit_cost",
    )


# --- deletes -----------------------------------------------------------------------

def delete_products_audited(
    star: Star, product_ids: DataFrame, actor: str | None = None, at: _dt.datetime | None = None
) -> ChangeResult:
    """Delete the products, log each deleted row, and null the product on their lines."""
    actor, at = _signed(actor, at)
    targets = star.products.join(product_ids.select("product_id").distinct(), "product_id", "left_semi")
    log = audit_rows(targets, star.audit, DELETE_OPERATION, DELETED_STATUS, actor, at)
    products = star.products.join(targets.select("product_id"), "product_id", "left_anti")
    lines = _null_line_products(star.lines, targets)
    new_star = star.replace(products=products, lines=lines, audit=star.audit.unionByName(log))
    return ChangeResult(new_star, log, ("products",), {"audit": log}, targets.select("product_id"))


def blocked_note(stock: Column) -> Column:
    return F.concat(F.lit("Eliminación bloqueada: el producto tiene "), stock.cast("string"), F.lit(" unidades en stock"))


def delete_products_guarded(
    star: Star, product_ids: DataFrame, actor: str | None = None, at: _dt.datetime | None = None
) -> ChangeResult:
    """Delete the products only if none has stock; otherwise delete nothing and log the stocked ones.

    The whole request is one statement: a one-row aggregate decides whether
    any target has stock.  A blocked delete changes only the audit log, so
    products and lines are not rewritten.
    """
    actor, at = _signed(actor, at)
    targets = star.products.join(product_ids.select("product_id").distinct(), "product_id", "left_semi")
    blocked = targets.agg(F.coalesce(F.bool_or(F.col("stock") > 0), F.lit(False)).alias("b")).collect()[0]["b"]
    if not blocked:
        return delete_products_audited(star, targets.select("product_id"), actor, at)
    stocked = targets.where(F.col("stock") > 0)
    log = audit_rows(stocked, star.audit, BLOCKED_OPERATION, BLOCKED_STATUS, actor, at, note=blocked_note(F.col("stock")))
    return ChangeResult(star.replace(audit=star.audit.unionByName(log)), log, (), {"audit": log})


def retire_products(
    star: Star, product_ids: DataFrame, actor: str | None = None, at: _dt.datetime | None = None
) -> ChangeResult:
    """Refuse unknown and sold products; send the rest together to the guarded delete."""
    requested = product_ids.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    known = star.products.select("product_id", F.lit(True).alias("_known"))
    sold = star.lines.where(F.col("product_id").isNotNull()).select("product_id").distinct().withColumn("_sold", F.lit(True))
    tagged = requested.join(known, "product_id", "left").join(sold, "product_id", "left")
    candidates = tagged.where(F.col("_known").isNotNull() & F.col("_sold").isNull()).select("product_id")
    guarded = delete_products_guarded(star, candidates, actor, at)
    blocked = "products" not in guarded.changed
    outcome = tagged.select(
        "product_id",
        F.when(F.col("_known").isNull(), F.lit("unknown"))
        .when(F.col("_sold").isNotNull(), F.lit("has_sales"))
        .otherwise(F.lit("blocked" if blocked else "deleted"))
        .alias("outcome"),
    )
    return guarded._replace(outcome=outcome)


def delete_dead_products(star: Star, actor: str | None = None, at: _dt.datetime | None = None) -> ChangeResult:
    """Delete and log the products that no sale line names and that have no stock."""
    sold = star.lines.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    empty = star.products.where(F.coalesce("stock", F.lit(0)) <= 0).select("product_id")
    return delete_products_audited(star, empty.join(sold, "product_id", "left_anti"), actor, at)


class UndoRefused(RuntimeError):
    """Deleted products can't be brought back as they were; nothing was published."""


def undo_product_deletes(warehouse: Warehouse, log: DataFrame) -> Snapshot:
    """Bring back the products whose deletes ``log`` holds, and link their sale lines again.

    ``log`` has rows of the audit table, which stay there.  The products get
    their logged values; changes made since the delete are kept, such as new
    prices of other lines.  Refused if a product exists again, or if its lines
    were settled since, as nothing tells then which lines it had.
    """
    tx = warehouse.begin()
    products = tx.table("products")
    deleted = conform(log.where(F.col("operation") == DELETE_OPERATION), PRODUCTS)
    deleted = broadcast_if_small(deleted.distinct())
    last = tx.table("product_changes").where(F.col("change") != PRICED).groupBy("product_id").agg(F.max_by("change", "version").alias("last"))
    removed = last.where(F.col("last") == REMOVED)
    twice = deleted.groupBy("product_id").count().where("count > 1").select("product_id")
    refused = twice.union(deleted.join(products, "product_id", "left_semi").select("product_id"))
    refused = refused.union(deleted.join(removed, "product_id", "left_anti").select("product_id"))
    found = [str(r[0]) for r in refused.distinct().limit(5).collect()]
    if found:
        raise UndoRefused(f"products: can't bring back {', '.join(found)}")
    tx.append("products", deleted)
    tx.append("product_changes", product_changes(deleted, tx.version, RESTORED))
    return tx.commit()


# --- stock ---------------------------------------------------------------------------

def adjust_stock(products: DataFrame, sold: DataFrame) -> DataFrame:
    """Subtract every sold quantity per product from its stock, without any check."""
    deltas = sold.where(F.col("quantity") > 0).groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    joined = products.join(deltas, "product_id", "left")
    return joined.select(
        "product_id", "product", "brand_id",
        (F.col("stock") - F.coalesce("_sold", F.lit(0))).cast("int").alias("stock"),
    )


def reprice_brand(star: Star, brand: str = "Vela", rate: Decimal | str = Decimal("0.10")) -> ChangeResult:
    """Scale the unit price of the sale lines of one brand's products, rounded to cents."""
    factor = Decimal(1) + Decimal(str(rate))
    brand_ids = star.brands.where(F.col("brand") == brand).select("brand_id")
    products = star.products.join(brand_ids, "brand_id", "left_semi").select("product_id")
    lines = _reprice_lines(star.lines, products, factor)
    outcome = lines.select("line_id", "product_id", "unit_price")
    return ChangeResult(star.replace(lines=lines), outcome, (), repriced=(products, factor))


def _reprice_lines(lines: DataFrame, products: DataFrame, factor: Decimal) -> DataFrame:
    """Lines with the unit price of the given products scaled by ``factor``, rounded to cents."""
    hits = broadcast_if_small(products.select(F.col("product_id").alias("_pid"), F.lit(True).alias("_hit")).distinct())
    joined = lines.join(hits, lines["product_id"] == hits["_pid"], "left")
    price = F.when(F.col("_hit"), scaled(F.col("unit_price"), F.lit(factor))).otherwise(F.col("unit_price"))
    return joined.select(
        "line_id", "ship_date", "invoice_id", "product_id", "quantity",
        price.cast("decimal(18,2)").alias("unit_price"), "unit_cost",
    )


# --- ordered request replay ---------------------------------------------------------

def _sales_from(accepted: DataFrame, star: Star) -> tuple[DataFrame, DataFrame]:
    """One new invoice and one new line per accepted sale, keyed after the current maxima.

    Keys are the current maximum plus the request's offset from the smallest
    accepted request id: unique and computed without a global ordering.
    """
    first = accepted.agg(F.min("request_id")).scalar()
    offset = F.col("request_id") - first + 1
    sale_date = F.to_date("requested_at")
    invoices = accepted.select(
        (max_key(star.invoices, "invoice_id") + offset).alias("invoice_id"),
        sale_date.alias("sale_date"),
        F.lit(None).cast("bigint").alias("seller_id"),
        F.lit(None).cast("bigint").alias("customer_id"),
        F.lit(None).cast("bigint").alias("market_id"),
    )
    lines = accepted.select(
        (max_key(star.lines, "line_id") + offset).alias("line_id"),
        sale_date.alias("ship_date"),
        (max_key(star.invoices, "invoice_id") + offset).alias("invoice_id"),
        "product_id", "quantity", "unit_price", "unit_cost",
    )
    return invoices, lines


def _final_stock(products: DataFrame, outcome: DataFrame) -> DataFrame:
    last = outcome.where(F.col("outcome") == "accepted").groupBy("product_id").agg(
        F.min("stock_after").alias("_new_stock")
    )
    joined = products.join(last, "product_id", "left")
    return joined.select(
        "product_id", "product", "brand_id",
        F.when(F.col("_new_stock").isNotNull(), F.col("_new_stock")).otherwise(F.col("stock")).cast("int").alias("stock"),
    )


def register_sales(star: Star, requests: DataFrame) -> ChangeResult:
    """Apply SELL requests one at a time per product against stock.

    Accepted requests add one invoice and one line each and reduce the stock;
    refused ones change nothing.  The outcome has one row per SELL request:
    request_id, product_id, accepted, stock_after.
    """
    sells = requests.where(F.col("action") == "SELL")
    replay = replay_requests(star, sells)
    outcome = sells.select("request_id", "product_id").join(
        replay.select("request_id", "outcome", "stock_after"), "request_id", "left"
    ).select(
        "request_id", "product_id",
        (F.col("outcome") == "accepted").alias("accepted"),
        F.col("stock_after").cast("int").alias("stock_after"),
    )
    outcome = outcome.select("request_id", "product_id", F.coalesce("accepted", F.lit(False)).alias("accepted"), "stock_after")
    accepted = sells.join(replay.where(F.col("outcome") == "accepted").select("request_id"), "request_id", "left_semi")
    new_invoices, new_lines = _sales_from(accepted, star)
    products = _final_stock(star.products, replay)
    new_star = star.replace(
        products=products,
        invoices=star.invoices.unionByName(new_invoices),
        lines=star.lines.unionByName(new_lines),
    )
    return ChangeResult(new_star, outcome, ("products",), {"invoices": new_invoices, "lines": new_lines})


def process_product_requests(
    star: Star, requests: DataFrame, actor_from_request: bool = True, at: _dt.datetime | None = None
) -> ChangeResult:
    """Apply sells, guarded deletes and retirements in time order against one evolving star.

    Each DELETE or RETIRE request is its own single-product statement.
    Audit rows carry the request's actor and time unless ``at`` is given.
    The outcome has one row per request with its outcome and stock after it.
    """
    replay = replay_requests(star, requests)
    accepted = requests.join(replay.where(F.col("outcome") == "accepted").select("request_id"), "request_id", "left_semi")
    new_invoices, new_lines = _sales_from(accepted, star)
    logged = replay.where(F.col("outcome").isin("deleted", "blocked")).join(
        requests.select("request_id", "requested_at", "actor"), "request_id"
    )
    base = star.products.select("product_id", "product", "brand_id")
    log_rows = logged.join(base, "product_id").select(
        "request_id", "product_id", "product", "brand_id",
        F.col("stock_before").alias("stock"),
        (F.lit(at).cast("timestamp_ntz") if at else F.col("requested_at").cast("timestamp_ntz")).alias("logged_at"),
        F.col("actor") if actor_from_request else F.lit(getpass.getuser()).alias("actor"),
        F.lit(PRODUCT_TABLE).alias("table_name"),
        F.when(F.col("outcome") == "deleted", F.lit(DELETE_OPERATION)).otherwise(F.lit(BLOCKED_OPERATION)).alias("operation"),
        F.when(F.col("outcome") == "deleted", F.lit(DELETED_STATUS)).otherwise(F.lit(BLOCKED_STATUS)).alias("status"),
        F.when(F.col("outcome") == "blocked", blocked_note(F.col("stock_before"))).alias("note"),
    )
    numbered = conform(
        number_rows(log_rows, [F.col("logged_at"), F.col("request_id")], "audit_id", start=max_key(star.audit, "audit_id")),
        AUDIT,
    )
    removed = replay.where(F.col("outcome") == "deleted").select("product_id")
    products = _final_stock(star.products, replay).join(removed, "product_id", "left_anti")
    lines = _null_line_products(star.lines.unionByName(new_lines), removed)
    new_star = star.replace(
        products=products,
        invoices=star.invoices.unionByName(new_invoices),
        lines=lines,
        audit=star.audit.unionByName(numbered),
    )
    outcome = replay.select("request_id", "action", "product_id", "outcome", F.col("stock_after").cast("int"))
    appended = {"invoices": new_invoices, "lines": new_lines, "audit": numbered}
    return ChangeResult(new_star, outcome, ("products",), appended, removed)


# --- key changes ----------------------------------------------------------------------

# Child foreign keys: (child table, child column, parent table, rule on parent delete or re-key).
FOREIGN_KEYS = (
    ("products", "brand_id", "brands", "set_null"),
    ("sellers", "home_market_id", "markets", "set_null"),
    ("invoices", "customer_id", "customers", "refuse"),
    ("invoices", "seller_id", "sellers", "set_null"),
    ("invoices", "market_id", "markets", "refuse"),
    ("lines", "invoice_id", "invoices", "set_null"),
    ("lines", "product_id", "products", "set_null"),
)


class KeyChangeRefused(RuntimeError):
    """A key change would orphan rows whose foreign key refuses it."""


def _refuse_collisions(table: str, keys: DataFrame, changes: DataFrame) -> None:
    """Fail if a key is changed twice, or if two rows would have one key afterwards."""
    twice = changes.groupBy("old_key").count().where("count > 1").select("old_key").limit(3).collect()
    if twice:
        raise KeyChangeRefused(f"{table}: several changes for key {', '.join(str(r[0]) for r in twice)}")
    moved = keys.join(changes, F.col("key") == F.col("old_key")).where(F.col("new_key").isNotNull())
    new = moved.groupBy("new_key").count().withColumnRenamed("count", "moved")
    staying = keys.join(changes, F.col("key") == F.col("old_key"), "left_anti").select("key", F.lit(1).alias("stays"))
    taken = new.join(staying, F.col("new_key") == F.col("key"), "left").where((F.col("moved") > 1) | F.col("stays").isNotNull())
    found = taken.select("new_key").limit(3).collect()
    if found:
        raise KeyChangeRefused(f"{table}: key {', '.join(str(r[0]) for r in found)} is taken")


def apply_key_changes(star: Star, table: str, changes: DataFrame, key: str) -> ChangeResult:
    """Delete (``new_key`` NULL) or re-key parent rows of ``table`` and cascade to the children.

    ``changes`` has ``old_key`` and ``new_key``.  Children under a
    ``set_null`` rule get a NULL foreign key for the changed parents; a
    ``refuse`` rule with referencing children refuses the whole change.  The
    outcome lists, per child foreign key, the rule and the number of child
    rows affected.
    """
    ch = changes.select("old_key", "new_key").distinct()
    parent = star.table(table)
    _refuse_collisions(table, parent.select(F.col(key).alias("key")), ch)
    joined = parent.join(ch, parent[key] == ch["old_key"], "left")
    deleted = F.col("old_key").isNotNull() & F.col("new_key").isNull()
    new_parent = joined.where(~deleted).withColumn(
        key, F.when(F.col("new_key").isNotNull(), F.col("new_key")).otherwise(F.col(key))
    ).drop("old_key", "new_key")
    tables = {table: new_parent}
    removed = None
    counts = []
    refusals = []
    for child, column, parent_name, rule in FOREIGN_KEYS:
        if parent_name != table:
            continue
        c = star.table(child)
        hit = ch.select(F.col("old_key").alias("_old"), F.lit(True).alias("_hit"))
        cj = c.join(hit, c[column] == hit["_old"], "left")
        affected = cj.agg(F.count_if(F.col("_hit").isNotNull()).cast("bigint").alias("rows"))
        counts.append(affected.select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(rule).alias("rule"), "rows"
        ))
        if column == "product_id":
            removed = ch.select(F.col("old_key").alias("product_id"))
        if rule == "refuse":
            refusals.append(affected)
        else:
            tables[child] = cj.withColumn(
                column, F.when(F.col("_hit").isNotNull(), F.lit(None).cast("bigint")).otherwise(F.col(column))
            ).drop("_old", "_hit")
    outcome = counts[0] if counts else changes.sparkSession.createDataFrame(
        [], "child_table string, child_column string, rule string, rows bigint"
    )
    for c in counts[1:]:
        outcome = outcome.unionByName(c)
    for r in refusals:
        if r.collect()[0]["rows"] > 0:
            raise KeyChangeRefused(f"{table}: referenced by rows whose key refuses the change")
    changed = tuple(name for name in tables if name != "lines" or removed is None)
    return ChangeResult(star.replace(**tables), outcome, changed, removed_products=removed)
