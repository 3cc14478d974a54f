"""Ready-to-run jobs: each takes a session and the folder of input Parquet tables.

The input folder holds one ``<table>.parquet`` per table (``raw_sales``,
``raw_products``, ``product_requests``, ``order_headers`` ...).  Jobs that
report on the star first make sure a star loaded from that folder is
published in a warehouse under the session's shared checkpoint folder; within
one process the load runs once and later jobs read the published tables.
"""

from __future__ import annotations

import datetime as _dt
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import changes as _changes
from starmart.operators import checks as _checks
from starmart.operators import clean as _clean
from starmart.operators import load as _load
from starmart.operators.rows import append_to_table
from starmart.plans import dashboards as _b
from starmart.plans import documents as _d
from starmart.plans import insights as _i
from starmart.plans import orders as _o
from starmart.plans import refresh as _refresh
from starmart.plans import reports as _r
from starmart.plans import staff as _s
from starmart.schema import Star
from starmart.sources.layout import write_bucketed, write_clustered
from starmart.sources.warehouse import MONTH, Snapshot, Warehouse, workspace

_lock = threading.Lock()
_published: dict[str, tuple[str, Snapshot]] = {}


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """An empty warehouse in a fresh folder under the shared workspace."""
    return Warehouse(spark, f"{workspace(spark)}/starmart/{purpose}-{uuid.uuid4().hex[:12]}")


def load_into(spark: SparkSession, source_dir: str, warehouse: Warehouse):
    from starmart.operators.load import load_star

    return load_star(warehouse, read_input(spark, source_dir, "raw_sales"), read_input(spark, source_dir, "raw_products"))


def _input_state(spark: SparkSession, source_dir: str) -> str:
    """Names and change times of the files that the star is loaded from, as one hash."""
    files = [read_input(spark, source_dir, t).select("_metadata.file_path", "_metadata.file_modification_time") for t in ("raw_sales", "raw_products")]
    seen = files[0].union(files[1]).distinct().agg(F.count(F.lit(1)), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
    return "-".join(map(str, seen))


def _published_load(spark: SparkSession, source_dir: str) -> tuple[Warehouse, Snapshot]:
    key = f"{source_dir.rstrip('/')} {_input_state(spark, source_dir)}"
    with _lock:
        known = _published.get(key)
        if known is None:
            wh = new_warehouse(spark, "star")
            snapshot = load_into(spark, source_dir, wh)
            known = _published[key] = (wh.root, snapshot)
        return Warehouse(spark, known[0]), known[1]


def published_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse holding the star loaded from ``source_dir``, loading it on first use."""
    return _published_load(spark, source_dir)[0]


def published_star(spark: SparkSession, source_dir: str, months: tuple[int, int] | None = None) -> Star:
    """The published star loaded from ``source_dir``; later jobs of the process reuse it.

    With ``months``, first and last as yyyymm, it has at least the sale lines of these.
    """
    warehouse, snapshot = _published_load(spark, source_dir)
    return warehouse.star(snapshot, months)


# --- Reports and views over the published star -------------------------------

def _report(fn, months: tuple[int, int] | None = None, **params):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(published_star(spark, source_dir, months), **params)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


monthly_profit = _report(_r.monthly_profit, (201601, 201603))
product_margin = _report(_r.product_margin)
brand_inventory_cost = _report(_r.brand_inventory_cost)
brand_inventory = _report(_r.brand_inventory)
brand_margin = _report(_r.brand_margin)
market_sales = _report(_r.market_sales)
market_comparison = _report(_r.market_comparison)
approx_market_customers = _report(_r.approx_market_customers)
seller_performance = _report(_r.seller_performance)
seller_activity = _report(_r.seller_activity)
customer_segments = _report(_r.customer_segments)
customer_segment_counts = _report(_r.customer_segment_counts)
daily_profit_trend = _report(_r.daily_profit_trend, (201602, 201602))
seller_pareto = _report(_r.seller_pareto)
top_sellers = _report(_r.top_sellers)
market_performance = _report(_r.market_performance)
product_profitability = _report(_r.product_profitability)
line_profit = _report(_r.line_profit)
seller_age = _report(_r.seller_age)
brand_stock_status = _report(_r.brand_stock_status)
customer_mean_ticket = _report(_r.customer_mean_ticket)
segment_summary = _report(_r.segment_summary)
segment_members = _report(_r.segment_members)
supplier_cost_increase = _report(_r.supplier_cost_increase)


def calendar_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a calendar table of every day between the first and last sale of the published star; returns it."""
    path = f"{workspace(spark)}/starmart/calendar-{uuid.uuid4().hex[:12]}"
    _r.calendar_dimension(published_star(spark, source_dir).invoices).write.parquet(path)
    return spark.read.parquet(path)


def mean_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer mean stock of the typed product file."""
    from starmart.operators.clean import type_products

    return _r.mean_stock(type_products(read_input(spark, source_dir, "raw_products")))


def products_above_mean_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products of the typed product file with stock at or above the integer mean."""
    from starmart.operators.clean import type_products

    return _r.products_above_mean_stock(type_products(read_input(spark, source_dir, "raw_products")))


# --- Order, inventory and staff exercises ---------------------------------------

def _on_tables(fn, *tables: str, **params):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(*[read_input(spark, source_dir, t) for t in tables], **params)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


distinct_colors = _on_tables(_o.distinct_colors, "product_list")
lookup_orders_by_date = _on_tables(_o.lookup_orders_by_date, "order_headers")
lookup_people_by_name = _on_tables(_o.lookup_people_by_name, "people")
order_baskets = _on_tables(_o.order_baskets, "order_details")
large_stock_rows = _on_tables(_o.large_stock_rows, "inventory")
product_stock_totals = _on_tables(_o.product_stock_totals, "inventory")
net_line_revenue = _on_tables(_o.net_line_revenue, "order_details")
price_point_sales = _on_tables(_o.price_point_sales, "order_details")
best_price_point = _on_tables(_o.best_price_point, "order_details")
order_totals = _on_tables(_o.order_totals, "order_details")
busy_territories = _on_tables(_o.busy_territories, "order_headers")
customer_loyalty_tiers = _on_tables(_o.customer_loyalty_tiers, "order_headers")
customer_order_counts = _on_tables(_o.customer_order_counts, "order_headers", "people")
territory_orders = _on_tables(_o.territory_orders, "order_headers", "territories")
segment_revenue = _on_tables(_o.segment_revenue, "order_headers")
territory_revenue_share = _on_tables(_o.territory_revenue_share, "order_headers")
territory_revenue = _on_tables(_o.territory_revenue, "order_headers", "territories")
seller_roster = _on_tables(_o.seller_roster, "order_headers", "employees", "territories")
add_two_integers = _on_tables(_o.add_two_integers, "inventory")
staff_inner_join = _on_tables(_s.staff_inner_join, "employees", "departments")
staff_left_join = _on_tables(_s.staff_left_join, "employees", "departments")
staff_right_join = _on_tables(_s.staff_right_join, "employees", "departments")
staff_full_join = _on_tables(_s.staff_full_join, "employees", "departments")
birth_date_parts = _on_tables(_s.birth_date_parts, "employees")
headcount_by_title = _on_tables(_s.headcount_by_title, "employees")
headcount_by_department = _on_tables(_s.headcount_by_department, "employees")


# --- The load and its checks -----------------------------------------------------

def _raw(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, source_dir, "raw_sales"), read_input(spark, source_dir, "raw_products")


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed and cleaned sales rows."""
    return _clean.clean_sales(read_input(spark, source_dir, "raw_sales"))


def _load_one(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        wh = new_warehouse(spark, f"load-{name}")
        _load.load_tables(wh, *_raw(spark, source_dir), (name,))
        return wh.table(name)

    job.__name__ = f"load_{name}"
    job.__doc__ = f"Build and publish the {name} table from the input folder; returns it."
    return job


load_markets = _load_one("markets")
load_customers = _load_one("customers")
load_brands = _load_one("brands")
load_products = _load_one("products")
load_sellers = _load_one("sellers")
load_invoices = _load_one("invoices")
load_lines = _load_one("lines")


def load_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the whole star into a new warehouse; returns the total row count per table."""
    wh = new_warehouse(spark, "load-star")
    _load.load_star(wh, *_raw(spark, source_dir))
    return _load.load_summary(wh.star())


def reload_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star, then load the same input again; returns the row counts after the second run."""
    wh = new_warehouse(spark, "reload-star")
    _load.load_star(wh, *_raw(spark, source_dir))
    _load.load_star(wh, *_raw(spark, source_dir))
    return _load.load_summary(wh.star())


def load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total row count of each star table of the published load."""
    return _load.load_summary(published_star(spark, source_dir))


def validate_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load gate's rule counts over a freshly built, unpublished star."""
    wh = new_warehouse(spark, "validate-star")
    return _checks.validate_star(_load.build_unpublished(wh, *_raw(spark, source_dir)))


def duplicate_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids that occur more than once in the typed product file."""
    return _checks.duplicate_keys(_clean.type_products(read_input(spark, source_dir, "raw_products")), "product_id")


def orphan_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product requests naming a product missing from the typed product file."""
    products = _clean.type_products(read_input(spark, source_dir, "raw_products"))
    requests = read_input(spark, source_dir, "product_requests")
    return _checks.orphan_rows(requests, products, "product_id").select("request_id", "action", "product_id")


def column_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required NULLs and over-length text per column of the published star."""
    return _checks.column_violations(published_star(spark, source_dir))


def cluster_invoices_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the published invoices ordered by sale date; returns the stored copy."""
    invoices = published_star(spark, source_dir).invoices
    path = f"{workspace(spark)}/starmart/clustered-{uuid.uuid4().hex[:12]}/invoices_by_date"
    return write_clustered(invoices, path, ["sale_date", "invoice_id"])


def refresh_reporting_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly workload: load the star, then store the five views and the calendar as tables."""
    wh = new_warehouse(spark, "nightly")
    _load.load_star(wh, *_raw(spark, source_dir))
    return _refresh.refresh_reporting_tables(wh, f"{wh.root}/reporting")


# --- Changes ---------------------------------------------------------------------

def _branch(spark: SparkSession, source_dir: str, purpose: str) -> Warehouse:
    base = published_warehouse(spark, source_dir)
    return base.branch(f"{workspace(spark)}/starmart/{purpose}-{uuid.uuid4().hex[:12]}")


def _requests(spark: SparkSession, source_dir: str, action: str | None = None) -> DataFrame:
    requests = read_input(spark, source_dir, "product_requests")
    return requests if action is None else requests.where(F.col("action") == action)


def _change_job(name: str, fn, action: str | None, **params):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        wh = _branch(spark, source_dir, name)
        result = fn(wh.star(), _requests(spark, source_dir, action), **params)
        _changes.publish_changes(wh, result)
        return result.outcome

    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


# The requests of a file are logged as the shop's administrator at the year's closing, however late the job runs.
REQUEST_SIGNATURE = {"actor": "tienda\\admin", "at": _dt.datetime(2018, 1, 1)}

register_sales = _change_job("register_sales", _changes.register_sales, None)
delete_products_audited = _change_job("delete_products_audited", _changes.delete_products_audited, "DELETE", **REQUEST_SIGNATURE)
delete_products_guarded = _change_job("delete_products_guarded", _changes.delete_products_guarded, "DELETE", **REQUEST_SIGNATURE)
retire_products = _change_job("retire_products", _changes.retire_products, "RETIRE", **REQUEST_SIGNATURE)
process_product_requests = _change_job("process_product_requests", _changes.process_product_requests, None)


def adjust_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subtract all positive SELL quantities from the products' stock and publish the products."""
    wh = _branch(spark, source_dir, "adjust-stock")
    products = _changes.adjust_stock(wh.table("products"), _requests(spark, source_dir, "SELL"))
    tx = wh.begin()
    tx.replace("products", products)
    tx.commit()
    return wh.table("products").select("product_id", "stock")


def reprice_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raise the prices of the 'Vela' brand's sale lines by 10% and publish the lines."""
    wh = _branch(spark, source_dir, "reprice-brand")
    result = _changes.reprice_brand(wh.star())
    _changes.publish_changes(wh, result)
    return wh.table("lines").select("line_id", "product_id", "unit_price")


def apply_key_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete customers without invoices and move every brand to a new key, cascading to children.

    Returns, per parent table and child foreign key, the rule applied and the
    number of child rows it affected.
    """
    wh = _branch(spark, source_dir, "key-changes")
    star = wh.star()
    idle = star.customers.join(star.invoices, "customer_id", "left_anti").select(
        F.col("customer_id").alias("old_key"), F.lit(None).cast("bigint").alias("new_key")
    )
    first = _changes.apply_key_changes(star, "customers", idle, "customer_id")
    shift = star.brands.select(
        F.col("brand_id").alias("old_key"), (F.col("brand_id") + F.lit(1000)).alias("new_key")
    )
    second = _changes.apply_key_changes(first.star, "brands", shift, "brand_id")
    changed = tuple(dict.fromkeys(first.changed + second.changed))
    _changes.publish_changes(wh, _changes.ChangeResult(second.star, second.outcome, changed))
    return first.outcome.withColumn("parent_table", F.lit("customers")).unionByName(
        second.outcome.withColumn("parent_table", F.lit("brands"))
    ).select("parent_table", "child_table", "child_column", "rule", "rows")


# --- Further reports ---------------------------------------------------------------

def document_product_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and documents per product from the distinct invoice documents."""
    products = _clean.type_products(read_input(spark, source_dir, "raw_products"))
    return _d.document_product_demand(read_input(spark, source_dir, "invoice_docs"), products)


region_group_revenue = _on_tables(_o.region_group_revenue, "order_headers", "territories")
shipping_delays = _report(_r.shipping_delays)
customer_retention = _report(_i.customer_retention)
products_bought_together = _report(_i.products_bought_together)
stock_cover = _report(_i.stock_cover)
forecast_daily_invoices = _report(_i.forecast_daily_invoices)


def reconcile_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Differences between the units of the sale documents and of the loaded sale lines."""
    return _d.reconcile_documents(read_input(spark, source_dir, "sale_documents"), load_lines(spark, source_dir))


def load_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every key of the input folder that would make the load fail."""
    sales, products = _raw(spark, source_dir)
    return _load.load_conflicts(_clean.clean_sales(sales), products)


def rejected_sales_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the sales rows that give no sale line to a quarantine table; returns their line fields and problems."""
    path = f"{workspace(spark)}/starmart/quarantine-{uuid.uuid4().hex[:12]}"
    _clean.rejected_sales_rows(read_input(spark, source_dir, "raw_sales")).write.parquet(path)
    fields = ("line_id", "invoice_id", "ship_date", "product_id", "quantity", "unit_price", "unit_cost", "problems")
    return spark.read.parquet(path).select(*fields)


def store_sales_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every sale line with its invoice's and brand's keys, ordered by date and invoice; returns the stored table."""
    path = f"{workspace(spark)}/starmart/sales-by-date-{uuid.uuid4().hex[:12]}"
    return write_clustered(_i.wide_sales(published_star(spark, source_dir)), path, ["sale_date", "invoice_id"])


def append_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the product list to the loaded products, which keep their rows; returns the whole table."""
    wh = new_warehouse(spark, "append-rows")
    _load.load_tables(wh, *_raw(spark, source_dir), ("products",))
    items = read_input(spark, source_dir, "product_list")
    append_to_table(wh, "products", items.select("product_id", F.col("name").alias("product")))
    return wh.table("products")


def delete_dead_products(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Delete the products without sales and stock, logged with the current time and user; returns the log rows.

    Changes ``warehouse`` if given, where a second run finds nothing to delete, or else a copy of the published load.
    """
    wh = warehouse or _branch(spark, source_dir, "dead-products")
    result = _changes.delete_dead_products(wh.star())
    _changes.publish_changes(wh, result)
    return result.outcome


def register_campaign_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply a campaign's sell requests to its opening stock, as ``register_sales`` does."""
    wh = new_warehouse(spark, "campaign")
    append_to_table(wh, "products", read_input(spark, source_dir, "campaign_stock"))
    result = _changes.register_sales(wh.star(), read_input(spark, source_dir, "campaign_requests"))
    _changes.publish_changes(wh, result)
    return result.outcome


def undo_product_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete the requested products, reprice a brand, then undo the delete; returns the lines as stored at the end."""
    wh = _branch(spark, source_dir, "undo-deletes")
    deleted = _changes.delete_products_audited(wh.star(), _requests(spark, source_dir, "DELETE"), **REQUEST_SIGNATURE)
    _changes.publish_changes(wh, deleted)
    _changes.publish_changes(wh, _changes.reprice_brand(wh.star()))
    _changes.undo_product_deletes(wh, deleted.outcome)
    return wh.table("lines").select("line_id", "product_id", "unit_price")


# --- Dashboards --------------------------------------------------------------------

sales_subtotals = _report(_b.sales_subtotals)
unusual_prices = _report(_b.unusual_prices)


def store_sales_by_invoice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store invoices and lines side by side, by month and in equal buckets by invoice; returns the invoices' sums from there."""
    star = published_star(spark, source_dir)
    folder = f"{workspace(spark)}/starmart/sales-by-invoice-{uuid.uuid4().hex[:12]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    invoices = star.invoices.withColumn(MONTH, F.date_format("sale_date", "yyyyMM").cast("int"))
    tables = {"invoices": invoices, "lines": _load.by_month(star.lines, star.invoices)}
    return _b.invoice_sums(*[write_bucketed(rows, f"{folder}/{name}", MONTH, "invoice_id", buckets) for name, rows in tables.items()])


def line_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the history of all delivered lines, and the contradictory rows to a quarantine table; returns the history."""
    folder = f"{workspace(spark)}/starmart/line-history-{uuid.uuid4().hex[:12]}"
    history, contradictory = _b.line_history(read_input(spark, source_dir, "line_deliveries"))
    history.write.parquet(f"{folder}/history")
    contradictory.write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/history")
