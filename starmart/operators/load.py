"""The insert-only, all-or-nothing load of the sales star.

Each table is built from the cleaned sales rows (or the product file) as
distinct candidate tuples.  ``_copies`` counts the different tuples that share
a primary key; more than one means the input contradicts itself and the load
fails.  Candidates whose key already exists in the warehouse are skipped, so
a re-run inserts nothing and existing rows are never updated.  Every table is
written as a new segment of a staging version, the staged star is validated,
and only then is the version published.

Shuffle plan: dimensions with many rows per key (customers, sellers, brands,
markets, invoices) deduplicate with a map-side partial aggregate before the
shuffle, so a key holding a large share of the rows (the walk-in customer)
collapses to one tuple per map task.  Lines have one row per key, so they are
shuffled once by ``line_id`` and deduplicated and checked in place.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.checks import load_violations
from starmart.operators.clean import clean_sales, type_products
from starmart.operators.keys import max_key, number_rows
from starmart.schema import ALL_TABLES, STAR_TABLES, Star
from starmart.sources.warehouse import MONTH, Snapshot, Transaction, Warehouse

# A dimension joined by broadcast must stay under this many rows.
BROADCAST_ROWS = 1_000_000

# Reports filter invoices by date and sum lines by invoice, so both are stored in that order.
STORED_ORDER = {"invoices": ("sale_date",), "lines": ("invoice_id",)}

Progress = Callable[[str], None]


class LoadError(RuntimeError):
    """The input contradicts the star's keys or fails validation; nothing was published."""


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the rows; larger sides are shuffled."""
    return F.broadcast(df) if df.count() <= max_rows else df


def _copies(tuples: DataFrame, key: list[str], rows_per_key: str) -> DataFrame:
    """One tuple per key with ``_copies`` > 1 if the key has different ones.

    With one row per key (sale lines) the rows are shuffled once by key and
    deduplicated in place (a conflicting key then keeps all its tuples).  With
    many rows per key the smallest and largest value of each other column are
    compared, and whether it is NULL in some rows only.  These are aggregated
    before the one shuffle by key and take the same memory however many
    different rows a key has.  Texts can't be compared in a hash table, and all
    rows would be sorted for it; so rows with texts are deduplicated before.
    """
    if rows_per_key == "one":
        distinct = tuples.repartition(*key).distinct()
        return distinct.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    if any(kind == "string" for name, kind in tuples.dtypes if name not in key):
        tuples = tuples.distinct()
    others = [c for c in tuples.columns if c not in key]
    ends = [f(c).alias(f"_{n}_{c}") for c in others for n, f in (("min", F.min), ("max", F.max), ("n", F.count))]
    spans = tuples.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"), *ends)
    same = [(F.col(f"_min_{c}").eqNullSafe(F.col(f"_max_{c}"))) & F.col(f"_n_{c}").isin(0, F.col("_rows")) for c in others]
    differ = F.when(reduce(and_, same), F.lit(1)).otherwise(F.lit(2)).alias("_copies")
    return spans.select(*key, *[F.col(f"_min_{c}").alias(c) for c in others], differ)


def _new_or_conflicting(candidates: DataFrame, existing: DataFrame, match: list[str]) -> DataFrame:
    """Candidates whose match columns are absent from ``existing``, plus every conflicting one.

    Stored tables hold each key (or market and brand name) once, so the stored
    keys join without deduplication.
    """
    known = existing.select(*match).withColumn("_known", F.lit(True))
    joined = candidates.join(known, match, "left")
    return joined.where(F.col("_known").isNull() | (F.col("_copies") > 1)).drop("_known")


def market_candidates(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("market").isNotNull()).select("market").distinct().withColumn("_copies", F.lit(1))


def _customer_rows(clean: DataFrame) -> DataFrame:
    return clean.dropna(subset=["customer_id", "customer"]).select("customer_id", "customer", "country")


def customer_candidates(clean: DataFrame) -> DataFrame:
    return _copies(_customer_rows(clean), ["customer_id"], "many")


def _brand_rows(clean: DataFrame) -> DataFrame:
    return clean.dropna(subset=["brand", "latitude", "longitude"]).select("brand", "hub", "latitude", "longitude")


def brand_candidates(clean: DataFrame) -> DataFrame:
    return _copies(_brand_rows(clean), ["brand"], "many")


def product_candidates(raw_products: DataFrame) -> DataFrame:
    # No DISTINCT here: two rows with one product id conflict even when equal.
    typed = type_products(raw_products)
    return typed.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("product_id")))


def _with_market_key(clean: DataFrame, markets: DataFrame, market_rows: int | None = None) -> DataFrame:
    names = markets.select("market_id", "market")
    if market_rows is None:
        names = broadcast_if_small(names)
    elif market_rows <= BROADCAST_ROWS:
        names = F.broadcast(names)
    return clean.join(names, "market")


def _seller_rows(clean: DataFrame) -> DataFrame:
    return clean.dropna(subset=["seller_id", "seller", "birth_date", "market"]).select("seller_id", "seller", "birth_date", "market")


def seller_candidates(clean: DataFrame, markets: DataFrame, market_rows: int | None = None) -> DataFrame:
    tuples = _with_market_key(_seller_rows(clean), markets, market_rows).select(
        "seller_id", "seller", "birth_date", F.col("market_id").alias("home_market_id")
    )
    return _copies(tuples, ["seller_id"], "many")


def _invoice_rows(clean: DataFrame) -> DataFrame:
    fields = ["invoice_id", "sale_date", "seller_id", "customer_id", "market"]
    return clean.dropna(subset=fields).select(*fields)


def invoice_candidates(clean: DataFrame, markets: DataFrame, market_rows: int | None = None) -> DataFrame:
    tuples = _with_market_key(_invoice_rows(clean), markets, market_rows).select(
        "invoice_id", "sale_date", "seller_id", "customer_id", "market_id"
    )
    return _copies(tuples, ["invoice_id"], "many")


LINE_FIELDS = ("line_id", "ship_date", "invoice_id", "product_id", "quantity", "unit_price", "unit_cost")


def _line_rows(clean: DataFrame) -> DataFrame:
    return clean.dropna(subset=list(LINE_FIELDS)).select(*LINE_FIELDS)


def line_candidates(clean: DataFrame) -> DataFrame:
    return _copies(_line_rows(clean), ["line_id"], "one")


def by_month(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """``lines`` with the month of their invoice, which the warehouse stores them by; NULL for lines without one."""
    dates = invoices.select("invoice_id", F.date_format("sale_date", "yyyyMM").cast("int").alias(MONTH))
    return lines.join(dates, "invoice_id", "left")


def load_conflicts(clean: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Every key that would make the load fail, with the number of its different rows.

    A product file may hold each product once, so there all rows of an id
    count.  Rows are deduplicated before they are counted per key, so a key
    that repeats one row very often costs no more than others.
    """
    tables = {
        "customers": _customer_rows(clean), "brands": _brand_rows(clean), "sellers": _seller_rows(clean),
        "invoices": _invoice_rows(clean), "lines": _line_rows(clean),
    }
    keyed = [(name, rows.distinct()) for name, rows in tables.items()] + [("products", type_products(raw_products))]
    found = [
        rows.groupBy(F.col(rows.columns[0]).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("versions"))
        .where("versions > 1").select(F.lit(name).alias("table_name"), "key_value", "versions")
        for name, rows in keyed
    ]
    return reduce(DataFrame.union, found)


def _number_new(new: DataFrame, existing: DataFrame, key: str, order: list[Column]) -> DataFrame:
    return number_rows(new, order, key, start=max_key(existing, key))


class StarBuilder:
    """Writes the candidate segments of one load into a transaction."""

    def __init__(self, tx: Transaction, clean: DataFrame, raw_products: DataFrame, on_progress: Progress | None):
        self.tx = tx
        self.clean = clean
        self.raw_products = raw_products
        self.on_progress = on_progress
        self.base = tx.star()
        self.rows: dict[str, int] = {}
        self.new: dict[str, list[str]] = {}

    def _stage(self, name: str, rows: DataFrame) -> None:
        key = STAR_TABLES[name][1]
        path = self.tx._write(name, rows, STORED_ORDER.get(name), keep=("_copies",))
        schema = rows.select(key, "_copies").schema  # an empty table by month has no file to tell it
        written = self.tx.warehouse.spark.read.schema(schema).parquet(path)
        # One small job: row count and the largest number of rows sharing a key.
        stats = written.agg(F.count(F.lit(1)).alias("n"), F.max("_copies").alias("most")).collect()[0]
        self.rows[name] = self.rows.get(name, 0) + stats["n"]
        if (stats["most"] or 0) > 1:
            clashes = written.where(F.col("_copies") > 1).select(key).limit(5).collect()
            keys = ", ".join(str(r[0]) for r in clashes)
            raise LoadError(f"{name}: key with two different rows ({keys})")
        self.new[name] = self.tx.segments(path)
        self.tx.tables[name] = [*self.tx.tables.get(name, []), *self.new[name]]
        if self.on_progress:
            self.on_progress(name)

    def markets(self) -> None:
        existing = self.base.markets
        new = _new_or_conflicting(market_candidates(self.clean), existing, ["market"])
        self._stage("markets", _number_new(new, existing, "market_id", [F.col("market")]))

    def customers(self) -> None:
        existing = self.base.customers
        self._stage("customers", _new_or_conflicting(customer_candidates(self.clean), existing, ["customer_id"]))

    def brands(self) -> None:
        existing = self.base.brands
        new = _new_or_conflicting(brand_candidates(self.clean), existing, ["brand"])
        order = [F.lower("brand"), F.col("brand"), F.col("hub"), F.col("latitude"), F.col("longitude")]
        self._stage("brands", _number_new(new, existing, "brand_id", order))

    def products(self) -> None:
        existing = self.base.products
        self._stage("products", _new_or_conflicting(product_candidates(self.raw_products), existing, ["product_id"]))

    def _market_rows(self) -> int | None:
        # Known exactly when this load wrote the only markets segment; else counted.
        if len(self.tx.tables.get("markets", [])) == 1 and "markets" in self.rows:
            return self.rows["markets"]
        return None

    def sellers(self) -> None:
        cands = seller_candidates(self.clean, self.tx.table("markets"), self._market_rows())
        self._stage("sellers", _new_or_conflicting(cands, self.base.sellers, ["seller_id"]))

    def invoices(self) -> None:
        cands = invoice_candidates(self.clean, self.tx.table("markets"), self._market_rows())
        self._stage("invoices", _new_or_conflicting(cands, self.base.invoices, ["invoice_id"]))

    def lines(self) -> None:
        new = _new_or_conflicting(line_candidates(self.clean), self.base.lines, ["line_id"])
        self._stage("lines", by_month(new, self.tx.table("invoices")) if "invoices" in self.new else new)

    def added(self) -> Star:
        """The rows that this load adds."""
        return Star(**{name: self.tx.warehouse._read(name, self.new.get(name, [])) for name in ALL_TABLES})


LOAD_ORDER = ("markets", "customers", "brands", "products", "sellers", "invoices", "lines")
# Tables a table's loader reads from the same load.
_NEEDS = {"sellers": ("markets",), "invoices": ("markets",)}
# Tables without dependencies on each other are built concurrently, wave by wave.
LOAD_WAVES = (("markets",), ("customers", "brands", "products", "sellers", "invoices"), ("lines",))


def _run_waves(builder: "StarBuilder", wanted: set[str]) -> None:
    """Build the wanted tables; the tables of one wave run as concurrent Spark jobs.

    Each table is a handful of small jobs, so submitting independent tables
    from separate driver threads keeps the cluster busy.  The first failure
    (in load order) is raised once its wave has finished.
    """
    for wave in LOAD_WAVES:
        names = [n for n in wave if n in wanted]
        if not names:
            continue
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            futures = {n: pool.submit(getattr(builder, n)) for n in names}
        errors = [futures[n].exception() for n in LOAD_ORDER if n in futures and futures[n].exception()]
        if errors:
            raise errors[0]


def stage_clean_sales(tx: Transaction, raw_sales: DataFrame) -> DataFrame:
    """Clean the sales rows once into the staging folder; every table of the load reads that copy.

    The staged copy is typed Parquet, so each table's step reads only its own
    columns instead of re-parsing and re-cleaning all raw fields.  When the
    input has fewer partitions than the cluster has task slots (a single large
    file), the raw rows are spread round-robin first so cleaning runs in parallel.
    """
    spark = tx.warehouse.spark
    slots = spark.sparkContext.defaultParallelism
    source = raw_sales
    if source.rdd.getNumPartitions() < slots:
        source = source.repartition(slots)
    path = f"{tx.folder}/_clean"
    # Products come from their own file, so their names in the sales rows aren't needed.
    clean_sales(source).drop("product").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _build(
    warehouse: Warehouse,
    raw_sales: DataFrame,
    raw_products: DataFrame,
    tables: tuple[str, ...],
    validate: bool,
    on_progress: Progress | None,
) -> Snapshot:
    tx = warehouse.begin()
    try:
        builder = StarBuilder(tx, stage_clean_sales(tx, raw_sales), raw_products, on_progress)
        wanted = set(tables)
        for name in tables:
            wanted.update(_NEEDS.get(name, ()))
        _run_waves(builder, wanted)
        if validate:
            # Stored rows were checked when they came in, and their parents only grow in number.
            failed = [r for r in load_violations(builder.added(), tx.star()).collect() if r["violations"] > 0]
            if failed:
                detail = "; ".join(f"{r['rule']} ({r['code']}): {r['violations']}" for r in failed)
                raise LoadError(f"validation failed, nothing published: {detail}")
        snapshot = tx.commit()
    except Exception:
        tx.discard()
        raise
    tx.discard("_clean")
    return snapshot


def load_star(
    warehouse: Warehouse,
    raw_sales: DataFrame,
    raw_products: DataFrame,
    on_progress: Progress | None = None,
) -> Snapshot:
    """Clean, build the seven tables, validate them together and publish them at once.

    ``raw_sales`` has the 21 text fields of the export and ``raw_products``
    the four of the product file.  Running it again with the same input adds
    nothing.  Raises :class:`LoadError` and publishes nothing when a key has
    two different rows or a validation rule finds violations.
    ``on_progress`` is called with each table name once its segment is staged.
    """
    return _build(warehouse, raw_sales, raw_products, LOAD_ORDER, True, on_progress)


def load_tables(
    warehouse: Warehouse, raw_sales: DataFrame, raw_products: DataFrame, tables: tuple[str, ...]
) -> Snapshot:
    """Load and publish only ``tables`` (and the markets they look up), without the star validation."""
    return _build(warehouse, raw_sales, raw_products, tables, False, None)


def load_summary(star: Star) -> DataFrame:
    """Total row count of each of the seven star tables."""
    parts = [
        star.table(name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in LOAD_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_unpublished(warehouse: Warehouse, raw_sales: DataFrame, raw_products: DataFrame) -> Star:
    """Stage the seven tables without validating or publishing them (for the load gate report)."""
    tx = warehouse.begin()
    builder = StarBuilder(tx, stage_clean_sales(tx, raw_sales), raw_products, None)
    _run_waves(builder, set(LOAD_ORDER))
    return tx.star()
