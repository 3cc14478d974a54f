"""Integrity checks of the star, as queries that return their violations.

Parquet tables carry no key constraints, so each declared key becomes a
query.  Orphan checks aggregate the child table by its foreign key first
(map-side partial aggregation), so only one row per distinct key is shuffled
to the anti join, however skewed the key is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.schema import ALL_TABLES, TEXT_LIMITS, Star


def duplicate_keys(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Key values held by more than one row, with ``occurrences``."""
    keys = [key] if isinstance(key, str) else key
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
    return counted.where(F.col("occurrences") > 1)


def orphan_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None, allow_null: bool = True) -> DataFrame:
    """Child rows whose ``key`` has no parent; NULL keys count only when ``allow_null`` is False."""
    pk = parent_key or key
    rows = child.where(F.col(key).isNotNull()) if allow_null else child
    parents = parent.select(F.col(pk).alias(key)).distinct()
    return rows.join(parents, key, "left_anti")


def orphan_count(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None, allow_null: bool = True) -> DataFrame:
    """One-row count of :func:`orphan_rows`, aggregating the child by key before the join."""
    pk = parent_key or key
    rows = child.where(F.col(key).isNotNull()) if allow_null else child
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(pk).alias(key)).distinct()
    missing = per_key.join(parents, key, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))


def _rule(name: str, code: int, count: DataFrame) -> DataFrame:
    return count.select(F.lit(name).alias("rule"), F.lit(code).cast("int").alias("code"), "violations")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_star(star: Star, parents: Star | None = None) -> DataFrame:
    """The load gate: lines without invoice (50001), without product (50002), with a required NULL (50003).

    ``parents`` has the tables to look keys up in, if ``star`` holds new rows only.
    """
    lines, parents = star.lines, parents or star
    required = lines.agg(
        F.count_if(F.col("quantity").isNull() | F.col("unit_price").isNull() | F.col("unit_cost").isNull())
        .cast("bigint")
        .alias("violations")
    )
    return _union([
        _rule("line_without_invoice", 50001, orphan_count(lines, parents.invoices, "invoice_id", allow_null=False)),
        _rule("line_without_product", 50002, orphan_count(lines, parents.products, "product_id", allow_null=False)),
        _rule("required_null", 50003, required),
    ])


def load_violations(star: Star, parents: Star | None = None) -> DataFrame:
    """Every rule a load must pass: the gate plus the declared foreign keys; ``parents`` as in :func:`validate_star`."""
    parents = parents or star
    extra = [
        _rule("product_without_brand", 50004, orphan_count(star.products, parents.brands, "brand_id")),
        _rule("seller_without_market", 50005, orphan_count(star.sellers, parents.markets, "home_market_id", "market_id")),
        _rule("invoice_without_seller", 50006, orphan_count(star.invoices, parents.sellers, "seller_id")),
        _rule("invoice_without_customer", 50007, orphan_count(star.invoices, parents.customers, "customer_id")),
        _rule("invoice_without_market", 50008, orphan_count(star.invoices, parents.markets, "market_id")),
    ]
    return _union([validate_star(star, parents), *extra])


def column_violations(star: Star) -> DataFrame:
    """Per table and column: required values that are NULL and text over its declared length.

    One aggregate per table computes every column's counts in a single scan.
    """
    parts = []
    for name, (schema, _key) in ALL_TABLES.items():
        df = star.table(name)
        limits = TEXT_LIMITS.get(name, {})
        aggs, columns = [], []
        for f in schema.fields:
            nulls = F.count_if(F.col(f.name).isNull()) if not f.nullable else F.lit(0)
            limit = limits.get(f.name)
            long_text = F.count_if(F.length(f.name) > limit) if limit else F.lit(0)
            aggs += [nulls.cast("bigint").alias(f"n_{f.name}"), long_text.cast("bigint").alias(f"l_{f.name}")]
            columns.append(f.name)
        counts = df.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n_{c}").alias("null_violations"),
                F.col(f"l_{c}").alias("length_violations"),
            )
            for c in columns
        ])).alias("v")
        parts.append(counts.select(F.lit(name).alias("table_name"), stacked).select("table_name", "v.*"))
    return _union(parts)
