"""Reports over invoice documents (one JSON document per invoice with nested items)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def document_product_demand(docs: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: invoice documents naming it and units requested, from distinct documents.

    A document sent twice counts once (whole-document deduplication before the
    items are exploded).  Items without a product are left out and NULL
    quantities add no units.  ``product`` comes from the typed product file
    (the smallest name when an id repeats), NULL for a product it lacks.  The aggregation is map-side partial, so a
    product present in a large share of the items does not concentrate raw rows.
    """
    distinct_docs = docs.select("invoice_id", "issued_on", "customer_id", "items").distinct()
    items = distinct_docs.select("invoice_id", F.explode("items").alias("item")).select(
        "invoice_id", F.col("item.product_id").alias("product_id"), F.col("item.quantity").alias("quantity")
    )
    demand = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count_distinct("invoice_id").cast("bigint").alias("documents"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
    )
    names = products.groupBy("product_id").agg(F.min("product").alias("product"))
    return demand.join(names, "product_id", "left").select("product_id", "product", "documents", "units")


def reconcile_documents(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoices and products whose units differ between documents and sale lines, or that one side lacks.

    A document sent twice counts once; different documents of an invoice add
    up.  Both sides are summed per invoice and product in one aggregation.
    ``finding`` tells whether the invoice lacks documents or lines altogether.
    """
    sent = docs.select("invoice_id", "issued_on", "customer_id", "items").distinct()
    # Documents without items keep a row, which shows that the invoice has a document.
    items = sent.select("invoice_id", F.explode_outer("items").alias("item"))
    documented = items.select(
        "invoice_id", F.col("item.product_id").alias("product_id"),
        F.coalesce("item.quantity", F.lit(0)).alias("document_units"), F.lit(None).cast("int").alias("line_units"),
    )
    sold = lines.select("invoice_id", "product_id", F.lit(None).cast("int").alias("document_units"), F.col("quantity").alias("line_units"))
    units = documented.union(sold).groupBy("invoice_id", "product_id").agg(
        F.sum("document_units").alias("document_units"), F.sum("line_units").alias("line_units")
    )
    invoice = Window.partitionBy("invoice_id")
    has_document = F.max(F.col("document_units").isNotNull()).over(invoice)
    has_lines = F.max(F.col("line_units").isNotNull()).over(invoice)
    finding = F.when(~has_document, "no_document").when(~has_lines, "no_lines").otherwise("differs")
    differ = F.col("product_id").isNotNull() & ~F.col("document_units").eqNullSafe(F.col("line_units"))
    return units.withColumn("finding", finding).where(differ).select(
        "invoice_id", "product_id", "document_units", "line_units", "finding"
    )
