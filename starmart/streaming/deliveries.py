"""Daily deliveries of sale lines as a stream that stops at the first delivery contradicting a stored line.

A delivery is all rows of one ``delivered_on``; its files land together.
Deliveries that wait together are checked in one pass over their lines, with
the result of taking them one after another: per line id the different lines
are put in order of their first delivery, and the second one's date is where
the id contradicts itself.  Everything delivered before the earliest such date
is published at once, nothing of that delivery or later ones is, and the
stream fails.  A restart takes up the same deliveries again: lines already
stored add nothing, so it fails at the same delivery until that is corrected.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.clean import complete_lines
from starmart.operators.load import LINE_FIELDS, LoadError
from starmart.sources.warehouse import Warehouse

DELIVERY_SCHEMA = T.StructType(
    [T.StructField("delivered_on", T.DateType())] + [T.StructField(c, T.StringType()) for c in LINE_FIELDS]
)
_NAMED = 20  # line ids that an error message names; the table conflicting_lines has all


def _versions(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """The different lines of each delivered line id with their ``first_delivered``, whether ``stored``, and ``version``.

    Version 1 is the stored line or the one delivered first; any other contradicts it.
    """
    lines = complete_lines(deliveries, "delivered_on").withColumnRenamed("delivered_on", "first_delivered")
    known = stored.join(lines.select("line_id"), "line_id", "left_semi")
    both = lines.withColumn("stored", F.lit(False)).unionByName(known.withColumn("stored", F.lit(True)))
    distinct = both.groupBy(*LINE_FIELDS).agg(F.min("first_delivered").alias("first_delivered"), F.max("stored").alias("stored"))
    order = Window.partitionBy("line_id").orderBy(F.desc("stored"), "first_delivered")
    return distinct.withColumn("version", F.row_number().over(order))


def store_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Publish the new lines of all deliveries before the first contradicting one; raise :class:`LoadError` if there is one.

    The lines of that delivery which differ are then the content of the table ``conflicting_lines``.
    """
    tx = warehouse.begin()
    versions = _versions(deliveries, tx.table("delivered_lines")).persist()
    try:
        clashes = versions.where("version > 1")
        failing = clashes.agg(F.min("first_delivered")).first()[0]
        new = versions.where("version = 1 and not stored")
        tx.append("delivered_lines", new if failing is None else new.where(F.col("first_delivered") < F.lit(failing)))
        tx.tables.pop("conflicting_lines", None)
        if failing is not None:
            conflicts = tx.replace("conflicting_lines", clashes.where(F.col("first_delivered") == F.lit(failing)))
        tx.commit()
        if failing is not None:
            ids = conflicts.select("line_id").distinct()
            named = ", ".join(str(r[0]) for r in ids.orderBy("line_id").limit(_NAMED).collect())
            raise LoadError(
                f"delivery of {failing}: {ids.count()} lines differ from ones delivered before or with them ({named}); "
                f"all are in the table conflicting_lines of {warehouse.root}"
            )
    finally:
        versions.unpersist()


def run_delivery_stream(spark: SparkSession, folder: str, warehouse: Warehouse, checkpoint: str) -> None:
    """Store every delivery that has landed in ``folder`` since the progress saved in ``checkpoint``, then stop."""
    stream = spark.readStream.schema(DELIVERY_SCHEMA).option("recursiveFileLookup", True).parquet(folder)
    query = (
        stream.writeStream.foreachBatch(lambda batch, _: store_deliveries(warehouse, batch))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        raise LoadError(f"delivery stream failed: {error}") from error
