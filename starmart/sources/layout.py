"""Copies of tables laid out for selective reads and cheap joins."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def write_clustered(
    df: DataFrame, path: str, keys: list[str], columns: list[str] | None = None, partitions: int | None = None
) -> DataFrame:
    """Store ``columns`` of ``df`` range-partitioned and sorted by ``keys``; returns the stored copy.

    Each file then covers a narrow key range and Parquet row-group statistics
    let a range filter on the keys skip the rest, which is what a covering
    index gives a single database.  ``partitions`` fixes the number of files;
    by default adaptive execution sizes them.
    """
    cols = columns or df.columns
    selected = df.select(*cols)
    ranged = selected.repartitionByRange(partitions, *keys) if partitions else selected.repartitionByRange(*keys)
    out = ranged.sortWithinPartitions(*keys)
    out.write.mode("errorifexists").parquet(path)
    spark: SparkSession = df.sparkSession
    return spark.read.schema(df.select(*cols).schema).parquet(path)


def write_bucketed(df: DataFrame, path: str, folders: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` in folders by one column and there in ``buckets`` by ``key``; returns the stored table.

    Tables with as many buckets of the same key join and group by it without a
    shuffle, and a filter on ``folders`` leaves the other folders unread.  The
    session's catalog knows the table by a name made from its path, as Spark
    keeps the buckets there; a later session finds it with :func:`read_bucketed`.
    """
    spread = df.repartition(buckets, key)  # the rows of a bucket lie in one partition, so it has one file in a folder
    writer = spread.write.partitionBy(folders).bucketBy(buckets, key).sortBy(key)
    writer.option("path", path).format("parquet").saveAsTable(table_name(path))
    return df.sparkSession.table(table_name(path)).select(*df.columns)


def read_bucketed(spark: SparkSession, path: str, schema: str, folders: str, key: str, buckets: int) -> DataFrame:
    """A table of :func:`write_bucketed` in a session that didn't write it; ``schema`` is its columns as DDL."""
    name = table_name(path)
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet PARTITIONED BY ({folders}) "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def table_name(path: str) -> str:
    """The catalog's name for the bucketed table at ``path``."""
    return f"stored_{hashlib.md5(path.encode()).hexdigest()}"
