"""Intermediate tables in the shared folder, so that later steps neither recompute nor lose them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.warehouse import workspace


def new_folder(spark: SparkSession, label: str) -> str:
    """A path of its own under the cluster's shared folder (``spark.checkpoint.dir``)."""
    return f"{workspace(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    This cuts the lineage: executors that are lost later cost only the tasks
    that were running on them.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` as (``doc``, ``place``): ``place`` tells rows apart even if their ids are equal or missing.

    It is a row's file and its number there, so nothing has to be stored again.
    ``docs`` must therefore be a table as read from files, neither joined nor exploded.
    """
    return docs.select(F.struct("*").alias("doc"), F.struct("_metadata.file_path", "_metadata.row_index").alias("place"))
