"""Appending rows to a table whose omitted columns take their defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.load import LoadError
from starmart.schema import WAREHOUSE_TABLES
from starmart.sources.warehouse import Snapshot, Warehouse


def with_defaults(rows: DataFrame, schema: T.StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    """``rows`` with the columns and types of ``schema``; missing columns take ``defaults`` or NULL."""
    defaults = defaults or {}
    present = set(rows.columns)
    return rows.select(*[
        (F.col(f.name) if f.name in present else defaults.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def append_rows(table: DataFrame, rows: DataFrame, defaults: dict[str, Column] | None = None) -> DataFrame:
    """``table`` with ``rows`` added; columns missing from ``rows`` take ``defaults`` or NULL.

    Columns are matched by name and cast to the table's types, so literal or
    selected rows can be inserted without listing every column.
    """
    return table.unionByName(with_defaults(rows, table.schema, defaults))


def append_to_table(warehouse: Warehouse, name: str, rows: DataFrame, defaults: dict[str, Column] | None = None) -> Snapshot:
    """Store ``rows`` in the table ``name`` beside what it holds: all of them or, if a key would repeat, none."""
    schema, key = WAREHOUSE_TABLES[name]
    tx = warehouse.begin()
    stored = tx.table(name)
    new = tx.append(name, with_defaults(rows, schema, defaults))
    # Only keys of the new rows matter; the stored ones are distinct.
    repeated = new.groupBy(key).count().where("count > 1").select(key).union(new.select(key).join(stored, key, "left_semi"))
    clashes = [str(r[0]) for r in repeated.limit(5).collect()]
    if clashes:
        tx.discard()
        raise LoadError(f"{name}: keys that exist already ({', '.join(clashes)})")
    return tx.commit()


def current_time_default() -> Column:
    """The default of a logging time column: the current local time without zone."""
    return F.localtimestamp().cast(T.TimestampNTZType())
