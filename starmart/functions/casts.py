"""Safe casts from untrusted text.

Spark's ``try_cast`` is more lenient than the load rules (it accepts ``1e2``
as a number and ``2016-02`` as a date), so every cast is gated by a regular
expression that states the accepted spelling exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim outer spaces; empty text becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def clean_integer(c: Column | str, data_type: str = "bigint") -> Column:
    """Optional minus and digits, else NULL; out of range is NULL too."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(data_type))


def clean_date(c: Column | str) -> Column:
    """A valid calendar date written ``yyyy-MM-dd``, else NULL."""
    t = F.trim(_col(c))
    # After the gate, a cast parses exactly yyyy-MM-dd and rejects impossible days.
    return F.when(t.rlike(DATE_TEXT), t.try_cast("date"))


def clean_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Decimal commas become points; rounded half away from zero to ``scale``.

    A thousands separator (``1.234,56``) makes the value NULL rather than
    guessing which mark is the decimal one.
    """
    # replace() works on the text's bytes; translate() looks up every character and is several times slower.
    t = F.replace(F.trim(_col(c)), F.lit(","), F.lit("."))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(T.DecimalType(precision, scale)))
