"""Column expressions shared by the loads and reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from starmart.functions.casts import clean_date, clean_decimal, clean_integer, clean_text
from starmart.functions.money import currency_text, pct, round_div, round_half_up
from starmart.functions.text import from_windows1252_latin1, to_windows1252_latin1
from starmart.functions.tiers import tier

__all__ = [
    "clean_date",
    "clean_decimal",
    "clean_integer",
    "clean_text",
    "currency_text",
    "from_windows1252_latin1",
    "pct",
    "round_div",
    "round_half_up",
    "tier",
    "to_windows1252_latin1",
]
