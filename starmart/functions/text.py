"""Windows-1252 text through Spark's ISO-8859-1 codec.

Spark's CSV source accepts only a handful of standard charsets.  ISO-8859-1
maps every byte to one character, so a Windows-1252 file read as ISO-8859-1
differs only in the bytes 0x80-0x9F, which arrive as the C1 control
characters U+0080-U+009F.  Translating those characters to the ones
Windows-1252 assigns to the same bytes gives the exact text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c1_table() -> tuple[str, str]:
    latin1, cp1252 = [], []
    for byte in range(0x80, 0xA0):
        try:
            char = bytes([byte]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        latin1.append(chr(byte))
        cp1252.append(char)
    return "".join(latin1), "".join(cp1252)


C1_CONTROLS, WINDOWS1252_CHARS = _c1_table()


def from_windows1252_latin1(c: Column | str) -> Column:
    """Repair text of a Windows-1252 file that was decoded as ISO-8859-1."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(col, C1_CONTROLS, WINDOWS1252_CHARS)


def to_windows1252_latin1(c: Column | str) -> Column:
    """Prepare text so that writing it as ISO-8859-1 yields Windows-1252 bytes."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(col, WINDOWS1252_CHARS, C1_CONTROLS)
