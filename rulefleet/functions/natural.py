"""Version-style ordering of paths (digit runs compare as numbers)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the length prefix of a digit run (runs up to 9999 digits).
LENGTH_WIDTH = 4


def natural_key(col: Column | str) -> Column:
    """Sort key for natural order.

    The text is cut into maximal digit runs and other runs.  A digit run
    becomes its digits without leading zeros, prefixed by their count padded
    to a fixed width, so runs compare by value whatever their length; other
    runs stay as they are and compare by code point (UTF-8 byte order).  A
    key piece of a digit run still starts with a digit, so a digit run and a
    text run compare as the original characters would.  The key is the array of pieces, which Spark orders piece by
    piece with a prefix first.  Ties (``a01`` against ``a1``) are broken by
    the caller on the raw text.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.regexp_extract_all(c, F.lit(r"([0-9]+|[^0-9]+)"), 1)

    def piece_key(p: Column) -> Column:
        digits = F.regexp_replace(p, r"^0+", "")
        sized = F.concat(F.lpad(F.length(digits).cast("string"), LENGTH_WIDTH, "0"), digits)
        return F.when(p.rlike(r"^[0-9]"), sized).otherwise(p)

    return F.transform(pieces, piece_key)
