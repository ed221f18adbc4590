"""Payload sizes and the human-readable size of the shard report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIB = 1024 * 1024
KIB = 1024


def utf8_bytes(col: Column | str) -> Column:
    """UTF-8 byte length of a text; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.octet_length(c).cast("bigint")


def map_value_chars(col: Column | str) -> Column:
    """Sum of code-point lengths of a map's values; 0 for a null or empty map."""
    c = F.col(col) if isinstance(col, str) else col
    total = F.aggregate(F.map_values(c), F.lit(0).cast("bigint"),
                        lambda acc, v: acc + F.coalesce(F.length(v), F.lit(0)).cast("bigint"))
    return F.coalesce(total, F.lit(0).cast("bigint"))


def map_value_bytes(col: Column | str) -> Column:
    """Sum of UTF-8 byte lengths of a map's values; 0 for a null or empty map."""
    c = F.col(col) if isinstance(col, str) else col
    total = F.aggregate(F.map_values(c), F.lit(0).cast("bigint"),
                        lambda acc, v: acc + F.coalesce(F.octet_length(v), F.lit(0)).cast("bigint"))
    return F.coalesce(total, F.lit(0).cast("bigint"))


def map_bytes(col: Column | str) -> Column:
    """Sum of UTF-8 byte lengths of a map's keys and values; 0 for a null or empty map."""
    c = F.col(col) if isinstance(col, str) else col
    keys = F.aggregate(F.map_keys(c), F.lit(0).cast("bigint"), lambda acc, k: acc + F.octet_length(k))
    return F.coalesce(keys, F.lit(0).cast("bigint")) + map_value_bytes(c)


def readable_size(col: Column | str) -> Column:
    """``<x> MB`` from 1 MiB, ``<x> KB`` from 1 KiB, else ``<n> bytes``.

    The unit is chosen on the exact size; x is rounded half-even to two
    decimals and printed with two.
    """
    c = F.col(col) if isinstance(col, str) else col
    mb = F.format_string("%.2f MB", F.bround(c / F.lit(float(MIB)), 2))
    kb = F.format_string("%.2f KB", F.bround(c / F.lit(float(KIB)), 2))
    return (F.when(c >= MIB, mb)
            .when(c >= KIB, kb)
            .otherwise(F.concat(c.cast("string"), F.lit(" bytes"))))
