"""Rule id normalization.

Rule ids reach the tables in several spellings: with stray white space, upper
case, or hyphens where the catalog has underscores.  Each source is matched to
the catalog after the normalization that source needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def catalog_id(col: Column | str) -> Column:
    """Catalog spelling of a rule id: surrounding white space removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def sample_id_key(col: Column | str) -> Column:
    """Sample-side id: trimmed and lower-cased."""
    return F.lower(catalog_id(col))


def normalize_id(col: Column | str) -> Column:
    """Saved-series id: trimmed, lower-cased, hyphens read as underscores."""
    return F.translate(sample_id_key(col), "-", "_")
