"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["manifest_files", "rule_changes", "rule_samples", "alert_history",
          "configmap_dumps", "deploy_notes", "evaluator_starts", "events", "documents",
          "customer"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits + 3}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v) and not isinstance(v, tuple):
            return tuple(sorted((str(k), _norm(x, digits)) for k, x in v))
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 6):
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.collect())


def duck_rows(con, sql: str, digits: int = 6):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(v, digits) for v in row) for row in rel.fetchall())


def compare(df, con, sql: str, digits: int = 6):
    """Return a list of problems (empty when the results agree as multisets)."""
    scols, srows = spark_rows(df, digits)
    dcols, drows = duck_rows(con, sql, digits)
    problems = []
    if list(scols) != list(dcols):
        problems.append(f"columns differ: spark={scols} duckdb={dcols}")
        return problems
    if srows != drows:
        only_s = srows - drows
        only_d = drows - srows
        problems.append(f"rows differ: spark={sum(srows.values())} duckdb={sum(drows.values())}; "
                        f"only spark {sum(only_s.values())} e.g. {list(only_s)[:3]}; "
                        f"only duckdb {sum(only_d.values())} e.g. {list(only_d)[:3]}")
    return problems
