"""Ordered, paced rollouts of manifest files and their deploy annotations.

A rollout applies files one at a time in natural path order, waiting a fixed
gap after each; a failed apply keeps its slot and gets no annotation.  The
order of a rollout is one sequence; positions are exact row numbers over the
rollout's distinct paths (never file text), computed distributed, and
per-folder rollouts number each folder from 1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulefleet.functions.natural import natural_key
from rulefleet.functions.times import epoch_millis_whole_second
from rulefleet.operators.ranking import row_positions
from rulefleet.sources.notes import DEPLOY_PREFIX, DEPLOY_TAG

DEFAULT_START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def natural_rank(df: DataFrame, path_col: str = "path", by: list[str] | None = None,
                 name: str = "rank") -> DataFrame:
    """Number rows from 1 in natural order of ``path_col`` (ties by raw text).

    Equal paths share a number and numbers have no gaps (a dense rank).  The
    ranking runs on the distinct paths only, distributed (``row_positions``),
    and is joined back, so no other column travels through it.
    """
    keys = (by or []) + [path_col]
    paths = df.select(*keys).distinct()
    ranked = row_positions(paths, [natural_key(path_col).asc(), F.col(path_col).asc()],
                           name, by)
    g = [f"_k{i}" for i in range(len(keys))]
    ranked = ranked.select(*[F.col(c).alias(a) for c, a in zip(keys, g)],
                           F.col(name).cast("bigint").alias(name))
    same = [F.col(c).eqNullSafe(F.col(a)) for c, a in zip(keys, g)]
    return df.join(ranked, same).drop(*g)


def start_literal(start) -> Column:
    """A timestamp column from a ``datetime`` (UTC if naive) or a column."""
    if isinstance(start, Column):
        return start
    if start.tzinfo is None:
        start = start.replace(tzinfo=dt.timezone.utc)
    micros = int(start.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def rollout_plan(files: DataFrame, start=DEFAULT_START, gap_s: int = 300,
                 by: list[str] | None = None) -> DataFrame:
    """Position, total and earliest deploy time of each file.

    ``planned_ts = start + (position - 1) * gap_s``; it is a lower bound, as
    each wait starts after an apply finishes.
    """
    step = (F.col("position") - 1) * F.lit(gap_s * 1_000_000)
    planned = F.timestamp_micros(F.unix_micros(start_literal(start)) + step)
    ranked = natural_rank(files, "path", by, "position")
    if not by:
        # One rollout: its file count is a single row, broadcast to every task.
        total = files.agg(F.count(F.lit(1)).cast("bigint").alias("total")) \
            .withColumn("_all", F.lit(0))
        return ranked.withColumn("_all", F.lit(0)).join(F.broadcast(total), "_all") \
            .drop("_all").withColumn("planned_ts", planned)
    # Files per rollout, folded map-side, joined back on the rollout keys.
    g = [f"_t{i}" for i in range(len(by))]
    totals = files.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("total")) \
        .select(*[F.col(c).alias(a) for c, a in zip(by, g)], "total")
    same = [F.col(c).eqNullSafe(F.col(a)) for c, a in zip(by, g)]
    return ranked.join(totals, same).drop(*g).withColumn("planned_ts", planned)


def deploy_annotations(applied: DataFrame, time_col: str = "planned_ts") -> DataFrame:
    """One annotation per successful apply: time in whole-second ms, tag, text."""
    return (applied.filter(F.col("ok"))
            .select("path", epoch_millis_whole_second(time_col).alias("time"),
                    F.array(F.lit(DEPLOY_TAG)).alias("tags"),
                    F.concat(F.lit(DEPLOY_PREFIX), F.col("path")).alias("text")))


def with_annotation(plan: DataFrame, time_col: str = "planned_ts") -> DataFrame:
    """Add ``annotation_time`` and ``annotation_text`` for ok files, null otherwise."""
    return (plan.withColumn("annotation_time",
                            F.when(F.col("ok"), epoch_millis_whole_second(time_col)))
            .withColumn("annotation_text",
                        F.when(F.col("ok"), F.concat(F.lit(DEPLOY_PREFIX), F.col("path")))))


def winning_documents(applied_docs: DataFrame) -> DataFrame:
    """Per manifest name, the document of a rollout that is applied last.

    ``applied_docs`` has ``name``, ``position``, ``path`` and ``doc``, and may
    have ``doc_pos``, the document's place in its file.
    """
    order = [c for c in ("position", "path", "doc_pos") if c in applied_docs.columns]
    cols = [c for c in applied_docs.columns if c != "name"]
    packed = F.max_by(F.struct(*cols), F.struct(*order))
    return applied_docs.groupBy("name").agg(packed.alias("v")).select("name", "v.*")


def upsert_manifests(catalog: DataFrame | None, applied_docs: DataFrame) -> DataFrame:
    """Put the manifests of a rollout into a catalog of earlier ones, by name.

    A rollout replaces whatever earlier rollouts left of its manifests, wherever
    in their order that stood.  Applying the same files again changes nothing.
    """
    new = winning_documents(applied_docs)
    return new if catalog is None else catalog.join(new, "name", "left_anti").unionByName(new)
