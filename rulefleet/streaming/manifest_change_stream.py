"""A log of the rules that each new version of a manifest adds, changes or removes.

Files are parsed as they arrive.  The rules of a manifest's last version are kept
in a keyed state, as hashes of their fields, so a batch touches only the
manifests that it brings.  A file that doesn't parse is logged and changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from rulefleet.functions.ids import catalog_id
from rulefleet.session import fresh_dir
from rulefleet.sources.manifests import manifest_files_only, parse_manifest_files
from rulefleet.streaming.keyed_state import start_appending
from rulefleet.streaming.tables import stream_table

FIELDS = ("group", "interval", "alert", "expr", "for", "labels", "annotations")
RULES = "array<struct<alert_id: string, hashes: array<bigint>>>"
CHANGES = ("file_id bigint, path string, doc bigint, manifest_name string, alert_id string, "
           "change string, fields array<string>")
LOG = f"{CHANGES}, error string"
FILES = "path string, modificationTime timestamp, length bigint, content binary"


def _hashed_rules(doc: Column) -> Column:
    """Every rule of a document, in order, as its id and a hash of each of ``FIELDS``."""
    def one(group: Column, rule: Column, position: Column) -> Column:
        in_order = lambda m: F.array_sort(F.map_entries(m))
        values = (group["name"], group["interval"], rule["alert"], rule["expr"], rule["for"],
                  in_order(rule["labels"]), in_order(rule["annotations"]))
        own = F.concat_ws("/", doc["name"], group["name"], (position + 1).cast("string"))
        return F.struct(F.coalesce(catalog_id(rule["labels"]["alert_id"]), own).alias("alert_id"),
                        F.array(*[F.xxhash64(v.isNull(), v) for v in values]).alias("hashes"))

    return F.flatten(F.transform(doc["groups"], lambda g: F.transform(
        g["rules"], lambda r, i: one(g, r, i))))


def compare_versions(old: dict | None, new: dict) -> Iterator[tuple[str, str, list[str]]]:
    """Ids that differ between two versions of a manifest, how, and in which fields."""
    old = old or {}
    for alert_id in sorted(old.keys() | new.keys()):
        if alert_id not in old:
            yield alert_id, "added", []
        elif alert_id not in new:
            yield alert_id, "removed", []
        elif old[alert_id] != new[alert_id]:
            yield alert_id, "changed", [
                f for f, a, b in zip(FIELDS, old[alert_id], new[alert_id]) if a != b]


class VersionProcessor(StatefulProcessor):
    """Keeps the last version of a manifest and compares each new one with it."""

    def init(self, handle) -> None:
        self.state = handle.getValueState("rules", f"rules {RULES}")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        stored = self.state.get()
        last = {r[0]: list(r[1]) for r in stored[0]} if stored else None
        versions = sorted(rows, key=lambda r: (
            r.written is not None, r.written or 0, r.path, r.file_id or 0, r.doc or 0))
        for v in versions:
            place = dict(file_id=v.file_id, path=v.path, doc=v.doc, manifest_name=v.manifest_name)
            if v.error is not None:
                yield Row(**place, alert_id=None, change=None, fields=None, error=v.error)
                continue
            new = {alert_id: list(hashes) for alert_id, hashes in zip(v.ids, v.hashes)}
            for alert_id, change, fields in compare_versions(last, new):
                yield Row(**place, alert_id=alert_id, change=change, fields=fields, error=None)
            last = new
        if last is not None:
            self.state.update((list(last.items()),))

    def close(self) -> None:
        pass


def manifest_changes(files: DataFrame) -> DataFrame:
    """A stream of changed rules and failed files from a stream of manifest files.

    ``files`` has ``file_id``, ``path``, ``text`` and ``written_ts``.  Files of one
    batch apply by time of writing, path and id.  A document replaces the whole
    manifest of its name, and the last rule of an id counts.  A failed file gives
    one row with its ``error``.  A task holds the hashes of all versions of a
    manifest that come in one batch; the source's limit on a batch bounds them.
    """
    parsed = parse_manifest_files(manifest_files_only(
        files.select("file_id", "path", "text", "written_ts")))
    place = ["file_id", "path", F.unix_micros("written_ts").alias("written")]
    # A failed file has no manifest, so it is its own key.
    docs = parsed.select(
        *place, F.when(~F.col("ok"), F.col("error")).alias("error"),
        F.when(~F.col("ok"), F.col("path")).alias("failed"),
        F.posexplode_outer(F.when(F.col("ok"), F.col("docs"))).alias("pos", "d"))
    rows = docs.select(
        "file_id", "path", "written", "error", "failed", (F.col("pos") + 1).cast("bigint").alias("doc"),
        F.col("d.name").alias("manifest_name"), _hashed_rules(F.col("d")).alias("rules"))
    rows = rows.select("*", F.col("rules.alert_id").alias("ids"), "rules.hashes").drop("rules")
    return rows.groupBy("manifest_name", "failed").transformWithState(
        VersionProcessor(), LOG, "Append", "None")


def watch_folder(spark: SparkSession, path: str, **options) -> DataFrame:
    """Manifest files below a folder as a stream.

    A new version must come as a new file.  Spark's file source passes over files
    of no bytes, so these aren't logged as failures.
    """
    found = spark.readStream.format("binaryFile").schema(FILES) \
        .options(recursiveFileLookup=True, pathGlobFilter="*.{yaml,yml}", **options).load(path)
    return found.select(F.xxhash64("path").alias("file_id"), "path",
                        F.decode("content", "UTF-8").alias("text"),
                        F.col("modificationTime").alias("written_ts"))


def start_manifest_change_stream(files: DataFrame, out_dir: str, checkpoint_dir: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Append changed rules and failed files to Parquet files in ``out_dir``, each exactly once."""
    return start_appending(manifest_changes(files), out_dir, checkpoint_dir, available_now)


def read_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The log of changed rules."""
    return spark.read.schema(LOG).parquet(out_dir).filter("error is null").drop("error")


def read_failures(spark: SparkSession, out_dir: str) -> DataFrame:
    """Files that didn't parse, with the reason."""
    return spark.read.schema(LOG).parquet(out_dir).filter("error is not null") \
        .select("file_id", "path", "error")


def stream_manifest_changes(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over the manifest files until caught up; return the log of changed rules."""
    stream = stream_table(spark, root, "manifest_files")
    out = fresh_dir(spark, "manifest-changes")
    start_manifest_change_stream(stream, f"{out}/log", f"{out}/checkpoint").awaitTermination()
    return read_changes(spark, f"{out}/log")
