"""Rule manifest files: find, parse, validate, flatten and write.

Spark has no YAML format, so parsing runs in a Python UDF on executors: each
file's text is loaded with PyYAML's C loader and turned into canonical JSON,
which the JVM then decodes with a fixed schema.  The UDF gets few files at a
time, as the texts and documents of a whole Arrow batch may fill a worker's memory.  Validation of the
document shape happens in the same pass; everything after it (flattening,
duration checks, catalogs) is built-in Spark expressions.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulefleet.functions.durations import duration_seconds, is_duration
from rulefleet.session import ship_package

RULE_STRUCT = ("struct<alert:string, expr:string, for:string, "
               "labels:map<string,string>, annotations:map<string,string>>")
GROUP_STRUCT = f"struct<name:string, interval:string, rules:array<{RULE_STRUCT}>>"
DOC_STRUCT = (f"struct<api_version:string, kind:string, name:string, "
              f"labels:map<string,string>, groups:array<{GROUP_STRUCT}>>")
DOCS_SCHEMA = f"array<{DOC_STRUCT}>"

_PARSED = "n_docs long, ok boolean, error string, docs_json string"
# Rows that are written before they are handed on, so that few texts are held at a time.
_WRITTEN_TOGETHER = 100


def manifest_files_only(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Keep files whose path ends in ``.yaml`` or ``.yml``."""
    p = F.col(path_col)
    return files.filter(p.endswith(".yaml") | p.endswith(".yml"))


def _text_map(value) -> dict | None:
    if value is None:
        return None
    if not isinstance(value, dict):
        raise ValueError("labels or annotations are not a mapping")
    return {str(k): (None if v is None else _scalar_text(v)) for k, v in value.items()}


def _scalar_text(v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _opt_text(v) -> str | None:
    return None if v is None else _scalar_text(v)


def _check_document(doc) -> tuple[dict | None, str | None]:
    """Canonical form of one document, or the reason it is not a valid VMRule."""
    if not isinstance(doc, dict):
        return None, "document is not a mapping"
    if doc.get("kind") != "VMRule":
        return None, f"kind is {doc.get('kind')!r}, not VMRule"
    meta = doc.get("metadata")
    name = meta.get("name") if isinstance(meta, dict) else None
    if not isinstance(name, str) or not name:
        return None, "metadata.name is missing"
    spec = doc.get("spec")
    groups = spec.get("groups") if isinstance(spec, dict) else None
    if not isinstance(groups, list):
        return None, "spec.groups is not a list"
    out_groups = []
    for g in groups:
        if not isinstance(g, dict):
            return None, "a group is not a mapping"
        rules = g.get("rules") or []
        if not isinstance(rules, list):
            return None, "group rules are not a list"
        out_rules = []
        for r in rules:
            if not isinstance(r, dict):
                return None, "a rule is not a mapping"
            out_rules.append({
                "alert": _opt_text(r.get("alert")),
                "expr": _opt_text(r.get("expr")),
                "for": _opt_text(r.get("for")),
                "labels": _text_map(r.get("labels")),
                "annotations": _text_map(r.get("annotations")),
            })
        out_groups.append({"name": _opt_text(g.get("name")),
                           "interval": _opt_text(g.get("interval")),
                           "rules": out_rules})
    return {"api_version": _opt_text(doc.get("apiVersion")), "kind": "VMRule",
            "name": name, "labels": _text_map(meta.get("labels")),
            "groups": out_groups}, None


def _parse_text(text: str | None) -> tuple[int, bool, str | None, str | None]:
    import yaml
    loader = getattr(yaml, "CSafeLoader", yaml.SafeLoader)
    if text is None:
        return 0, False, "file has no text", None
    try:
        docs = [d for d in yaml.load_all(text, Loader=loader)]
    except yaml.YAMLError as exc:
        first = str(exc).splitlines()[0] if str(exc) else type(exc).__name__
        return 0, False, f"YAML parse error: {first}", None
    except Exception as exc:  # malformed input of any other kind stays per-file
        return 0, False, f"unreadable: {type(exc).__name__}", None
    if not docs:
        return 0, False, "no YAML document", None
    canon = []
    for i, d in enumerate(docs, start=1):
        try:
            c, err = _check_document(d)
        except ValueError as exc:
            c, err = None, str(exc)
        if err:
            return len(docs), False, f"document {i}: {err}", None
        canon.append(c)
    return len(docs), True, None, json.dumps(canon, ensure_ascii=False)


def _parse_rule_documents(text: str | None) -> str:
    """Canonical VMRule documents of a text, others and what doesn't parse left out."""
    import yaml
    try:
        docs = list(yaml.load_all(text or "", Loader=getattr(yaml, "CSafeLoader", yaml.SafeLoader)))
    except Exception:  # malformed input of any kind has no documents
        return "[]"
    found = []
    for doc in docs:
        if isinstance(doc, dict) and doc.get("kind") == "VMRule":
            try:
                found.append(_check_document(doc | {"metadata": {"name": "-"}})[0])
            except ValueError:
                continue
    return json.dumps([d for d in found if d], ensure_ascii=False)


def _once_per_row(parse: Callable, returns: str) -> Callable[[str], Column]:
    """A UDF of which filters on its result make no second call."""
    return F.udf(parse, returns, useArrow=False).asNondeterministic()


def with_rule_documents(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Put ``docs``, the VMRule documents of a text, in the place of the text.

    Unlike ``parse_manifest_files`` this takes what a running evaluator takes:
    other documents beside the rules, and rules without a manifest name.
    """
    ship_package(texts.sparkSession)
    texts = texts.repartition(texts.sparkSession.sparkContext.defaultParallelism)
    parsed = texts.withColumn("docs_json", _once_per_row(_parse_rule_documents, "string")(text_col))
    return parsed.withColumn("docs", F.from_json("docs_json", DOCS_SCHEMA)).drop("docs_json", text_col)


def parse_manifest_files(files: DataFrame, text_col: str = "text") -> DataFrame:
    """Parse every file's YAML text; one row per file.

    Adds ``n_docs``, ``ok`` (every document is a VMRule with a name and a list
    of groups, and there is at least one), ``error`` (why not) and ``docs``,
    the canonical documents as ``array<struct>``.  A bad file never fails the
    job: it becomes a row with ``ok`` false and its error text.
    """
    spark = files.sparkSession
    ship_package(spark)
    # Parsing is CPU-bound Python; a table stored as few large files would
    # otherwise be parsed by a few tasks only.
    files = files.repartition(spark.sparkContext.defaultParallelism)
    parsed = files.withColumn("_parsed", _once_per_row(_parse_text, _PARSED)(text_col))
    return parsed.select(*files.columns, "_parsed.n_docs", "_parsed.ok", "_parsed.error",
                         F.from_json("_parsed.docs_json", DOCS_SCHEMA).alias("docs"))


def _bad_duration_in(docs: Column) -> Column:
    """True if any group interval or rule hold is present but not a duration."""
    return F.exists(docs, lambda d: F.exists(d["groups"], lambda g: (
        (g["interval"].isNotNull() & ~is_duration(g["interval"]))
        | F.exists(g["rules"], lambda r: r["for"].isNotNull() & ~is_duration(r["for"])))))


def with_import_validity(parsed: DataFrame) -> DataFrame:
    """Add ``import_ok``/``import_error``: also require durations to parse."""
    bad = F.coalesce(_bad_duration_in(F.col("docs")), F.lit(False))
    return (parsed
            .withColumn("import_ok", F.col("ok") & ~bad)
            .withColumn("import_error", F.when(F.col("ok") & bad,
                                               F.lit("a for or interval is not a duration"))
                        .otherwise(F.col("error"))))


def flatten_manifest_rules(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per rule of every document, with 1-based group and rule positions.

    ``interval_s`` and ``for_s`` parse ``<n>s``/``<n>m``; a missing interval is
    30 and a missing hold 0.  ``alert_id`` is the rule's ``alert_id`` label, or
    ``<manifest>/<group>/<rule_index>`` when the label is missing.
    """
    keep = keep or ["path"]
    docs = parsed.select(*keep, F.posexplode("docs").alias("doc_pos", "doc"))
    groups = docs.select(*keep, "doc_pos", F.col("doc.name").alias("manifest_name"),
                         F.posexplode("doc.groups").alias("gpos", "g"))
    rules = groups.select(*keep, "doc_pos", "manifest_name",
                          (F.col("gpos") + 1).cast("bigint").alias("group_index"),
                          F.col("g.name").alias("group_name"),
                          F.col("g.interval").alias("interval_text"),
                          F.posexplode("g.rules").alias("rpos", "r"))
    rule_index = (F.col("rpos") + 1).cast("bigint")
    return rules.select(
        *keep, "doc_pos", "manifest_name", "group_index", "group_name",
        F.when(F.col("interval_text").isNull(), F.lit(30).cast("bigint"))
         .otherwise(duration_seconds("interval_text", default=30, trim=False)).alias("interval_s"),
        rule_index.alias("rule_index"),
        F.col("r.alert").alias("alert"),
        F.coalesce(F.col("r.labels").getItem("alert_id"),
                   F.concat_ws("/", "manifest_name", "group_name", rule_index.cast("string"))
                   ).alias("alert_id"),
        F.col("r.expr").alias("expr"),
        F.col("r.for").alias("for_text"),
        duration_seconds(F.col("r.for"), default=0, trim=False).alias("for_s"),
        F.col("r.labels").alias("labels"),
        F.col("r.annotations").alias("annotations"),
        F.col("interval_text"),
    )


def scan_manifest_folder(spark: SparkSession, path: str) -> DataFrame:
    """List ``*.yaml``/``*.yml`` files below a folder, recursively, with their text.

    Finding no file is an error, as a rollout of nothing is a mistake.
    """
    raw = (spark.read.format("binaryFile")
           .option("recursiveFileLookup", "true")
           .option("pathGlobFilter", "*.{yaml,yml}")
           .load(path))
    files = raw.select(F.col("path"), F.decode(F.col("content"), "UTF-8").alias("text"),
                       F.col("modificationTime").alias("written_ts"))
    if files.isEmpty():
        raise FileNotFoundError(f"no YAML manifest found under {path}")
    return files


def qualified_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the store it lies in, as Spark's own readers resolve it.

    A path without a scheme belongs to the session's default file system, which
    on a cluster is usually a shared one and not the local disk.
    """
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.makeQualified(p).toString()


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """A file system for the URI's scheme and the path in it; an unknown scheme is an error."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _render(doc: dict) -> str:
    import yaml
    dumper = getattr(yaml, "CSafeDumper", yaml.SafeDumper)
    return yaml.dump(doc, Dumper=dumper, sort_keys=False, default_flow_style=False,
                     allow_unicode=True, width=1 << 30)


def write_manifest_files(manifests: DataFrame, out_dir: str, name_col: str = "file_name",
                         doc_col: str = "doc_json", with_text: bool = False,
                         keep: Sequence[str] = ()) -> DataFrame:
    """Write one block-style YAML file per row, on the executors.

    ``doc_col`` holds the manifest as JSON (keys in the order they should be
    written).  Each file is written to a unique temporary name in the target
    folder and renamed over the final name, so a file is either whole or
    absent, and a rerun overwrites files of the same name.  ``out_dir`` may lie
    in any store that PyArrow can write to (local or mounted folders, HDFS, S3,
    Google Cloud Storage); other schemes are an error before anything is
    written.  Returns one row per file with its path, byte size and, on demand,
    its text, after the columns named in ``keep``; the write happens when it is
    evaluated.
    """
    ship_package(manifests.sparkSession)
    root = qualified_uri(manifests.sparkSession, out_dir)
    open_store(root)
    out_schema = T.StructType([manifests.schema[c] for c in keep]
                              + [T.StructField(name_col, T.StringType()),
                               T.StructField("written_path", T.StringType()),
                               T.StructField("bytes", T.LongType())]
                              + [T.StructField("text", T.StringType())] * with_text)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = open_store(root)
        slices = (pdf.iloc[i:i + _WRITTEN_TOGETHER] for pdf in batches
                  for i in range(0, len(pdf), _WRITTEN_TOGETHER))
        for pdf in slices:
            rows = []
            for name, doc_json, *kept in pdf[[name_col, doc_col, *keep]].itertuples(index=False, name=None):
                text = _render(json.loads(doc_json))
                final = f"{folder}/{name}"
                store.create_dir(final.rpartition("/")[0])
                tmp = f"{final}.{uuid.uuid4().hex}.tmp"
                with store.open_output_stream(tmp) as out:
                    out.write(text.encode("utf-8"))
                store.move(tmp, final)
                rows.append((*kept, name, f"{root}/{name}", len(text.encode("utf-8")), text))
            yield pd.DataFrame([r[:len(out_schema)] for r in rows], columns=out_schema.names)

    return manifests.select(name_col, doc_col, *keep).mapInPandas(write, out_schema)
