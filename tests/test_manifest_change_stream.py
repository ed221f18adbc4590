"""The log of changed rules against a plain walk over the files; folders, failures and restarts."""

import os
import tempfile

import pytest
import yaml

from rulefleet.streaming.manifest_change_stream import (
    FIELDS, read_changes, read_failures, start_manifest_change_stream, stream_manifest_changes, watch_folder,
)


def _rules(doc):
    """The rules of a parsed document by id, with the values of all fields."""
    found, name = {}, doc["metadata"]["name"]
    for g in doc["spec"]["groups"]:
        for n, r in enumerate(g.get("rules") or [], 1):
            labels = r.get("labels") or {}
            key = str(labels["alert_id"]).strip() if "alert_id" in labels else f"{name}/{g['name']}/{n}"
            found[key] = [g["name"], g.get("interval"), *[r.get(f) for f in FIELDS[2:]]]
    return found


def _walk(files):
    """Rows of the log for (file_id, path, text) in order of arrival."""
    catalog = {}
    for file_id, path, text in files:
        try:
            docs = list(yaml.load_all(text or "", Loader=yaml.CSafeLoader))
            ok = docs and all(d["kind"] == "VMRule" and d["metadata"]["name"]
                              and isinstance(d["spec"]["groups"], list) for d in docs)
        except (yaml.YAMLError, KeyError, TypeError):
            ok = False
        for n, doc in enumerate(docs if ok else [], 1):
            name, new = doc["metadata"]["name"], _rules(doc)
            old = catalog.get(name, {})
            for key in old.keys() | new.keys():
                a, b = old.get(key), new.get(key)
                if a != b:
                    change = "added" if a is None else "removed" if b is None else "changed"
                    fields = [f for f, x, y in zip(FIELDS, a or (), b or ()) if x != y]
                    yield file_id, path, n, name, key, change, tuple(fields)
            catalog[name] = new


def _log(df):
    return sorted((*r[:6], tuple(r.fields)) for r in df.collect())


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_matches_a_plain_walk(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    rows = spark.read.parquet(f"{root}/manifest_files.parquet").collect()
    files = sorted((r for r in rows if (r.path or "").endswith((".yaml", ".yml"))),
                   key=lambda r: (r.written_ts is not None, r.written_ts, r.path, r.file_id))
    want = sorted(_walk((r.file_id, r.path, r.text) for r in files))
    assert {w[5] for w in want} >= {"added", "changed"}
    assert _log(stream_manifest_changes(spark, root)) == want


def _manifest(name, **holds):
    rules = [{"alert": a, "expr": "up == 0", "for": f, "labels": {"alert_id": f" {a} "}} for a, f in holds.items()]
    return yaml.safe_dump({"kind": "VMRule", "metadata": {"name": name},
                           "spec": {"groups": [{"name": "g", "rules": rules}]}})


def test_watches_a_folder_over_restarts(spark):
    inbox, out = (tempfile.mkdtemp(prefix="rulefleet-manifests-") for _ in range(2))

    def run(**files):
        for name, text in files.items():
            with open(f"{inbox}/{name}.yaml", "w") as f:
                f.write(text)
        start_manifest_change_stream(watch_folder(spark, inbox), f"{out}/log", f"{out}/checkpoint") \
            .awaitTermination()
        return sorted((r.path.rpartition("/")[2], r.doc, r.alert_id, r.change, r.fields)
                      for r in read_changes(spark, f"{out}/log").collect())

    first = [("a.yaml", 1, "x", "added", []), ("a.yaml", 1, "y", "added", [])]
    assert run(a=_manifest("m", x="1m", y="1m"), broken="kind: [") == first
    assert run() == first
    two = _manifest("m", x="2m", z="1m") + "---\n" + _manifest("other", x="1m")
    assert run(b=two, blank="\n") == first + [
        ("b.yaml", 1, "x", "changed", ["for"]), ("b.yaml", 1, "y", "removed", []),
        ("b.yaml", 1, "z", "added", []), ("b.yaml", 2, "x", "added", [])]
    failed = read_failures(spark, f"{out}/log").collect()
    assert sorted(r.path.rpartition("/")[2] for r in failed) == ["blank.yaml", "broken.yaml"]
