"""Readers and writers for the fleet's tables, files and dumps."""

from rulefleet.sources.tables import read_table
from rulefleet.sources.manifests import (
    manifest_files_only, parse_manifest_files, flatten_manifest_rules,
    scan_manifest_folder, write_manifest_files, DOCS_SCHEMA,
)
from rulefleet.sources.configmaps import parse_configmap_dumps, configmap_items
from rulefleet.sources.history import normalized_history, dedup_history

__all__ = [
    "read_table", "manifest_files_only", "parse_manifest_files",
    "flatten_manifest_rules", "scan_manifest_folder", "write_manifest_files",
    "DOCS_SCHEMA", "parse_configmap_dumps", "configmap_items",
    
    "normalized_history", "dedup_history",
]
