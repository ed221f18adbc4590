"""rulefleet: Spark jobs for large fleets of alerting rules.

The library turns rule manifests, rule change logs, raw metric samples, saved
alert series, ConfigMap dumps and deploy annotations into tables: it builds
and audits rule catalogs, plans paced rollouts, packs rules into size-bounded
shards, and evaluates pending and firing alert state in batch or as a stream.

Subpackages:

* ``functions``  -- column expressions (id normalization, durations, natural
  sort keys, readable sizes, deterministic draws).
* ``sources``    -- readers and writers: manifest files, ConfigMap dumps,
  deploy notes, samples, saved series, annotations.
* ``operators``  -- DataFrame-in, DataFrame-out building blocks.
* ``plans``      -- complete jobs over a folder of tables, one per report.
* ``streaming``  -- Structured Streaming forms of the continuous jobs.
"""

__version__ = "0.1.0"
