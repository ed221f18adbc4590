"""Jobs over ConfigMap dumps: shard sizes, fill, changes and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulefleet.functions.sizes import map_value_bytes, map_value_chars, readable_size
from rulefleet.sources.configmaps import configmap_items, parse_configmap_dumps, shard_items
from rulefleet.sources.tables import read_table

NEEDLE = "rulefiles"
SHARD_LIMIT = 1_048_576

# Parsed dump items in DuckDB: parsable bodies only, one row per element of items.
ITEMS_CTE = """
items AS (
  SELECT dump_id, namespace, fetched_ts, it.metadata.name AS name,
         it.metadata.namespace AS item_namespace, it.data AS data
  FROM (SELECT dump_id, namespace, fetched_ts,
               unnest(from_json(body, '{"items":[{"metadata":{"name":"VARCHAR","namespace":"VARCHAR"},"data":"MAP(VARCHAR, VARCHAR)"}]}').items) AS it
        FROM configmap_dumps WHERE json_valid(body)))"""

CHARS_SQL = "coalesce(list_sum(list_transform(map_values(data), lambda v: length(v))), 0)"
BYTES_SQL = "coalesce(list_sum(list_transform(map_values(data), lambda v: strlen(v))), 0)"
SHOWN_SQL = """CASE WHEN {s} >= 1048576 THEN printf('%.2f MB', round_even({s} / 1048576.0, 2))
  WHEN {s} >= 1024 THEN printf('%.2f KB', round_even({s} / 1024.0, 2))
  ELSE CAST({s} AS VARCHAR) || ' bytes' END"""


def _dumps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "configmap_dumps")


def ingest_items(dumps: DataFrame) -> DataFrame:
    """One row per dump and ConfigMap, with its data map and entry count."""
    it = configmap_items(dumps)
    return it.select("dump_id", "namespace", "fetched_ts", "name", "item_namespace", "data",
                     F.when(F.col("data").isNull(), F.lit(0))
                     .otherwise(F.size("data")).cast("bigint").alias("n_entries"),
                     F.coalesce(F.col("name").contains(NEEDLE), F.lit(False))
                     .alias("is_rule_shard"))


def ingest_configmap_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Flatten ConfigMap list dumps into one row per ConfigMap."""
    return ingest_items(_dumps(spark, root))


def ingest_configmap_dumps_job(dumps: DataFrame, out_dir: str) -> DataFrame:
    """Write ConfigMap rows and a quarantine of unparsable dumps (id and reason)."""
    parsed = parse_configmap_dumps(dumps).checkpoint(eager=True)
    parsed.filter("bad").select("dump_id", "reason").write.mode("overwrite") \
        .parquet(f"{out_dir}/quarantine")
    rows = ingest_items(parsed.select(*dumps.columns))
    rows.write.mode("overwrite").parquet(f"{out_dir}/configmaps")
    return rows


INGEST_CONFIGMAP_DUMPS_SQL = f"""WITH {ITEMS_CTE}
SELECT dump_id, namespace, fetched_ts, name, item_namespace, data,
       coalesce(cardinality(data), 0)::BIGINT AS n_entries,
       coalesce(contains(name, 'rulefiles'), false) AS is_rule_shard FROM items"""


def rule_shards(dumps: DataFrame, needle: str = NEEDLE) -> DataFrame:
    """Items of parsable dumps whose name contains ``needle`` (case-sensitive)."""
    return configmap_items(dumps).filter(F.col("name").contains(needle))


def filter_rulefiles(spark: SparkSession, root: str, needle: str = NEEDLE) -> DataFrame:
    """ConfigMaps whose name contains the needle, as the shard report selects them."""
    return rule_shards(_dumps(spark, root), needle).select("dump_id", "namespace", "name")


FILTER_RULEFILES_SQL = f"""WITH {ITEMS_CTE}
SELECT dump_id, namespace, name FROM items WHERE contains(name, 'rulefiles')"""


def payload_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Each ConfigMap's payload in characters and UTF-8 bytes (values only)."""
    it = configmap_items(_dumps(spark, root))
    return it.select("dump_id", "name", map_value_chars("data").alias("chars"),
                     map_value_bytes("data").alias("bytes"))


PAYLOAD_SIZES_SQL = f"""WITH {ITEMS_CTE}
SELECT dump_id, name, {CHARS_SQL}::BIGINT AS chars, {BYTES_SQL}::BIGINT AS bytes FROM items"""


def size_report(shards: DataFrame, by: list[str]) -> DataFrame:
    """Readable size and rank (size descending, then name) of each shard."""
    w = Window.partitionBy(*by).orderBy(F.desc("size"), "name")
    return (shards.withColumn("shown", readable_size("size"))
            .withColumn("rank", F.row_number().over(w).cast("bigint")))


def shard_size_report(spark: SparkSession, root: str) -> DataFrame:
    """Size of every rule shard in every dump, readable and largest first."""
    s = rule_shards(_dumps(spark, root)).select(
        "dump_id", "namespace", "name", map_value_chars("data").alias("size"))
    return size_report(s, ["dump_id"]).select("dump_id", "namespace", "name", "size",
                                               "shown", "rank")


def count_unparsable_dumps(dumps: DataFrame) -> int:
    """Number of dumps whose body is not valid JSON (reported next to the size report)."""
    return parse_configmap_dumps(dumps).filter("bad").count()


SHARD_SIZE_REPORT_SQL = f"""WITH {ITEMS_CTE},
s AS (SELECT dump_id, namespace, name, {CHARS_SQL}::BIGINT AS size FROM items
      WHERE contains(name, 'rulefiles'))
SELECT dump_id, namespace, name, size, {SHOWN_SQL.format(s='size')} AS shown,
       row_number() OVER (PARTITION BY dump_id ORDER BY size DESC, name)::BIGINT AS rank FROM s"""


def dumped_shards(dumps: DataFrame) -> DataFrame:
    """One row per parsable dump, with the ``name``, ``chars`` and ``bytes`` of each rule shard.

    Bodies are parsed here once and left behind, so what follows moves names and
    sizes only.
    """
    slim = F.transform(shard_items(F.col("parsed.items"), NEEDLE), lambda i: F.struct(
        i["metadata"]["name"].alias("name"), map_value_chars(i["data"]).alias("chars"),
        map_value_bytes(i["data"]).alias("bytes")))
    return parse_configmap_dumps(dumps).filter(~F.col("bad")).select(
        "dump_id", "namespace", "fetched_ts", slim.alias("shards"))


def latest_parsable_dumps(dumps: DataFrame) -> DataFrame:
    """Per namespace, the parsable dump with the latest fetch (ties: larger id) and its shards."""
    return dumped_shards(dumps).groupBy("namespace").agg(F.max_by(
        F.struct("dump_id", "shards"), F.struct("fetched_ts", "dump_id")).alias("d")).select("namespace", "d.*")


def shard_fill_top(spark: SparkSession, root: str, limit: int = SHARD_LIMIT,
                   k: int = 5) -> DataFrame:
    """In each namespace's latest dump, the k fullest rule shards against the limit."""
    s = latest_parsable_dumps(_dumps(spark, root)).select("namespace", F.inline("shards"))
    w = Window.partitionBy("namespace").orderBy(F.desc("bytes"), "name")
    ranked = s.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= k)
    return ranked.select("namespace", "rank", "name", "bytes",
                         (F.col("bytes") / F.lit(float(limit))).alias("fill"),
                         (F.col("bytes") > limit).alias("over"))


SHARD_FILL_TOP_SQL = f"""WITH {ITEMS_CTE},
latest AS (SELECT namespace, arg_max(dump_id, (fetched_ts, dump_id)) AS dump_id
           FROM configmap_dumps WHERE json_valid(body) GROUP BY namespace),
s AS (SELECT i.namespace, name, {BYTES_SQL}::BIGINT AS bytes FROM items i
      JOIN latest USING (dump_id) WHERE contains(name, 'rulefiles')),
r AS (SELECT *, row_number() OVER (PARTITION BY namespace ORDER BY bytes DESC, name)::BIGINT AS rank
      FROM s)
SELECT namespace, rank, name, bytes, bytes / 1048576.0 AS fill, bytes > 1048576 AS over
FROM r WHERE rank <= 5"""


def diff_shards(spark: SparkSession, root: str) -> DataFrame:
    """Rule shards added or removed between consecutive dumps of a namespace."""
    pairs = per_dump_shards(_dumps(spark, root)).withColumn("prev_names", F.lag("names").over(
        Window.partitionBy("namespace").orderBy("fetched_ts", "dump_id"))) \
        .filter(F.col("prev_dump_id").isNotNull())
    changed = lambda names, without, change: F.transform(
        F.array_except(names, without), lambda n: F.struct(n.alias("name"), F.lit(change).alias("change")))
    return pairs.select("namespace", "dump_id", "prev_dump_id", F.inline(F.concat(
        changed("names", "prev_names", "added"), changed("prev_names", "names", "removed"))))


DIFF_SHARDS_SQL = f"""WITH {ITEMS_CTE},
d AS (SELECT dump_id, namespace,
        lag(dump_id) OVER (PARTITION BY namespace ORDER BY fetched_ts, dump_id) AS prev_dump_id
      FROM configmap_dumps WHERE json_valid(body)),
p AS (SELECT * FROM d WHERE prev_dump_id IS NOT NULL),
n AS (SELECT DISTINCT dump_id, name FROM items WHERE contains(name, 'rulefiles')),
cur AS (SELECT p.namespace, p.dump_id, p.prev_dump_id, n.name FROM p JOIN n ON n.dump_id = p.dump_id),
prv AS (SELECT p.namespace, p.dump_id, p.prev_dump_id, n.name FROM p JOIN n ON n.dump_id = p.prev_dump_id)
SELECT namespace, dump_id, prev_dump_id, name, 'added' AS change FROM cur
  WHERE NOT EXISTS (SELECT 1 FROM prv WHERE prv.dump_id = cur.dump_id AND prv.name = cur.name)
UNION ALL
SELECT namespace, dump_id, prev_dump_id, name, 'removed' FROM prv
  WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.dump_id = prv.dump_id AND cur.name = prv.name)"""


def per_dump_shards(dumps: DataFrame) -> DataFrame:
    """Per parsable dump: shard names, count, characters and bytes (0 without shards), and the dump before."""
    total = lambda field: F.aggregate(f"shards.{field}", F.lit(0).cast("bigint"), lambda a, n: a + n)
    w = Window.partitionBy("namespace").orderBy("fetched_ts", "dump_id")
    return dumped_shards(dumps).select(
        "dump_id", "namespace", "fetched_ts", F.array_sort(F.array_distinct("shards.name")).alias("names"),
        total("chars").alias("total_chars"), total("bytes").alias("total_bytes")) \
        .withColumn("shard_count", F.size("names").cast("bigint")) \
        .withColumn("prev_dump_id", F.lag("dump_id").over(w))


def shard_restarts_from_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Shard count and size per dump, labelled start, restart or reload."""
    d = per_dump_shards(_dumps(spark, root))
    w = Window.partitionBy("namespace").orderBy("fetched_ts", "dump_id")
    prev_count = F.lag("shard_count").over(w)
    prev_names = F.lag("names").over(w)
    action = (F.when(prev_count.isNull(), "start")
              .when((prev_count != F.col("shard_count")) | (prev_names != F.col("names")), "restart")
              .otherwise("reload"))
    return d.select("namespace", "dump_id", "fetched_ts", "shard_count", "total_chars",
                    action.alias("action"))


SHARD_RESTARTS_FROM_DUMPS_SQL = f"""WITH {ITEMS_CTE},
d AS (SELECT dump_id, namespace, fetched_ts FROM configmap_dumps WHERE json_valid(body)),
s AS (SELECT dump_id, list_sort(list(DISTINCT name)) AS names, sum({CHARS_SQL}) AS chars
      FROM items WHERE contains(name, 'rulefiles') GROUP BY dump_id),
j AS (SELECT d.*, coalesce(s.names, []::VARCHAR[]) AS names, coalesce(s.chars, 0) AS chars
      FROM d LEFT JOIN s USING (dump_id)),
l AS (SELECT *, len(names) AS cnt,
        lag(len(names)) OVER (PARTITION BY namespace ORDER BY fetched_ts, dump_id) AS pc,
        lag(names) OVER (PARTITION BY namespace ORDER BY fetched_ts, dump_id) AS pn,
        row_number() OVER (PARTITION BY namespace ORDER BY fetched_ts, dump_id) AS pos FROM j)
SELECT namespace, dump_id, fetched_ts, cnt::BIGINT AS shard_count, chars::BIGINT AS total_chars,
       CASE WHEN pos = 1 THEN 'start' WHEN pc <> cnt OR pn <> names THEN 'restart'
            ELSE 'reload' END AS action FROM l"""


def shard_growth_forecast(spark: SparkSession, root: str, limit: int = SHARD_LIMIT) -> DataFrame:
    """Least-squares growth of each namespace's shard bytes and when it needs a new shard."""
    d = per_dump_shards(_dumps(spark, root)).withColumn(
        "t", F.unix_micros("fetched_ts") / F.lit(1e6))
    g = d.groupBy("namespace").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_dumps"),
        F.regr_slope(F.col("total_bytes").cast("double"), "t").alias("slope_bytes_per_s"),
        F.regr_intercept(F.col("total_bytes").cast("double"), "t").alias("intercept"),
        F.max_by("total_bytes", F.struct("fetched_ts", "dump_id")).alias("latest_bytes"))
    g = g.filter(F.col("n_dumps") >= 3)
    next_limit = ((F.floor(F.col("latest_bytes") / limit) + 1) * limit).cast("bigint")
    eta = F.when(F.col("slope_bytes_per_s") > 0, F.timestamp_micros(
        ((next_limit - F.col("intercept")) / F.col("slope_bytes_per_s") * F.lit(1e6)).cast("bigint")))
    return g.select("namespace", "n_dumps", "slope_bytes_per_s", "intercept",
                    next_limit.alias("next_limit"), eta.alias("eta_ts"))


SHARD_GROWTH_FORECAST_SQL = f"""WITH {ITEMS_CTE},
d AS (SELECT dump_id, namespace, fetched_ts FROM configmap_dumps WHERE json_valid(body)),
s AS (SELECT dump_id, sum({BYTES_SQL}) AS bytes FROM items WHERE contains(name, 'rulefiles')
      GROUP BY dump_id),
j AS (SELECT d.*, coalesce(s.bytes, 0)::DOUBLE AS y, epoch_us(fetched_ts) / 1e6 AS t
      FROM d LEFT JOIN s USING (dump_id)),
g AS (SELECT namespace, count(*) AS n_dumps, regr_slope(y, t) AS b, regr_intercept(y, t) AS a,
             arg_max(y, (fetched_ts, dump_id)) AS latest FROM j GROUP BY namespace HAVING count(*) >= 3)
SELECT namespace, n_dumps::BIGINT AS n_dumps, b AS slope_bytes_per_s, a AS intercept,
       ((floor(latest / 1048576) + 1) * 1048576)::BIGINT AS next_limit,
       CASE WHEN b > 0 THEN make_timestamptz(CAST((((floor(latest / 1048576) + 1) * 1048576) - a) / b * 1e6 AS BIGINT)) END AS eta_ts
FROM g"""
