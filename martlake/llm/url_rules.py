"""Judging URLs by nested host and path rules with one sorted sweep.

Hosts are written backwards, label by label: ``www.example.com`` becomes
``com.example.www.``, so a host and all its subdomains lie next to each other
in sort order, and each rule covers one interval. URLs and rules are sorted
together. Passing a rule replaces the stack of rules that enclose the current
place; a URL finds all rules for its host on the stack of the last rule passed.
The sorted rows are cut into ranges of equal size wherever they fall, within a
host too, and each range takes over the stack with which the one before ended.
Everything runs as native column expressions, and neither side is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.common import stored

# Which commercial, English, Spanish and French pages of two domains may be used.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]
DEFAULT_VERDICT = "allow"

URL_VERDICTS_SQL = r"""
WITH rules(host, path, verdict) AS (VALUES
  ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
parts AS (
  SELECT page_id, translate(regexp_extract(url, '^(?s:.*?)://([^/?#]*)', 1),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(url, '^(?s:.*?)://[^/?#]*([^?#]*)', 1) AS path
  FROM pages)
SELECT page_id, coalesce(p.host, '') AS host, coalesce(p.path, '') AS path,
       arg_max(r.host || r.path, (length(r.host), length(r.path))) AS rule,
       coalesce(arg_max(r.verdict, (length(r.host), length(r.path))), 'allow') AS verdict
FROM parts p LEFT JOIN rules r
  ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
GROUP BY ALL
"""

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, with A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What stands between the host and the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def backwards(host: Column) -> Column:
    """The labels of a host from the last to the first, each followed by a dot."""
    return F.concat(F.concat_ws(".", F.reverse(F.split(host, r"\."))), F.lit("."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Per host with a rule, as ``key``: ``stack``, its rules and those of all hosts that it belongs to."""
    rule = F.struct(F.char_length("host").alias("host_length"), F.char_length("path").alias("path_length"),
                    F.concat("host", "path").alias("rule"), "verdict", backwards(F.col("host")).alias("key"), "path")
    own = (rules.dropna(subset=["host", "path", "verdict"]).select(rule.alias("rule"))
           .groupBy(F.col("rule.key").alias("key")).agg(F.collect_set("rule").alias("own")))
    # The labels of a host are few, so each host looks up all hosts that it belongs to.
    labels = F.split(F.col("key"), r"\.")
    above = own.select("key", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels) - 1),
        lambda n: F.concat(F.concat_ws(".", F.slice(labels, 1, n)), F.lit(".")))).alias("holder"))
    return (above.join(own.select(F.col("key").alias("holder"), "own"), "holder")
            .groupBy("key").agg(F.flatten(F.collect_list("own")).alias("stack")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """The verdict on every row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the URL's path starts with the rule's. The rule with the
    longest host wins, then the one with the longest path. Where none fits,
    ``rule`` is null and the verdict is ``default``. Null URLs and those
    without ``://`` have an empty host and path. Rules with a null are left
    out; of two verdicts on the same host and path the later in the alphabet
    counts. Repeated rows give repeated results; other columns are ignored.
    """
    stacks = rule_stacks(rules)
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    both = (urls.withColumn("key", backwards(F.col("host"))).withColumn("is_url", F.lit(True))
            .unionByName(stacks.withColumn("is_url", F.lit(False)), allowMissingColumns=True))
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Sorted by page as well, so that a host with very many pages spreads over several ranges.
    ranges = stored(both.repartitionByRange(parts, "key", "is_url", "page_id", "path")
                    .withColumn("part", F.spark_partition_id()))
    # One row per range: the stack that was current when the range before it ended.
    ends = (ranges.groupBy("part").agg(F.max_by("stack", F.when(~F.col("is_url"), F.col("key"))).alias("last"))
            .withColumn("carried", F.last("last", ignorenulls=True).over(
                Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))).select("part", "carried"))
    sweep = Window.partitionBy("part").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    passed = ranges.withColumn("passed", F.last("stack", ignorenulls=True).over(sweep)).filter("is_url")
    fitting = F.filter(F.coalesce("passed", "carried"), lambda r: F.col("key").startswith(r["key"])
                       & F.col("path").startswith(r["path"]))
    return (passed.join(ends, "part").withColumn("best", F.array_max(fitting))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def standard_rules(spark: SparkSession) -> DataFrame:
    """``RULES`` as a table."""
    return spark.createDataFrame(RULES, "host string, path string, verdict string")
