"""Allow and block rules for URLs, matched by a sort-merge range join.

A host is written with its labels reversed (``www.example.com`` as ``com.example.www.``), so
that a rule for a host and all its subdomains is one interval of keys. Hosts and the ends of
the intervals are sorted together and swept once; the sweep keeps a stack of the rules that
are open, one column for each depth of nesting. Of the open rules whose path begins the
URL's path, the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.splitters import range_of, sampled_splitters

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
SLICES = 64

#: (host, path, verdict): the crawl keeps .com sites, without the English pages of example.com
#: except those of its www host, and drops the Spanish and French sections of .net sites.
CRAWL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
               ("net", "/es/", "block"), ("net", "/fr/", "block")]


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def open_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``(key, open)`` for each row of ``hosts(key)``: all rules whose host covers the key.

    The sweep runs in slices of the key space, chosen by sampling the hosts; a rule is handed
    to every slice that its interval touches.
    """
    by_host = (rules.where("host <> '' and path is not null and verdict is not null")
                    .withColumn("host", F.translate("host", UPPER, LOWER))
                    .groupBy("host").agg(F.collect_set(F.struct("path", "verdict")).alias("paths"))
                    .select(host_key(F.col("host")).alias("key"),
                            F.transform("paths", lambda p: F.struct(F.length(F.concat("host", p.path)).alias("length"),
                                                                    F.concat("host", p.path).alias("rule"),
                                                                    p.path.alias("path"), p.verdict.alias("verdict"))).alias("rules")))
    levels = by_host.agg(F.coalesce(F.max(F.size(F.split("key", r"\."))) - 1, F.lit(0))).first()[0]
    bounds = sampled_splitters(hosts, "key", F.lit(1.0 / max(hosts.count(), 1)), SLICES)
    end = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))  # the first key after all that start with the rule's
    spans = (by_host.withColumn("end", end)
                    .withColumn("slice", F.explode(F.sequence(range_of(F.col("key"), bounds), range_of(F.col("end"), bounds)))))
    none = F.lit(None).cast(by_host.schema["rules"].dataType)
    events = (spans.select("slice", "key", F.lit(1).alias("step"), "rules")
                   .union(spans.select("slice", "end", F.lit(-1), none))
                   .union(hosts.select(range_of(F.col("key"), bounds), "key", F.lit(0), none)))
    # At one key rules close first, then open, then hosts are judged.
    order = F.when(F.col("step") == 0, 2).otherwise(F.col("step"))
    sweep = Window.partitionBy("slice").orderBy("key", order).rowsBetween(Window.unboundedPreceding, 0)
    swept = events.withColumn("depth", F.sum("step").over(sweep))
    stack = [F.when(F.col("depth") >= level,
                    F.last(F.when((F.col("step") == 1) & (F.col("depth") == level), F.col("rules")), ignorenulls=True).over(sweep))
             for level in range(1, levels + 1)]
    return (swept.select("key", "step", F.flatten(F.array_compact(F.array(*stack, none))).alias("open"))
                 .where("step = 0").drop("step"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per page: ``id_col, host, path, rule, verdict``.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all subdomains of it where
    the URL's path starts with the rule's; the longest fitting rule decides, and of equal rules
    ``block`` does. Rules without a host, path or verdict fit nothing. A null URL or one without
    ``://`` has an empty host and path. Where nothing fits, ``rule`` is null and the verdict is
    ``default``. Repeated pages each get a row; an empty table gives an empty result.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    parts = pages.select(F.col(id_col).alias("id"), F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER).alias("host"),
                         F.regexp_extract(url, URL_PARTS, 2).alias("path")).withColumn("key", host_key(F.col("host")))
    opened = open_rules(parts.select("key").distinct(), rules)
    fitting = F.array_max(F.filter("open", lambda r: F.startswith(F.col("path"), r.path)))
    return (parts.join(opened, "key").withColumn("best", fitting)
                 .select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every URL of ``pages`` under the crawl's rules."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)
