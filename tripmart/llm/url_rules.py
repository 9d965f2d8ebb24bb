"""Allow and block rules for URLs, found by a sorted sweep over key intervals.

A rule names a host and the beginning of a path. Written with its host's
labels reversed, the host and the path form one key, and all that a rule
covers on its host is one interval of keys. A URL is looked up once for its
host and once for each parent domain. Rule boundaries and URLs are sorted
together; where an inner rule ends, the rule around it is active again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)\A.*?://([^/?#]*+)([^?#]*+)"


def url_host(url: Column) -> Column:
    """Host in lower case, with any port; empty for null or without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path before any query or fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _key(host: Column, path: Column) -> Column:
    """Reversed host labels, a break that sorts before all text, and the path, as bytes."""
    labels = F.reverse(F.split(host, r"\."))
    return F.concat(F.concat_ws(".", labels), F.lit("\0"), path).cast("binary")


def _boundaries(rules: DataFrame) -> DataFrame:
    """``key, active`` where a rule begins or ends; ``active`` is the innermost rule from there on, or null."""
    rule = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("size"),
        F.length("rule_host").alias("host_size"),
        F.concat("rule_host", "rule_path").alias("rule"),
        "verdict",
    )
    # Of rules for the same place, the verdict that sorts last wins: block over allow.
    own = rules.where("rule_host is not null and rule_path is not null").groupBy("rule_host", "rule_path")
    own = own.agg(F.max("verdict").alias("verdict")).select("rule_host", "rule_path", rule.alias("rule"))
    outer_paths = F.transform(
        F.sequence(F.lit(0), F.length("rule_path") - 1), lambda n: F.substring("rule_path", F.lit(1), n)
    )
    inner = own.where("rule_path <> ''").select("rule_host", F.col("rule_path").alias("inner"), F.explode(outer_paths).alias("rule_path"))
    around = inner.join(own, ["rule_host", "rule_path"]).groupBy("rule_host", F.col("inner").alias("rule_path"))
    around = around.agg(F.max("rule").alias("outer"))
    place = _key(F.col("rule_host"), F.col("rule_path"))
    both = own.join(around, ["rule_host", "rule_path"], "left").select(
        F.explode(
            F.array(
                F.struct(place.alias("key"), F.col("rule").alias("active")),
                # No text holds the byte FF, so this sorts behind all that begins with the key.
                F.struct(F.concat(place, F.unhex(F.lit("FF"))).alias("key"), F.col("outer").alias("active")),
            )
        ).alias("at")
    )
    return both.select("at.key", "at.active")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", shards: int | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each page.

    ``rules`` has ``rule_host, rule_path, verdict``. A rule fits its host and all
    subdomains where the URL's path begins with the rule's; the longest rule
    wins, and ``default`` holds where none fits. Each distinct host and path is
    looked up once, in one of ``shards`` sweeps (as many as shuffle partitions) that each
    hold all boundaries, so neither a hot host nor a broad rule meets in one
    task. Null URLs have an empty host and path. Other columns are ignored.
    """
    shards = shards or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    looked_up = (
        pages.select("host", "path")
        .distinct()
        .withColumn("shard", F.pmod(F.xxhash64("host", "path"), F.lit(shards)).cast("int"))
        .select("shard", "host", "path", F.explode(parents).alias("parent"))
        .select("shard", _key(F.col("parent"), F.col("path")).alias("key"), F.struct("host", "path").alias("url"))
    )
    bounds = _boundaries(rules).select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "key", F.struct("active").alias("bound")
    )
    swept = Window.partitionBy("shard").orderBy("key", F.col("url").isNotNull())
    active = F.last("bound", ignorenulls=True).over(swept.rowsBetween(Window.unboundedPreceding, 0))
    found = (
        looked_up.unionByName(bounds, allowMissingColumns=True)
        .select("url", active["active"].alias("active"))
        .where("url is not null and active is not null")
        .groupBy("url.host", "url.path")
        .agg(F.max("active").alias("active"))
    )
    return pages.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("active.rule").alias("rule"), F.coalesce("active.verdict", F.lit(default)).alias("verdict")
    )
