"""URL filtering against dated lists: every capture is judged by the entries active at its time.

A list is a log of dated entries that put a host, or a path on a host, on the list or take it
off again.  Each entry holds until the next one for the same target, which gives validity
intervals.  A capture meets the intervals of its host, its parent domains and its path prefixes
in an as-of join: intervals are cut at months, so the join has equal keys of target and month,
and one interval at most is active for each target at any time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPREAD = 64  # parts that captures under one top-level domain are dealt to

def validity_intervals(entries: DataFrame) -> DataFrame:
    """``entries(target, listed_at, action, category)`` as ``(target, category, valid_from, valid_to)``.

    ``action`` is ``add`` or ``remove``.  Of entries with equal target and time a removal wins,
    then the smallest category.  Entries without target or time are void; targets ignore case.
    """
    dated = entries.select(F.lower(F.trim("target")).alias("target"), "listed_at", "action", "category").where(
        "target <> '' and listed_at is not null and action in ('add', 'remove')")
    latest = dated.groupBy("target", "listed_at").agg(
        F.max_by("action", F.struct("action")).alias("action"), F.min("category").alias("category"))
    following = Window.partitionBy("target").orderBy("listed_at")
    held = latest.withColumn("valid_to", F.lead("listed_at").over(following)).where("action = 'add'")
    return held.select("target", "category", F.col("listed_at").alias("valid_from"), "valid_to")


def url_host(url: Column) -> Column:
    """Lower-case host without user, port and final dot; empty if there is none."""
    return F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[0-9a-f:.]*\]|[^/?#:]*?)\.?(?::[0-9]*)?(?:[/?#]|$)", 1)


def url_targets(url: Column) -> Column:
    """Every list target that covers a URL: the host, its parent domains, and the host with each path prefix."""
    host = url_host(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//[^/?#]*(/[^?#]*)", 1)
    steps = F.filter(F.split(path, "/"), lambda s: s != "")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, i), "/")))
    found = F.concat(domains, F.when(F.size(steps) > 0, prefixes).otherwise(F.array().cast("array<string>")))
    return F.when(host != "", F.array_distinct(found)).otherwise(F.array().cast("array<string>"))


def _is_top_level(target: Column) -> Column:
    """Whether a target is a last part of hosts, such as ``com``, which covers a large share of all captures."""
    return ~F.contains(target, F.lit(".")) & ~F.contains(target, F.lit("/"))


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures(url, fetched_at, ...)`` with ``blocked``, ``blocked_by`` and ``category``.

    ``blocked_by`` is the longest active target, then the smallest.  Captures keep all rows and
    columns; one without URL, host or time is not blocked.  Equal captures are looked up once.
    """
    lists = validity_intervals(entries)
    asked = captures.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    last = asked.agg(F.max("fetched_at").alias("last"))
    months = F.sequence(F.trunc("valid_from", "month"), F.trunc(F.least(F.coalesce("valid_to", "last"), "last"), "month"), F.expr("interval 1 month"))
    by_month = lists.crossJoin(F.broadcast(last)).where("valid_from <= last").select(  # `last` is one row
        "target", "category", "valid_from", "valid_to", F.explode(months).alias("month"))
    covered = asked.select("url", "fetched_at", F.trunc("fetched_at", "month").alias("month"), F.explode(url_targets(F.col("url"))).alias("target"))
    # captures under one top-level domain are spread, and the few entries for such domains are repeated
    spread = F.pmod(F.xxhash64("url", "fetched_at"), F.lit(SPREAD)).cast("int")
    covered = covered.withColumn("part", F.when(_is_top_level(F.col("target")), spread).otherwise(0))
    by_month = by_month.withColumn("part", F.explode(F.when(_is_top_level(F.col("target")), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))))
    active = covered.join(by_month, ["target", "month", "part"]).where("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
    best = active.groupBy("url", "fetched_at").agg(
        F.min(F.struct((-F.length("target")).alias("rank"), "target", "category")).alias("hit"))
    hits = best.select("url", "fetched_at", F.col("hit.target").alias("blocked_by"), F.col("hit.category").alias("category"))
    rest = captures.drop("blocked", "blocked_by", "category")
    return rest.join(hits, ["url", "fetched_at"], "left").withColumn("blocked", F.col("blocked_by").isNotNull())
