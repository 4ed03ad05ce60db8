"""URL filters as they stood when a page was fetched.

List entries come as a dated log: a pattern (a domain, or a domain with the start of a path) is
put on a list or taken off it. The log becomes validity intervals, and each capture is judged by
the entries that were in force at its fetch time, so a later listing does not reach back and a
lifted one does not linger.

An entry for ``example.com`` covers all hosts under it, one for ``example.com/a/`` the paths that
start so. Intervals are cut at the borders of months and joined on pattern and month, so a
pattern with a long history meets a capture only with the few entries of that month.

Defined results: a URL that is NULL or has no host, or a NULL fetch time, is not blocked; of
entries and removals at one instant the removal counts; entries with a NULL pattern, category or
date are ignored; repeated captures give one row; an empty log blocks nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(log: DataFrame) -> DataFrame:
    """(pattern, category, valid_from, valid_to) from (pattern, category, changed_at, listed);
    ``valid_to`` is NULL while an entry is in force."""
    key = ["pattern", "category"]
    changes = log.select(F.lower("pattern").alias("pattern"), "category", "changed_at", "listed").dropna()
    changes = changes.groupBy(*key, "changed_at").agg(F.bool_and("listed").alias("listed"))
    following = F.lead("changed_at").over(Window.partitionBy(*key).orderBy("changed_at"))
    return changes.withColumn("valid_to", following).where("listed").select(*key, F.col("changed_at").alias("valid_from"), "valid_to")


def host_of(url: Column) -> Column:
    """The host in lower case, without user, port and closing dot; NULL if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+?)\.?(?:[:/?#]|$)", 1)
    return F.when(host != "", host)


def patterns_of(url: Column, host: Column) -> Column:
    """Every pattern that would cover a URL: its domains, each alone and with each start of the path.
    The last label (``com``) counts as a domain only if the host has no other."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(F.lower(url), r"^[^:]+://[^/?#]*/([^?#]*)", 1)
    steps = F.split(path, "/")
    starts = F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda n: F.concat(F.lit("/"), F.array_join(F.slice(steps, 1, n), "/"), F.when(n > 0, "/").otherwise("")))
    starts = F.array_union(F.array(F.lit("")), F.array_union(starts, F.array(F.concat(F.lit("/"), path))))
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))


def filter_captures(captures: DataFrame, log: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at, host, blocked, categories, patterns) of each capture
    (page_id, url, fetched_at), judged by the list log."""
    capture = ["page_id", "url", "fetched_at"]
    captures = captures.select(*capture)
    month = F.date_trunc("month", "fetched_at")
    # Entries are repeated only for months that captures have: a single row holds these, at most
    # twelve for every year that a time stamp can name.
    seen = captures.agg(F.collect_set(month).alias("seen"))
    in_months = F.filter("seen", lambda m: (m >= F.date_trunc("month", "valid_from")) & (F.col("valid_to").isNull() | (m < F.col("valid_to"))))
    entries = validity_intervals(log).crossJoin(F.broadcast(seen)).withColumn("month", F.explode(in_months)).drop("seen")

    asked = captures.withColumn("month", month).withColumn("pattern", F.explode_outer(patterns_of(F.col("url"), host_of(F.col("url")))))
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    asked = asked.withColumnsRenamed({"pattern": "asked", "month": "asked_month"})
    judged = asked.join(entries, (F.col("asked") == F.col("pattern")) & (F.col("asked_month") == F.col("month")) & in_force, "left")
    return judged.groupBy(*capture).agg(
        F.first(host_of(F.col("url"))).alias("host"),
        (F.count("pattern") > 0).alias("blocked"),
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.sort_array(F.collect_set("pattern")).alias("patterns"),
    )
