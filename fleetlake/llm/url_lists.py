"""URL filters with a memory: each capture is judged by the list as it stood when fetched.

List entries are dated: a pattern enters a category on one day and may leave it
on another. Consecutive entries of a pattern become validity intervals, and an
as-of join keeps the intervals that hold a capture's fetch time. A pattern is a
domain, which covers its subdomains, or a domain with a path, which covers all
paths below it.

Patterns are matched by equality: a capture is looked up under each of its
parent domains, with as many path segments as the longest entry has. That keeps
the join an ordinary equi-join, whose hot hosts Spark can split.

Defined results for odd input: a null or broken URL matches nothing; a null
fetch time matches nothing; entries without pattern or date are ignored; of
entries of one pattern, category and time, delisting wins; repeated captures get
equal results; empty tables work; further columns of captures are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?([^?#]*)"


def normal_pattern(pattern: Column) -> Column:
    """A list pattern with its domain in lower case, without scheme, ``www.`` or a slash at its end."""
    bare = F.regexp_replace(F.trim(pattern), r"^(?:[A-Za-z]+:)?//", "")
    domain = F.regexp_replace(F.lower(F.substring_index(bare, "/", 1)), r"^www\.", "")
    return F.regexp_replace(F.concat(domain, F.regexp_replace(bare, r"^[^/]*", "")), "/+$", "")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(pattern, category, begins, ends) from dated entries (pattern, category, since, listed)."""
    dated = entries.select(normal_pattern(F.col("pattern")).alias("pattern"), "category", "since", "listed").where(
        "pattern <> '' and since is not null")
    states = dated.groupBy("pattern", "category", "since").agg(F.min(F.coalesce("listed", F.lit(True))).alias("listed"))
    in_time = Window.partitionBy("pattern", "category").orderBy("since")
    return states.withColumn("ends", F.lead("since").over(in_time)).where("listed").select(
        "pattern", "category", F.col("since").alias("begins"), "ends")


def lookup_patterns(url: Column, depth: int) -> Column:
    """All patterns of up to ``depth`` path segments that cover a URL."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, URL, 1)), r"^www\.|\.$", "")
    labels = F.split(host, r"\.")
    segments = F.slice(F.filter(F.split(F.regexp_extract(url, URL, 2), "/"), lambda s: s != ""), 1, depth)
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.concat(F.array(F.lit("")), F.transform(
        segments, lambda _, i: F.concat(F.lit("/"), F.array_join(F.slice(segments, 1, i + 1), "/"))))
    return F.when(host != "", F.array_distinct(F.flatten(F.transform(
        domains, lambda d: F.transform(paths, lambda p: F.concat(d, p))))))


def filter_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """The captures with ``blocked``, the ``categories`` that hold them and the ``patterns`` that matched."""
    intervals = validity_intervals(entries)
    depth = intervals.agg(F.max(F.size(F.split("pattern", "/")) - 1)).first()[0] or 0
    # The patterns are worked out where the captures are read, before few tasks are left.
    keys = captures.select(F.col(url_col).alias("url"), F.col(time_col).alias("at")).where("at is not null").withColumn(
        "covering", lookup_patterns(F.col("url"), depth)).distinct()
    found = (keys.select("url", "at", F.explode("covering").alias("pattern"))
             .join(intervals, "pattern").where("at >= begins and (ends is null or at < ends)")
             .groupBy("url", "at").agg(F.sort_array(F.collect_set("category")).alias("categories"),
                                       F.sort_array(F.collect_set("pattern")).alias("patterns")))
    rows = captures.select(F.struct(*[captures[f"`{c}`"].alias(c) for c in captures.columns]).alias("row"))
    joined = rows.join(found, (F.col("row")[url_col] == F.col("url")) & (F.col("row")[time_col] == F.col("at")), "left")
    none, added = F.array().cast("array<string>"), ("blocked", "categories", "patterns")
    return joined.select(*[F.col("row")[c].alias(c) for c in captures.columns if c not in added],
                         F.col("categories").isNotNull().alias("blocked"),
                         F.coalesce("categories", none).alias("categories"), F.coalesce("patterns", none).alias("patterns"))
