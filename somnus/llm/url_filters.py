"""URL filter lists as they stood when each page was fetched.

A list is kept as dated entries: on a date, a rule was added or removed. Each
rule's entries become validity intervals, and a capture is judged by the rules
valid at its fetch time (an as-of join), so a later change of the list doesn't
alter what was decided about earlier captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list_name, kind, value, valid_from, valid_to) from ``entries``
    (list_name, kind, value, action, listed_at).

    ``action`` is add or remove; adding a listed rule again changes nothing, nor
    does removing one that isn't listed. Of an add and a remove at the same
    instant the remove holds. ``valid_to`` is exclusive, and null while a rule
    stands. Entries without value, time or a known action are left out.
    """
    add = (F.lower(F.trim("action")) == "add").cast("int")
    known = entries.where(F.lower(F.trim("action")).isin("add", "remove") & F.col("value").isNotNull() & F.col("listed_at").isNotNull())
    # one state per rule and instant, then only its changes
    states = known.groupBy("list_name", "kind", F.lower(F.trim("value")).alias("value"), "listed_at").agg(F.min(add).alias("on"))
    rule = Window.partitionBy("list_name", "kind", "value").orderBy("listed_at")
    changes = states.withColumn("was", F.lag("on", 1, 0).over(rule)).where("on <> was")
    return (changes.withColumn("valid_to", F.lead("listed_at").over(rule)).where("on = 1")
            .select("list_name", "kind", "value", F.col("listed_at").alias("valid_from"), "valid_to"))


def lookup_keys(url: Column) -> Column:
    """What rules may name a URL by: its host and every parent domain (kind
    ``domain``), and the host with each leading part of its path (kind ``path``)."""
    rest = F.regexp_replace(F.trim(url), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^([^/?#:]*)", 1)), r"^\.+|\.+$", "")
    path = F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1)
    labels, parts = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda p: p != "")
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    domains = F.transform(upto(F.size(labels)), lambda i: F.struct(
        F.lit("domain").alias("kind"), F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("value")))
    paths = F.transform(upto(F.size(parts)), lambda i: F.struct(
        F.lit("path").alias("kind"), F.lower(F.concat(host, F.lit("/"), F.array_join(F.slice(parts, F.lit(1), i), "/"))).alias("value")))
    return F.when(host != "", F.concat(domains, paths)).otherwise(F.array().cast("array<struct<kind:string,value:string>>"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at) with ``is_blocked`` and ``matches``, the
    rules valid at the fetch as (list_name, kind, value, valid_from), sorted.

    A domain rule covers the host and its subdomains, a path rule a host's path
    and what lies below it. Case doesn't matter. Captures without url or fetch
    time match nothing. Repeated captures get equal answers. Existing columns
    named ``is_blocked`` or ``matches`` are replaced.

    Each different url and time is looked up once, so a page fetched over and
    over, or a busy host, costs no more than its different captures.
    """
    captures = captures.drop("is_blocked", "matches")
    intervals = validity_intervals(entries)
    asked = captures.where("url is not null and fetched_at is not null").select("url", "fetched_at").distinct()
    keys = asked.withColumn("key", F.explode(lookup_keys(F.col("url")))).select("url", "fetched_at", "key.*")
    valid = (F.col("valid_from") <= F.col("fetched_at")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    rule = F.struct("list_name", "kind", "value", "valid_from")
    found = (keys.join(intervals, ["kind", "value"]).where(valid)
             .groupBy("url", "fetched_at").agg(F.sort_array(F.collect_set(rule)).alias("matches")))  # at most every list's rules for the url's own keys
    none = F.array().cast(found.schema["matches"].dataType)
    return (captures.join(found, ["url", "fetched_at"], "left").withColumn("matches", F.coalesce("matches", none))
            .withColumn("is_blocked", F.size("matches") > 0).select(*captures.columns, "is_blocked", "matches"))
