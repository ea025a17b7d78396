"""Filtering captures by the URL lists that were in force when they were fetched.

A list is a log of dated entries that add or remove a host or a URL prefix.
Each pair of an addition and the next removal becomes a validity interval, and
an as-of join finds, for every capture, the entries active at its fetch time.
An entry for a host also covers its subdomains; one with a path covers every URL
below that path.  Schemes, user names, ports, letter case and repeated slashes
don't matter.

Additions of what is active and removals of what isn't change nothing; of
entries with one date, removals count first.  A capture whose URL or fetch time
is null is never blocked, and entries lacking a value, action or date are
ignored.  Every capture keeps its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normal_url(url: Column) -> Column:
    """host/path in lower case, without scheme, user name, port, query, fragment or repeated slashes."""
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.\-]*:)?//", "")
    bare = F.regexp_replace(F.regexp_replace(bare, r"[?#].*$", ""), "//+", "/")
    return F.regexp_replace(F.regexp_replace(bare, r"^[^/@]*@", ""), r"^([^/:]*?)\.?(?::[0-9]*)?(/.*)?$", "$1$2")


def url_keys(url: str) -> Column:
    """Everything an entry may name to cover a normal URL: its host and parent domains, and the paths above it."""
    host, path = F.split_part(F.col(url), F.lit("/"), F.lit(1)), F.array_remove(F.split(F.col(url), "/"), "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.greatest(F.size(path), F.lit(1))), lambda i: F.array_join(F.slice(path, F.lit(1), i), "/"))
    return F.array_distinct(F.concat(domains, paths))


def validity_intervals(entries: DataFrame, list_name: str = "list", value: str = "value", action: str = "action", dated: str = "dated") -> DataFrame:
    """(list, value, valid_from, valid_to): valid_to is null while the entry is still active."""
    events = entries.where(F.col(value).isNotNull() & F.col(dated).isNotNull() & F.col(action).isin("add", "remove")).select(
        F.coalesce(F.col(list_name).cast("string"), F.lit("")).alias("list"),
        F.regexp_replace(normal_url(F.col(value)), "/+$", "").alias("value"),
        (F.col(action) == "add").alias("adds"),
        F.col(dated).cast("timestamp").alias("at"),
    )
    history = Window.partitionBy("list", "value").orderBy("at")
    # Of all events with one date, an addition decides.
    states = events.where("value != ''").groupBy("list", "value", "at").agg(F.max("adds").alias("adds"))
    changes = states.withColumn("was", F.coalesce(F.lag("adds").over(history), F.lit(False))).where("adds != was")
    return changes.withColumn("valid_to", F.lead("at").over(history)).where("adds").select("list", "value", F.col("at").alias("valid_from"), "valid_to")


def apply_lists(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at", **columns) -> DataFrame:
    """The captures with ``blocked_by``, the sorted names of the lists that covered them when fetched."""
    asked = captures.select(normal_url(F.col(url)).alias("_url"), F.col(fetched).cast("timestamp").alias("_at")).where("_url is not null and _at is not null").distinct()
    keyed = asked.select("_url", "_at", F.explode(url_keys("_url")).alias("value"))
    active = validity_intervals(entries, **columns)
    covers = (keyed["value"] == active["value"]) & (F.col("valid_from") <= F.col("_at")) & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to")))
    verdicts = keyed.join(active, covers).groupBy("_url", "_at").agg(F.array_sort(F.collect_set("list")).alias("_lists"))
    same = (normal_url(captures[url]) == verdicts["_url"]) & (captures[fetched].cast("timestamp") == verdicts["_at"])
    return captures.join(verdicts, same, "left").select(*[captures[c] for c in captures.columns], F.coalesce(verdicts["_lists"], F.array().cast("array<string>")).alias("blocked_by"))
