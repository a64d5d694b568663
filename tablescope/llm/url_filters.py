"""URL captures judged by the filter lists of their own day.

Lists of blocked hosts and URL prefixes change over time. A list's log says on
which day an entry was added or removed; each entry's changes become the
intervals in which it was active, and every capture is joined to the entries
active when it was fetched. A later listing does not reject earlier captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def active_intervals(changes: DataFrame) -> DataFrame:
    """Validity intervals from a log of ``list``, ``entry``, ``changed_on``
    (date) and ``listed`` (false when removed).

    Returns list, entry, valid_from and valid_to (exclusive, null while
    active). Rows with a null in entry, changed_on or listed say nothing and
    are passed over. Of several changes on one day the removal counts last.
    Entries are matched in lower case and without a trailing slash.
    """
    entry = F.rtrim(F.lower(F.trim("entry")), F.lit("/"))
    known = changes.where((entry != "") & F.col("changed_on").isNotNull() & F.col("listed").isNotNull())
    # One state a day: an entry has at most as many rows as the log has days, however often it changes.
    daily = known.groupBy("list", entry.alias("entry"), "changed_on").agg(F.min("listed").alias("listed"))
    next_change = F.lead("changed_on").over(Window.partitionBy("list", "entry").orderBy("changed_on"))
    return daily.withColumn("valid_to", next_change).where("listed").select("list", "entry", F.col("changed_on").alias("valid_from"), "valid_to")


def url_keys(url: Column) -> Column:
    """The entries that would match a URL: its host, every parent domain, and
    the host with each leading part of the path. Null and hostless URLs match
    nothing."""
    rest = F.lower(F.regexp_replace(F.trim(F.coalesce(url, F.lit(""))), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", ""))
    host = F.regexp_replace(F.split_part(rest, F.lit("/"), F.lit(1)), r"^[^@]*@|:\d*$|\.$", "")
    labels = F.split(host, r"\.")
    path = F.array_remove(F.slice(F.split(rest, "/"), 2, 2**30), "")
    prefixes = lambda parts: F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, 2**30), "."))
    pages = F.when(F.size(path) > 0, F.transform(prefixes(path), lambda p: F.concat(host, F.lit("/"), p))).otherwise(F.array().cast("array<string>"))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.concat(domains, pages)))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """For each capture (``page_id``, ``url``, ``fetched_on``) whether an active
    entry blocks it, how many do, and the longest of them with its list and
    first day. Repeated captures give one row; a capture without a fetch date
    is never blocked.
    """
    keys = captures.select("page_id", "url", "fetched_on", F.explode_outer(url_keys(F.col("url"))).alias("entry"))
    active = active_intervals(changes)
    during = (F.col("fetched_on") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_on") < F.col("valid_to")))
    met = keys.join(active, (keys.entry == active.entry) & during, "left").select("page_id", "url", "fetched_on", active.entry.alias("entry"), "list", "valid_from")
    by_length = F.struct(F.length("entry").alias("n"), "entry", "list", "valid_from")
    judged = met.groupBy("page_id", "url", "fetched_on").agg(F.count("entry").alias("n_entries"), F.max(F.when(F.col("entry").isNotNull(), by_length)).alias("m"))
    return judged.select("page_id", "url", "fetched_on", (F.col("n_entries") > 0).alias("blocked"), "n_entries", F.col("m.entry").alias("entry"), F.col("m.list").alias("list"), F.col("m.valid_from").alias("listed_on"))
