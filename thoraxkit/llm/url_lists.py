"""Judge captured URLs by the list entries that were in force when they were fetched.

Block and allow lists change. An entry says from when on a host or path is blocked,
allowed or no longer listed, and it holds until the next entry for the same place.
Entries thus become validity intervals, and each capture is joined to those that
cover its URL and its time of fetching.

A URL is covered by its host and the domains above it, each with every folder of its
path, as deep as any entry goes. These places are joined by equality. The intervals of a place don't overlap, so
a capture gets one row per listed place at most, even on the most common host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thoraxkit.session import checkpoint_root

RESULTS = ("blocked", "listed_place", "listed_from", "listed_until")


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host without port and user, and the path without query and fragment."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|^//", ""), r"[?#].*$", "")
    host = F.regexp_replace(F.regexp_extract(bare, r"^([^/]*)", 1), r"^.*@|:\d*$", "")
    return F.regexp_replace(F.lower(host), r"\.$", ""), F.regexp_extract(bare, r"^[^/]*/(.*)$", 1)


def place(pattern: Column) -> Column:
    """The place that a list entry names: a host with a slash, and a path if it has one.

    A path that ends in a slash covers all below it, and any other just that page.
    """
    host, path = _host_and_path(pattern)
    return F.when(host != "", F.concat(host, F.lit("/"), path))


def places(url: Column, levels: int) -> Column:
    """All places that cover ``url``: domains from the host upwards, with the page and its folders.

    Folders deeper than ``levels`` are left out.
    """
    host, path = _host_and_path(url)
    labels = F.split(host, r"\.")
    address = host.rlike(r"^[\d.]+$|^\[")
    domains = F.when(address, F.array(host)).otherwise(
        F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    )
    depth = F.least(F.length(path) - F.length(F.replace(path, F.lit("/"))), F.lit(levels))
    above = F.split(path, "/", levels + 1)
    folders = F.transform(
        F.sequence(F.lit(0), depth),
        lambda i: F.when(i == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(above, F.lit(1), i), "/"), F.lit("/"))),
    )
    covering = F.array_distinct(F.concat(folders, F.array(path)))
    return F.when(host != "", F.flatten(F.transform(domains, lambda d: F.transform(covering, lambda p: F.concat(d, F.lit("/"), p)))))


def validity(entries: DataFrame) -> DataFrame:
    """``place``, ``verdict`` and the interval ``listed_from`` to ``listed_until`` of each entry.

    ``entries`` has ``pattern``, ``listed_at`` and ``verdict``: block, allow or remove.
    An interval ends where the next entry of its place begins, that one excluded; the
    last has no end. Of entries for the same place and time a block holds over an
    allow, and both over a removal. Entries with a null are left out.
    """
    order = F.create_map(*[F.lit(x) for x in ("remove", 0, "allow", 1, "block", 2)])
    dated = (
        entries.select(place(F.col("pattern")).alias("place"), F.col("listed_at").alias("listed_from"), "verdict")
        .where(F.col("verdict").isin("remove", "allow", "block"))
        .dropna()
        .groupBy("place", "listed_from")
        .agg(F.max_by("verdict", order[F.col("verdict")]).alias("verdict"))
    )
    following = F.lead("listed_from").over(Window.partitionBy("place").orderBy("listed_from"))
    return dated.withColumn("listed_until", following).where(F.col("verdict") != "remove")


def judge_captures(
    captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at"
) -> DataFrame:
    """``captures`` with ``blocked`` and the place and interval of the entry that decided.

    The most specific entry in force decides: the longest host, then the longest path.
    A capture that no entry covers isn't blocked, nor is one without a URL or a time.
    Captures with equal ids, URLs and times get equal results. Columns named like the
    results are replaced.
    """
    kept = [c for c in captures.columns if c not in RESULTS]
    checkpoint_root(captures.sparkSession)
    # Stored apart from the join: so adaptive execution can split a place with very many captures.
    listed = validity(entries).checkpoint()
    deepest = F.max(F.length("place") - F.length(F.replace("place", F.lit("/"))))
    levels = max(0, (listed.agg(deepest).first()[0] or 1) - 1)
    keys = [F.col(id_col).alias("_id"), F.col(url_col).alias("_url"), F.col(time_col).alias("_time")]
    asked = captures.select(*keys).where(F.col("_url").isNotNull() & F.col("_time").isNotNull()).distinct()
    # One number stands for the three columns, of which the id may be null.
    asked = asked.select(F.xxhash64("_id", "_url", "_time").alias("_key"), "_time", F.explode(places(F.col("_url"), levels)).alias("place"))
    in_force = (F.col("_time") >= F.col("listed_from")) & (F.col("listed_until").isNull() | (F.col("_time") < F.col("listed_until")))
    host_length = F.length(F.substring_index("place", "/", 1))
    decided = (
        asked.join(listed, "place")
        .where(in_force)
        .groupBy("_key")
        .agg(
            F.max_by(
                F.struct("verdict", "place", "listed_from", "listed_until"), F.struct(host_length, F.length("place"), "place")
            ).alias("_entry")
        )
    )
    key = F.xxhash64(id_col, url_col, time_col)
    return (
        captures.select(*kept, key.alias("_key"))
        .join(decided, "_key", "left")
        .select(
            *kept,
            F.coalesce(F.col("_entry.verdict") == "block", F.lit(False)).alias("blocked"),
            F.col("_entry.place").alias("listed_place"),
            F.col("_entry.listed_from").alias("listed_from"),
            F.col("_entry.listed_until").alias("listed_until"),
        )
    )
