"""Judging URLs by rules for hosts and folders.

A rule covers a host with its subdomains and everything below a path. Each URL
is expanded into the host suffixes and path prefixes that a rule could name.
These meet the rules by a short hash prefix first; the full digest confirms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of the digest that the join compares.
PREFIX_DIGITS = 8
#: Rules that are sent to every task at most; more are joined by a shuffle.
SENT_RULES = 200_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.regexp_replace(url, r"(?s)^.*?://", "\u0000"), "\u0000", -1))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _expressions(host: Column, path: Column, shapes: list[tuple[int, int, bool]]) -> Column:
    """The host suffixes and path prefixes that a rule could name.

    ``shapes`` has each number of host labels and of slashes that rules have, and whether the rule's path ends
    in a slash. Nothing else is built, so a URL takes no more than its own length for each shape.
    """
    found = []
    for labels, slashes, folder in shapes:
        suffix = F.when(F.size(F.split(host, r"\.")) >= labels, F.substring_index(host, ".", -labels))
        depth = F.length(path) - F.length(F.replace(path, F.lit("/")))
        prefix = F.when(depth >= slashes, F.concat(F.substring_index(path, "/", slashes), F.lit("/"))) if folder else F.when(depth == slashes, path)
        found.append(F.concat(suffix, prefix))
    return F.array_distinct(F.array_compact(F.array(*found)))


def judge(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    ``rules`` has ``host``, ``path`` (a folder, ending in a slash, or one whole
    path) and ``verdict``. The longest fitting rule decides, by host and path
    together; of a repeated rule, ``block`` wins. Without a fitting rule,
    ``rule`` is NULL and ``verdict`` is ``default``. Rules with a NULL are
    ignored. Repeated pages are judged alike.
    """
    host, path = host_and_path(F.col(url_col))
    parted = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    places = parted.select("host", "path").distinct().where("host != ''")
    slashes = F.length("path") - F.length(F.replace("path", F.lit("/")))
    shapes = rules.where("host IS NOT NULL AND path IS NOT NULL").select(F.size(F.split("host", r"\.")), slashes, F.col("path").endswith("/"))
    shapes = sorted(map(tuple, shapes.distinct().collect())) or [(1, 1, True)]
    expanded = places.select("host", "path", F.explode(_expressions(F.col("host"), F.col("path"), shapes)).alias("expression"))
    asked = expanded.select("host", "path", F.sha2("expression", 256).alias("digest"))
    known = (
        rules.select(F.concat("host", "path").alias("rule"), F.lower("verdict").alias("verdict"))
        .where("rule IS NOT NULL AND verdict IS NOT NULL")
        .groupBy("rule").agg(F.max("verdict").alias("verdict"))
        .withColumn("rule_digest", F.sha2("rule", 256))
        .withColumn("prefix", F.left("rule_digest", F.lit(PREFIX_DIGITS)))
    )
    known = F.broadcast(known) if known.count() <= SENT_RULES else known
    fits = asked.withColumn("prefix", F.left("digest", F.lit(PREFIX_DIGITS))).join(known, "prefix").where("digest = rule_digest")
    best = fits.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    judged = best.select("host", "path", "best.rule", "best.verdict")
    return parted.join(judged, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default))).select(
        *(c for c in parted.columns if c not in ("host", "path")), "host", "path", "rule", "verdict"
    )
