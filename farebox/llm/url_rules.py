"""URL filter by hashed host and path expressions.

A rule names a host and the start of a path. It fits the urls of that host and
all its subdomains whose path starts that way. Every url is expanded into the
expressions that could name it: the endings of its host, each with the starts
of its path. The first four bytes of their SHA-256 digests are joined with
those of the rules; the whole digest then confirms a match, and of the rules
that fit a url the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.sizing import broadcast_if_small

NO_RULE = "allow"
PREFIX_BYTES = 4


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A to Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat(host, path), 256))


def apply_url_rules(pages: DataFrame, rules: DataFrame, default: str = NO_RULE) -> DataFrame:
    """Judge every row's ``url`` by ``rules`` (host, path, verdict).

    Returns the columns page_id, host, path, rule (host and path of the rule
    that decided, else null) and verdict (the rule's, else ``default``). A url
    that is null or has no ``://`` has an empty host and path and no rule.
    Repeated rows are judged alike and all kept. Of rules with equal host and
    path the smallest verdict counts; rules with a null or an empty host are
    ignored, and a null path is an empty one.

    Only the parts of a url that some rule could name are expanded: as many
    labels of the host, and as many characters of the path, as rules have.
    Each distinct host and path is expanded once, however many pages share it.
    """
    rules = (
        rules.select("host", F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .where(F.length("host") > 0)
        .groupBy("host", "path")
        .agg(F.min("verdict").alias("verdict"))
        .select(
            _digest(F.col("host"), F.col("path")).alias("rule_digest"),
            F.concat("host", "path").alias("rule"),
            F.coalesce("verdict", F.lit(default)).alias("verdict"),
            F.size(F.split("host", r"\.")).alias("labels"),
            F.length("path").alias("chars"),
        )
    )
    sizes = rules.agg(F.collect_set("labels").alias("labels"), F.collect_set("chars").alias("chars"))
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parts = F.split("host", r"\.")
    ending = F.array_join(F.slice(parts, F.size(parts) - F.col("n") + 1, F.col("n")), ".")
    start = F.substring("path", F.lit(1), F.col("m"))
    expressions = (
        judged.where("host != ''")
        .select("host", "path")
        .distinct()
        .join(F.broadcast(sizes))
        .select("host", "path", "chars", F.explode(F.filter("labels", lambda n: n <= F.size(parts))).alias("n"))
        .select("host", "path", "n", F.explode(F.filter("chars", lambda m: m <= F.length("path"))).alias("m"))
        .select("host", "path", _digest(ending, start).alias("digest"))
    )
    prefix = lambda digest: F.substring(digest, 1, PREFIX_BYTES)
    found = (
        expressions.withColumn("prefix", prefix(F.col("digest")))
        .join(broadcast_if_small(rules.withColumn("prefix", prefix(F.col("rule_digest")))), "prefix")
        .where("digest = rule_digest")
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "labels")).alias("found"))
    )
    return judged.join(found, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
    )
