"""Allow and block rules for URLs, matched by hashed expressions.

A rule names a host and the beginning of a path. It fits URLs on that host or
a subdomain of it whose path begins so. Each URL is expanded into the host
suffixes and path prefixes that rules can have; expressions meet rules on a
short prefix of their digest, and the full digest confirms. Of several rules
the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of the digest on which expressions and rules are joined.
PREFIX_DIGITS = 8
#: What becomes of a URL that no rule fits.
DEFAULT_VERDICT = "allow"

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.coalesce(_ascii_lower(F.regexp_extract(url, _PARTS, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a null URL or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url).

    ``rules`` has columns host, path and verdict (``allow`` or ``block``). The
    rule of most characters decides; between equally long ones that with the
    longer host, and ``block`` where one expression has both verdicts. Each
    different URL is judged once, however many pages have it.
    """
    expression = F.concat("host", "path")
    listed = rules.select(
        _ascii_lower(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict"
    ).where("host is not null")
    digested = (
        listed.withColumn("rule", expression)
        .withColumn("digest", F.sha2("rule", 256))
        .select(
            F.substring("digest", 1, PREFIX_DIGITS).alias("prefix"),
            F.col("digest").alias("rule_digest"),
            "rule",
            F.struct(
                F.length("rule").alias("length"),
                F.length("host").alias("host_length"),
                (F.col("verdict") == "block").alias("blocks"),
                "rule",
                "verdict",
            ).alias("decision"),
        )
        .drop("rule")
    )
    # The shapes that rules have: labels of the host, characters of the path.
    # There are at most as many as a host can have labels times a path characters.
    shapes = listed.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("characters"))
    known = [(r.labels, r.characters) for r in shapes.distinct().collect()]
    urls = pages.select("url").where("url is not null").distinct()
    parts = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if known:
        shape = F.explode(
            F.array(*(F.struct(F.lit(a).alias("labels"), F.lit(b).alias("characters")) for a, b in sorted(known)))
        )
    else:
        shape = F.explode(F.array().cast("array<struct<labels: int, characters: int>>"))
    expanded = (
        parts.select("url", "host", "path", shape.alias("shape"))
        .where(F.size(F.split("host", r"\.")) >= F.col("shape.labels"))
        .where(F.length("path") >= F.col("shape.characters"))
        .select(
            "url",
            F.sha2(
                F.concat(
                    F.expr("substring_index(host, '.', -shape.labels)"),
                    F.expr("substring(path, 1, shape.characters)"),
                ),
                256,
            ).alias("digest"),
        )
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    decided = (
        expanded.join(digested, "prefix")
        .where("digest = rule_digest")
        .groupBy("url")
        .agg(F.max("decision").alias("decision"))
    )
    return pages.select("page_id", "url").join(decided, "url", "left").select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.col("decision.rule").alias("rule"),
        F.coalesce("decision.verdict", F.lit(default)).alias("verdict"),
    )
