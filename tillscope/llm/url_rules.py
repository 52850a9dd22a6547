"""Allow and block lists for URLs, looked up the way safe-browsing lists are.

Each URL is expanded into the pairs of a host suffix and a path prefix that a
rule could name. These join the rules on a short prefix of their SHA-256
digests; full digests, the rest of the rule's path and the precedence of rules
decide. All of it runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import lower_ascii, others, packed, unpacked


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat_ws(" ", host, folder), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Give every row of ``pages`` (column ``url``) the verdict of its longest rule.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains of it if the URL's path starts with the rule's path. The
    longest rule (host and path together) wins, then the longer host, then
    ``block``. Rules without a host are ignored; a null path is an empty one.

    Returns the columns of ``pages`` with ``host`` (A to Z in lower case),
    ``path``, ``rule`` (null if none fits) and ``verdict`` (``default`` if none
    fits); columns of these names are replaced. A URL that is null or has no
    ``://`` has an empty host and path.
    """
    path = F.coalesce("path", F.lit(""))
    rules = rules.where("host <> ''").select(
        lower_ascii(F.col("host")).alias("rule_host"),
        path.alias("rule_path"),
        F.regexp_extract(path, "(?s)^(.*/)?", 0).alias("folder"),
        "verdict",
    )
    rules = rules.select(
        "*",
        _digest(F.col("rule_host"), F.col("folder")).alias("rule_digest"),
        F.struct(
            (F.length("rule_host") + F.length("rule_path")).alias("length"),
            F.length("rule_host").alias("host_length"),
            (F.col("verdict") == "block").alias("blocks"),
            F.concat("rule_host", "rule_path").alias("rule"),
            "verdict",
        ).alias("fit"),
    )
    slashes = F.length("folder") - F.length(F.translate("folder", "/", ""))
    deepest = rules.agg(
        F.max(F.size(F.split("rule_host", r"\."))).alias("labels"), F.max(slashes).alias("folders")
    ).first()

    rest = others(pages, "host", "path", "rule", "verdict")
    url = F.coalesce("url", F.lit(""))
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    parts = pages.select(
        lower_ascii(F.regexp_extract(url, pattern, 1)).alias("host"),
        F.regexp_extract(url, pattern, 2).alias("path"),
        packed(pages, rest),
    )
    # Expressions longer than any rule's can match nothing, so a URL with
    # thousands of dots or slashes stays small.
    labels = F.least(F.size(F.split("host", r"\.")), F.lit(deepest["labels"] or 0))
    depth = F.least(
        F.length("path") - F.length(F.translate("path", "/", "")), F.lit(deepest["folders"] or 0)
    )
    counted = lambda n: F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    expressions = (
        parts.select("host", "path")
        .distinct()
        .withColumn("taken", F.explode(counted(labels)))
        .withColumn("suffix", F.expr("substring_index(host, '.', -taken)"))
        .withColumn("level", F.explode(F.array_union(F.array(F.lit(0)), counted(depth))))
        .withColumn(
            "prefix",
            F.when(F.col("level") == 0, "").otherwise(F.expr("concat(substring_index(path, '/', level), '/')")),
        )
        .withColumn("digest", _digest(F.col("suffix"), F.col("prefix")))
    )
    short = lambda digest: F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    best = (
        expressions.withColumn("short", short("digest"))
        .join(rules.withColumn("short", short("rule_digest")), "short")
        .where((F.col("digest") == F.col("rule_digest")) & F.expr("startswith(path, rule_path)"))
        .groupBy("host", "path")
        .agg(F.max("fit").alias("fit"))
    )
    return parts.join(best, ["host", "path"], "left").select(
        *unpacked(rest),
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.lit(default)).alias("verdict"),
    )
