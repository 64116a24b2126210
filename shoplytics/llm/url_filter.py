"""Blocking web pages by their URLs: rules first, gradient-boosted trees for the rest.

A rule is a host and a path such as ``example.com/en/``. It fits URLs on that
host and its subdomains whose path starts with the rule's; the longest fitting
rule decides. URLs that rules decide are also the labelled examples from which
the trees learn to judge all others, by lexical features only: lengths, depth,
shares of digits and punctuation, character entropy, number of parameters, and
how often labelled URLs under the same top-level suffix are blocked. That share
never includes the URL's own label: labelled URLs are split in two halves, and
each learns from the other half's shares.

The trees are fitted on a bounded sample of about ``TRAIN_ROWS`` different labelled
URLs, chosen by a hash of the URL; copies of a URL count once. If all labels agree, so do all verdicts; without
any labels, URLs are allowed. A URL that is null or lacks ``://`` has an empty
host and path and is judged by the trees. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.tables import read_table, stored

ALLOW, BLOCK = "allow", "block"
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

TRAIN_ROWS = 20_000
TREES = 10
DEPTH = 3
# Weight of the overall share of blocked URLs in the share of one suffix.
PRIOR_ROWS = 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = (
    "url_length", "host_length", "path_length", "host_labels", "depth", "digit_share",
    "mark_share", "entropy", "parameters", "suffix_blocked",
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case, and the path without query and fragment; both empty if there is no host."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"\A[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, slash, rule_path = rule.partition("/")
        same = (host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))
        fits.append(F.when(same & F.startswith(path, F.lit(slash + rule_path)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def lexical_features(pages: DataFrame) -> DataFrame:
    """``pages`` (url, host, path) with the features that need no other rows, and the ``suffix``."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    share = F.transform(
        F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length
    )
    entropy = F.aggregate(share, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return pages.withColumns(
        {
            "url_length": F.length(url),
            "host_length": F.length("host"),
            "path_length": F.length("path"),
            "host_labels": F.size(F.split("host", r"\.")),
            "depth": F.regexp_count("path", F.lit(r"/[^/]")),
            "digit_share": F.regexp_count(url, F.lit("[0-9]")) / length,
            "mark_share": F.regexp_count(url, F.lit("[^A-Za-z0-9]")) / length,
            "entropy": entropy,
            "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


def judge(pages: DataFrame, rules: Mapping[str, str] = RULES, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """(page_id, host, path, rule, verdict) of each row of ``pages`` (page_id, url)."""
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = lexical_features(parsed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)))
    blocked = F.col("rule").isin([rule for rule, verdict in rules.items() if verdict == BLOCK]).cast("double")
    rows = ruled.withColumn("label", blocked)

    labelled = rows.where("label IS NOT NULL").dropDuplicates(["url"])
    half = F.pmod(F.crc32(F.col("url").cast("binary")), F.lit(2))
    # One row for each top-level suffix, with the counts of either half.
    suffixes = stored(
        labelled.groupBy("suffix").agg(
            *[F.count_if(half == n).alias(f"rows_{n}") for n in (0, 1)],
            *[F.sum(F.when(half == n, F.col("label")).otherwise(0)).alias(f"blocked_{n}") for n in (0, 1)],
        )
    )
    urls, blocked_urls = suffixes.agg(F.sum(F.expr("rows_0 + rows_1")), F.sum(F.expr("blocked_0 + blocked_1"))).first()
    if not urls or blocked_urls in (0, urls):
        verdict = F.lit(BLOCK if urls and blocked_urls else ALLOW)
    else:

        def from_others(name: str) -> Column:
            """A suffix's count without the half that holds a labelled URL itself."""
            first, second = (F.coalesce(f"{name}_{n}", F.lit(0)) for n in (0, 1))
            return F.when(F.col("label").isNull(), first + second).when(half == 0, second).otherwise(first)

        def with_features(urls: DataFrame) -> DataFrame:
            share = (from_others("blocked") + PRIOR_ROWS * prior) / (from_others("rows") + PRIOR_ROWS)
            known = urls.join(suffixes, "suffix", "left").withColumn("suffix_blocked", share)
            return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)

        prior = blocked_urls / urls
        chosen = F.pmod(F.xxhash64("url"), F.lit(1 << 40)) < (1 << 40) * train_rows / urls
        sample = stored(with_features(labelled.where(chosen)).select("features", "label").coalesce(4))
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, checkpointInterval=-1).fit(sample)
        rows = trees.transform(with_features(rows))
        verdict = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    decided = F.when(F.col("label") == 1, BLOCK).when(F.col("label") == 0, ALLOW).otherwise(verdict)
    return rows.select("page_id", "host", "path", "rule", decided.alias("verdict"))


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge(read_table(spark, folder, "pages").select("page_id", "url"))
