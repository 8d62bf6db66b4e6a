"""Allow or block web pages by their URL: by given rules, and by path templates learned from them.

Each host has a tree of path templates. Level by level, a segment that many of
the URLs in its place share stays as it is; all others, such as numbers and
titles, are variable and become ``*``. URLs that a rule decides are the labelled
ones; where they disagree within a template, the tree grows on below it. Branches of one parent whose labelled URLs are blocked at rates that could as well be
equal are merged, so that small branches are judged on more evidence. A template
is rejected if the smoothed share of blocked URLs in its branch is high and enough of its own URLs are labelled, and its
URLs without a rule of their own are blocked.

Everything is a DataFrame expression.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solestat.session import stored

#: (verdict, host, path): for the host and its subdomains, and for paths that begin so.
Rule = tuple[str, str, str]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (``A``-``Z`` lower-cased) and path of a URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, parts, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule], part: int | None = None) -> Column:
    """The longest rule that fits, as host and path, or its field ``part``; null if none does."""
    fits = [
        F.when(
            ((host == own) | F.endswith(host, F.lit(f".{own}"))) & F.startswith(path, F.lit(start)),
            F.lit(own + start if part is None else (verdict, own, start)[part]),
        )
        for verdict, own, start in sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    ]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def undecided(rows: DataFrame, level: int) -> bool:
    """Whether a template has both blocked and allowed URLs that go on at ``level``."""
    verdicts = rows.where(F.size("segments") > level).groupBy("host", "template").agg(F.min("ruled").alias("a"), F.max("ruled").alias("b"))
    return not verdicts.where("a != b").isEmpty()


def with_templates(urls: DataFrame, depth: int, least_share: float, least_urls: int) -> DataFrame:
    """Add ``parent`` and ``template`` to (host, path, ruled, ...), of ``depth`` levels and more where labelled URLs disagree."""
    rows = urls.withColumn("segments", F.split(F.substring("path", 2, 1 << 30), "/")).withColumns(
        {"parent": F.lit(""), "template": F.lit("")}
    )
    level = 0
    while level < depth or undecided(rows, level):
        rows = stored(rows.withColumn("segment", F.get("segments", F.lit(level))), "url-templates")
        node = ["host", "template"]
        counts = rows.where("segment is not null").groupBy(*node, "segment").agg(F.count("*").alias("n"))
        totals = counts.groupBy(*node).agg(F.sum("n").alias("total"))
        many = (F.col("n") >= least_share * F.col("total")) | (F.col("n") >= least_urls)
        shared = counts.join(totals, node).where((F.col("n") > 1) & many)
        shared = shared.select(*node, "segment", F.lit(True).alias("shared"))
        name = F.when(F.col("shared"), F.col("segment")).otherwise("*")
        longer = F.when(F.col("segment").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), name))
        parent = F.when(F.col("segment").isNull(), F.col("parent")).otherwise(F.col("template"))
        rows = rows.join(shared, [*node, "segment"], "left").withColumns({"parent": parent, "template": longer})
        rows, level = rows.drop("shared", "segment"), level + 1
    return stored(rows.drop("segments"), "url-templates")


def rejected_templates(urls: DataFrame, purity: float, prior_urls: float, least_known: float) -> DataFrame:
    """(host, template) of the branches with too many blocked URLs, from (host, parent, template, blocked)."""
    usual = urls.agg(F.avg("blocked")).first()[0] or 0.0
    leaves = urls.groupBy("host", "parent", "template").agg(
        F.count("*").alias("urls"), F.count("blocked").alias("n"), F.sum("blocked").alias("b")
    )
    leaves = leaves.where((F.col("n") > 0) & (F.col("n") >= least_known * F.col("urls")))
    siblings = Window.partitionBy("host", "parent").orderBy(F.col("b") / F.col("n"), "template")
    before_n, before_b = F.lag("n").over(siblings), F.lag("b").over(siblings)
    both = (F.col("b") + before_b) / (F.col("n") + before_n)
    variance = both * (1 - both) * (1 / F.col("n") + 1 / before_n)
    apart = F.pow(F.col("b") / F.col("n") - before_b / before_n, F.lit(2)) > 3.84 * variance  # at the 5 % level
    branch = F.sum(F.coalesce(apart.cast("int"), F.lit(0))).over(siblings.rowsBetween(Window.unboundedPreceding, 0))
    merged = Window.partitionBy("host", "parent", "branch")
    smoothed = (F.sum("b").over(merged) + prior_urls * usual) / (F.sum("n").over(merged) + prior_urls)
    judged = leaves.withColumn("apart", apart).withColumn("branch", branch)
    return judged.withColumn("purity", smoothed).where(F.col("purity") >= purity).select("host", "template")


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    depth: int = 3,
    least_share: float = 0.05,
    least_urls: int = 20,
    least_known: float = 0.1,
    purity: float = 0.8,
    prior_urls: float = 5,
) -> DataFrame:
    """(page_id, host, path, rule, verdict, template) for every row of ``pages`` (page_id, url).

    ``verdict`` is that of the longest rule that fits, or else ``block`` if the
    URL's template is rejected and ``allow`` if not. A template is rejected if at least
    ``purity`` of its branch is blocked, counting ``prior_urls`` more URLs at the
    overall rate, and rules decide at least ``least_known`` of its own URLs. A segment stays as it is if it has ``least_share`` of the URLs in
    its place or ``least_urls`` of them. A null URL or one without ``://`` has an empty host and path. Repeated rows are
    judged each; other columns are ignored; an empty table gives an empty result.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    host, path = F.col("host"), F.col("path")
    ruled = urls.withColumns({"rule": longest_rule(host, path, rules), "ruled": longest_rule(host, path, rules, 0)})
    rows = with_templates(ruled, depth, least_share, least_urls)
    labelled = rows.withColumn("blocked", (F.col("ruled") == "block").cast("int"))
    rejected = rejected_templates(labelled, purity, prior_urls, least_known).distinct().withColumn("learned", F.lit("block"))
    return rows.join(rejected, ["host", "template"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "learned", F.lit("allow")).alias("verdict"), "template"
    )


#: Sites to take and sections to leave out, as a crawl of the example domains needs them.
RULES: tuple[Rule, ...] = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every URL of ``pages`` by ``RULES`` and what they teach."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), RULES)
