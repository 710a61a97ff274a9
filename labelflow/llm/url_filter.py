"""Which URLs to allow: rules first, then what the rules say of pages with the same template.

A template is a path whose variable segments are wildcards, like ``/en/*``.  Each host's
paths form a tree: a segment that leads to enough of its parent's pages stays as it is,
all others share one wildcard branch.  Pages that a rule decides are the labelled ones.
Their share of blocked pages is a template's purity, smoothed by that of the same template
on all hosts.  Branches of one host that look alike and whose shares do not differ
clearly are merged; those that are nearly all blocked are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelflow.session import materialize

#: Verdict and rule; a rule is a host and the start of a path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"),
         ("allow", "org/fr/"))

#: A segment keeps its name with at least so many pages, and this share of its parent's.
MIN_PAGES, MIN_SHARE = 5, 0.01
#: Segments after these do not part templates any more.
MAX_DEPTH = 8
#: Labelled pages that the share on other hosts counts for.
PRIOR_PAGES = 2.0
#: Standard errors between two branches that stay apart.
APART = 2.0
#: Smoothed share of blocked pages from which a template is rejected.
REJECT = 0.8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in small letters, and the path without query and fragment.

    Both are empty if the URL is null or has no ``://``.
    """
    def part(number: int) -> Column:
        found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", number)
        return F.coalesce(found, F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule for the host or a parent domain whose path begins the path; else null."""
    chosen = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = (((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start))
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def with_templates(spark: SparkSession, urls: DataFrame) -> DataFrame:
    """Adds ``template`` to a table with ``host`` and ``path``."""
    segments = F.split(F.regexp_replace("path", "^/", ""), "/")
    rows = materialize(spark, urls.withColumn("template", F.lit("")).withColumn(
        "segments", F.when(F.col("path") == "", F.array().cast("array<string>")).otherwise(segments)),
        "url-segments")
    deepest = rows.agg(F.max(F.size("segments"))).first()[0] or 0
    branch = ["host", "template", "segment"]
    for depth in range(min(deepest, MAX_DEPTH)):
        rows = rows.withColumn("segment", F.get("segments", F.lit(depth)))
        counts = rows.where("segment is not null").groupBy(branch).agg(F.count("*").alias("pages"))
        parents = counts.groupBy("host", "template").agg(F.sum("pages").alias("total"))
        named = (counts.join(parents, ["host", "template"])
                 .where((F.col("pages") >= MIN_PAGES) & (F.col("pages") >= MIN_SHARE * F.col("total")))
                 .select(*branch, F.col("segment").alias("name")))
        step = F.concat(F.lit("/"), F.coalesce("name", F.lit("*")))
        rows = materialize(spark, rows.join(named, branch, "left").withColumn(
            "template", F.when(F.col("segment").isNull(), F.col("template"))
            .otherwise(F.concat("template", step))).drop("segment", "name"), "url-templates")
    return rows.drop("segments")


def template_verdicts(spark: SparkSession, labelled: DataFrame) -> DataFrame:
    """``host``, ``template``, ``purity`` and ``verdict`` of each template.

    ``labelled`` has a row per page with ``host``, ``template`` and ``blocked``: 1, 0 or
    null for pages without a label.
    """
    counts = [F.count("blocked").alias("known"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad")]
    templates = materialize(spark, labelled.groupBy("host", "template").agg(*counts), "templates")
    known, bad = templates.agg(F.sum("known"), F.sum("bad")).first()
    overall = F.lit((bad or 0) / known if known else 0.0)

    def smoothed(bad_pages: str, known_pages: str, prior: Column) -> Column:
        return (F.col(bad_pages) + PRIOR_PAGES * prior) / (F.col(known_pages) + PRIOR_PAGES)

    everywhere = templates.groupBy("template").agg(F.sum("bad").alias("bad"), F.sum("known").alias("known"))
    priors = everywhere.select("template", smoothed("bad", "known", overall).alias("prior"))
    rated = (templates.join(priors, "template")
             .withColumn("share", smoothed("bad", "known", F.col("prior")))
             .withColumn("weight", F.col("known") + PRIOR_PAGES)
             .withColumn("shape", F.regexp_replace("template", "[^/]+", "*")))

    alike = Window.partitionBy("host", "shape").orderBy("share", "template")
    share, weight = F.lag("share").over(alike), F.lag("weight").over(alike)
    pooled = (F.col("share") * F.col("weight") + share * weight) / (F.col("weight") + weight)
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("weight") + 1 / weight))
    apart = F.coalesce((F.col("share") - share > APART * error).cast("int"), F.lit(0))
    merged = Window.partitionBy("host", "shape", "branch")
    return (rated.withColumn("apart", apart).withColumn("branch", F.sum("apart").over(alike))
            .withColumn("purity", F.sum(F.col("share") * F.col("weight")).over(merged)
                        / F.sum("weight").over(merged))
            .select("host", "template", "purity",
                    F.when(F.col("purity") >= REJECT, "block").otherwise("allow").alias("verdict")))


def judge_urls(spark: SparkSession, pages: DataFrame,
               rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``template``, ``verdict`` of each row's ``url``.

    The verdict is that of the rule, if any, else that of the template.  Repeated rows
    are kept and count each time; other columns are ignored.  A URL without a host has an
    empty template.
    """
    host, path = host_and_path(F.col("url"))
    found = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocking = [rule for verdict, rule in rules if verdict == "block"]
    found = with_templates(spark, found.withColumn("blocked", F.col("rule").isin(blocking).cast("int")))
    by_rule = F.when(F.col("blocked") == 1, "block").when(F.col("blocked") == 0, "allow")
    return found.join(template_verdicts(spark, found), ["host", "template"]).select(
        "page_id", "host", "path", "rule", "template",
        F.coalesce(by_rule, F.col("verdict")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow each page, by the rules above and the templates they teach."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(spark, pages).select("page_id", "host", "path", "rule", "verdict")
