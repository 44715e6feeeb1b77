"""URL filtering: a rule list first, then a tree of path templates for the rest.

Each host's paths form a tree of segments. Segment by segment, values too rare to
name a section of the site become wildcards, and sections whose labelled pages
look like those of their siblings are merged with them. What remains are
templates such as ``/~0/*``: any clean section, any page. A template is rejected when the share of unwanted
pages among its labelled ones, smoothed towards a low prior, exceeds a limit. The
labels are the pages that the rules decide, unless the caller brings others.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamlens.sinks.warehouse import materialize

#: (host and all its subdomains, start of the path, verdict); the longest fitting rule wins.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

#: Segments always told apart; deeper ones only below templates that hold both unwanted and other pages.
DEPTH = 3
#: A segment value names a section if it has so many pages, however large the host is.
SECTION_PAGES = 3
#: Labelled pages that the prior counts for, and the share of unwanted pages that it assumes.
PRIOR_PAGES, PRIOR_SHARE = 5.0, 0.1
REJECT_FROM = 0.5
#: Sections are alike if their unwanted shares fall into one band of this width on the arcsine scale, where
#: a distance means as many standard errors at any share. The bands part at about 23 % and 71 %.
BAND = 1.0


def url_host(url: Column) -> Column:
    """Between ``://`` and the next ``/``, ``?``, ``#`` or the end, A to Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """(name, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for domain, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):  # later, longer ones override
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _smoothed(unwanted: Column, labelled: Column) -> Column:
    return (unwanted + PRIOR_PAGES * PRIOR_SHARE) / (labelled + PRIOR_PAGES)


def path_templates(pages: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``host``, ``path`` and ``template`` of every distinct host and path in ``pages``.

    ``pages`` has ``host``, ``path`` and ``unwanted`` (true, false, or null where unlabelled).
    The first ``depth`` segments are told apart, and further ones until no template
    that goes on mixes unwanted pages with others.
    """
    paths = (pages.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.count("unwanted").alias("labelled"),
                                               F.count_if("unwanted").alias("bad"))
             .withColumn("segments", F.split(F.regexp_replace("path", "^/", ""), "/")).withColumn("template", F.lit("")))
    paths = materialize(paths)
    for level in count():
        paths = paths.withColumn("value", F.try_element_at("segments", F.lit(level + 1)))
        node = ["host", "template"]
        if level >= depth:
            sums = paths.groupBy(*node).agg(*(F.sum(c).alias(c) for c in ("n", "bad")), F.count("value").alias("go_on"))
            if sums.where(f"go_on > 0 and bad > 0 and bad < n and n >= {SECTION_PAGES}").isEmpty():
                return paths.drop("value")
        values = paths.where("value is not null").groupBy(*node, "value").agg(*(F.sum(c).alias(c) for c in ("n", "labelled", "bad")))
        values = values.where(F.col("n") >= SECTION_PAGES)
        share = _smoothed(F.col("bad"), F.col("labelled"))
        alike = F.floor(2 * F.asin(F.sqrt(share)) / BAND).cast("string")
        sections = values.select(*node, "value", F.concat(F.lit("~"), alike).alias("section"))
        paths = (paths.join(sections, [*node, "value"], "left")
                 .withColumn("template", F.when(F.col("value").isNull(), F.col("template"))
                             .otherwise(F.concat("template", F.lit("/"), F.coalesce("section", F.lit("*"))))).drop("section", "value"))
        paths = materialize(paths)


def filter_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: tuple = RULES, unwanted: Column | None = None) -> DataFrame:
    """A verdict for every row of ``pages``: by the rules, else by its host's templates.

    Returns ``id_col``, ``host``, ``path``, ``rule`` (null where none fits),
    ``template`` (``~0`` to ``~3`` stand for merged sections, by rising share of unwanted pages, ``*`` for values that vary; null
    under a rule), ``purity`` (smoothed share of unwanted pages in the template)
    and ``verdict`` (``allow`` or ``block``). ``unwanted`` labels pages with true or
    false, null where unknown; by default the rules' verdicts do. A null url, or
    one without ``://``, has an empty host and path. Repeated rows are judged alike.
    """
    label = F.lit(None).cast("boolean") if unwanted is None else unwanted
    parsed = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"), label.alias("given"))
    ruled = parsed.withColumn("hit", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.withColumn("unwanted", F.coalesce("given", F.col("hit.verdict") == "block") if unwanted is None else F.col("given"))
    paths = path_templates(ruled)
    judged = paths.groupBy("host", "template").agg(_smoothed(F.sum("bad"), F.sum("labelled")).alias("purity"))
    judged = paths.select("host", "path", "template").join(judged, ["host", "template"])
    open_rows = ruled.where("hit is null").select("id", "host", "path").join(judged, ["host", "path"])
    verdict = F.when(F.col("purity") > REJECT_FROM, "block").otherwise("allow")
    nothing = F.lit(None)
    return (open_rows.select("id", "host", "path", nothing.cast("string").alias("rule"), verdict.alias("verdict"), "template", "purity")
            .unionByName(ruled.where("hit is not null").select("id", "host", "path", "hit.rule", "hit.verdict", nothing.cast("string").alias("template"),
                                                               nothing.cast("double").alias("purity")))
            .withColumnRenamed("id", id_col))


def filter_urls_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A verdict for the url of every page."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
