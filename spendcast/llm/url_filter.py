"""URL filter: explicit rules first, then a tree of path templates per host.

URLs that a rule covers are labelled by it. The others are judged by their template: the path of a
host with variable segments replaced by wildcards. Branches whose labels do not differ
statistically from the rest of their parent are merged, and a template is blocked if enough of its
labelled URLs are. A template with few labels leans on the same section of other hosts under the same top-level
domain, and where that has few labels, on all URLs. Numbered segments, merged labelled branches and rare branches without labels have
a wildcard each, so that no branch is judged by labels of another kind.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.scratch import Scratch
from spendcast.operators.joins import broadcast_if_small
from spendcast.sources.tables import read_table


#: Wildcards of a template: segments with digits, merged labelled branches, rare branches without labels.
NUMBERED, MERGED, RARE = "*", "*merged", "*rare"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


#: Production rules: one top-level domain is trusted but for one site's English pages, and another's
#: Spanish and French pages are blocked.
RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


@dataclass(frozen=True)
class TemplateSettings:
    """Tree depth (longer paths share their rest), smallest share of its parent that keeps a segment
    from being variable, labelled URLs needed to merge a branch, deviations that tell branches apart,
    strength of the smoothing towards the overall rate, and the purity that blocks a template."""

    depth: int = 4
    least_share: float = 0.01
    least_labels: int = 5
    deviations: float = 2.0
    smoothing: float = 5.0
    block_from: float = 0.8


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty without ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2))
    return F.translate(host, upper, lower), path


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest fitting rule as ``struct(rule, verdict)``, else null."""
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [F.when((F.concat(F.lit("."), host).endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def path_templates(paths: DataFrame, scratch: Scratch, settings: TemplateSettings) -> DataFrame:
    """Template of every path: ``host, path, template``.

    ``paths(host, path, urls, labelled, blocked)`` has one row per host and path with the numbers of
    its URLs. The tree grows one level at a time from grouped counts, so a host with very many
    paths is summed in parts and never gathered.
    """
    rest = F.split(F.regexp_replace("path", "/+$", ""), "/")
    nodes = paths.withColumn("segments", F.slice(rest, 2, 1 << 30)).withColumn("template", F.lit(""))
    for level in range(settings.depth):
        nodes = nodes.withColumn("segment", F.get("segments", F.lit(level)))
        counts = nodes.where("segment IS NOT NULL").groupBy("host", "template", "segment").agg(
            F.sum("urls").alias("urls"), F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
        parents = counts.groupBy("host", "template").agg(
            F.sum("urls").alias("all_urls"), F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
        rate = F.try_divide("all_blocked", "all_labelled")
        spread = F.sqrt(F.try_divide(rate * (1 - rate), F.col("labelled")))
        rare = F.col("urls") < F.col("all_urls") * settings.least_share
        alike = (F.col("labelled") >= settings.least_labels) & (
            F.abs(F.try_divide("blocked", "labelled") - rate) <= settings.deviations * spread)
        name = (F.when(F.col("segment").rlike("[0-9]"), NUMBERED).when(alike, MERGED).when(rare & (F.col("labelled") == 0), RARE)
                .when(rare & (F.col("labelled") < settings.least_labels), MERGED).otherwise(F.col("segment")))
        # Most paths can lie below one parent; sent to all tasks where they are few, parents leave those paths spread out.
        named = counts.join(broadcast_if_small(scratch.save(parents)), ["host", "template"]).select("host", "template", "segment", name.alias("name"))
        nodes = nodes.join(named, ["host", "template", "segment"], "left").withColumn(
            "template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), "name"))
        ).drop("segment", "name")
        nodes = scratch.save(nodes)
    deeper = F.when(F.size("segments") > settings.depth, "/**").otherwise("")
    return nodes.select("host", "path", F.concat("template", deeper).alias("template"), "urls", "labelled", "blocked")


def path_purity(paths: DataFrame, scratch: Scratch, settings: TemplateSettings = TemplateSettings()) -> DataFrame:
    """``host, path, template, purity`` of ``paths(host, path, urls, labelled, blocked)``.

    ``purity`` is the share of blocked URLs among the template's labelled ones, smoothed towards that of the section: the first
    segment of the path on all hosts of the top-level domain. A section is smoothed towards the overall share, which alone never
    blocks a URL.
    """
    templates = path_templates(paths, scratch, settings)
    first = F.coalesce(F.get(F.split("path", "/"), F.lit(1)), F.lit(""))
    templates = templates.withColumns({"domain": F.substring_index("host", ".", -1), "section": F.when(first.rlike("[0-9]"), NUMBERED).otherwise(first)})
    labelled, blocked = paths.agg(F.coalesce(F.sum("labelled"), F.lit(0)), F.coalesce(F.sum("blocked"), F.lit(0))).first()
    overall = F.lit(min(blocked / labelled if labelled else 0.0, settings.block_from / 2))

    def smoothed(towards: Column) -> Column:
        return (F.sum("blocked") + settings.smoothing * towards) / (F.sum("labelled") + settings.smoothing)

    counts = templates.groupBy("domain", "section", "host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    sections = counts.groupBy("domain", "section").agg(smoothed(overall).alias("usual"))
    # A merged template can span sections; it leans on each by its labelled URLs.
    weight = F.col("labelled") + 1
    judged = scratch.save(counts.join(sections, ["domain", "section"]).groupBy("host", "template").agg(
        smoothed(F.sum(F.col("usual") * weight) / F.sum(weight)).alias("purity")))
    return templates.select("host", "path", "template").join(judged, ["host", "template"])


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES, *, url_col: str = "url",
               settings: TemplateSettings = TemplateSettings()) -> DataFrame:
    """``pages`` with ``host, path, rule, template, purity, verdict``; earlier columns of these names are replaced.

    ``verdict`` is ``allow`` or ``block``: the longest fitting rule's, else the template's by its ``purity`` (see
    ``path_purity``). Null URLs and those without a host are allowed.
    """
    scratch = Scratch(pages.sparkSession)
    host, path = split_url(F.col(url_col))
    pages = pages.drop("host", "path", "rule", "template", "purity", "verdict").withColumns({"host": host, "path": path})
    found = matching_rule(F.col("host"), F.col("path"), rules)
    pages = pages.withColumn("_found", found)
    paths = scratch.save(pages.groupBy("host", "path").agg(
        F.count("*").alias("urls"), F.count("_found").alias("labelled"),
        F.count(F.when(F.col("_found.verdict") == "block", 1)).alias("blocked")))
    verdicts = path_purity(paths, scratch, settings)
    return pages.join(verdicts, ["host", "path"]).select(
        *[c for c in pages.columns if c != "_found"], F.col("_found.rule").alias("rule"), "template", "purity",
        F.coalesce("_found.verdict", F.when(F.col("purity") >= settings.block_from, "block").otherwise("allow")).alias("verdict"))


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, source_dir, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity")
