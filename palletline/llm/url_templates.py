"""Web pages judged by their address: host rules and a tree of path templates.

Each host's paths form a tree of segments.  Level by level, a segment that only
a few pages use is a variable part and becomes a wildcard; branches whose shares
of bad pages do not differ statistically are merged.  A template grows as long
as its pages have further segments and are both good and bad.  Finished
templates are judged by the smoothed share of labelled pages under them that are
good.  Everything is counted by grouping, so a host with a third of all pages is
no heavier for any one task.

Odd rows: a null address, or one without ``://``, has an empty host and path and
is judged with the others of that kind.  Pages without labels follow the average.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palletline.llm.tables import saved

# A segment is kept by name if so many pages use it, however many are beside it.
NAMED_PAGES = 5
# Neighbouring branches merge while their shares differ by less than so many
# standard errors.
MERGE_Z = 1.96
# Segments are sorted by their share of good pages into so many bins.
BINS = 20
# Templates are smoothed with so many pages of average quality, and rejected
# below this purity.
PRIOR_PAGES, LEAST_PURITY = 10.0, 0.5


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and paths with a given start."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
         Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit("")))


def _surprise(good: Column, labelled: Column, average: Column) -> Column:
    """Log-likelihood ratio of a segment's own share of good pages against the
    average: a share as far off arises by chance with at most exp(-surprise)."""
    def part(count: Column, expected: Column) -> Column:
        return F.when(count > 0, count * F.log(count / (labelled * expected))).otherwise(0.0)
    return part(good, average) + part(labelled - good, 1 - average)


def _next_level(pages: DataFrame, level: int) -> DataFrame | None:
    """Extend each page's ``template`` by its segment of this level, named,
    merged with similar siblings, or as a wildcard.  Templates that no further
    segment can split stay as they are; None if all are such.

    A segment whose share of good pages differs from the average beside it goes
    into the bin of its own share, any other into the bin of the average.  The
    difference must be larger the more segments there are, or the chance finds
    among many small ones would add up to a branch that looks bad.
    """
    # With fewer longer paths no segment gets a name, and with labels of one kind
    # no part differs, so such a template is finished for all later levels.
    further = F.size("segments") > level
    mixed = (F.sum("good") > 0) & (F.sum("good") < F.sum("labelled"))
    growing = saved(pages.groupBy("template").agg(((F.count_if(further) >= NAMED_PAGES) & mixed).alias("grows"))
                    .where("grows"), "templates")
    if growing.isEmpty():
        return None
    here = pages.where(further).withColumn("segment", F.col("segments")[level])
    counted = here.groupBy("template", "segment").agg(
        F.count("*").alias("n"), F.sum("labelled").alias("labelled"), F.sum("good").alias("good"))
    supported = F.col("n") >= NAMED_PAGES
    beside = counted.groupBy("template").agg(
        ((F.sum("good") + 1) / (F.sum("labelled") + 2)).alias("average"), F.count_if(supported).alias("segments"))
    differs = (_surprise(F.col("good"), F.col("labelled"), F.col("average"))
               > MERGE_Z ** 2 / 2 + F.log("segments"))
    share = F.when(differs, F.col("good") / F.col("labelled")).otherwise(F.col("average"))
    binned = saved(counted.where(supported).join(beside, "template").join(growing, "template", "left_semi")
                   .withColumn("bin", F.floor(share * BINS)), "segments")

    # A template has at most BINS + 1 bins, so the windows below see a bounded
    # number of rows per template.
    bins = binned.groupBy("template", "bin").agg(
        F.sum("labelled").alias("labelled"), F.sum("good").alias("good"),
        F.min("segment").alias("first"), F.count("*").alias("size"))
    by_bin = Window.partitionBy("template").orderBy("bin")
    before = {c: F.lag(c).over(by_bin) for c in ("good", "labelled")}
    shares = [(g + 1) / (n + 2) for g, n in ((F.col("good"), F.col("labelled")), (before["good"], before["labelled"]))]
    pooled = (F.col("good") + before["good"] + 1) / (F.col("labelled") + before["labelled"] + 2)
    error = F.sqrt(pooled * (1 - pooled) * (1 / (F.col("labelled") + 1) + 1 / (before["labelled"] + 1)))
    apart = F.coalesce(F.abs(shares[0] - shares[1]) > MERGE_Z * error, F.lit(True)).cast("int")
    branch = Window.partitionBy("template", "branch")
    first, size = F.min("first").over(branch), F.sum("size").over(branch)
    # A branch is called by its first segment and the number of others.
    name = F.when(size == 1, first).otherwise(F.concat(first, F.lit("|+"), size - 1))
    branches = (bins.withColumn("apart", apart).withColumn("branch", F.sum("apart").over(by_bin))
                .select("template", "bin", name.alias("name")))
    named = binned.join(branches, ["template", "bin"]).select("template", "segment", "name")
    last = pages.withColumn("segment", F.get("segments", F.lit(level)))
    longer = F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*")))
    return (last.join(growing, "template", "left").join(named, ["template", "segment"], "left")
            .withColumn("template", F.when(F.col("grows") & F.col("segment").isNotNull(), longer)
                        .otherwise(F.col("template")))
            .drop("segment", "name", "grows"))


def judge_pages(pages: DataFrame, labels: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``,
    ``template`` and ``purity``.

    ``labels`` gives ``quality`` and ``toxic`` by ``doc_id``, the page's id; a
    page is good if its quality is 1 and it is not toxic.  The longest fitting
    rule decides; without one, the page's template does.
    """
    host, path = host_and_path(F.col("url"))
    good = ((F.coalesce("quality", F.lit(1)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("page_id")).agg(F.min(good).alias("good"))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    tree = (pages.select("page_id", host.alias("host"), path.alias("path")).join(marks, "page_id", "left")
            .withColumn("segments", segments)
            .withColumn("labelled", F.col("good").isNotNull().cast("int"))
            .withColumn("good", F.coalesce("good", F.lit(0))).withColumn("template", F.col("host")))
    tree = saved(tree, "pages")
    level = 0
    while (longer := _next_level(tree, level)) is not None:
        tree, level = saved(longer, "pages"), level + 1

    average = tree.agg(((F.sum("good") + 1) / (F.sum("labelled") + 1)).alias("average"))
    purity = (tree.groupBy("template").agg(F.sum("good").alias("g"), F.sum("labelled").alias("n"))
              .join(average).select("template", ((F.col("g") + PRIOR_PAGES * F.least("average", F.lit(1.0)))
                                                 / (F.col("n") + PRIOR_PAGES)).alias("purity")))
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("purity") < LEAST_PURITY, "block").otherwise("allow")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = r.fits(F.col("host"), F.col("path"))
        rule, verdict = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return (tree.join(purity, "template")
            .select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "template", "purity"))
