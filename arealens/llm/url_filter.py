"""URL filters: fixed rules first, then a tree of path templates per host.

Pages that a rule decides are the labelled examples. For every host a tree is
grown segment by segment. A segment that few pages of its branch share is
variable and becomes the wildcard ``*``; one that all pages share stays as it
is. Branches whose shares of blocked examples differ by no more than chance are
merged (``/junk|spam/*``), those without examples into the wildcard. Each
template's share of blocked examples is smoothed towards that of its parent,
and pages of a template that is nearly pure are blocked.

A level of the tree is a few groupings over all pages, so a host may be of any
size. The tree is as deep as examples of both kinds are left to tell apart.

Results for odd input: a NULL url, or one without ``://``, has an empty host and
path and is judged as a host of its own; repeated rows get equal verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.llm.common import pack, read, staged, unpack

#: Rules of host and path: what to do with URLs of the host and its subdomains below the path.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Segments of a path that always get a level of their own; what follows is one wildcard where no split is left.
DEPTH = 5
#: Least share of a branch's pages, and least pages, of a segment that isn't variable.
MIN_SHARE, MIN_PAGES = 0.02, 10
#: Standard errors by which blocked shares must differ to keep branches apart.
DIFFERENCE = 3.0
#: Examples that the parent's share counts as, and the least blocked share of a rejected template.
PRIOR, PURITY = 5.0, 0.9
BRANCHES = "array<struct<names: array<string>, bad: bigint, good: bigint>>"


def host_of(url: Column) -> Column:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, below = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + below)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _smoothed(parent: Column) -> Column:
    return (F.col("bad") + PRIOR * parent) / (F.col("bad") + F.col("good") + PRIOR)


def _alike(a: Column, b: Column) -> Column:
    """Whether the shares of blocked examples of two branches may be the same but for chance."""
    n, m = a["bad"] + a["good"], b["bad"] + b["good"]
    pooled = (a["bad"] + b["bad"]) / (n + m)
    error = F.sqrt(F.greatest(pooled * (1 - pooled), F.lit(0.01)) * (1 / n + 1 / m))
    return F.abs(a["bad"] / n - b["bad"] / m) <= DIFFERENCE * error


def _merged(branches: Column) -> Column:
    """Branches in order of their blocked shares, with those that are alike as one."""
    def add(found: Column, x: Column) -> Column:
        last = F.get(found, F.size(found) - 1)
        both = F.struct(F.concat(last["names"], x["names"]).alias("names"), (last["bad"] + x["bad"]).alias("bad"), (last["good"] + x["good"]).alias("good"))
        return F.when(_alike(last, x), F.concat(F.slice(found, F.lit(1), F.size(found) - 1), F.array(both))).otherwise(F.concat(found, F.array(x)))

    return F.aggregate(branches, F.array().cast(BRANCHES), add)


def _branches(below: DataFrame) -> DataFrame:
    """``h, t, names, share``: the branches that each template of a host splits into, by the next segment.

    At most 1 / MIN_SHARE segments are common enough for a branch of their own,
    so a template's branches are a short list, however many pages it has.
    """
    segments = staged(below.groupBy("host", "template", "segment").agg(
        F.count("*").alias("n"), F.sum("is_bad").alias("bad"), F.sum("is_good").alias("good"), F.min("share").alias("parent")), "url-segments")
    # written out, so that Spark knows these sums to be small and needn't gather a hot host's segments in one task
    whole = staged(segments.groupBy("host", "template").agg(F.sum("n").alias("all_n")), "url-templates")
    common = (F.col("n") >= MIN_PAGES) & (F.col("n") >= MIN_SHARE * F.col("all_n")) & ~F.col("segment").rlike(r"[*|]")
    only, labelled = F.col("n") == F.col("all_n"), F.col("bad") + F.col("good")
    named = segments.join(whole, ["host", "template"]).select("host", "template", "bad", "good", "parent", (common & only).alias("only"),
                                                              F.when(common & (only | (labelled > 0)), F.col("segment")).otherwise(F.lit("*")).alias("name"))
    named = named.groupBy("host", "template", "name").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.min("parent").alias("parent"), F.max("only").alias("only"))
    branch = F.struct((F.col("bad") / F.greatest(labelled, F.lit(1))).alias("rate"), F.array("name").alias("names"), "bad", "good")
    found = named.groupBy(F.col("host").alias("h"), F.col("template").alias("t")).agg(
        F.min("parent").alias("parent"), F.max(F.when(F.col("only"), F.col("name"))).alias("only"),
        F.sort_array(F.collect_list(F.when(labelled > 0, branch))).alias("branches"))
    found = found.withColumn("branches", _merged(F.transform("branches", lambda x: F.struct(x["names"].alias("names"), x["bad"].alias("bad"), x["good"].alias("good")))))
    # a template that isn't split keeps its share: the same examples count once, however deep the pages lie
    split = found.where("size(branches) > 1").select("h", "t", "parent", F.inline("branches")).select("h", "t", "names", _smoothed(F.col("parent")).alias("share"))
    return split.unionByName(found.where("only IS NOT NULL").select("h", "t", F.array("only").alias("names"), F.col("parent").alias("share")))


def _level(rows: DataFrame, depth: int) -> DataFrame:
    """Rows one segment further down the tree, with the share of blocked examples there."""
    rows = rows.withColumn("segment", F.get("segments", F.lit(depth)))
    found = staged(_branches(rows.where("segment IS NOT NULL")), "url-branches")
    rest = F.array_contains("names", "*")  # the branch of all segments without one of their own
    own = found.where(~rest).select("h", "t", F.array_join(F.sort_array("names"), "|").alias("name"), F.col("share").alias("own"), F.explode("names").alias("s"))
    other = found.where(rest).select("h", "t", F.col("share").alias("other"))
    rows = rows.join(own, (rows["host"] == own["h"]) & (rows["template"] == own["t"]) & (rows["segment"] == own["s"]), "left").drop("h", "t", "s")
    rows = rows.join(other, (rows["host"] == other["h"]) & (rows["template"] == other["t"]), "left").drop("h", "t")
    further = F.col("segment").isNotNull()
    return rows.withColumns({
        "share": F.when(further, F.coalesce("own", "other", "share")).otherwise(F.col("share")),
        "template": F.when(further, F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*")))).otherwise(F.col("template"))}).drop("own", "other", "name", "segment")


def _folded(rows: DataFrame, depth: int) -> DataFrame:
    """Rows with all segments from ``depth`` on as one wildcard, in branches that no further level can split."""
    counts = rows.groupBy(F.col("host").alias("h"), F.col("template").alias("t")).agg(
        F.count("*").alias("n"), F.sum("is_bad").alias("bad"), F.sum("is_good").alias("good"))
    mixed = staged(counts.where((F.col("n") > MIN_PAGES) & (F.col("bad") > 0) & (F.col("good") > 0)).select("h", "t"), "url-mixed")
    rows = rows.join(mixed, (rows["host"] == mixed["h"]) & (rows["template"] == mixed["t"]), "left")
    folded = F.concat(F.slice("segments", 1, depth), F.array(F.lit("*")))
    return rows.withColumn("segments", F.when(F.col("h").isNull(), folded).otherwise(F.col("segments"))).drop("h", "t")


def judged_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """The pages with ``host, path, rule, template``, the template's blocked ``share``, and the ``verdict``."""
    rows = pack(pages, host=host_of(pages["url"]), path=path_of(pages["url"]))
    rows = rows.withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
    said = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    rows = staged(rows.withColumn("said", F.when(F.col("rule").isNotNull(), said)), "url-rules")
    rows = rows.withColumns({"is_bad": F.coalesce(F.col("said") == "block", F.lit(False)).cast("long"), "is_good": F.coalesce(F.col("said") == "allow", F.lit(False)).cast("long"),
                             "segments": F.filter(F.split("path", "/"), lambda x: x != "")})
    bad, good = rows.agg(F.coalesce(F.sum("is_bad"), F.lit(0)), F.coalesce(F.sum("is_good"), F.lit(0))).first()
    hosts = rows.groupBy(F.col("host").alias("h")).agg(F.sum("is_bad").alias("bad"), F.sum("is_good").alias("good"))
    hosts = staged(hosts.select("h", _smoothed(F.lit((bad + 1) / (bad + good + 2))).alias("share")), "url-hosts")
    # written out, so that the first level groups rows as stored, not a whole host per task
    rows = staged(rows.join(hosts, rows["host"] == hosts["h"]).drop("h").withColumn("template", F.lit("")), "url-level")
    for depth in range(DEPTH):
        rows = staged(_level(rows, depth), "url-level")
    done, depth = [], DEPTH
    while not rows.where(F.size("segments") > depth).isEmpty():
        done.append(rows.where(F.size("segments") <= depth))
        rows = staged(_level(_folded(rows.where(F.size("segments") > depth), depth), depth), "url-level")
        depth += 1
    for ended in done:
        rows = rows.unionByName(ended)
    verdict = F.coalesce("said", F.when(F.col("share") >= PURITY, F.lit("block")).otherwise(F.lit("allow")))
    return unpack(rows.withColumn("verdict", verdict), "host", "path", "rule", "template", "share", "verdict")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL and the rule or template behind it."""
    return judged_urls(read(spark, root, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "template", "share")
