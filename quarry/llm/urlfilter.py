"""Allow or block URLs by rules and, where no rule fits, by path templates learned from them.

A path becomes a template by writing ``*`` for its variable segments: those that few URLs of
any host have at that place. Templates form one tree for each host and one that all hosts
share. The URLs that rules decide are its labelled examples. A page walks down the shared tree
and then its host's, through all segments of its path. A branch whose share of blocked
examples does not differ clearly from what the walk has found so far is merged with its parent;
any other moves the estimate to its own share, smoothed by the estimate before. A page whose
estimate ends above one half is blocked. Examples of one section say nothing about another.
All steps are built-in DataFrame functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIXED_URLS = 5  # URLs, over all hosts, that a segment needs at its place to stand for itself
PRIOR_WEIGHT = 4.0  # examples that the estimate of the parent counts for
SURE = 1.96  # standard errors by which a branch must differ to stay on its own

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str  # allow or block
    prefix: str  # host/path: fits the host and its subdomains where the path starts so


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both empty for a null URL or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def _first_fitting(rules: list[Rule], value: str) -> Column:
    """``value`` of the longest rule that fits ``host`` and ``path``, else null."""
    found = []
    for rule in sorted(rules, key=lambda r: -len(r.prefix)):
        host, _, path = rule.prefix.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(f"/{path}"))
        found.append(F.when(fits, F.lit(getattr(rule, value))))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _address() -> Column:
    return F.sha2(F.concat_ws("/", F.length("host"), "host", "path"), 256)


def _branches(root: Column) -> Column:
    """The tree nodes that the template ``parts`` passes below ``root``, from the top."""

    def deeper(walk: Column, part: Column) -> Column:
        node = F.xxhash64(walk["node"], part)
        return F.struct(F.concat(walk["nodes"], F.array(node)).alias("nodes"), node.alias("node"))

    start = F.struct(F.array().cast("array<bigint>").alias("nodes"), root.alias("node"))
    return F.aggregate("parts", start, deeper, lambda walk: walk["nodes"])


def _walks(urls: DataFrame) -> DataFrame:
    """One row per distinct address and tree node on its way: ``address, ruled, n, step, node``."""
    places = urls.groupBy("host", "path", "ruled").agg(F.count(F.lit(1)).alias("n")).select(
        _address().alias("address"), F.xxhash64("host").alias("site"), "ruled", "n",
        # What stands before the first slash is always empty.
        F.posexplode(F.expr("slice(split(path, '/'), 2, length(path))")).alias("place", "part"),
    )
    # Grouped by two columns but joined by one made of them, both sides are shuffled for the
    # join itself, so that Spark can split a segment that most URLs have.
    segment = F.concat_ws("/", "place", "part")
    fixed = places.groupBy("place", "part").agg(F.sum("n").alias("urls")).where(F.col("urls") >= FIXED_URLS)
    marked = places.withColumn("segment", segment).join(fixed.select(segment.alias("segment"), F.lit(True).alias("fixed")), "segment", "left")
    part = F.struct("place", F.when(F.col("fixed"), F.col("part")).otherwise("*").alias("part"))
    templates = marked.groupBy("address", "site", "ruled", "n").agg(F.sort_array(F.collect_list(part))["part"].alias("parts"))
    nodes = F.concat(_branches(F.lit(0).cast("bigint")), _branches(F.col("site")))
    return templates.select("address", "ruled", "n", F.posexplode(nodes).alias("step", "node"))


def _blocked_addresses(urls: DataFrame) -> DataFrame:
    """``address`` of every host and path without a rule that the templates block."""
    walks = _walks(urls)
    bad = F.when(F.col("ruled") == "block", F.col("n")).otherwise(0)
    examples = walks.where("ruled is not null").groupBy("node").agg(F.sum("n").alias("n"), F.sum(bad).alias("bad"))
    branch = F.xxhash64("node").alias("branch")  # again a key of its own for the join
    passed = walks.where("ruled is null").select("address", "step", branch).join(examples.select(branch, "n", "bad"), "branch")

    def move(estimate: Column, branch: Column) -> Column:
        error = F.sqrt(estimate * (1 - estimate) / branch["n"])
        own = (branch["bad"] + PRIOR_WEIGHT * estimate) / (branch["n"] + PRIOR_WEIGHT)
        return F.when(F.abs(branch["bad"] / branch["n"] - estimate) > SURE * error, own).otherwise(estimate)

    way = F.sort_array(F.collect_list(F.struct("step", "n", "bad")))
    return passed.groupBy("address").agg(F.aggregate(way, F.lit(0.5), move).alias("blocked")).where("blocked > 0.5")


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page's ``url``.

    The longest fitting rule decides; ``rule`` is its prefix. Otherwise the page's path template
    does; without any examples in its section a page is allowed. Null URLs and those
    without ``://`` have an empty host and path and are allowed. Rows given twice are judged
    twice; other columns are ignored.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).select(
        "*", _first_fitting(rules, "prefix").alias("rule"), _first_fitting(rules, "verdict").alias("ruled")
    )
    blocked = _blocked_addresses(urls).select(F.unhex("address").alias("address"), F.lit("block").alias("learned"))
    return urls.withColumn("address", F.unhex(_address())).join(blocked, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "learned", F.lit("allow")).alias("verdict")
    )
