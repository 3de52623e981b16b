"""URL filter: configured rules, and a tree of path templates for the addresses that no rule covers.

Per host, path segments that vary become wildcards: those that hold a digit,
and those of a place in the tree with many different values, at any depth.  A
branch is merged with the one above it when it has no labelled addresses, or
when its share of blocked ones does not differ from there.  So each address is
judged by the deepest branch that says something of its own, up to the whole
host.  It is rejected when the blocked share there, smoothed towards the share
over all labelled addresses, is high.

Everything is made of DataFrame functions.  Addresses are counted per host and
digit-free path before any shuffle, and the few templates that result are
joined back with salted keys, so a host with a third of all pages is spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.joins import salted_lookup
from tidepool.sources.landing import land

MANY = 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of an address; both empty for null and without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest (host, path, verdict) rule that fits, as its text and its verdict; null where none does.

    A rule fits its host and all subdomains when the path starts with the rule's path.
    """
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, rule_verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        text = F.when(fits, F.lit(rule_host + rule_path)).otherwise(text)
        verdict = F.when(fits, F.lit(rule_verdict)).otherwise(verdict)
    return text, verdict


def _generalised(nodes: DataFrame, level: int) -> DataFrame:
    """Turn the segments at ``level`` into wildcards where a place in the tree has many different ones."""
    above = F.slice("segments", 1, level)
    here = F.get("segments", F.lit(level))
    places = nodes.where(F.size("segments") > level).select("host", above.alias("above"), here.alias("here")).distinct()
    many = places.groupBy("host", "above").count().where(F.col("count") > MANY).select(
        "host", "above", F.lit(True).alias("many"))
    marked = salted_lookup(nodes.withColumn("above", above), many, ["host", "above"], ["key"])
    wild = F.transform("segments", lambda x, i: F.when((i == level) & F.col("many"), "*").otherwise(x))
    return marked.withColumn("segments", F.when(F.col("many"), wild).otherwise(F.col("segments"))).drop("above", "many")


def _wide_levels(nodes: DataFrame) -> list[int]:
    """The depths at which a host has many different segments; at no other can a place in its tree have as many."""
    seen = nodes.select("host", F.posexplode("segments").alias("level", "segment")).distinct()
    wide = seen.groupBy("host", "level").count().where(F.col("count") > MANY).select("level").distinct()
    return sorted(r.level for r in wide.collect())


def _verdicts(nodes: DataFrame, reject: float, strength: float) -> DataFrame:
    """(host, key, rejected) from the labelled counts of templates, each branch merged upwards unless it differs."""
    sums = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    templates = nodes.groupBy("host", "segments").agg(*sums)
    # a branch is named by the hash of the segments that lead to it
    above = F.transform(F.sequence(F.lit(0), F.size("segments")), lambda i: F.xxhash64(F.slice("segments", F.lit(1), i)))
    paths = templates.withColumn("above", above).select("*", F.posexplode("above").alias("depth", "branch")).withColumn(
        "parent", F.get("above", F.col("depth") - 1)).drop("above")

    branches = land(paths.where("labelled > 0").groupBy("host", "depth", "branch", "parent").agg(*sums), "url_branches")
    parents = branches.select("host", (F.col("depth") + 1).alias("depth"), F.col("branch").alias("parent"), (
        F.col("blocked") / F.col("labelled")).alias("share"))
    compared = salted_lookup(branches, parents, ["host", "depth", "parent"], ["branch"])
    error = F.sqrt((F.col("share") * (1 - F.col("share")) + 0.01) / F.col("labelled"))
    differs = F.abs(F.col("blocked") / F.col("labelled") - F.col("share")) > 2 * error
    telling = compared.where((F.col("depth") == 0) | differs).select(
        "host", "depth", "branch", F.struct("depth", "labelled", "blocked").alias("evidence"))

    found = salted_lookup(paths.select("host", "segments", "depth", "branch"), telling, ["host", "depth", "branch"], ["segments"])
    deepest = found.groupBy("host", "segments").agg(F.max("evidence").alias("evidence"))
    overall = nodes.agg((F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1))).alias("overall"))
    count = lambda c: F.coalesce(F.col(f"evidence.{c}"), F.lit(0))
    purity = (count("blocked") + strength * F.col("overall")) / (count("labelled") + strength)
    judged = deepest.join(F.broadcast(overall)).select("host", "segments", (purity >= reject).alias("rejected"))
    return salted_lookup(nodes, judged, ["host", "segments"], ["key"]).select("host", "key", "rejected")


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]], reject: float = 0.8, strength: float = 2.0,
          page_id: str = "page_id", url: str = "url") -> DataFrame:
    """(page_id, host, path, rule, template_rejected, verdict) for every page.

    Addresses that a rule covers are the labelled ones.  The others get the
    verdict of their template.  Null addresses and those without a host are
    one template of their own.  Repeated rows get one verdict each.  Other
    columns are not read.
    """
    host, path = host_and_path(F.col(url).cast("string"))
    rows = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    rule, label = matching_rule(F.col("host"), F.col("path"), rules)
    key = F.regexp_replace("path", r"[^/]*[0-9][^/]*", "*")
    rows = rows.withColumns({"rule": rule, "label": label, "key": key})

    nodes = rows.groupBy("host", "key").agg(F.count("label").alias("labelled"), F.count_if(
        F.col("label") == "block").alias("blocked"))
    segments = F.filter(F.split("key", "/"), lambda x: x != "")
    nodes = land(nodes.withColumn("segments", segments), "url_nodes")
    for level in _wide_levels(nodes):
        nodes = land(_generalised(nodes, level), "url_nodes")
    judged = land(_verdicts(nodes, reject, strength), "url_templates")
    verdict = F.coalesce("label", F.when(F.col("rejected"), "block").otherwise("allow"))
    return salted_lookup(rows, judged, ["host", "key"], ["page_id", "path"]).select(
        "page_id", "host", "path", "rule", F.col("rejected").alias("template_rejected"), verdict.alias("verdict"))
