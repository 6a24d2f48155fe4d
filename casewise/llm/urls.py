"""URL filtering by explicit rules and by what is known about similar addresses.

The paths of each host form a tree of templates. Digits are generalised first, then every
place in the tree that takes many different values becomes a wildcard. Branches whose
labelled pages do not differ significantly from their siblings' share the siblings' labels.
A template is rejected when its smoothed share of bad labelled pages is high.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.session import reliable_checkpoint

MANY_VALUES = 20
SIGNIFICANT = 1.96
PRIOR_PAGES = 4
REJECTED_SHARE = 0.7


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path after the host, without query and fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of a short list of rules (``host/path``) that fits, or null.

    A rule fits its host and all subdomains when the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        its_host, slash, its_path = rule.partition("/")
        fits = ((host == its_host) | host.endswith("." + its_host)) & path.startswith(slash + its_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def page_words(html: Column) -> Column:
    """The visible words of a page in lower case, one space apart."""
    hidden = r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    return F.regexp_replace(F.lower(F.regexp_replace(F.coalesce(html, F.lit("")), hidden, " ")), r"[^\p{L}\p{N}]+", " ")


def unwanted_page(html: Column, unwanted_words: str, least_words: int = 50, least_share: float = 0.02) -> Column:
    """True for pages that keep speaking of unwanted things, false for other texts, null for short ones.

    ``unwanted_words`` are alternatives of a regular expression, each a whole word.
    """
    words = page_words(html)
    total = F.size(F.split(F.trim(words), " "))
    unwanted = F.regexp_count(words, F.lit(rf"\b(?:{unwanted_words})\b"))
    return F.when(total >= least_words, unwanted >= least_share * total)


def _templates(branches: DataFrame) -> DataFrame:
    """``branches`` (host, shape, ...) with a template: places with many values become ``*``.

    Level by level, down to the full depth. A branch that shares its template so far with no
    other one is done at once, so the rounds are as many as the parts that two paths share.
    """
    moving, done, level = branches.withColumn("template", F.lit("")), [], 0
    while not moving.isEmpty():
        part = F.try_element_at("_shape", F.lit(level + 1))
        values = moving.groupBy("host", "template", part.alias("value")).agg(F.count("*").alias("n"))
        about = values.groupBy("host", "template").agg((F.count("value") > MANY_VALUES).alias("many"), (F.sum("n") == 1).alias("alone"))
        moving = moving.join(about, ["host", "template"])
        rest = F.array_join(F.transform(F.slice("_shape", level + 1, F.greatest(F.size("_shape"), F.lit(1))), lambda s: F.concat(F.lit("/"), s)), "")
        step = F.when(F.col("alone"), rest).otherwise(F.coalesce(F.concat(F.lit("/"), F.when(F.col("many"), "*").otherwise(part)), F.lit("")))
        ends = F.col("alone") | (F.size("_shape") <= level + 1)
        moved = reliable_checkpoint(moving.withColumns({"template": F.concat("template", step), "ends": ends}).drop("many", "alone"))
        done.append(moved.where("ends").drop("ends"))
        moving, level = moved.where("not ends").drop("ends"), level + 1
    return reduce(DataFrame.unionByName, done, branches.withColumn("template", F.lit("")).limit(0))


def judge_urls(pages: DataFrame, bad: Column, rules: dict[str, str], url_column: str = "url") -> DataFrame:
    """``pages`` with a verdict on every URL: the longest fitting rule's, else the tree's.

    ``bad`` tells the label of a page: true, false, or null where it is unknown. It may use
    the columns host, path and rule. Null URLs and those without ``://`` have an empty host
    and path and are judged like any other. Templates without labelled pages are allowed
    unless bad pages prevail among all labelled ones. Repeated rows count each time.

    Adds (host, path, rule, template, bad_share, verdict: ``allow`` or ``block``); columns
    of these names are replaced.
    """
    pages = pages.withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
    pages = pages.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    shape = F.filter(F.split(F.regexp_replace("path", "[0-9]+", "0"), "/"), lambda s: s != "")
    label = bad.cast("int")
    branches = pages.groupBy("host", shape.alias("_shape")).agg(F.count(label).alias("labelled"), F.coalesce(F.sum(label), F.lit(0)).alias("bad"))
    branches = _templates(reliable_checkpoint(branches))

    templates = branches.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    templates = templates.withColumn("parent", F.regexp_replace("template", "/[^/]*$", ""))
    siblings = Window.partitionBy("host", "parent")
    n, k = F.col("labelled"), F.col("bad")
    others, others_bad = F.sum(n).over(siblings) - n, F.sum(k).over(siblings) - k
    pooled = F.try_divide(k + others_bad, n + others)
    error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), n) + F.try_divide(F.lit(1.0), others)))
    gap = F.abs(F.try_divide(k, n) - F.try_divide(others_bad, others))
    templates = templates.withColumn("apart", F.coalesce(gap > SIGNIFICANT * error, F.lit(False)))
    group = Window.partitionBy("host", "parent", F.when(F.col("apart"), F.col("template")))
    overall = templates.agg(F.try_divide(F.sum("bad"), F.sum("labelled")).alias("share")).first()["share"] or 0.0
    share = (F.sum("bad").over(group) + PRIOR_PAGES * overall) / (F.sum("labelled").over(group) + PRIOR_PAGES)
    shares = templates.select("host", "template", share.alias("bad_share"))

    judged = branches.select("host", "_shape", "template").join(shares, ["host", "template"])
    found = pages.drop("template", "bad_share").withColumn("_shape", shape).join(judged, ["host", "_shape"]).drop("_shape")
    by_rule = F.create_map(*(F.lit(x) for item in rules.items() for x in item)) if rules else F.lit(None)
    verdict = F.when(F.col("rule").isNotNull(), by_rule[F.col("rule")] if rules else F.lit(None))
    return found.withColumn("verdict", F.coalesce(verdict, F.when(F.col("bad_share") >= REJECTED_SHARE, "block").otherwise("allow")))
