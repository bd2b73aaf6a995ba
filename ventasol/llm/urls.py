"""URL filter: host and path rules, and association rules for the URLs that no such rule decides.

Spark's FP-growth mines which combinations of URL tokens go with a blocked or an allowed page. Rules that hold often
enough, surely enough and more often than chance are kept, less those that a shorter rule says as well. Each combination of tokens in the data
finds its rules through an inverted index from tokens to rules; the surest rule decides, then the most frequent.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventasol.llm.storage import stored

ALLOW, BLOCK, OPEN = "allow", "block", "open"
SUPPORT, CONFIDENCE = 0.005, 0.6
# How much surer than the verdict's share of all labels a mined rule has to be.
LIFT = 1.1
_LABEL = "verdict="


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty without a ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: F.Column, path: F.Column, rules: dict[str, str]) -> F.Column:
    """The longest rule (like ``example.net/en/``) that covers a host or a parent of it and starts its path, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        covers = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def url_tokens(host: F.Column, path: F.Column) -> F.Column:
    """Distinct tokens of a URL: words of the host, its last two labels, and path segments with numbers as ``#``."""
    words = F.transform(F.split(host, r"[.\-_]"), lambda x: F.concat(F.lit("host:"), x))
    site = F.concat(F.lit("site:"), F.regexp_extract(host, r"([^.]*\.)?[^.]*$", 0))
    parts = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, r"[0-9]+", "#")))
    return F.array_sort(F.array_distinct(F.concat(words, F.array(site), F.filter(parts, lambda x: x != "path:"))))


def tested_tokens(rules: dict[str, str]) -> list[str]:
    """Tokens that the given rules look at.

    Labels come from those rules, so these tokens go with a verdict by definition and say nothing about other URLs.
    """
    found = set()
    for rule in rules:
        domain, _, start = rule.partition("/")
        found |= {f"site:{domain}", *(f"host:{x}" for x in domain.split(".")), *(f"path:{x}" for x in start.split("/") if x)}
    return sorted(found)


def mine(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """(rule_id, tokens, verdict, confidence, support) from ``labelled`` (tokens, verdict).

    A rule is dropped when the rule of one of its tokens alone is as sure and has the same verdict. Their number is
    bounded by the support: it doesn't grow with the corpus.
    """
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit(_LABEL), "verdict")).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    rules = (found.where(F.col("consequent")[0].startswith(_LABEL) & (F.col("lift") >= LIFT))
             .where(~F.exists("antecedent", lambda x: x.startswith(_LABEL)))
             .select(F.array_sort("antecedent").alias("tokens"), F.substring_index(F.col("consequent")[0], "=", -1).alias("verdict"),
                     "confidence", "support"))
    rules = stored(rules.withColumn("rule_id", F.xxhash64("tokens", "verdict")), "url-rules")
    single = rules.where(F.size("tokens") == 1).select(F.col("tokens")[0].alias("token"), "verdict", F.col("confidence").alias("alone"))
    said = (rules.where(F.size("tokens") > 1).select("rule_id", "verdict", "confidence", F.explode("tokens").alias("token"))
            .join(single, ["token", "verdict"]).where("alone >= confidence").select("rule_id").distinct())
    return rules.join(said, "rule_id", "left_anti")


def predict(tokens: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """(tokens, mined) for distinct token sets: the verdict of the best rule whose tokens they all hold, or ``default``."""
    index = rules.select("rule_id", "verdict", "confidence", "support", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    hits = (tokens.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
            .groupBy("tokens", "rule_id", "verdict", "confidence", "support", "size").count().where("count = size"))
    best = hits.groupBy("tokens").agg(F.max_by("verdict", F.struct("confidence", "support", "size", "rule_id")).alias("mined"))
    return tokens.join(best, "tokens", "left").select("tokens", F.coalesce("mined", F.lit(default)).alias("mined"))


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """page_id, host, path, rule and verdict of every page (``page_id``, ``url``).

    The URLs that ``rules`` (rule: allow or block) decide are the labels from which the association rules are mined for
    the rest, from other tokens than those that ``rules`` test. A null URL, or one without ``://``, has an empty host and path. Without any label, the rest is allowed.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, said in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(said)).otherwise(verdict)
    tokens = F.array_except(url_tokens(F.col("host"), F.col("path")), F.array(*map(F.lit, tested_tokens(rules))).cast("array<string>"))
    parts = parts.withColumn("verdict", verdict).withColumn("tokens", tokens)
    # Undecided URLs take part under a label of their own: a token counts as sure only if few of them hold it too.
    mined = mine(parts.select("tokens", F.coalesce("verdict", F.lit(OPEN)).alias("verdict"))).where(F.col("verdict") != OPEN)
    open_sets = predict(parts.where("verdict is null").select("tokens").distinct(), mined)
    return (parts.join(open_sets, "tokens", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "mined").alias("verdict")))
