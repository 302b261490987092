"""Filtering of web addresses by listed rules and mined associations.

Listed rules name a host and a path prefix and decide on the addresses they
fit. For all others, association rules decide: the addresses on the block list
are labelled, FP-growth mines the combinations of address tokens that mostly
go along with that label, and confident, frequent, minimal combinations become
rules. An inverted index from token to rule finds the rules whose tokens an
address has in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.linking import saved

BLOCKED = "verdict:block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    A-Z in lower case, and the part from there up to ``?`` or ``#``. Both are
    empty for a null or an address without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: the host's labels, its endings, and the path's words."""
    labels = F.filter(F.split(host, r"\."), lambda x: x != "")
    words = F.filter(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda x: x != "")
    first = F.when(F.size(labels) > 0, F.array(F.concat(F.lit("first:"), F.element_at(labels, 1)), F.concat(F.lit("last:"), F.element_at(labels, -1))))
    return F.array_distinct(
        F.concat(
            F.coalesce(first, F.array().cast("array<string>")),
            F.transform(F.flatten(F.transform(labels, lambda x: F.split(x, "-"))), lambda x: F.concat(F.lit("host:"), x)),
            F.transform(words, lambda x: F.concat(F.lit("path:"), x)),
        )
    )


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest listed rule that fits, else nulls.
    rules: (verdict, host, path prefix); a host covers its subdomains."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, domain, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        rule = F.when(fits, F.lit(domain + prefix)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def mine_rules(labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.6, max_tokens: int = 3) -> DataFrame:
    """(rule_id, tokens) of the token combinations that go along with a block.

    labelled: tokens, blocked (boolean). A rule is kept if its share among all
    labelled rows and its confidence reach the limits and no rule with a part
    of its tokens does. The number of rules is bounded by the support, not by
    the number of rows."""
    baskets = labelled.select(
        F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens")).alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.array_contains("consequent", BLOCKED)).select(
        F.sort_array("antecedent").alias("tokens")
    )
    found = saved(found.where(F.size("tokens") <= max_tokens).select(F.xxhash64("tokens").alias("rule_id"), "tokens"), "rules")
    part, whole = found.alias("part"), found.alias("whole")
    inner = whole.select("rule_id", F.explode("tokens").alias("token"), F.size("tokens").alias("n"))
    shared = (
        inner.alias("a")
        .join(inner.alias("b"), F.expr("a.token = b.token and a.n < b.n"))
        .groupBy("a.rule_id", "b.rule_id", "a.n")
        .agg(F.count(F.lit(1)).alias("common"))
        .where("common = n")
        .select(F.col("b.rule_id").alias("rule_id"))
        .distinct()
    )
    return saved(part.join(shared, "rule_id", "left_anti"), "rules")


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]],
    min_support: float = 0.01,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Judge every address: page_id, host, path, rule, verdict, mined.

    pages: page_id, url; other columns are ignored. verdict is that of the
    longest listed rule (in column rule); without one it is block if a mined
    rule fits (mined is true), else allow. Associations are mined from all
    addresses, labelled by whether a listed rule blocks them: a mined rule says
    that most addresses with its tokens are on the block list.

    A null address, or one without ``://``, has an empty host and path and is
    allowed. Repeated rows each get the same verdict. Without any blocked
    label nothing is mined.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = listed_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"rule": rule, "listed": verdict})
    labelled = judged.where("host != ''").select(
        url_tokens(F.col("host"), F.col("path")).alias("tokens"), F.col("listed").eqNullSafe("block").alias("blocked")
    )
    mined = mine_rules(labelled, min_support, min_confidence)
    index = mined.select("rule_id", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))

    open_ = judged.where("listed is null").select("host", "path").distinct()
    hits = (
        open_.select("host", "path", F.explode(url_tokens(F.col("host"), F.col("path"))).alias("token"))
        .join(index, "token")
        .groupBy("host", "path", "rule_id", "n")
        .agg(F.count(F.lit(1)).alias("common"))
        .where("common = n")
        .select("host", "path", F.lit(True).alias("mined"))
        .distinct()
    )
    decided = F.coalesce("listed", F.when(F.col("mined"), F.lit("block")).otherwise(F.lit("allow")))
    return (
        judged.join(hits, ["host", "path"], "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            decided.alias("verdict"),
            (F.col("listed").isNull() & F.coalesce("mined", F.lit(False))).alias("mined"),
        )
    )
