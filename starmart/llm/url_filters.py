"""Allow or block web addresses by listed rules, and where none fits by rules mined from the listed ones.

Addresses that a listed rule decides are the labels. Frequent-pattern mining finds combinations of address tokens that
go with one verdict; a combination that fails outside its main host is dropped. Each mined rule is indexed by its rarest
token, so an address is compared with few rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct parts of host and path, marked by where they stand; parts made of digits say nothing and are left out."""
    hosts = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    paths = F.transform(F.split(path, r"[/._-]"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.filter(F.concat(hosts, paths), lambda x: ~x.rlike(r"^[a-z]+:\d*$")))


def telling_tokens(labelled: DataFrame, support: float) -> DataFrame:
    """One row with ``telling``: the tokens of a share of at least ``support`` of the rows, most telling first.

    A token tells more, the further the verdicts of its rows are from those of all rows and the more rows it has. Their
    number is at most that of the tokens in a mean address, divided by ``support``.
    """
    allowed = F.avg((F.col("verdict") == "allow").cast("int")).alias("allowed")
    every = labelled.agg(F.struct(F.count(F.lit(1)).alias("rows"), allowed.alias("usual"))).scalar()
    tokens = labelled.select(F.explode("tokens").alias("token"), "verdict").groupBy("token").agg(F.count(F.lit(1)).alias("n"), allowed)
    frequent = tokens.withColumn("every", every).filter(F.col("n") >= support * F.col("every.rows"))
    weight = -F.col("n") * F.pow(F.col("allowed") - F.col("every.usual"), F.lit(2))
    ranked = frequent.agg(F.sort_array(F.collect_list(F.struct(weight.alias("weight"), "token"))).alias("ranked"))
    return ranked.select(F.col("ranked.token").alias("telling"))


def mine_rules(labelled: DataFrame, support: float, confidence: float, most_tokens: int = 8) -> DataFrame:
    """``tokens, verdict, confidence, support`` of the token combinations that go with a verdict.

    ``labelled`` has ``tokens`` and ``verdict``. Combinations in a smaller share of the rows than ``support``, or with
    another verdict in more than ``1 - confidence`` of their rows, are pruned. The number of combinations doubles with
    every token of an address, so only its ``most_tokens`` most telling ones are combined.
    """
    telling = telling_tokens(labelled, support).scalar()
    chosen = labelled.withColumn("telling", telling).select(
        F.slice(F.array_intersect("telling", "tokens"), 1, most_tokens).alias("chosen"), "verdict"
    )
    baskets = chosen.select(F.array_append("chosen", F.concat(F.lit("verdict:"), F.col("verdict"))).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    outcome = F.get("consequent", F.lit(0))
    return found.filter(outcome.startswith("verdict:")).select(
        F.array_sort("antecedent").alias("tokens"),
        F.substring_index(outcome, ":", -1).alias("verdict"),
        "confidence",
        "support",
    )


def fitting_rules(addresses: DataFrame, mined: DataFrame) -> DataFrame:
    """Each row of ``addresses`` (with ``tokens``) beside every mined rule whose tokens it all has.

    Adds ``needed, rule_verdict, confidence``. A rule is looked up by the one of its tokens that fewest addresses have.
    """
    words = addresses.withColumn("token", F.explode("tokens"))
    common = words.groupBy("token").count()
    parts = mined.select("*", F.explode("tokens").alias("token")).join(common, "token")
    index = parts.groupBy(F.col("tokens").alias("needed"), F.col("verdict").alias("rule_verdict"), "confidence").agg(
        F.min(F.struct("count", "token"))["token"].alias("token")
    )
    return words.join(index, "token").filter(F.size(F.array_except("needed", "tokens")) == 0).drop("token")


def confirmed_rules(mined: DataFrame, labelled: DataFrame, confidence: float) -> DataFrame:
    """The mined rules that also hold outside the host with most of their pages.

    Of the pages of other hosts that a rule fits, a share of at least ``confidence`` must have its verdict. A rule that
    fits pages of one host only is kept. ``labelled`` has ``tokens, verdict, host``.
    """
    kinds = labelled.groupBy("tokens", "verdict", "host").agg(F.count(F.lit(1)).alias("pages"))
    right = F.sum(F.when(F.col("verdict") == F.col("rule_verdict"), F.col("pages")).otherwise(0)).alias("right")
    hosts = fitting_rules(kinds, mined).groupBy("needed", "rule_verdict", "host").agg(F.sum("pages").alias("pages"), right)
    rules = hosts.groupBy("needed", "rule_verdict").agg(
        F.sum("pages").alias("pages"), F.sum("right").alias("right"), F.max(F.struct("pages", "right")).alias("main")
    )
    held = rules.filter(F.col("right") - F.col("main.right") >= confidence * (F.col("pages") - F.col("main.pages")))
    names = held.select(F.col("needed").alias("tokens"), F.col("rule_verdict").alias("verdict"))
    return mined.join(names, ["tokens", "verdict"], "left_semi")


def judge_urls(
    pages: DataFrame,
    rules: list[UrlRule],
    id_col: str = "page_id",
    url_col: str = "url",
    support: float = 0.02,
    confidence: float = 0.9,
) -> DataFrame:
    """One row per page: ``<id_col>, host, path, rule, verdict, mined_tokens``.

    The longest listed rule that fits decides. Where none fits, the mined rule with the highest confidence decides, then
    the one with more tokens, then the one that allows; without any the page is allowed. ``mined_tokens`` are those of
    the deciding mined rule.

    A null url, or one without ``://``, has an empty host and path and fits no listed rule. Rows without an id and
    repeated rows are judged like any others. Other columns are ignored; an empty table gives an empty result.
    """
    host, path = F.col("host"), F.col("path")
    split = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    listed = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        own = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        listed = F.when(rule.fits(host, path), own).otherwise(listed)
    judged = split.withColumn("listed", listed)
    kinds = judged.groupBy(url_tokens(host, path).alias("tokens"), "listed").count()

    labelled = judged.filter("listed is not null").select(url_tokens(host, path).alias("tokens"), "listed.verdict", "host")
    mined = mine_rules(labelled, support, confidence).checkpoint()
    mined = confirmed_rules(mined, labelled, confidence).checkpoint()

    fitting = fitting_rules(kinds.filter("listed is null").select("tokens").distinct(), mined)
    rank = F.struct(
        "confidence", F.size("needed").alias("size"), (F.col("rule_verdict") == "allow").alias("allow"), "needed", "rule_verdict"
    )
    best = fitting.groupBy("tokens").agg(F.max(rank).alias("best")).select(F.col("tokens").alias("open_tokens"), "best")

    decided = judged.withColumn("open_tokens", F.when(F.col("listed").isNull(), url_tokens(host, path)))
    return decided.join(best, "open_tokens", "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        "listed.rule",
        F.coalesce("listed.verdict", "best.rule_verdict", F.lit("allow")).alias("verdict"),
        F.col("best.needed").alias("mined_tokens"),
    )
