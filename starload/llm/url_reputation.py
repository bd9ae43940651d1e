"""URL filtering by explicit rules and by the reputation of hosts.

Labelled pages give each host a share of good outcomes. A host with few labels says little, so its share
is shrunk through beta-binomial priors: the host's towards its registered domain's, the domain's towards
its suffix's, the suffix's towards the overall share. How strongly each level shrinks is estimated from
how much the groups of that level differ. A host is blocked when even the upper bound of its posterior
share of good pages is too low. A host without labels is judged by its domain's posterior, else by its
suffix's, else by the overall one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")
LEVELS = ("suffix", "domain", "host")

Rule = tuple[str, str]  # verdict, then host and path, such as ("allow", "org/")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty when it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, null where none fits.

    A rule fits its host and all subdomains when the path starts with the rule's path.
    """
    rule = verdict = None
    for decision, text in sorted(rules, key=lambda r: -len(r[1])):
        rule_host, slash, rule_path = text.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        rule = F.when(fits, text) if rule is None else rule.when(fits, text)
        verdict = F.when(fits, decision) if verdict is None else verdict.when(fits, decision)
    none = F.lit(None).cast("string")
    return (none, none) if rule is None else (rule, verdict)


def _levels(host: Column) -> dict[str, Column]:
    labels = F.split(host, r"\.")
    two = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")
    long = two.isin(*TWO_LABEL_SUFFIXES)
    three = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 2, F.lit(1)), 3), ".")
    return {"suffix": F.when(long, two).otherwise(F.element_at(labels, -1)),
            "domain": F.when(long, three).otherwise(two), "host": host}


def _strength(groups: DataFrame, overall: float) -> float:
    """Prior strength of a level, in pages, by the method of moments.

    Groups that differ no more than chance allows give a strong prior, very different ones a weak one.
    """
    spread = overall * (1 - overall)
    row = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - overall, 2)).alias("squares"),
        F.sum("n").alias("n"), F.count("*").alias("groups"), F.sum(F.col("n") * F.col("n")).alias("n2"),
    ).first()
    if not spread or row["groups"] < 2:
        return 10.0
    between = (row["squares"] - (row["groups"] - 1) * spread) / (row["n"] - row["n2"] / row["n"])
    return min(max(spread / between - 1, 1.0), 1000.0) if between > 0 else 1000.0


def _posteriors(outcomes: DataFrame) -> tuple[dict[str, DataFrame], float, int]:
    """Per level its groups' keys, ``n``, ``weight`` and ``mean``; then the overall share and number of labels."""
    hosts = outcomes.where("host IS NOT NULL AND good IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n"), F.sum("good").cast("double").alias("good"))
    levels = _levels(F.col("host"))
    hosts = hosts.select("host", levels["domain"].alias("domain"), levels["suffix"].alias("suffix"), "n", "good")
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = total["good"] / total["n"] if total["n"] else 0.5

    shrunk, found = None, {}
    for level in LEVELS:
        keys = LEVELS[: LEVELS.index(level) + 1]
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        strength = F.lit(_strength(groups, overall))
        if shrunk is None:
            groups = groups.withColumn("prior", F.lit(overall))
        else:
            groups = groups.join(shrunk.withColumnRenamed("mean", "prior").drop("n", "weight"), list(keys[:-1]))
        weight = F.col("n") + strength
        shrunk = groups.select(*keys, "n", weight.alias("weight"),
                               ((F.col("good") + strength * F.col("prior")) / weight).alias("mean"))
        found[level] = shrunk
    return found, overall, total["n"] or 0


def _bounds(z: float) -> tuple[Column, Column]:
    """Lower and upper bound of a posterior's share."""
    margin = z * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return F.greatest(F.col("mean") - margin, F.lit(0.0)), F.least(F.col("mean") + margin, F.lit(1.0))


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Posterior share of good pages per labelled host: ``host, n, mean, lower, upper``.

    ``outcomes`` has ``host`` and ``good`` (0 or 1), one row per labelled page; rows with a null in either
    are ignored. Only sums per host are shuffled, so a host with most of the pages costs no more than
    others. An empty table gives an empty result.
    """
    posteriors, _, _ = _posteriors(outcomes)
    lower, upper = _bounds(z)
    return posteriors["host"].select("host", "n", "mean", lower.alias("lower"), upper.alias("upper"))


def reputation_of(hosts: DataFrame, outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """``host, mean, lower, upper`` of every distinct ``host``, labelled or not.

    A host without labelled pages has the posterior of the nearest level above it that has some.
    """
    posteriors, overall, n = _posteriors(outcomes)
    levels = _levels(F.col("host"))
    rows = hosts.select("host").distinct().select("host", levels["domain"].alias("domain"), levels["suffix"].alias("suffix"))
    for level in LEVELS:
        keys = list(LEVELS[: LEVELS.index(level) + 1])
        rows = rows.join(posteriors[level].select(*keys, F.struct("mean", "weight").alias(f"of_{level}")), keys, "left")
    whole = F.struct(F.lit(overall).alias("mean"), F.lit(float(n)).alias("weight"))
    rows = rows.select("host", F.coalesce("of_host", "of_domain", "of_suffix", whole).alias("nearest")).select("host", "nearest.*")
    lower, upper = _bounds(z)
    return rows.select("host", "mean", lower.alias("lower"), upper.alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule], least_good: float = 0.5,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id, host, path, rule, verdict`` of every page.

    The longest fitting rule decides. Elsewhere the page is blocked when the upper bound of its host's
    posterior share of good pages is below ``least_good``, whether or not the host has labelled pages itself
    (see ``reputation_of``). Urls without a host are allowed. Repeated pages are each judged.
    """
    host, path = url_parts(F.col(url_col))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    bad = reputation_of(urls.where("host != ''"), outcomes).where(F.col("upper") < least_good).select("host", F.lit(True).alias("bad"))
    return urls.join(bad, "host", "left").select(
        id_col, "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("bad"), "block").otherwise("allow")).alias("verdict"),
    )
