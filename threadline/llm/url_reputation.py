"""Filter page urls by rules and by the reputation of their hosts.

Hosts with few judged pages say little by themselves.  Their share of good pages is
therefore shrunk towards that of their registered domain, the domain's towards that of its
suffix and the suffix's towards the share of all pages: at each level a beta prior whose
mean is the level above and whose weight is estimated from how much the groups' shares
differ beyond chance (beta-binomial, method of moments).  A host is allowed if the lower
bound of its posterior share of good pages reaches a threshold.

Only built-in expressions are used.  Outcomes are counted per host before anything moves,
and the join back to the pages is one that adaptive execution splits for a frequent host.

A null url, or one without ``://``, has the empty host, which is judged like any other.
Pages and outcomes with null ids take no part in each other; repeated rows count as often
as they occur; without outcomes every host has the same even prior.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.runtime import settle

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Standard deviations between the posterior mean and its lower bound: 95 % one-sided.
BOUND = 1.645
#: The share of good pages that a host must reach at that bound.
LEAST_GOOD = 0.5
#: Limits of a prior's weight in pages, where the groups differ wildly or not at all.
WEIGHTS = (1.0, 1000.0)
#: Second-level labels under which names are registered, as in ``example.co.uk``.
SHARED_LABELS = ["ac", "co", "com", "edu", "gov", "net", "org"]


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host with ASCII capitals folded, and path; both empty if the url has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, SMALL)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: F.Column, path: F.Column, rules: Sequence[tuple[str, str]]) -> F.Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule such as ``("block", "example.com/de/")`` fits the host, its subdomains and all
    paths that begin with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda x: (len(x[1]), x[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _levels(host: F.Column) -> dict[str, F.Column]:
    labels = F.split(host, r"\.")
    shared = (F.size(labels) > 2) & (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(SHARED_LABELS)
    last = lambda n: F.substring_index(host, ".", -n)
    return {"suffix": F.when(shared, last(2)).otherwise(last(1)), "domain": F.when(shared, last(3)).otherwise(last(2))}


def _shrunk(groups: DataFrame, key: str, prior: F.Column) -> DataFrame:
    """Add the posterior ``a_<key>`` and ``b_<key>`` of groups with ``good`` of ``n`` pages, given their prior mean."""
    groups = groups.withColumn("_prior", prior)
    chance = F.col("_prior") * (1 - F.col("_prior"))
    spread = F.sum(F.pow(F.col("good") - F.col("n") * F.col("_prior"), 2))
    # variance of a beta-binomial count: n p (1 - p) (1 + (n - 1) / (weight + 1))
    within = F.try_divide(spread - F.sum(F.col("n") * chance), F.sum(F.col("n") * (F.col("n") - 1) * chance))
    weight = F.when(within > 0, 1 / within - 1).otherwise(WEIGHTS[1])
    w = groups.agg(F.greatest(F.lit(WEIGHTS[0]), F.least(F.lit(WEIGHTS[1]), weight)).alias("weight")).scalar()
    good, bad = F.col("good"), F.col("n") - F.col("good")
    return groups.withColumn("_weight", w).withColumns({f"a_{key}": good + F.col("_weight") * F.col("_prior"), f"b_{key}": bad + F.col("_weight") * (1 - F.col("_prior"))}).drop("_prior", "_weight")


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per host its judged pages, posterior mean share of good ones and the share's lower bound.

    ``outcomes`` has ``page_id`` and ``good`` (0 or 1, null for not judged).
    """
    judged = pages.select("page_id", url_parts(F.col("url"))[0].alias("host")).join(outcomes.select("page_id", F.col("good").cast("int")), "page_id", "left")
    counts = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    hosts = settle(judged.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")).withColumns(_levels(F.col("host"))))
    overall = hosts.agg((F.coalesce(F.sum("good") + 1, F.lit(1)) / F.coalesce(F.sum("n") + 2, F.lit(2))).alias("mean")).scalar()
    mean = lambda key: F.col(f"a_{key}") / (F.col(f"a_{key}") + F.col(f"b_{key}"))
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*counts), "suffix", overall).drop("n", "good")
    domains = _shrunk(hosts.groupBy("suffix", "domain").agg(*counts).join(suffixes, "suffix"), "domain", mean("suffix")).select("domain", "a_domain", "b_domain")
    level = _shrunk(hosts.join(domains, "domain"), "host", mean("domain"))
    share = mean("host")
    deviation = F.sqrt(share * (1 - share) / (F.col("a_host") + F.col("b_host") + 1))
    return level.select("host", F.col("n").alias("judged"), share.alias("share"), F.greatest(F.lit(0.0), share - BOUND * deviation).alias("bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per page: host, path, the rule that decided (null if none), the verdict, and the host's figures."""
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    decided = F.col("_rule")
    return (
        parts.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
        .join(host_reputation(pages, outcomes), "host", "left")
        .select("page_id", "host", "path", decided["rule"].alias("rule"), F.coalesce(decided["verdict"], F.when(F.col("bound") >= LEAST_GOOD, "allow").otherwise("block")).alias("verdict"), "judged", "share", "bound")
    )
