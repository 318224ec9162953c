"""Web addresses filtered by rules and by the reputation of their host.

Few pages of a host are labelled, so its rate of bad pages is shrunk towards
that of its registered domain, the domain's towards its suffix, and the suffix's
towards all pages, each through a beta-binomial prior whose strength is estimated
from the counts.  A host without labelled pages has the rate of its domain, else
of its suffix, else of all pages.  A host is blocked only if the lower bound of
its posterior is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.llm.support import stored

#: Second-level names under which country registries sell domains, as in ``site.co.uk``.
REGISTRY_NAMES = ("ac", "co", "com", "edu", "go", "gob", "gov", "gouv", "ltd", "mil", "ne", "net", "or", "org", "plc", "sch")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in
    lower case.  Path: from there up to ``?``, ``#`` or the end.  Both are empty
    without ``://`` or url."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """The registered domain and the suffix that it is registered under: ``site.org`` and ``org``,
    ``site.co.uk`` and ``co.uk``."""
    names = F.split(host, r"\.")
    n = F.size(names)
    is_registry = (n > 2) & (F.length(F.get(names, n - 1)) == 2) & F.get(names, n - 2).isin(*REGISTRY_NAMES)
    length = F.when(is_registry, 2).otherwise(1)
    return F.array_join(F.slice(names, F.greatest(n - length, F.lit(1)), length + 1), "."), F.array_join(F.slice(names, -length, length), ".")


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none fits.  A rule
    ``host/path`` fits its host and all subdomains, and paths that start with its own."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def shrunk(counts: DataFrame) -> DataFrame:
    """Posterior of each row's bad rate (n, bad), with a beta prior around ``prior``.

    The prior's strength comes from how much more the rates vary than chance
    alone makes them vary (method of moments)."""
    counts = stored(counts, "host-counts")
    noise = F.col("prior") * (1 - F.col("prior"))
    spread = counts.agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) - F.col("n") * noise).alias("excess"),
        F.sum(F.col("n") * (F.col("n") - 1) * noise).alias("possible"),
    ).first()
    correlation = min(0.5, max(0.001, (spread["excess"] or 0) / (spread["possible"] or 1)))
    strength = 1 / correlation - 1
    return counts.withColumn("rate", (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength)).withColumn("weight", F.col("n") + strength)


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str], block_above: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """Judge every page's url by ``rules`` (``host/path`` to allow or block), else by its host's reputation.

    ``labels``: page_id and bad (1 or 0).  A host is blocked if its posterior rate
    of bad pages, less ``deviations`` standard deviations, is over ``block_above``.

    Returns page_id, host, path, rule, verdict, bad_rate and bad_at_least (null
    without a host), one row for each page.  Null urls and urls
    without ``://`` have an empty host and path and are allowed.  Other columns are
    ignored; an empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    outcomes = parts.where("host != ''").join(labels.where("bad in (0, 1)").select("page_id", "bad"), "page_id", "left")
    domain, suffix = domain_and_suffix(F.col("host"))
    counts = (
        outcomes.groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).cast("double").alias("bad"))
        .withColumn("domain", domain)
        .withColumn("suffix", suffix)
    )
    hosts = stored(counts, "hosts")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = hosts.agg((F.coalesce(F.sum("bad"), F.lit(0)) + 0.5) / (F.coalesce(F.sum("n"), F.lit(0)) + 1)).first()[0]
    by_suffix = shrunk(suffixes.withColumn("prior", F.lit(overall))).select("suffix", F.col("rate").alias("prior"))
    by_domain = shrunk(domains.join(by_suffix, "suffix")).select("domain", F.col("rate").alias("prior"))
    by_host = shrunk(hosts.join(by_domain, "domain"))
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    reputation = by_host.select("host", F.col("rate").alias("bad_rate"), (F.col("rate") - deviations * deviation).alias("bad_at_least"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    judged = F.when(F.col("bad_at_least") > block_above, "block").otherwise("allow")
    return parts.join(reputation, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, judged).alias("verdict"), "bad_rate", "bad_at_least"
    )
