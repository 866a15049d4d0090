"""Filter URLs by rules first and by the reputation of their host otherwise.

Reputation is the rate of bad pages among a host's judged pages, shrunk by
beta-binomial priors: a suffix's rate is shrunk to the overall rate, a
registered domain's to its suffix and a host's to its domain. How strongly
follows from how much the rates of one level differ among themselves. A URL is
blocked if the lower bound of its host's posterior rate is over the limit, so
a host with few judged pages is not blocked for one bad page.

A suffix is the last label of a host, or the longest listed one that ends it, such
as ``co.uk``; a registered domain has one label more. ``SUFFIXES`` lists common
ones only: pass a full list for hosts from everywhere.

Null URLs and URLs without ``://`` have an empty host and path. No rule fits
them and they are allowed. Hosts nobody has judged get their domain's
posterior, or that of their suffix. Without any judged page all are allowed.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BAD_RATE = 0.5
BOUND_SDS = 1.645
STRENGTHS = (1.0, 1000.0)
LEVELS = ("suffix", "domain", "host")
SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp",
            "com.br", "com.ar", "com.mx", "com.cn", "com.tr", "co.in", "co.kr", "co.za", "co.il")


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict; null if none fits.

    A rule ``(host, path, verdict)`` fits its host and all subdomains if the
    URL's path starts with the rule's path.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, said in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        name = F.when(fits, F.lit(rule_host + rule_path)).otherwise(name)
        verdict = F.when(fits, F.lit(said)).otherwise(verdict)
    return name, verdict


def _places(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add ``suffix`` and the registered ``domain`` to a host."""
    labels = F.lit(1)
    for n in sorted({s.count(".") + 1 for s in suffixes}):
        same = [s for s in suffixes if s.count(".") + 1 == n]
        labels = F.when(F.substring_index("host", ".", -n).isin(same), n).otherwise(labels)
    return (hosts.withColumn("_labels", labels)
            .withColumn("domain", F.expr("substring_index(host, '.', -_labels - 1)"))
            .withColumn("suffix", F.expr("substring_index(host, '.', -_labels)")).drop("_labels"))


def host_reputation(judged: DataFrame, suffixes: Collection[str] = SUFFIXES) -> dict[str, DataFrame]:
    """Posterior rates from judged pages ``(host, bad)``, one table for each level.

    Each table has the level's name as key, and ``rate`` and ``weight`` (pages
    judged plus the prior's strength, as if so many pages had been judged).
    """
    counts = _places(judged.groupBy("host").agg(F.count("bad").alias("n"), F.sum("bad").alias("b")), suffixes)
    overall = counts.agg((F.sum("b") + 0.5) / (F.sum("n") + 1.0)).first()[0]
    tables: dict[str, DataFrame] = {}
    above = None
    for level in LEVELS:
        keys = list(LEVELS[:LEVELS.index(level) + 1][-2:])
        seen = counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("b").alias("b"))
        if above is None:
            seen = seen.withColumn("prior", F.lit(overall))
        else:
            seen = seen.join(tables[above].select(above, F.col("rate").alias("prior")), above)
        strength = _prior_strength(seen)
        tables[level] = seen.select(
            level, ((F.col("b") + F.col("prior") * strength) / (F.col("n") + strength)).alias("rate"),
            (F.col("n") + strength).alias("weight"))
        above = level
    return tables


def _prior_strength(seen: DataFrame) -> float:
    """Beta-binomial strength by moments: few pages' worth if rates differ much, many if they hardly do."""
    n, p = F.col("n"), F.col("prior")
    noise = p * (1 - p)
    row = seen.agg(F.sum((F.col("b") - n * p) ** 2 - n * noise).alias("excess"),
                   F.sum(n * (n - 1) * noise).alias("pairs")).first()
    if not row["pairs"]:
        return STRENGTHS[1]
    rho = max(row["excess"] / row["pairs"], 1e-9)
    return float(min(max(1.0 / rho - 1.0, STRENGTHS[0]), STRENGTHS[1]))


def judge_urls(pages: DataFrame, judged: DataFrame, rules: list[tuple[str, str, str]],
               id_col: str = "page_id", url_col: str = "url", max_bad_rate: float = MAX_BAD_RATE,
               suffixes: Collection[str] = SUFFIXES) -> DataFrame:
    """``id_col, host, path, rule, verdict, bad_rate_bound`` for every page.

    ``judged`` has a column ``url`` and ``bad`` (1 or 0) for pages with a known outcome.
    """
    known = (judged.filter("bad IS NOT NULL").select(host_of(F.col("url")).alias("host"), "bad")
             .filter("host <> ''"))
    rates = host_reputation(known, suffixes)
    rows = _places(pages.select(F.col(f"`{id_col}`").alias(id_col), host_of(F.col(f"`{url_col}`")).alias("host"),
                                path_of(F.col(f"`{url_col}`")).alias("path")), suffixes)
    hosts = rows.select("host", "domain", "suffix").distinct()
    for level in LEVELS:
        hosts = hosts.join(rates[level].select(level, F.struct("rate", "weight").alias(f"_{level}")), level, "left")
    best = F.coalesce("_host", "_domain", "_suffix")
    bound = best["rate"] - BOUND_SDS * F.sqrt(best["rate"] * (1 - best["rate"]) / (best["weight"] + 1))
    hosts = hosts.select("host", F.greatest(F.lit(0.0), F.coalesce(bound, F.lit(0.0))).alias("bad_rate_bound"))
    name, said = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("bad_rate_bound") > max_bad_rate, "block").otherwise("allow")
    return rows.join(hosts, "host").select(id_col, "host", "path", name.alias("rule"),
                                           F.coalesce(said, learned).alias("verdict"), "bad_rate_bound")
