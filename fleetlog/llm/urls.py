"""URL filters: listed rules first, then the reputation of the host.

The reputation comes from labelled page outcomes. A host's rate of bad pages
is shrunk towards that of its registered domain, the domain's towards that of
its suffix, and the suffix's towards the rate of all pages.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.bayes import beta_prior, lower_bound, shrunk_rate
from fleetlog.llm.store import store

#: Example rules: verdict, then host and path in one string.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Suffixes of two labels under which anyone can register a domain.
SUFFIXES = ("ac.jp", "ac.uk", "co.id", "co.il", "co.in", "co.jp", "co.kr", "co.nz", "co.th", "co.uk", "co.za", "com.ar", "com.au", "com.br",
            "com.cn", "com.co", "com.hk", "com.mx", "com.my", "com.pl", "com.sg", "com.tr", "com.tw", "com.ua", "com.vn", "gov.uk", "ne.jp",
            "net.au", "net.br", "or.jp", "org.au", "org.br", "org.nz", "org.uk")


def url_host(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?`` or ``#``,
    A-Z in lower case; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The text after the host up to ``?`` or ``#``; empty without a host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or
    null. A rule fits its host and all subdomains, where the path starts with
    the rule's. Of equally long ones the first listed wins. Meant for lists of
    up to a few hundred rules, which become one expression."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1]))[::-1]:
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.coalesce(found, F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return found


def host_reputation(outcomes: DataFrame, deviations: float = 1.645, suffixes=SUFFIXES) -> DataFrame:
    """One row per host of ``outcomes(host, bad)``: ``bad_rate``, the shrunk
    rate of bad pages, and ``bad_rate_bound``, its lower posterior bound.

    ``bad`` is true, false or null (not labelled). A host without labelled
    pages has the rate of its domain. A port does not count. The suffix is the
    host's last label, or its last two if they are in ``suffixes``, and the
    registered domain has one label more.
    """
    labels = F.split(F.regexp_replace("host", ":[0-9]*$", ""), r"\.")

    def last(n: int) -> Column:
        return F.array_join(F.slice(labels, F.greatest(-F.size(labels), F.lit(-n)), n), ".")

    long = last(2).isin(*suffixes)
    hosts = store(
        outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("k"))
        .withColumns({"domain": F.when(long, last(3)).otherwise(last(2)), "suffix": F.when(long, last(2)).otherwise(last(1))}), "host_outcomes")
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    endings = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    mean, strength = beta_prior(endings, "k", "n")
    endings = endings.select("suffix", shrunk_rate(F.col("k"), F.col("n"), mean, strength).alias("suffix_rate"))
    _, strength = beta_prior(domains, "k", "n")
    domains = domains.join(endings, "suffix").select(
        "domain", shrunk_rate(F.col("k"), F.col("n"), F.col("suffix_rate"), strength).alias("domain_rate"))
    _, strength = beta_prior(hosts, "k", "n")
    rate = shrunk_rate(F.col("k"), F.col("n"), F.col("domain_rate"), strength)
    return hosts.join(domains, "domain").select(
        "host", rate.alias("bad_rate"), lower_bound(rate, F.col("n"), strength, deviations).alias("bad_rate_bound"))


def filter_urls(pages: DataFrame, labels: DataFrame, page_id: str = "page_id", url: str = "url",
                rules=RULES, most_bad: float = 0.5) -> DataFrame:
    """A verdict for every page: ``page_id, host, path, rule, verdict,
    bad_rate, bad_rate_bound``.

    ``labels(id, bad)`` says which pages turned out bad; several labels of one
    page count as bad if any is. The longest matching rule decides. Without
    one, a page is blocked if the lower bound of its host's bad rate exceeds
    ``most_bad``. Pages with a null URL share the empty host. Repeated rows
    each get their verdict.
    """
    named = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    known = labels.groupBy("id").agg(F.max("bad").alias("bad"))
    outcomes = named.join(known, named["page_id"] == known["id"], "left").select("host", "bad")
    listed = named.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    judged = F.when(F.col("bad_rate_bound") > most_bad, "block").otherwise("allow")
    return listed.join(host_reputation(outcomes), "host", "left").select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), judged).alias("verdict"), "bad_rate", "bad_rate_bound")
