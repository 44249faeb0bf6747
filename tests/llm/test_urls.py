"""URL parts, rules and host reputation on made-up pages."""

from __future__ import annotations

import random

from fleetlog.llm import urls


def verdicts(spark, pages, labels=()):
    frame = spark.createDataFrame(pages, "page_id long, url string")
    known = spark.createDataFrame(list(labels), "id long, bad boolean")
    return {r["page_id"]: r for r in urls.filter_urls(frame, known).collect()}


def test_parts_and_longest_rule(spark):
    cases = {
        "HTTP://A.Example.NET/en/x?y#z": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://a.example.net/de/": ("a.example.net", "/de/", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://x.org?u=http://b.net/": ("x.org", "", None, "allow"),
        "http://x.net": ("x.net", "", None, "allow"),
        "x.net/a": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "://É.org/fr/a#b": ("É.org", "/fr/a", "org/fr/", "allow"),
    }
    found = verdicts(spark, list(enumerate(cases)))
    for i, expected in enumerate(cases.values()):
        assert tuple(found[i][c] for c in ("host", "path", "rule", "verdict")) == expected


def test_bad_host_is_blocked_and_unlabelled_ones_follow_their_domain(spark):
    pages = [(i, f"http://{'spam' if i < 60 else f'h{i % 20}'}.example.com/") for i in range(600)]
    pages.append((900, "http://new.example.com/"))
    found = verdicts(spark, pages, [(i, i < 60) for i in range(0, 600, 2)])
    assert found[0]["verdict"] == found[1]["verdict"] == "block"
    assert found[61]["verdict"] == found[900]["verdict"] == "allow"
    assert found[62]["bad_rate"] < found[900]["bad_rate"] < found[0]["bad_rate"]


def test_empty_table(spark):
    assert verdicts(spark, []) == {}


def direct_rates(pages):
    """Shrunk rates by host, computed group by group from (host, bad) rows."""
    def prior(groups):
        groups = [(k, n) for k, n in groups if n]
        total, hits = sum(n for _, n in groups), sum(k for k, _ in groups)
        mean, g = hits / total, len(groups)
        correlation = 0.001
        if g > 1 and total > g and 0 < mean < 1:
            between = (sum(k * k / n for k, n in groups) - total * mean**2) / (g - 1)
            within = (hits - sum(k * k / n for k, n in groups)) / (total - g)
            size = (total - sum(n * n for _, n in groups) / total) / (g - 1)
            spread = between + (size - 1) * within
            correlation = (between - within) / spread if spread > 0 else 0.5
        return mean, 1 / min(max(correlation, 0.001), 0.5) - 1

    def counts(name):
        out = {}
        for host, bad in pages:
            k, n = out.get(name(host), (0, 0))
            out[name(host)] = (k + bool(bad), n + (bad is not None))
        return out

    def domain(host):
        labels = host.split(":")[0].split(".")
        return ".".join(labels[-3 if labels[-2:] == ["co", "uk"] else -2 :])

    def suffix(host):
        return domain(host).split(".", 1)[1]

    hosts, domains, suffixes = counts(lambda h: h), counts(domain), counts(suffix)
    mean, at_suffix = prior(suffixes.values())
    at_domain, at_host = prior(domains.values())[1], prior(hosts.values())[1]
    out = {}
    for host, (k, n) in hosts.items():
        (ks, ns), (kd, nd) = suffixes[suffix(host)], domains[domain(host)]
        rate = (ks + mean * at_suffix) / (ns + at_suffix)
        rate = (kd + rate * at_domain) / (nd + at_domain)
        out[host] = (k + rate * at_host) / (n + at_host)
    return out


def test_host_rates_equal_a_direct_computation(spark):
    rng = random.Random(4)
    names = ["a.one.co.uk", "b.one.co.uk", "two.co.uk", "two.co.uk:8080", "x.three.com", "y.three.com", "four.com", "five.org", "six.org"]
    pages = [(name, rng.choice((None, rng.random() < 0.1 + i % 3 * 0.3))) for i, name in enumerate(names) for _ in range(rng.randrange(4, 40))]
    found = urls.host_reputation(spark.createDataFrame(pages, "host string, bad boolean")).collect()
    expected = direct_rates(pages)
    assert {r["host"]: round(r["bad_rate"], 9) for r in found} == {h: round(r, 9) for h, r in expected.items()}


def test_repeated_rows_and_clashing_columns(spark):
    pages = spark.createDataFrame([(1, "http://a.com/"), (1, "http://a.com/"), (2, None)], "page_id long, url string").selectExpr(
        "*", "'x' AS host", "true AS bad", "1 AS id")
    found = urls.filter_urls(pages, spark.createDataFrame([(1, True), (1, False)], "id long, bad boolean")).collect()
    assert sorted((r["page_id"], r["host"]) for r in found) == [(1, "a.com"), (1, "a.com"), (2, "")]
