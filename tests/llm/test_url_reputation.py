"""Verdicts on web addresses.  All addresses and outcomes are made up for the tests."""

import re

import numpy as np

from laborpulse.llm import url_reputation
from laborpulse.llm.url_reputation import host_reputation, judge_urls, with_address

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "a.com", "/de/"), ("allow", "org", "/fr/")]


def split(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    return ("".join(c.lower() if c.isascii() else c for c in match[1]), match[2]) if match else ("", "")


def rule_for(host, path):
    fits = [(h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits, key=lambda r: len(r[0]), default=(None, None))


def test_rules_and_addresses(spark, monkeypatch):
    urls = [None, "", "no address", "http://", "https://A.net/x?y#z", "http://a.net", "http://b.Example.NET/en/1", "http://example.net/de/", "x://a.com/de/#",
            "http://ÀB.com/de/?u=http://c.net/", "http://xa.com/de/1", "http://c.d.org/fr/?q", "http://org/fr", "http://a.com?/de/", "http://a.com#x://b.net/",
            "http://u@10.0.0.1:80/p/q", "http://a.co.uk./p", "a\nb://c.net/\n/d?e"]
    pages = spark.createDataFrame([(i, u, "h", 1, "m") for i, u in enumerate(urls * 2)], "page_id long, url string, host string, salt int, rule string")
    outcomes = spark.createDataFrame([("http://a.com/1", True), ("http://a.com/2", None), (None, False)], "url string, bad boolean")
    for small in (100, 0):  # sent to all executors, or dealt out
        monkeypatch.setattr(url_reputation, "SMALL", small)
        found = {r["page_id"]: r for r in judge_urls(pages, outcomes, RULES).collect()}
        assert sorted(found) == list(range(2 * len(urls)))
        for i, url in enumerate(urls * 2):
            host, path = split(url)
            rule, verdict = rule_for(host, path)
            assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
            assert found[i]["verdict"] == (verdict or "allow")
    assert judge_urls(pages.limit(0), outcomes.limit(0), RULES).count() == 0
    assert judge_urls(pages, outcomes.limit(0), []).where("verdict = 'allow'").count() == len(found)


def test_reputation_predicts_held_out_outcomes(spark):
    """Shares drawn towards the domain predict further pages better than a host's own share does."""
    rng = np.random.default_rng(5)
    rows, truth = [], {}
    for d in range(150):
        domain = rng.beta(1, 3)
        for h in range(6):
            host = f"h{h}.d{d}.{'com' if d % 2 else 'co.uk'}"
            truth[host] = rng.beta(20 * domain, 20 * (1 - domain))
            rows += [(f"http://{host}/{i}", bool(rng.random() < truth[host])) for i in range(int(rng.integers(0, 8)))]
    outcomes = with_address(spark.createDataFrame(rows, "url string, bad boolean")).select("host", "bad")
    hosts = spark.createDataFrame([(h,) for h in truth], "host string")
    found = {r["host"]: r for r in host_reputation(hosts, outcomes).collect()}
    own = {h: [bad for u, bad in rows if split(u)[0] == h] for h in truth}
    plain = {h: np.mean(x) if x else np.mean([bad for _, bad in rows]) for h, x in own.items()}
    error = np.mean([(found[h]["bad_share"] - truth[h]) ** 2 for h in truth])
    assert error < 0.5 * np.mean([(plain[h] - truth[h]) ** 2 for h in truth]) and error < 0.025
    assert np.mean([found[h]["bad_least"] <= truth[h] for h in truth]) > 0.9


def test_bad_hosts_are_blocked(spark):
    pages = [(i, f"http://{h}/{i}") for i, h in enumerate(["bad.com", "new.bad.com", "good.com", "one.com", "new.com"])]
    outcomes = [(f"http://bad.com/{i}", True) for i in range(40)] + [("http://one.com/", True)] + [(f"http://good{i % 9}.com/{i}", i % 4 == 0) for i in range(90)]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(outcomes, "url string, bad boolean"), [])
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == {0: "block", 1: "block", 2: "allow", 3: "allow", 4: "allow"}
