"""Judge web addresses by explicit rules and by the reputation of their hosts.

Outcomes of labelled pages are counted for each host, registered domain and
public suffix.  Few outcomes say little about a host, so its share of bad
pages is drawn towards that of its domain, the domain's towards its suffix and
the suffix's towards all pages.  How strongly follows from the outcomes
themselves: where hosts of one domain differ little, one host's few outcomes
count little (an empirical-Bayes, beta-binomial model).  A host is blocked
only if its share of bad pages is high with a stated certainty.

Everything is made of Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborpulse.llm.tables import written

#: Endings of two parts under which names are registered, as under a country's own ending.
TWO_PART_SUFFIXES = (
    "ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp", "co.kr", "co.in",
    "com.br", "com.mx", "com.ar", "com.co", "com.ec", "com.pe", "com.tr", "com.cn", "com.hk", "com.sg", "com.tw", "co.za", "co.il")
#: Standard deviations between the mean of a host's share and the bound that must exceed the limit.
CERTAINTY = 1.645
#: How alike outcomes within a host, domain or suffix are taken to be where too few are known to tell.
ALIKE = 0.1
#: Copies of each host's row, among which the pages of a host with very many are dealt out.
SALTS = 16
#: A table of up to so many hosts (about 100 bytes each) is sent to all executors.
SMALL = 100_000


def with_address(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` of ``url``; both are empty without ``://``."""
    rest = F.when(F.contains("url", F.lit("://")), F.substring("url", F.instr("url", "://") + 3, F.length("url"))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return pages.withColumns({"host": F.coalesce(F.translate(host, upper, lower), F.lit("")), "path": F.coalesce(path, F.lit(""))})


def matching_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule (verdict, host, path) that fits ``host`` and ``path``, as (rule, verdict); null if none does.

    A rule fits its host and all subdomains if the path starts with the
    rule's.  Of equally long rules the first in the alphabet counts.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[1] + r[2]), reverse=True):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))
        out = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _with_domain(hosts: DataFrame) -> DataFrame:
    """Add the registered ``domain`` and the public ``suffix`` of ``host``; a numeric address is its own domain."""
    plain = F.regexp_replace(F.col("host"), r"^[^@]*@|:[0-9]*$|\.$", "")
    parts = F.split(plain, r"\.")
    depth = F.when(F.array_join(F.slice(parts, F.greatest(F.size(parts) - 1, F.lit(1)), 2), ".").isin(*TWO_PART_SUFFIXES), 2).otherwise(1)

    def last(n: Column) -> Column:
        return F.array_join(F.slice(parts, F.greatest(F.size(parts) - n + 1, F.lit(1)), n), ".")

    numeric = plain.rlike(r"^[0-9.]*$|^\[")
    return hosts.withColumns({"domain": F.when(numeric, plain).otherwise(last(depth + 1)), "suffix": F.when(numeric, "").otherwise(last(depth))})


def _alike(child: str, parent: str, weight: Column) -> Column:
    """How alike the outcomes within one child are, beyond those within its parent: at most 1, by analysis of variance.

    Rows repeat a child once for each host in it; ``weight`` makes up for that.
    """
    k, n, above_k, above_n = (F.col(c).cast("double") for c in (f"{child}_bad", f"{child}_n", f"{parent}_bad", f"{parent}_n"))

    def total(x: Column) -> Column:
        return F.sum(F.when(n > 0, weight * x))

    own = F.try_divide(k * k, n)
    groups = total(1 - n / above_n)  # children less parents
    between = F.try_divide(total(own - n * F.pow(above_k / above_n, F.lit(2.0))), groups)
    within = F.try_divide(total(k - own), total(n - 1))
    size = F.try_divide(total(n - n * n / above_n), groups)
    return F.try_divide(between - within, between + (size - 1) * within)


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """For each host of either table, the share of bad pages to expect, ``bad_share``, and its lower bound, ``bad_least``.

    ``outcomes`` has ``host`` and ``bad``, one row per labelled page; rows
    with a null ``bad`` are ignored.
    """
    counts = outcomes.where("bad IS NOT NULL").groupBy(F.col("host").alias("labelled")).agg(
        F.count("*").alias("host_n"), F.count_if("bad").alias("host_bad"))
    everywhere = hosts.union(counts.select("labelled")).distinct()  # labelled hosts tell about others
    table = _with_domain(everywhere).join(counts, F.col("host") == F.col("labelled"), "left").drop("labelled").fillna(0, ["host_n", "host_bad"])
    above = table.groupBy("domain", "suffix").agg(
        F.sum("host_n").alias("domain_n"), F.sum("host_bad").alias("domain_bad"), F.count("*").alias("domain_hosts"))
    top = above.groupBy("suffix").agg(
        F.sum("domain_n").alias("suffix_n"), F.sum("domain_bad").alias("suffix_bad"), F.sum("domain_hosts").alias("suffix_hosts"))
    table = written(table.join(above, ["domain", "suffix"]).join(top, "suffix"), "hosts")

    total = table.agg(F.sum("host_n").alias("all_n"), F.sum("host_bad").alias("all_bad")).first()
    whole = table.withColumns({"all_n": F.lit(total["all_n"] or 0), "all_bad": F.lit(total["all_bad"] or 0)})
    weights = {"suffix": 1 / F.col("suffix_hosts"), "domain": 1 / F.col("domain_hosts"), "host": F.lit(1.0)}
    levels = ["all", *weights]
    spreads = whole.agg(*(_alike(level, above, weights[level]).alias(level) for above, level in zip(levels, levels[1:]))).first()

    def counted(level: str, below: str | None) -> tuple[Column, Column]:
        # Outcomes of the next level down count there, and only once.
        return tuple(F.col(f"{level}_{c}") - (F.col(f"{below}_{c}") if below else 0) for c in ("bad", "n"))

    bad, size = counted("all", "suffix")
    mean = (bad + 0.5) / (size + 1)
    for level, below in zip(levels[1:], [*levels[2:], None]):
        alike = min(max(ALIKE if spreads[level] is None else spreads[level], 0.001), 0.999)
        prior = (1 - alike) / alike  # as many outcomes as the level above is worth
        bad, size = counted(level, below)
        size = size + prior
        mean = (bad + prior * mean) / size
    least = mean - CERTAINTY * F.sqrt(mean * (1 - mean) / (size + 1))
    return whole.select("host", mean.alias("bad_share"), F.greatest(least, F.lit(0.0)).alias("bad_least"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str, str]], limit: float = 0.5) -> DataFrame:
    """Allow or block each page by its address.

    ``pages`` has ``page_id`` and ``url``; ``outcomes`` has ``url`` and
    ``bad``, whether a labelled page turned out bad.  ``rules`` are (verdict,
    host, path) and go before reputation.  Without a rule, a page is blocked
    if the lower bound of its host's share of bad pages is above ``limit``.
    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``,
    ``bad_share`` and ``bad_least``.

    A null address, or one without ``://``, has an empty host and path; such
    pages are judged together, as one host.  Hosts without labelled pages have
    the reputation of their domain, or what lies above it.  Repeated rows are
    judged alike; further columns are ignored; an empty table gives an empty
    result.
    """
    found = with_address(pages.select("page_id", "url"))
    hosts = written(host_reputation(found.select("host"), with_address(outcomes.select("url", "bad"))), "reputation")
    if hosts.limit(SMALL + 1).count() <= SMALL:
        judged = found.join(F.broadcast(hosts), "host")
    else:
        salted = hosts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        judged = found.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int")).join(salted, ["host", "salt"])
    own = F.when(F.col("bad_least") > limit, "block").otherwise("allow")
    return judged.withColumn("match", matching_rule(rules)).select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", own).alias("verdict"), "bad_share", "bad_least")
