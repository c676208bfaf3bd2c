"""Allowing or blocking web pages by URL: fixed rules first, then the reputation of the host.

The reputation is the share of bad pages among those with a known outcome. Hosts have few of these, so
their share is shrunk towards that of the registered domain, the domain's towards its suffix and
the suffix's towards the whole. How strongly is learned from how much shares differ on each level.
A page is blocked if its host's share lies above a limit with some certainty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ("suffix", "domain", "host")
ALLOW, BLOCK = "allow", "block"
# Public suffixes of two labels, by country: names are registered one label below them.
SECOND_LEVEL = {
    "ar": "com edu gob gov int mil net org tur", "at": "ac co gv or", "au": "asn com edu gov id net org",
    "bd": "ac com edu gov net org", "br": "adv art blog com eco edu eng gov ind inf jus leg mil net org tv",
    "cn": "ac com edu gov mil net org", "co": "com edu gov mil net nom org", "cy": "ac com gov net org",
    "eg": "com edu gov net org sci", "es": "com edu gob nom org", "fr": "asso com gouv nom prd tm",
    "gr": "com edu gov net org", "hk": "com edu gov idv net org", "hu": "co info org", "id": "ac co desa go mil my net or sch web",
    "il": "ac co gov idf k12 muni net org", "in": "ac co edu firm gen gov ind mil net nic org res", "it": "edu gov",
    "jp": "ac ad co ed go gr lg ne or", "ke": "ac co go info me mobi ne or sc", "kr": "ac co es go hs kg mil ms ne or pe re sc",
    "ma": "ac co gov net org press", "mx": "com edu gob net org", "my": "com edu gov mil name net org",
    "ng": "com edu gov mil mobi name net org sch", "nz": "ac co cri geek gen govt health iwi kiwi maori mil net org parliament school",
    "pe": "com edu gob mil net nom org", "ph": "com edu gov mil net ngo org", "pk": "com edu gov net org web",
    "pl": "com edu gov info net org waw", "pt": "com edu gov org", "ro": "com info org", "sa": "com edu gov med net org sch",
    "sg": "com edu gov net org", "th": "ac co go in mi net or", "tr": "av bel biz com dr edu gen gov info k12 mil name net org pol tel tv web",
    "tw": "com edu gov idv mil net org", "ua": "com edu gov in kiev kyiv lviv net odesa org", "uk": "ac co gov ltd me net nhs org plc police sch",
    "uy": "com edu gub mil net org", "ve": "co com edu gob info net org web", "vn": "ac com edu gov info name net org",
    "za": "ac co edu gov law mil net nom org school web",
}
SUFFIXES = [f"{label}.{country}" for country, labels in SECOND_LEVEL.items() for label in labels.split()]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    known = F.coalesce(url.contains("://"), F.lit(False))
    rest = F.when(known, F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, such as ``example.com/en/``, that fits the host or one above it and the start of the path."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        of_host, slash, of_path = rule.partition("/")
        fits.append(F.when(((host == of_host) | host.endswith(f".{of_host}")) & path.startswith(slash + of_path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _places(host: Column) -> dict[str, Column]:
    """The host, its public suffix (``com``, or one of ``SUFFIXES``) and its registered domain, one label more."""
    name = F.regexp_extract(host, r"\A(?:.*@)?([^:]*)", 1)
    last, two, three = (F.substring_index(name, ".", -labels) for labels in (1, 2, 3))
    long = two.isin(SUFFIXES)
    return {"suffix": F.when(long, two).otherwise(last), "domain": F.when(long, three).otherwise(two), "host": host}


def _strength(groups: DataFrame, overall: float) -> float:
    """How many pages the prior of a level is worth, from the spread of shares between its groups (by moments)."""
    row = groups.agg(
        F.count("*").alias("k"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n").cast("double")).alias("squares"),
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - overall, F.lit(2))).alias("spread"),
    ).first()
    noise = overall * (1 - overall)
    room = row.n - row.squares / row.n if row.n else 0.0
    between = (row.spread - (row.k - 1) * noise) / room if room > 0 else 0.0
    return min(max(noise / between - 1, 1.0), 1e4) if between > 0 else 1e4


def reputations(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Posterior of the share of bad pages for each of ``hosts`` (``host``), from ``outcomes`` (``host``, ``bad`` 0 or 1).

    Returns ``host``, ``share`` (mean) and ``sureness`` (pages that the posterior is worth, prior included).
    Without any outcome the share is 0.
    """
    counts = outcomes.where("bad is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    counts = counts.select(*(c.alias(name) for name, c in _places(F.col("host")).items()), "n", "bad")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    overall = total[1] / total[0] if total[0] else 0.0
    found = hosts.select(*(c.alias(name) for name, c in _places(F.col("host")).items()))
    found = found.withColumn("share", F.lit(float(overall))).withColumn("sureness", F.lit(0.0))
    for level in LEVELS:
        groups = counts.groupBy(level).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        prior = F.lit(float(_strength(groups, overall)))
        n, bad = F.coalesce("n", F.lit(0)), F.coalesce("bad", F.lit(0))
        found = found.join(groups, level, "left").select(*LEVELS, ((bad + prior * F.col("share")) / (n + prior)).alias("share"), (n + prior).alias("sureness"))
    return found.select("host", "share", "sureness")


def judge_urls(pages: DataFrame, rules: dict[str, str], outcomes: DataFrame, most_bad: float = 0.5, deviations: float = 1.64) -> DataFrame:
    """Verdict on each row of ``pages`` (``page_id``, ``url``).

    ``rules`` maps host and path, such as ``example.com/en/``, to ``allow`` or ``block``; the longest that fits
    decides. Pages without one are blocked if the share of bad pages on their host is above ``most_bad`` even
    ``deviations`` standard deviations below its estimate. ``outcomes`` has ``page_id`` and ``bad`` (0 or 1).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``bad_share``, the estimate for
    the host. Pages whose URL is null or no URL have an empty host, which is judged like any other.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    outcomes = outcomes.where("page_id is not null and bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    known = reputations(pages.select("host").distinct(), pages.join(outcomes, "page_id").select("host", "bad"))
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("sureness") + 1))
    by_host = F.when(F.col("share") - deviations * spread > most_bad, BLOCK).otherwise(ALLOW)
    known = known.select("host", F.col("share").alias("bad_share"), by_host.alias("by_host"))
    judged = pages.join(known, "host", "left").withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")] if rules else F.lit(None).cast("string")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, "by_host").alias("verdict"), "bad_share")
