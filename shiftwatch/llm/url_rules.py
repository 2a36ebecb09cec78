"""Allow and block rules for web addresses, indexed by their rarest literal token.

A rule can only fit an address that holds all of the rule's literal tokens.  Each rule is
filed under the one that fewest addresses have; an address looks up its own tokens and
runs the regular expressions of the rules found there, and no others.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

#: Words in a host name that mark advertising, gambling, adult and fraudulent sites.
BLOCKED_WORDS = (
    "ads", "adult", "bets", "betting", "casino", "malware", "phishing", "pills", "poker", "porn", "spam", "viagra", "xxx",
)


@dataclass(frozen=True)
class Rule:
    """Fits where ``host`` and ``path``, regular expressions, are both found; such addresses hold all ``tokens`` whole.

    Of the rules that fit, the one with the highest ``rank`` decides.
    """

    name: str | None
    verdict: str
    host: str
    path: str
    tokens: tuple[str, ...]
    rank: int


def place_rule(place: str, verdict: str) -> Rule:
    """A rule like ``example.org/blog/``: this host and its subdomains, paths that start so."""
    host, slash, rest = place.partition("/")
    path = slash + rest
    tokens = re.findall(r"[A-Za-z0-9]+", host) + re.findall(r"(?<=[^A-Za-z0-9])[A-Za-z0-9]+(?=[^A-Za-z0-9])", path)
    return Rule(place, verdict, rf"(\A|\.){re.escape(host)}\z", rf"\A{re.escape(path)}", tuple(tokens), 1 + len(place))


def word_rule(word: str, verdict: str = "block") -> Rule:
    """A rule for hosts with ``word`` as a whole part of a name; any place rule outranks it."""
    return Rule(None, verdict, rf"(\A|[^a-z0-9]){re.escape(word)}([^a-z0-9]|\z)", "", (word,), 0)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of an address; both empty without ``://``."""
    at = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def judge_urls(
    pages: DataFrame, rules: list[Rule], default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """The verdict on each address: ``page_id``, ``host``, ``path``, ``rule`` (its name) and ``verdict``.

    Addresses that no rule fits, also NULL and malformed ones, get ``default``.  Equal
    ranks go to the rule listed first.  Ids must be unique.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    own = F.array_distinct(F.split(F.concat_ws(" ", "host", "path"), "[^A-Za-z0-9]+"))
    if any(not rule.tokens for rule in rules):
        own = F.array_union(own, F.array(F.lit("")))
    tokens = parts.select("page_id", "host", "path", F.explode(own).alias("token"))

    literals = sorted({t for rule in rules for t in rule.tokens})
    counts = tokens.where(F.col("token").isin(literals)).groupBy("token").count().collect() if literals else []
    held = {r["token"]: r["count"] for r in counts}
    filed = [
        (min(r.tokens, key=lambda t: held.get(t, 0), default=""), r.name, r.verdict, r.host, r.path, r.rank, -i)
        for i, r in enumerate(rules)
    ]
    index = pages.sparkSession.createDataFrame(
        filed, "token string, rule string, verdict string, in_host string, in_path string, rank int, turn int"
    )
    # The rules came as a list, so every task can hold them; only tokens with a rule go on.
    fits = F.rlike("host", F.col("in_host")) & F.rlike("path", F.col("in_path"))
    fitting = tokens.join(F.broadcast(index), "token").where(fits)
    best = fitting.groupBy("page_id").agg(F.max(F.struct("rank", "turn", "rule", "verdict")).alias("best"))
    return parts.join(best, "page_id", "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
