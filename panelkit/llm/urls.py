"""URL filtering with pattern rules that are indexed by their rarest literal token.

A pattern is matched against ``host + path`` of a URL, host in lower case:

* ``||`` at its start stands for the start of the host or of one of its domains,
* ``*`` for any characters, ``^`` for a separator or an end,
* ``|`` at either end for that end; everything else for itself.

Each rule is filed under the one of its literal tokens that the fewest URLs hold.
A URL's own tokens then fetch the few rules that could fit it, and only those
run their regular expression. Rules without a literal token are tried everywhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[A-Za-z0-9]+")
SEPARATOR = r"[^A-Za-z0-9_.%-]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """The rule with the highest ``rank`` decides, then the longest name, then the first one listed."""

    name: str
    pattern: str
    verdict: str
    rank: int = 0

    def regex(self) -> str:
        body, start, end = self.pattern, "", ""
        if body.startswith("||"):
            body, start = body[2:], r"\A(?:[^/]*\.)?"
        elif body.startswith("|"):
            body, start = body[1:], r"\A"
        if body.endswith("|"):
            body, end = body[:-1], r"\Z"
        return start + "".join({"*": r"[\s\S]*", "^": f"(?:{SEPARATOR}|\\Z)"}.get(c, re.escape(c)) for c in body) + end

    def tokens(self) -> list[str]:
        """Literal tokens that a fitting URL has as whole tokens."""
        body = self.pattern.strip("|")
        out = []
        for m in TOKEN.finditer(body):
            left = body[m.start() - 1] if m.start() else "|" if self.pattern.startswith("|") else "*"
            right = body[m.end()] if m.end() < len(body) else "|" if self.pattern.endswith("|") else "*"
            if "*" not in (left, right):
                out.append(m.group())
        return out


def site_rule(host: str, path: str, verdict: str, rank: int = 1) -> UrlRule:
    """A rule for a host with all its subdomains and every path that starts with ``path``."""
    return UrlRule(f"{host}{path}", f"||{host}{path}", verdict, rank)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a URL that is null or has no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


class RuleIndex:
    """Rules by their rarest token, given how many URLs hold each token."""

    def __init__(self, rules: Sequence[UrlRule], held_by: dict[str, int]):
        self.by_token: dict[str, list[tuple]] = {}
        self.anywhere: list[tuple] = []
        for place, rule in enumerate(rules):
            entry = ((rule.rank, len(rule.name), -place), re.compile(rule.regex()), rule)
            tokens = rule.tokens()
            if tokens:
                self.by_token.setdefault(min(tokens, key=lambda t: (held_by.get(t, 0), t)), []).append(entry)
            else:
                self.anywhere.append(entry)

    def decide(self, address: str) -> UrlRule | None:
        candidates = self.anywhere + [e for t in set(TOKEN.findall(address)) for e in self.by_token.get(t, ())]
        return max((e for e in candidates if e[1].search(address)), key=lambda e: e[0], default=(None, None, None))[2]


def token_counts(addresses: DataFrame, rules: Sequence[UrlRule]) -> dict[str, int]:
    """How many rows of ``address`` hold each literal token of the rules; as many entries as the rules have tokens."""
    wanted = sorted({t for rule in rules for t in rule.tokens()})
    if not wanted:
        return {}
    vocabulary = addresses.sparkSession.createDataFrame([(t,) for t in wanted], "token string")
    held = addresses.select(F.explode(F.array_distinct(F.split("address", "[^A-Za-z0-9]+"))).alias("token"))
    return {r["token"]: r["n"] for r in held.join(F.broadcast(vocabulary), "token").groupBy("token").agg(F.count("*").alias("n")).collect()}


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (name of the deciding rule or null) and ``verdict``.

    Every row is judged by itself, so repeated rows and a host with most of the
    rows need no shuffle. A URL without a fitting rule gets ``default``; so does
    a null one, unless a rule fits the empty address. The rule list is configuration
    and is sent to the tasks. Columns that are named like the added ones are replaced.
    """
    host, path = host_and_path(F.col(url))
    named = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")], host.alias("host"), path.alias("path"))
    counts = token_counts(named.select(F.concat("host", "path").alias("address")), rules)
    shared = pages.sparkSession.sparkContext.broadcast((tuple(rules), counts))

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = RuleIndex(*shared.value)
        for addresses in batches:
            found = [index.decide(a) for a in addresses]
            yield pd.DataFrame({"rule": [r and r.name for r in found], "verdict": [r.verdict if r else default for r in found]}, dtype=object)

    return named.withColumn("__judged", judge(F.concat("host", "path"))).select(*named.columns, "__judged.rule", "__judged.verdict")


#: Site rules of the crawl, then words of spam sites in host names.
SITE_RULES = (
    site_rule("org", "/", "allow"),
    site_rule("example.org", "/es/", "block"),
    site_rule("example.org", "/en/1", "block"),
    site_rule("com", "/fr/", "allow"),
    site_rule("com", "/de/", "block"),
)
SPAM_RULES = tuple(
    UrlRule(words, f"||{words}.", "block")
    for words in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
)
