"""Verdicts on URLs by pattern rules.

A rule is looked up by one literal token only: of the tokens every matching URL
must hold, the one that fewest rules share.  The tokens of a URL fetch its
candidate rules, and regular expressions run for those alone, so the cost of a
URL hardly depends on the number of rules.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import named

_TOKEN = re.compile(r"[a-z0-9]+")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path; every match holds all of ``tokens``.  The longest ``name`` wins."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]

    @classmethod
    def site(cls, name: str, verdict: str) -> UrlRule:
        """``host/path``: fits the host and its subdomains where the path starts with the rule's."""
        host = name.partition("/")[0]
        # The last label may be followed by a longer path word, so only tokens of the host are certain to stand alone.
        return cls(name, verdict, rf"\A(?:[^/]*\.)?{re.escape(name)}", tuple(_TOKEN.findall(host)))

    @classmethod
    def word(cls, word: str, verdict: str) -> UrlRule:
        """Fits URLs that hold ``word`` as a whole token of host or path, in any case."""
        return cls(word, verdict, rf"(?i)(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", (word,))


SITE_RULES = (
    UrlRule.site("com/", "allow"),
    UrlRule.site("example.com/en/", "block"),
    UrlRule.site("www.example.com/en/", "allow"),
    UrlRule.site("net/es/", "block"),
    UrlRule.site("net/fr/", "block"),
)
# Tokens of spam and adult sites, for URLs that no site rule covers.
WORD_RULES = tuple(
    UrlRule.word(w, "block") for w in ("adult", "casino", "escort", "gambling", "jackpot", "pills", "poker", "porn", "viagra", "xxx")
)


class RuleIndex:
    """Rules by the token that the fewest rules have; a rule without tokens is tried on every URL."""

    def __init__(self, rules: Iterable[UrlRule]) -> None:
        rules = sorted(rules, key=lambda r: (-len(r.name), r.name))
        shared = Counter(t for r in rules for t in {*r.tokens})
        self.by_token: dict[str | None, list[tuple[int, UrlRule, re.Pattern]]] = defaultdict(list)
        for order, rule in enumerate(rules):
            rarest = min(rule.tokens, key=lambda t: (shared[t], -len(t), t), default=None)
            self.by_token[rarest].append((order, rule, re.compile(rule.pattern)))

    def match(self, host: str, path: str) -> UrlRule | None:
        """The longest rule that fits."""
        place = host + path
        tokens = [None, *{*_TOKEN.findall(place.lower())}]
        candidates = sorted((c for t in tokens if t in self.by_token for c in self.by_token[t]), key=lambda c: c[0])
        return next((rule for _, rule, pattern in candidates if pattern.search(place)), None)


def judge_urls(
    pages: DataFrame,
    url_col: str = "url",
    rules: Iterable[UrlRule] = SITE_RULES,
    otherwise: Iterable[UrlRule] = WORD_RULES,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` names the longest of ``rules`` that fits; where none does it is
    null, and ``otherwise`` decides: its longest fitting rule, or else "allow".
    A null URL or one without ``://`` has an empty host and path.  Existing
    columns with these names are replaced.
    """
    first, second = RuleIndex(rules), RuleIndex(otherwise)

    @F.arrow_udf("rule string, verdict string")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        names, verdicts = [], []
        for host, path in zip(hosts.to_pylist(), paths.to_pylist(), strict=True):
            rule = first.match(host, path)
            names.append(rule and rule.name)
            decided = rule or second.match(host, path)
            verdicts.append(decided.verdict if decided else "allow")
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(verdicts, pa.string())], names=["rule", "verdict"])

    kept = [named(c) for c in pages.columns if c.lower() not in {"host", "path", "rule", "verdict"}]
    url = named(url_col)
    placed = pages.select(*kept, url_host(url).alias("host"), url_path(url).alias("path"))
    judged = placed.withColumn("_judged", judge("host", "path"))
    return judged.select(*kept, "host", "path", "_judged.rule", "_judged.verdict")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")).drop("url")
