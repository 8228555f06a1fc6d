"""URL verdicts from a trie over reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
MOST_RULES = 1_000_000  # the trie is sent to every task

Rule = tuple[str, str]


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host with A-Z in lower case, and the path; both empty if the url is null or has no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def trie(rules: Iterable[Rule]) -> dict:
    """Nested dicts from (verdict, "host/path") rules.

    A host node leads to longer hosts by label. Its entry "/" leads into the
    paths, by segments that each end in a slash; the rest of a rule's path, up
    to its end, stands in the last node's entry "" by its length, with the rule
    itself.
    """
    root: dict = {}
    for number, (verdict, rule) in enumerate(rules):
        if number >= MOST_RULES:
            raise ValueError(f"more than {MOST_RULES} rules")
        if verdict not in (ALLOW, BLOCK) or "/" not in rule:
            raise ValueError(f"not a rule: {verdict} {rule}")
        host, path = rule.split("/", 1)
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault("/", {})
        *segments, rest = path.split("/")
        for segment in segments:
            node = node.setdefault(segment + "/", {})
        node.setdefault("", {}).setdefault(len(rest), {})[rest] = (rule, verdict)
    return root


def longest_match(root: dict, host: str, path: str) -> tuple[str | None, str]:
    """The rule with the longest host, then the longest path, that fits; (None, allow) if none does."""
    found, node = None, root
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if "/" in node and path.startswith("/"):
            below, left = node["/"], path[1:]
            while below is not None:
                rests = below.get("", {})
                fits = (rests[length].get(left[:length]) for length in sorted(rests, reverse=True))
                found = next(filter(None, fits), found)
                segment, slash, left = left.partition("/")
                below = below.get(segment + slash) if slash else None
    return found or (None, ALLOW)


def judged(pages: DataFrame, rules: Iterable[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    A rule fits its host and all subdomains if the path starts with the
    rule's. Where no rule fits, the page is allowed and ``rule`` is null.
    Columns of ``pages`` with these names are replaced.
    """
    root = trie(rules)

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([longest_match(root, h, p) for h, p in zip(hosts, paths)], columns=["rule", "verdict"])

    host, path = host_and_path(url)
    return (pages.withColumns({"host": host, "path": path}).withColumn("verdict", judge("host", "path"))
            .withColumns({"rule": F.col("verdict.rule"), "verdict": F.col("verdict.verdict")}))
