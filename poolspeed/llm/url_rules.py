"""Judging web addresses by lists of allowed and blocked sites and folders.

The entries form a trie over host labels from the right, then over path
segments.  It is broadcast, and each address walks down it once; the longest
entry that fits decides.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most entries of a trie, which every task holds (about 1 KB each).
MOST_RULES = 500_000


class Rule(NamedTuple):
    verdict: str  # "allow" or "block"
    host: str  # fits the host and its subdomains
    path: str  # fits all paths that start with it


class Node:
    """A host label or path segment in the trie."""
    __slots__ = ("below", "paths", "ends", "longest")

    def __init__(self):
        self.below: dict[str, Node] = {}  # by the next label, or the next whole segment
        self.paths: Node | None = None  # at a host label: the paths of this host
        self.ends: dict[str, tuple[str, str]] = {}  # by the start of the next segment: rule, verdict
        self.longest = -1  # length of the longest such start


def trie(rules: Iterable[Rule]) -> Node:
    """The trie of some rules; of two equal entries, a blocking one counts."""
    root = Node()
    for n, rule in enumerate(rules, 1):
        if n > MOST_RULES:
            raise ValueError(f"a trie holds at most {MOST_RULES} rules")
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule allows or blocks, and {rule!r} does neither")
        node = root
        for label in reversed(rule.host.split(".") if rule.host else []):
            node = node.below.setdefault(label, Node())
        node.paths = node = node.paths or Node()
        *segments, start = rule.path.split("/")
        for segment in segments:
            node = node.below.setdefault(segment, Node())
        if rule.verdict == "block" or start not in node.ends:
            node.ends[start] = (rule.host + rule.path, rule.verdict)
            node.longest = max(node.longest, len(start))
    return root


def longest_path(node: Node, path: str) -> tuple[str, str] | None:
    """The longest entry below a host that starts ``path``."""
    best, segments = None, path.split("/")
    for k, segment in enumerate(segments):
        for n in range(min(node.longest, len(segment)), -1, -1):
            if segment[:n] in node.ends:
                best = node.ends[segment[:n]]
                break
        if k == len(segments) - 1 or segment not in node.below:
            break
        node = node.below[segment]
    return best


def longest_match(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """Rule and verdict of the entry with most host labels, then the longest path, that fits."""
    node, best = root, None
    for label in [None, *reversed(host.split("."))]:
        node = node if label is None else node.below.get(label)
        if node is None:
            break
        best = (node.paths and longest_path(node.paths, path)) or best
    return best


def judged(pages: DataFrame, rules: Iterable[Rule], otherwise: str = "allow") -> DataFrame:
    """``pages`` with host, path, and the rule and verdict for each ``url``.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or
    the end, with A-Z lower-cased; the path follows up to ``?``, ``#`` or the
    end.  Both are empty where the url is null or has no ``://``.  Where no
    rule fits, ``rule`` is null and the verdict is ``otherwise``.  Repeated
    rows are judged alike, an empty table gives no rows, and input columns
    named like a new one are replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [longest_match(shared.value, h, p) or (None, otherwise) for h, p in zip(host, path, strict=True)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    def part(group: int):
        return F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    host = F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase)
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (pages.select(F.struct(*kept).alias("page"), host.alias("host"), part(2).alias("path"))
            .withColumn("found", judge("host", "path")).select("page.*", "host", "path", "found.*"))
