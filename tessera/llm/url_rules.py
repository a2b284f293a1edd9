"""Allow and block rules for web addresses, held in a trie."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def build_trie(rules: Sequence[Rule]) -> dict:
    """Rules by host labels from the right, then by whole path segments.

    A node maps the next label to a node. Under ``"/"`` it holds the trie of
    path segments, where ``""`` lists the rules that end there, each with the
    start of the next segment that it asks for, longest first.
    """
    root: dict = {}
    for rule in rules:
        node = root
        for label in reversed(rule.host.lower().split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault("/", {})
        *segments, start = rule.path.split("/")
        for segment in segments:
            node = node.setdefault(segment + "/", {})
        node.setdefault("", []).append((start, rule))
        # Of rules for the same address the first one counts.
        node[""].sort(key=lambda entry: -len(entry[0]))
    return root


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case and path; both empty if the address has no ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for mark in "#?":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    # Only A to Z change case; other letters are kept as they are.
    return host.encode().lower().decode(), slash + path


def find_rule(trie: dict, host: str, path: str) -> Rule | None:
    """The rule with the most host labels that fits, and of those the one with the longest path."""
    best, node = None, trie
    segments = path.split("/")
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if "/" in node:
            best = _longest_path(node["/"], segments) or best
    return best


def _longest_path(node: dict, segments: list[str]) -> Rule | None:
    best = None
    for at, segment in enumerate(segments):
        best = next((rule for start, rule in node.get("", ()) if segment.startswith(start)), best)
        node = node.get(segment + "/") if at + 1 < len(segments) else None
        if node is None:
            break
    return best


def judge(
    pages: DataFrame, rules: Sequence[Rule], default: str = "allow", page_id: str = "page_id", url: str = "url"
) -> DataFrame:
    """Judge every address; returns the id, ``host``, ``path``, ``rule`` and ``verdict``.

    A rule fits its host and all subdomains if the path starts with the rule's.
    The rule with the most host labels wins, then the one with the longest path;
    ``rule`` is its host and path, written together. Where none fits, ``rule`` is
    null and the verdict is ``default``. The rules are a list that the caller
    holds, so their trie is as small as that list and goes to every task.

    A missing address, or one without ``://``, has an empty host and path and
    fits no rule. Repeated rows are judged each, an empty table gives an empty
    result, and other columns of ``pages`` are not read.
    """
    shared = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [split_url(u) for u in batch[1].to_pylist()]
            found = [find_rule(shared.value, *place) for place in places]
            columns = [
                [host for host, _ in places],
                [path for _, path in places],
                [r and r.host + r.path for r in found],
                [r.verdict if r else default for r in found],
            ]
            yield pa.record_batch([batch[0], *(pa.array(c, pa.string()) for c in columns)], [page_id, *results])

    results = ["host", "path", "rule", "verdict"]
    rows = pages.select(F.col(page_id), F.col(url).alias("address to judge"))
    schema = rows.select(page_id).schema
    for name in results:
        schema = schema.add(name, "string")
    return rows.mapInArrow(run, schema)
