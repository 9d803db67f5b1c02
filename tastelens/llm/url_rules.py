"""Allow and block lists for web addresses.

Rules name a host and a path prefix; a rule holds for the host, its subdomains and every path
that starts with the prefix. All rules form one tree: host labels from the last to the first,
then path segments, the last of which may be the start of a segment. An address walks down the
tree once, and the deepest rule on its way decides: the longest host, then the longest path.

Rules are sent to every task in blocks of at most ``BLOCK_RULES``; with more rules, each block
is searched in turn and the longest match of all stays. Of equal rules the first one counts.
An address that is null or lacks ``://`` has an empty host and path and gets the default verdict.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import map_arrow

BLOCK_RULES = 200_000
_ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_address(url: str | None) -> tuple[str, str]:
    """The host, with A-Z in lower case, and the path of an address."""
    found = _ADDRESS.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


class RuleTree:
    """Rules (verdict, host, path) by host label and path segment."""

    def __init__(self, rules: Sequence[tuple[str, str, str]]):
        self.root: dict = {}
        for verdict, host, path in rules:
            node = self.root
            for label in reversed(host.translate(_LOWER).split(".")):
                node = node.setdefault(label, {})
            *segments, last = path.split("/")
            node = node.setdefault("/", {})  # no label holds a slash: below it are paths
            for segment in segments:
                node = node.setdefault(segment, {})
            node.setdefault("/", {}).setdefault(last, (len(host), len(path), host + path, verdict))

    def find(self, host: str, path: str) -> tuple[int, int, str, str] | None:
        """The deepest rule for an address: lengths of host and path, rule and verdict."""
        best, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if "/" in node:
                best = self._find_path(node["/"], path) or best
        return best

    @staticmethod
    def _find_path(node: dict, path: str) -> tuple[int, int, str, str] | None:
        best = None
        for segment in path.split("/"):
            starts = node.get("/")
            if starts:
                best = next((starts[segment[:n]] for n in range(len(segment), -1, -1)
                             if segment[:n] in starts), best)
            node = node.get(segment)
            if not isinstance(node, dict):
                break
        return best


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], default: str = "allow",
               id_col: str = "page_id", url_col: str = "url",
               block_rules: int = BLOCK_RULES) -> DataFrame:
    """One row per page: id, ``host``, ``path``, the ``rule`` that decided and the ``verdict``."""
    context = pages.sparkSession.sparkContext
    out = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"))
    kind = out.schema["id"].dataType.simpleString()
    out = out.select("id", "url", F.lit(None).cast(
        "struct<h:int,p:int,rule:string,verdict:string>").alias("best"))
    schema = (f"id {kind}, url string, best struct<h:int,p:int,rule:string,verdict:string>, "
              "host string, path string")
    for i in range(0, max(1, len(rules)), block_rules):
        tree = context.broadcast(RuleTree(rules[i:i + block_rules]))

        def run(batch: pa.RecordBatch, tree=tree) -> Iterator[dict]:
            parts = [split_address(u) for u in batch.column(1).to_pylist()]
            best = []
            for (host, path), old in zip(parts, batch.column(2).to_pylist(), strict=True):
                new = tree.value.find(host, path)
                if new and (old is None or new[:2] > (old["h"], old["p"])):
                    old = dict(zip(("h", "p", "rule", "verdict"), new, strict=True))
                best.append(old)
            yield {"id": batch.column(0), "url": batch.column(1), "best": best,
                   "host": [h for h, _ in parts], "path": [p for _, p in parts]}

        out = map_arrow(out.select("id", "url", "best"), schema, run)
    return out.select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                      F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
