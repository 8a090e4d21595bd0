"""Allow and block rules for URLs, matched by a sort-merge range join.

A host is keyed by its labels in reverse (``www.example.com`` becomes ``com.example.www.``), so a rule's
host and all its subdomains form one interval of sorted keys.  URLs are dealt out by key range, rules go
to every range their interval meets, and each task sweeps both in order with a stack of the rules
whose intervals are open.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotlens.llm.common import ascii_lower
from lotlens.workspace import materialize

LAST = chr(0x10FFFF)  # sorts after every other character


class Rule(NamedTuple):
    """``verdict`` for URLs on ``host`` or a subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (ascii_lower(F.coalesce(F.regexp_extract(rest, "^[^/?#]*", 0), F.lit(""))),
            F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit("")))


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def sweep(urls: pd.DataFrame, rules: pd.DataFrame) -> list[tuple[str | None, str | None]]:
    """(rule, verdict) for each row of ``urls`` (key, path), which are sorted by key."""
    hosts: dict[str, dict[str, tuple[str, str]]] = {}
    # "block" sorts after "allow", so it wins between two equal rules.
    for key, host, path, verdict in sorted(zip(rules["key"], rules["host"], rules["path"], rules["verdict"])):
        hosts.setdefault(key, {})[path] = (host + path, verdict)
    waiting, stack, out = sorted(hosts, reverse=True), [], []
    for key, path in zip(urls["key"], urls["path"]):
        while waiting and waiting[-1] <= key:
            opened = waiting.pop()
            while stack and not opened.startswith(stack[-1][0]):
                stack.pop()
            stack.append((opened, hosts[opened], sorted({len(p) for p in hosts[opened]}, reverse=True)))
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        best = (None, None)
        for _, paths, lengths in stack:
            hit = next((paths[path[:n]] for n in lengths if path[:n] in paths), None)
            if hit and (best[0] is None or len(hit[0]) >= len(best[0])):
                best = hit
        out.append(best)
    return out


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict on every URL: ``id_col``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has columns verdict, host and path; rows with nulls are ignored.  Of the rules that fit a
    URL the longest (host and path together) decides; on a tie the one on the longer host, and of two
    equal rules the block.  Where none fits, and for null URLs, rule is null and the verdict ``default``.
    """
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.xxhash64(url_col, id_col).alias("spread"))
    # A host with very many URLs spreads over several ranges.
    ranged = materialize(urls.withColumn("key", _key(F.col("host"))).repartitionByRange("key", "spread")
                         .withColumn("part", F.spark_partition_id()), "ranged_urls")
    # One row per range: as many as there are shuffle partitions.
    ranges = ranged.groupBy("part").agg(F.min("key"), F.max("key")).orderBy("part").collect()
    parts, lows, highs = ([r[k] for r in ranges] for k in range(3))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first = [bisect_left(highs, key) for key in batch["key"]]
            last = [bisect_right(lows, key + LAST) for key in batch["key"]]
            yield batch.assign(part=[parts[a:b] for a, b in zip(first, last)]).explode("part").dropna().astype({"part": "int32"})

    known = (rules.select("verdict", ascii_lower(F.col("host")).alias("host"), "path").dropna().distinct()
             .withColumn("key", _key(F.col("host"))))
    dealt = known.mapInPandas(deal, "verdict string, host string, path string, key string, part int")
    schema = T.StructType([T.StructField("id", pages.schema[id_col].dataType), *[
        T.StructField(n, T.StringType()) for n in ("host", "path", "rule", "verdict")]])

    def judge(urls: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
        urls = urls.sort_values("key")
        found = sweep(urls, rules)
        return urls[["id", "host", "path"]].assign(rule=[f[0] for f in found], verdict=[f[1] or default for f in found])

    return ranged.groupBy("part").cogroup(dealt.groupBy("part")).applyInPandas(judge, schema).withColumnRenamed("id", id_col)
