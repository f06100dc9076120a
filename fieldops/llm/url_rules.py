"""Allow and block rules for urls in a sorted digest array.

A rule names a host and the start of a path, like ``example.com/en/``. The rules
lie in one file: their sorted 64-bit xxhash keys, and their strings. Every
executor fetches the file once and maps it into memory. The possible rules of a
batch of urls are hashed and found by one vectorised binary search, and the
stored strings rule out collisions.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fieldops.sources.storage import shared_dir

WRITE_AT_ONCE = 1 << 23


def digest_array(rules: dict[str, str]) -> bytes:
    """The file's bytes: counts, keys, string ends, verdicts (1 blocks), lengths of rule paths, strings."""
    keyed = sorted((xxhash.xxh64_intdigest(rule.encode()), rule.encode(), verdict == "block")
                   for rule, verdict in rules.items())
    starts = sorted({len(rule) - rule.index("/") for rule in rules})
    parts = [np.array([len(keyed), len(starts)], "<u8"), np.array([k for k, _, _ in keyed], "<u8"),
             np.cumsum([0] + [len(r) for _, r, _ in keyed]).astype("<u8"),
             np.array([b for _, _, b in keyed], "<u8"), np.array(starts, "<u8")]
    return b"".join(p.tobytes() for p in parts) + b"".join(r for _, r, _ in keyed)


class RuleFile:
    """A memory-mapped digest array."""

    def __init__(self, path: str):
        self.data = np.memmap(path, np.uint8, "r")
        n, lengths = self.data[:16].view("<u8").tolist()
        numbers = self.data[16:16 + 8 * (3 * n + 1 + lengths)].view("<u8")
        self.keys, self.ends, self.blocks, starts = np.split(numbers, [n, 2 * n + 1, 3 * n + 1])
        self.starts = starts.tolist()
        self.strings = self.data[16 + 8 * len(numbers):]

    def candidates(self, host: str, path: str) -> list[bytes]:
        """Every string that could be a rule for the url, the longest first."""
        hosts, at = [host], host.find(".")
        while at >= 0:
            hosts.append(host[at + 1:])
            at = host.find(".", at + 1)
        found = [h + path[:n] for h in hosts for n in self.starts if n <= len(path) and h]
        return [c.encode("utf-8", "replace") for c in sorted(found, key=len, reverse=True)]

    def find(self, wanted: list[bytes]) -> np.ndarray:
        """The rule that each string is, or -1."""
        keys = np.fromiter(map(xxhash.xxh64_intdigest, wanted), np.uint64, len(wanted))
        at = np.searchsorted(self.keys, keys)
        found = np.full(len(wanted), -1)
        last = len(self.keys) - 1
        for i in np.flatnonzero(self.keys[np.minimum(at, last)] == keys) if last >= 0 else ():
            j = int(at[i])
            while found[i] < 0 and j < len(self.keys) and self.keys[j] == keys[i]:
                found[i] = j if self.rule(j) == wanted[i] else -1
                j += 1
        return found

    def rule(self, i: int) -> bytes:
        return self.strings[int(self.ends[i]):int(self.ends[i + 1])].tobytes()

    def judge(self, hosts: Iterable[str], paths: Iterable[str]) -> pd.DataFrame:
        """The longest rule that fits each url, and its verdict."""
        wanted = [self.candidates(h, p) for h, p in zip(hosts, paths)]
        found = self.find([c for cs in wanted for c in cs])
        rules, verdicts, start = [], [], 0
        for cs in wanted:
            hits = found[start:start + len(cs)]
            start += len(cs)
            hit = int(hits[hits >= 0][0]) if (hits >= 0).any() else None
            rules.append(None if hit is None else self.rule(hit).decode())
            verdicts.append("allow" if hit is None or not self.blocks[hit] else "block")
        return pd.DataFrame({"rule": pd.Series(rules, dtype=object), "verdict": pd.Series(verdicts, dtype=object)})


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_judge(spark: SparkSession, rules: dict[str, str]):
    """A function of a host and a path column that gives a struct ``rule``, ``verdict``.

    ``rules`` maps rules to ``allow`` or ``block``. A rule fits its host and all
    subdomains if the url's path starts with the rule's path; the longest rule that
    fits decides, of equally long ones that with the longer host. A url that fits
    none is not listed: its rule is NULL and it is allowed.
    """
    wrong = [r for r, verdict in rules.items() if "/" not in r or verdict not in ("allow", "block")]
    if wrong:
        raise ValueError(f"not a host, a path and a verdict: {wrong[:5]}")
    name = f"url-rules-{uuid.uuid4().hex}"
    path = os.path.join(shared_dir(spark), name)
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(context._jsc.hadoopConfiguration()).create(target)
    data = digest_array(rules)
    for start in range(0, len(data), WRITE_AT_ONCE):
        out.write(bytearray(data[start:start + WRITE_AT_ONCE]))
    out.close()
    context.addFile(path)

    @F.pandas_udf("rule string, verdict string")
    def judge(urls: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        listed = RuleFile(SparkFiles.get(name))
        for hosts, paths in urls:
            yield listed.judge(hosts, paths)

    return judge
