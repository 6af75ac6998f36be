"""Exact URL lists as cascades of Bloom filters.

The first filter holds the listed keys and lets some others pass.  Those others are known,
because every key of the corpus is, so the second filter holds them; the listed keys that it
lets pass by mistake are in the third, and so on until no mistake is left.  The last filter
that a key passes then tells exactly whether the key is listed, without a join.

Filters are built by Spark from hashes: a bit is set by a grouped bitwise OR.  Keys are divided
by hash over as many cascades as keep each within a bound, and documents are judged in one
pass for every bounded set of cascades.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.sources.tables import stored

# A filter of ten bits a key with seven hashes passes about one other key in a hundred.
BITS_PER_KEY, HASHES = 10, 7
# Share of unlisted keys that pass a filter, at most; and filters after which keys can not be told apart.
PASS_BY_MISTAKE, MOST_FILTERS = 0.01, 50
# Listed keys of one cascade, and cascades that a pass broadcasts at most: about 80 MB of filters.
KEYS_PER_CASCADE, CASCADES_PER_PASS = 8_000_000, 8


class Rule(NamedTuple):
    """Applies to a host with its subdomains and to paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash sign, A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: list[Rule], own_host: Column, own_path: Column, part: str) -> Column:
    """``part`` ("name" or "verdict") of the longest rule that fits, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((own_host == rule.host) | own_host.endswith("." + rule.host)) & own_path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, part))).otherwise(found)
    return found


def _filter(keys: DataFrame, n: int, place: int) -> np.ndarray:
    """Bits of a Bloom filter over the two hashes of each key.

    Its size depends on its place in the cascade, so that keys which share their bits in one filter
    do not in the next."""
    size = max(64, n * BITS_PER_KEY) + place
    bit = F.explode(F.array(*[F.expr(f"pmod(a + {i} * b, {size}L)") for i in range(HASHES)])).alias("bit")
    words = keys.select(bit).groupBy(F.expr("bit div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")).toArrow()
    out = np.zeros(-(-size // 64), np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return np.append(out, size)


def _passes(bits: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = np.ones(len(a), bool)
    for i in range(HASHES):
        at = (a + i * b) % bits[-1]
        out &= (bits[at >> 6] >> (at & 63)) & 1 == 1
    return out


def _passed(cascades: dict[int, list[np.ndarray]]):
    """How many filters of its cascade a key passes before the first that it doesn't."""

    def count(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for number, a, b in batches:
            out = np.zeros(len(a), np.int32)
            for own, filters in cascades.items():
                left = np.flatnonzero(number.to_numpy() == own)
                for bits in filters:
                    left = left[_passes(bits, a.to_numpy()[left], b.to_numpy()[left])]
                    out[left] += 1
            yield pd.Series(out)

    return F.pandas_udf(count, "int")


def _hashed(key: Column, cascades: int) -> list[Column]:
    """Cascade and two hashes that do not depend on each other, small enough for sums of their products to stay within 64 bits."""
    return [F.pmod(F.xxhash64(F.lit(2), key), F.lit(cascades)).cast("int").alias("cascade"), *(F.xxhash64(F.lit(i), key).bitwiseAND((1 << 59) - 1).alias(name) for i, name in enumerate("ab"))]


def build_cascade(keys: DataFrame, number: int) -> list[np.ndarray]:
    """The filters of one cascade over all rows (cascade, a, b, listed) of its different keys."""
    filters: list[np.ndarray] = []
    holds, left = True, keys
    while size := left.where(F.col("listed") == holds).count():
        if len(filters) == MOST_FILTERS:
            raise ValueError("different keys have the same hashes")
        filters.append(_filter(left.where(F.col("listed") == holds), size, len(filters)))
        # The keys that the filter holds go on with those that pass by mistake, for the next to tell apart.
        left = stored(left.where(_passed({number: filters[-1:]})("cascade", "a", "b") == 1), "filter-mistakes")
        holds = not holds
    return filters


def with_membership(table: DataFrame, key: str, keys: DataFrame, name: str = "listed", keys_per_cascade: int = KEYS_PER_CASCADE) -> DataFrame:
    """``table`` with a boolean column: whether the row's key is listed.

    ``keys`` (key, listed) holds every key that the table can have; a key is listed if any of its
    rows says so.  A NULL key is not listed, repeated rows and other columns of the table stay,
    and an empty list or table is no special case.
    """
    different = keys.where("key is not null").groupBy("key").agg(F.coalesce(F.max("listed"), F.lit(False)).alias("listed"))
    different = stored(different, "filter-keys")
    # The first filter holds the listed keys, the second those of the others that pass the first.
    listed, others = different.agg(F.count_if("listed"), F.count_if(~F.col("listed"))).collect()[0]
    count = max(1, math.ceil(max(listed, others * PASS_BY_MISTAKE) / keys_per_cascade))
    hashed = different.select("listed", *_hashed(F.col("key"), count))
    own, a, b = _hashed(F.col(key), count)
    passes = []
    for first in range(0, count, CASCADES_PER_PASS):
        some = {i: build_cascade(hashed.where(F.col("cascade") == i), i) for i in range(first, min(first + CASCADES_PER_PASS, count))}
        rows = table.where(F.coalesce(own, F.lit(0)).between(first, first + len(some) - 1)) if len(some) < count else table
        rows = rows.withColumn(name, F.col(key).isNotNull() & (_passed(some)(own, a, b) % 2 == 1))
        passes.append(stored(rows, "filtered") if len(some) < count else rows)
    out = passes[0]
    for rows in passes[1:]:
        out = out.unionByName(rows)
    return out


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page, repeated rows included.

    The addresses that the rules block are the list; a page whose address is not on it is allowed,
    which holds for NULL urls, urls without ``://`` and those that no rule fits.
    """
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    parts = parts.withColumn("address", F.concat("host", "path"))
    blocked = fitting_rule(rules, F.col("host"), F.col("path"), "verdict") == "block"
    judged = with_membership(parts, "address", parts.select(F.col("address").alias("key"), blocked.alias("listed")))
    rule = fitting_rule(rules, F.col("host"), F.col("path"), "name")
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.when(F.col("listed"), "block").otherwise("allow").alias("verdict"))
