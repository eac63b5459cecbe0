"""Exact block lists for web addresses as a cascade of Bloom filters.

The first filter holds the listed keys. The next holds the other keys that the first one lets
through by mistake, the one after it the listed keys that this one lets through, and so on until
none is left. All keys of the corpus take part, so for each of them the first filter that misses it
tells exactly whether it is listed. The filters are small arrays that every task gets, and rows
need no join. Everything is built and read with SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.similarity import keep

HASHES = 4
BITS_PER_KEY = 8


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule, like ``example.net/en/``, that fits the host or a domain above it and starts the path."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def bit_places(key: Column, level: int, size: int) -> list[Column]:
    """The bits of a key in the filter of a level."""
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(size)) for k in range(HASHES)]


def bloom_filter(keys: DataFrame, level: int, size: int) -> DataFrame:
    """One row with the filter of ``keys`` as an array of 64-bit numbers."""
    places = keys.select(F.explode(F.array(*bit_places(F.col("key"), level, size))).alias("place"))
    numbers = places.groupBy((F.col("place") / 64).cast("long").alias("at"))
    numbers = numbers.agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
    every = keys.sparkSession.range(size // 64).join(numbers, F.col("id") == F.col("at"), "left")
    return every.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))["bits"].alias("filter"))


def holds(bits: Column, key: Column, level: int, size: int) -> Column:
    """Whether a filter may hold the key."""
    found = F.lit(True)
    for place in bit_places(key, level, size):
        number = F.get(bits, (place / 64).cast("int"))
        found &= F.getbit(number, (place % 64).cast("int")) == 1
    return found


class FilterCascade:
    """Tells for every key of ``universe`` whether it is one of ``listed`` (both have one column, ``key``).

    Nulls and repeats don't count, and listed keys outside the universe are left out. An empty
    list holds nothing.
    """

    def __init__(self, universe: DataFrame, listed: DataFrame) -> None:
        universe = universe.where("key is not null").distinct()
        inside = keep(universe.join(listed, "key", "left_semi"), "listed")
        outside = keep(universe.join(listed, "key", "left_anti"), "unlisted")
        self.levels: list[tuple[DataFrame, int]] = []
        while count := inside.count():
            size = 64 * (1 + BITS_PER_KEY * count // 64)
            level = len(self.levels)
            bits = keep(bloom_filter(inside, level, size), "filter")
            self.levels.append((bits, size))
            inside, outside = keep(outside.where(holds(bits.scalar(), F.col("key"), level, size)), "mistaken"), inside

    def contains(self, key: Column) -> Column:
        """Whether the key is listed; right for every key of the universe."""
        out = F.lit(len(self.levels) % 2 == 1)
        for level in range(len(self.levels) - 1, -1, -1):
            bits, size = self.levels[level]
            out = F.when(holds(bits.scalar(), key, level, size), out).otherwise(F.lit(level % 2 == 1))
        return out


def judge_urls(pages: DataFrame, listed_hosts: DataFrame, block: Sequence[str], allow: Sequence[str], url: str = "url", key: str = "page_id") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    The longest rule that fits decides. Without one, a page is blocked if ``listed_hosts`` (column
    ``key``) holds its host. A null url, or one without ``://``, has an empty host and path.
    """
    parts = pages.select(pages[key].alias("page_id"), url_host(pages[url]).alias("host"), url_path(pages[url]).alias("path"))
    cascade = FilterCascade(parts.select(F.col("host").alias("key")), listed_hosts)
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*block, *allow]))
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*block)).otherwise(cascade.contains(F.col("host")))
    return ruled.withColumn("verdict", F.when(blocked, "block").otherwise("allow"))
