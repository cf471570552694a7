"""Judge URLs against listed sites with a cascade of Bloom filters, without joins.

A rule names a host and the start of a path, such as ``example.com/en/``. It
covers the host and all its subdomains. The keys that a URL could match are its
host's suffixes combined with the starts of its path, so asking which rule
covers a URL is asking which of a few keys are listed.

A Bloom filter answers that with false positives. But the keys that the corpus
can ask for are known beforehand: its *key universe*. Level 1 encodes the listed
keys. Level 2 encodes those unlisted keys of the universe that level 1 accepts,
level 3 the listed keys that level 2 accepts, and so on until nothing passes by
mistake. A key's first level that rejects it settles its membership exactly.

The filters' bits are the only thing held outside the data: some tens of bits
for each listed key. They are built by Spark and travel inside the query plan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rancor.llm.common import ascii_lower, stored


@dataclass(frozen=True)
class Rule:
    """``action`` (allow or block) for a host, its subdomains, and paths that start with ``path``."""

    action: str
    host: str
    path: str

    @property
    def key(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class BloomLevel:
    """One filter: 64-bit words and how many bits each key sets. ``number`` seeds the hashes."""

    number: int
    n_hashes: int
    words: tuple[int, ...]

    @staticmethod
    def position(key: Column, number: int, i: int, n_words: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(number), F.lit(i), key), F.lit(64 * n_words))

    def accepts(self, key: Column) -> Column:
        # One string that Spark folds to an array constant; a literal for each word would be slow to build.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        result = F.lit(True)
        for i in range(self.n_hashes):
            at = self.position(key, self.number, i, len(self.words))
            result = result & (F.getbit(F.get(words, (at / 64).cast("int")), (at % 64).cast("int")) == 1)
        return result


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Exact for every key of the universe that the cascade was built over."""
        result = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            result = F.when(~level.accepts(key), F.lit(i % 2 == 1)).otherwise(result)
        return result


def _bloom_level(keys: DataFrame, number: int, n_keys: int, false_positives: float) -> BloomLevel:
    """Only the filter's words come to the driver: about 1.44 * log2(1/rate) bits a key."""
    n_hashes = max(1, round(-math.log2(false_positives)))
    n_words = math.ceil(max(1, n_keys) * n_hashes / math.log(2) / 64)
    positions = keys.select(F.explode(F.array(*[
        BloomLevel.position(F.col("key"), number, i, n_words) for i in range(n_hashes)])).alias("at"))
    found = (positions.groupBy((F.col("at") / 64).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits")).collect())
    words = [0] * n_words
    for row in found:
        words[row["word"]] = row["bits"]
    return BloomLevel(number, n_hashes, tuple(words))


def build_cascade(listed: DataFrame, universe: DataFrame, universe_size: int) -> BloomCascade:
    """A cascade for the ``key`` column of ``listed`` that is exact on the keys of ``universe``.

    ``universe_size`` is an upper bound of its size. The first level's rate is
    set so that about as many unlisted keys pass it as keys are listed; later
    levels halve what is left.
    """
    listed = listed.dropDuplicates(["key"])
    n_keys = listed.count()
    if n_keys == 0:
        return BloomCascade(())
    levels = [_bloom_level(listed, 0, n_keys, min(0.5, n_keys / max(1, universe_size)))]
    passed = universe.filter(levels[0].accepts(F.col("key"))).join(listed, "key", "left_anti").distinct()
    inside, outside = listed, stored(passed, "url-filter-level")
    while (n_outside := outside.count()) > 0:
        level = _bloom_level(outside, len(levels), n_outside, 0.5)
        levels.append(level)
        wrong = stored(inside.filter(level.accepts(F.col("key"))), "url-filter-level")
        inside, outside = outside, wrong
    return BloomCascade(tuple(levels))


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (after the first ``://``, A-Z lower-cased) and ``path``; both empty without ``://``."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    return (pages.withColumn("host", ascii_lower(F.regexp_extract(text, pattern, 1)))
            .withColumn("path", F.regexp_extract(text, pattern, 2)))


def _candidate_keys(rules: Sequence[Rule]) -> Column:
    """The keys that a row's ``host`` and ``path`` could match, given the listed hosts' depths and paths' lengths."""
    depths = sorted({r.host.count(".") + 1 for r in rules})
    lengths = F.array(*[F.lit(n) for n in sorted({len(r.path) for r in rules})])
    hosts = F.array_distinct(F.array(*[F.substring_index(F.col("host"), ".", -d) for d in depths]))
    fitting = F.filter(lengths, lambda n: n <= F.char_length(F.col("path")))
    return F.flatten(F.transform(hosts, lambda h: F.transform(
        fitting, lambda n: F.concat(h, F.left(F.col("path"), n)))))


def _matches(keys: Column, cascade: BloomCascade, action: str) -> Column:
    """The listed ones among ``keys``, in a form whose largest element is the rule that wins."""
    return F.transform(F.filter(keys, cascade.contains), lambda key: F.struct(
        F.char_length(key).alias("length"), F.lit(action).alias("action"), key.alias("key")))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, the longest ``rule`` that covers the URL, and its ``verdict``.

    A URL that no rule covers has a null ``rule`` and is allowed: it is on no
    list. Where a key is listed both ways, block wins. Null URLs and those
    without ``://`` have an empty host and path, which no rule covers. Repeated
    pages are judged alike. Input columns of these four names are replaced. An
    empty list allows everything.
    """
    spark: SparkSession = pages.sparkSession
    parts = with_host_and_path(pages, url)
    if not rules:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    keys = _candidate_keys(rules)
    hosts = with_host_and_path(pages.select(url), url)
    universe = hosts.select(F.explode(keys).alias("key"))
    universe_size = universe.count()
    matches = []
    for action in ("allow", "block"):
        listed = spark.createDataFrame([(r.key,) for r in rules if r.action == action], "key string")
        cascade = build_cascade(listed, universe, universe_size)
        matches.append(_matches(keys, cascade, action))
    best = F.array_max(F.concat(*matches))
    return (parts.withColumn("rule", best["key"])
            .withColumn("verdict", F.coalesce(best["action"], F.lit("allow"))))
