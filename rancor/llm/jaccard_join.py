"""Find documents whose sets of word n-grams are similar, and the groups that such links form.

This is a grouped prefix join. In any fixed order of all n-grams, two sets that
are similar enough share one among the first few of each set, its *prefix*. So
only documents that share a prefix n-gram are compared.

* Documents with equal sets are one class from the start.
* Classes with the same prefix and set size form a group and are joined as one.
* Group pairs are filtered by set sizes, by how many n-grams can still follow
  the shared one, and by a 256-bit parity map of each set: two maps differ in no
  more bits than the sets do in n-grams.
* Members of the remaining pairs are compared by how many n-grams fall into each
  of some buckets. Longer texts have more buckets, so this sorts out unlike texts
  of any length, which the parity map can't.
* Pairs that are still left are compared by their full sets.

N-grams that occur in many documents come last in the order, so shared passages
hardly enter prefixes. Before all pairs of an n-gram are considered, each class
is compared with one partner. Pairs that are thereby known to be in one component
need no comparison, which spares large groups of near copies the square of their
size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rancor.llm.common import stored
from rancor.llm.components import connected_components

#: A million ids take some tens of megabytes.
MAX_BROADCAST_IDS = 1_000_000
BITS = [f"bits{i}" for i in range(4)]
SKETCH = ("id long, n long, digest binary, group_key binary, prefix array<long>, counts binary, "
          + ", ".join(f"{b} long" for b in BITS))


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, so that each bit depends on all of the input's."""
    for shift, factor in ((32, 0xFF51AFD7ED558CCD), (29, 0x9E3779B97F4A7C15)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(32))


SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: A random-looking number for each byte, and 0 for white space.
BYTE_VALUES = np.where(SPACES, np.uint64(0), _mixed(np.arange(1, 257, dtype=np.uint64)))
#: An odd base, which has an inverse among 64-bit integers.
BASE = 0xD1342543DE82EF95


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    """The first ``2 ** bits`` powers of ``base``."""
    factors = np.full(1 << bits, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word between ASCII white space: its bytes' values as a polynomial of ``BASE``.

    The bytes of all words are weighed by their places in the text. Dividing by
    the weight of a word's first place makes equal words equal.
    """
    chars = np.frombuffer(text, np.uint8)
    spaces = SPACES[chars]
    starts = np.flatnonzero(~spaces & np.concatenate(([True], spaces[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64)
    bits = max(20, len(chars).bit_length())
    weighed = BYTE_VALUES[chars] * _powers(BASE, bits)[:len(chars)]
    return _mixed(np.add.reduceat(weighed, starts) * _powers(pow(BASE, -1, 1 << 64), bits)[starts])


def ngram_set(text: str | None, n_words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's n-grams, as signed integers.

    Words are what stands between ASCII white space, A-Z lower-cased. A text of
    fewer words is one n-gram; without words the set is empty.
    """
    hashes = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    if not len(hashes):
        return np.empty(0, np.int64)
    width = min(n_words, len(hashes))
    windows = len(hashes) - width + 1
    mixed = np.full(windows, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:i + windows]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    grams = np.sort(mixed.view(np.int64))
    return grams[np.concatenate(([True], grams[1:] != grams[:-1]))]


def is_among(values: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``listed``."""
    if not len(listed):
        return np.zeros(len(values), bool)
    return listed[np.minimum(np.searchsorted(listed, values), len(listed) - 1)] == values


def bucket_counts(grams: np.ndarray) -> bytes:
    """How many n-grams fall into each bucket, modulo 256, with four to eight to a bucket on average."""
    buckets = 1 << max(4, (len(grams) // 4).bit_length() - 1)
    return np.bincount(grams & (buckets - 1), minlength=buckets).astype(np.uint8).tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """At least how many n-grams are in only one of two sets with these bucket counts."""
    buckets = min(len(x), len(y))
    a, b = (np.frombuffer(counts, np.uint8).reshape(-1, buckets).sum(axis=0, dtype=np.uint8) for counts in (x, y))
    return int(np.minimum(a - b, b - a).sum())


def _common_ngrams(docs: DataFrame, n_words: int, share: float) -> np.ndarray:
    """Sorted n-grams that occur in at least ``share`` of the documents.

    There can be no more than the mean set size divided by ``share``, however
    many documents there are. A task leaves out what is rarer than half of that
    among its own documents. Which n-grams are listed affects speed only.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [ngram_set(text, n_words) for text in batch["text"]]
            grams, n = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.empty(0), np.empty(0))
            often = n >= max(4, share / 2 * len(sets))
            yield pd.DataFrame({"gram": grams[often].astype(np.int64), "n": n[often].astype(np.int64)})

    least = max(8, share * docs.count())
    found = (docs.mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
             .filter(F.col("n") >= least).select("gram"))
    return np.sort(np.array([row["gram"] for row in found.collect()], dtype=np.int64))


def _sketches(docs: DataFrame, n_words: int, percent: int, common: np.ndarray) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row_id, text in zip(batch["id"], batch["text"]):
                grams = ngram_set(text, n_words)
                n = len(grams)
                if not n:
                    rows.append((row_id, 0, None, None, None, None, 0, 0, 0, 0))
                    continue
                last = is_among(grams, common)
                ordered = np.concatenate((grams[~last], grams[last]))
                prefix = ordered[:n - (percent * n + 99) // 100 + 1]
                parity = np.packbits((np.bincount(grams & 255, minlength=256) & 1).astype(np.uint8)).view(np.int64)
                rows.append((row_id, n, blake2b(grams.tobytes(), digest_size=16).digest(),
                             blake2b(prefix.tobytes() + n.to_bytes(8), digest_size=16).digest(), prefix,
                             bucket_counts(grams), *parity.tolist()))
            yield pd.DataFrame(rows, columns=["id", "n", "digest", "group_key", "prefix", "counts",
                                              *BITS]).astype({"id": "Int64"})

    return docs.mapInPandas(sketch, SKETCH)


def _differing_bits(a: str, b: str) -> Column:
    total = F.lit(0)
    for bits in BITS:
        total = total + F.bit_count(F.col(f"{a}.{bits}").bitwiseXOR(F.col(f"{b}.{bits}")))
    return total


def _may_match(a: str, b: str, percent: int, slack: Column) -> Column:
    """Whether set sizes and parity maps leave room for enough similarity."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    return ((100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b))
            & ((100 + percent) * (_differing_bits(a, b) - slack) <= (100 - percent) * (n_a + n_b)))


def _shared_gram_allows(a: str, b: str, percent: int) -> Column:
    """Whether enough n-grams can follow the shared one, if it is the first that both sets have."""
    most = 1 + F.least(F.col(f"{a}.n") - F.col(f"{a}.at"), F.col(f"{b}.n") - F.col(f"{b}.at")) - 1
    return (100 + percent) * most >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``-``b`` of ids whose bucket counts leave room for enough similarity."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            apart = np.array([least_difference(x, y) for x, y in zip(batch["x"], batch["y"])], dtype=np.int64)
            yield batch.loc[(100 + percent) * apart <= (100 - percent) * batch["n"], ["a", "b"]]

    x = classes.select(F.col("id").alias("a"), F.col("n").alias("n_x"), F.col("counts").alias("x"))
    y = classes.select(F.col("id").alias("b"), F.col("n").alias("n_y"), F.col("counts").alias("y"))
    return (pairs.join(x, "a").join(y, "b").select("a", "b", (F.col("n_x") + F.col("n_y")).alias("n"), "x", "y")
            .mapInPandas(compare, "a long, b long"))


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """The pairs ``a``-``b`` of ids whose full sets are similar enough."""
    pairs = stored(_likely(pairs, classes, percent), "jaccard-pairs")
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    if wanted.count() <= MAX_BROADCAST_IDS:  # then the texts needn't be shuffled to find those wanted
        wanted = F.broadcast(wanted)

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "packed": [pack(t.encode("utf-8", "surrogatepass")) for t in batch["text"]]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress

        @lru_cache(maxsize=1000)  # a text can be in many pairs
        def grams(packed: bytes) -> np.ndarray:
            return ngram_set(unpack(packed).decode("utf-8", "surrogatepass"), n_words)

        for batch in batches:
            alike = []
            for x, y in zip(batch["x"], batch["y"]):
                left, right = grams(bytes(x)), grams(bytes(y))
                shared = len(np.intersect1d(left, right, assume_unique=True))
                alike.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.loc[alike, ["a", "b"]]

    # A compressed text takes about a quarter of the room that its n-grams' hashes would.
    texts = stored(docs.join(wanted, "id", "left_semi").dropDuplicates(["id"])
                   .mapInPandas(compress, "id long, packed binary"), "jaccard-texts")
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("packed").alias("x")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("packed").alias("y")), "b"))
    return both.select("a", "b", "x", "y").mapInPandas(compare, "a long, b long")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n_words: int = 5,
                      percent: int = 80, common_share: float = 0.001) -> DataFrame:
    """For each document its set size ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of ``n_words``-word n-grams share
    at least ``percent`` percent of their union. ``component_id`` is the smallest
    id that links lead to, the document's own included. Documents without words,
    or with a null text, have an empty set and no links. Ids are expected to be
    unique; exact repeats of a row share its result. A row with a null id has a
    null component and links nothing. Other columns are not read.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = stored(_sketches(docs, n_words, percent, _common_ngrams(docs, n_words, common_share)),
                      "jaccard-sketches")
    classes = stored(
        sketches.filter("digest is not null and id is not null").groupBy("digest")
        .agg(F.min_by(F.struct("id", "n", "group_key", "prefix", "counts", *BITS), "id").alias("c")).select("digest", "c.*"),
        "jaccard-classes")

    leaders = classes.groupBy("group_key").agg(
        F.min(F.struct("id", "n", *BITS)).alias("leader"), F.count(F.lit(1)).alias("members"))
    members = stored(classes.drop("digest", "prefix", "counts").join(leaders, "group_key")
                     .select("group_key", F.struct("id", "n", *BITS).alias("member"), "leader", "members"),
                     "jaccard-members")
    radius = (members.filter("members > 1").groupBy("group_key")
              .agg(F.max(_differing_bits("member", "leader")).alias("radius")))
    groups = (classes.join(leaders.select("leader.id"), "id", "left_semi").join(radius, "group_key", "left")
              .withColumn("radius", F.coalesce("radius", F.lit(0))))
    # Most n-grams are in one prefix only. Those are sorted out by ids and places alone, in one shuffle.
    postings = groups.select(F.posexplode("prefix").alias("at", "gram"), "id").repartition("gram")
    firsts = (postings.groupBy("gram").agg(F.min(F.struct("id", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").select("gram", "first"))
    profiles = groups.select("id", "n", "radius", *BITS)
    entry = F.struct("id", "n", "at", "radius", *BITS)
    shared = stored(postings.join(firsts, "gram").join(profiles, "id").select("gram", entry.alias("x"), "first"),
                    "jaccard-postings")

    # One partner each: the leader of the own group, or the first group that shares a prefix n-gram.
    near = _may_match("x", "y", percent, F.lit(0)) & _shared_gram_allows("x", "y", percent)
    partners = (shared.filter(F.col("x.id") > F.col("first.id")).select("x", "first.*").join(profiles, "id")
                .select("x", entry.alias("y")).filter(near)
                .groupBy(F.col("x.id").alias("a")).agg(F.min("y.id").alias("b")))
    followers = (members.filter((F.col("member.id") != F.col("leader.id"))
                                & _may_match("member", "leader", percent, F.lit(0)))
                 .select(F.col("member.id").alias("a"), F.col("leader.id").alias("b")))
    one_each = partners.union(followers).groupBy("a").agg(F.min("b").alias("b"))
    links = stored(_verified(one_each, classes, docs, n_words, percent), "jaccard-links")
    known = connected_components(links)

    # All other pairs of groups that can match, unless both lie in one component as a whole.
    placed = stored(members.join(known.withColumnRenamed("id", "__id"), F.col("member.id") == F.col("__id"), "left")
                    .select("leader.id", "member", F.coalesce("component", "member.id").alias("component")),
                    "jaccard-placed")
    whole = placed.groupBy("id").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    sides = shared.select("gram", "x").join(whole.withColumnRenamed("id", "__id"), F.col("x.id") == F.col("__id"))
    left = sides.select("gram", "x", F.col("low").alias("low_x"), F.col("high").alias("high_x"))
    right = sides.select("gram", F.col("x").alias("y"), F.col("low").alias("low_y"), F.col("high").alias("high_y"))
    apart = (F.least("low_x", "low_y") != F.greatest("high_x", "high_y")) & (F.col("x.id") < F.col("y.id"))
    group_pairs = (left.join(right, "gram").filter(
        apart & _may_match("x", "y", percent, F.col("x.radius") + F.col("y.radius"))
        & _shared_gram_allows("x", "y", percent)).select(F.col("x.id").alias("g"), F.col("y.id").alias("h"))
        .union(whole.filter("low < high").select("id", "id")).distinct())
    pairs = (group_pairs.join(placed.select(F.col("id").alias("g"), F.col("member").alias("x"),
                                            F.col("component").alias("component_x")), "g")
             .join(placed.select(F.col("id").alias("h"), F.col("member").alias("y"),
                                 F.col("component").alias("component_y")), "h")
             .filter((F.col("component_x") != F.col("component_y")) & _may_match("x", "y", percent, F.lit(0)))
             .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
    more = _verified(pairs, classes, docs, n_words, percent)
    components = connected_components(links.union(more))

    by_class = (classes.select("digest", "id").join(components, "id", "left")
                .select("digest", F.coalesce("component", "id").alias("component")))
    return sketches.select("id", "n", "digest").join(by_class, "digest", "left").select(
        "id", F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """Of each component, keep the document with the smallest id; rows with a null id all stay.

    Rows that repeat an id are one document, so they stay or go together.
    """
    others = (similar_documents(docs, doc_id, text, **limits).filter("id != component_id")
              .select(F.col("id").alias("__id")).distinct())
    return docs.join(others, F.col(doc_id) == F.col("__id"), "left_anti")
