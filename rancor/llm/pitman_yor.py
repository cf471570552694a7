"""Score texts with a hierarchical Pitman-Yor language model learned from the same table.

A word's probability depends on the word before it. Each context is a restaurant
whose customers are the words seen after it, and which of them share a table is
random. Every table of a context sends one customer to the restaurant that all
contexts share, so a word common after many others is likely after a new one.
Contexts are told apart by a hash of the word before, in 65,536 classes. Their
number is fixed, while the words they serve grow with the texts.

Blocks of texts are counted in one task each. What a block knows of a word goes to
the word's bucket, which adds up all blocks and seats the word's customers in all
restaurants. Only the contexts' totals are shared between buckets. The buckets
answer each block with the probabilities that it asked for, in the same order, so
no word is sent with its text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from rancor.llm.common import stored

CONTEXTS = 2 ** 16
#: The token that ends each text, and the context of its first word. No word contains it.
END = b"\n"
BLOCK_BYTES = 8_000_000
BUCKET_BYTES = 32_000_000
STRENGTH = 1.0

#: Scores travel as multiples of this, which moves a token's logarithm by at most an eight-thousandth.
SCORE_STEP = 1 / 4096

PAGE = {"words": np.int64, "fanout": np.uint32, "contexts": np.uint16, "counts": np.uint32}
BUCKET = {"blocks": np.int64, "sizes": np.uint32, "steps": np.uint32, "fanout": np.uint32, "contexts": np.uint16, "counts": np.int64}
BUCKET_SCHEMA = "bucket int, " + ", ".join(f"{name} binary" for name in BUCKET)


def packed(numbers: np.ndarray, dtype: type) -> bytes:
    """Compress numbers, all their first bytes before all their second ones and so on."""
    places = numbers.astype(dtype).view(np.uint8).reshape(len(numbers), np.dtype(dtype).itemsize)
    return zstandard.compress(places.T.tobytes(), 1)


def unpacked(content: bytes, dtype: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(content), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


class Numbering(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def count_block(texts: list[bytes], held: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray, dict]:
    """Count the pairs of context and word in a block of texts.

    Returns each text's number of tokens, each token's place among the block's
    distinct pairs, and the pairs themselves, one page for each bucket. Pairs are
    in order of bucket, word and context. Held-out texts ask for pairs, but don't
    add to their counts.
    """
    numbers = Numbering()
    end = numbers[END]
    runs = [np.fromiter(map(numbers.__getitem__, [*text.lower().split(), END]), np.int64) for text in texts]
    sizes = np.array([len(run) for run in runs])
    tokens = np.concatenate(runs)
    before = np.roll(tokens, 1)
    before[np.cumsum(sizes) - sizes] = end

    hashes = np.array([xxh3_64_intdigest(word) for word in numbers], np.uint64).view(np.int64)
    buckets = hashes // CONTEXTS % n_buckets
    order = np.lexsort((hashes, buckets))
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    pairs, places = np.unique(rank[tokens] * CONTEXTS + hashes[before] % CONTEXTS, return_inverse=True)
    counts = np.bincount(places[np.repeat(~held, sizes)], minlength=len(pairs))

    of_word = pairs // CONTEXTS
    edges = np.arange(n_buckets + 1)
    word_edges = np.searchsorted(buckets[order], edges)
    pair_edges = np.searchsorted(buckets[order][of_word], edges)
    lists = {"words": (hashes[order], word_edges), "fanout": (np.bincount(of_word), word_edges),
             "contexts": (pairs % CONTEXTS, pair_edges), "counts": (counts, pair_edges)}
    return sizes, places, lists


def _count_blocks(n_buckets: int, id_type: pa.DataType):
    schema = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("ids", pa.list_(id_type)), ("held", pa.list_(pa.bool_())),
                        ("sizes", pa.binary()), ("places", pa.binary()), *[(name, pa.binary()) for name in PAGE]])

    def rows(block: int, ids: list, texts: list[bytes], held: list[bool]) -> Iterator[pa.RecordBatch]:
        sizes, places, lists = count_block(texts, np.array(held), n_buckets)
        own = {"block": [block], "ids": [ids], "held": [held], "sizes": [packed(sizes, np.uint32)],
               "places": [packed(places, np.uint32)], "fanout": [packed(lists["fanout"][0], np.uint32)]}
        used = np.flatnonzero(np.diff(lists["words"][1]))
        pages = {"block": [block] * len(used), "bucket": used,
                 **{name: [packed(values[edges[i]:edges[i + 1]], PAGE[name]) for i in used] for name, (values, edges) in lists.items()}}
        for found in (own, pages):
            yield pa.RecordBatch.from_arrays([pa.array(found[f.name]).cast(f.type) if f.name in found
                                              else pa.nulls(len(found["block"]), f.type) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, held_back = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                held_back.append(row)
                size += len(row[1])
                if size >= BLOCK_BYTES:
                    yield from rows(block, *map(list, zip(*held_back)))
                    block, size, held_back = block + 1, 0, []
        if held_back:
            yield from rows(block, *map(list, zip(*held_back)))

    return run


def _joined(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, list[int]]:
    """The numbers of all rows, and how many each row has."""
    rows = [unpacked(row, dtype) for row in column.to_pylist()]
    return np.concatenate(rows), [len(row) for row in rows]


def merge_pages(pages: pa.Table) -> pa.Table:
    """Add up one bucket's pages. ``steps`` lead from each pair that a page asks for to the next, in the sum."""
    (words, _), (fanout, _), (contexts, sizes), (page_counts, _) = (_joined(pages[name], kind) for name, kind in PAGE.items())
    _, word = np.unique(words, return_inverse=True)
    pairs, places = np.unique(np.repeat(word, fanout) * CONTEXTS + contexts, return_inverse=True)
    # Steps back, where another page begins, wrap around and so do their sums.
    row = {"blocks": pages["block"].to_numpy(), "sizes": np.array(sizes), "steps": np.diff(places, prepend=0),
           "fanout": np.bincount(pairs // CONTEXTS), "contexts": pairs % CONTEXTS, "counts": np.bincount(places, page_counts)}
    return pa.table({"bucket": pages["bucket"].slice(0, 1), **{name: [packed(row[name], kind)] for name, kind in BUCKET.items()}})


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, at eight more than ``x``."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y ** 3)
    return series - np.log(np.prod([x + i for i in range(8)], axis=0))


class Seating:
    """How many tables the customers of each dish take up in a restaurant.

    A sweep seats all customers of a dish anew, one after another. The time until
    the next one opens a table follows a beta-geometric law, so a dish costs a few
    draws for each table, however many customers it has. That order of drawing
    favours early tables. A Metropolis step corrects this: the new seating
    replaces the old one with a chance given by both seatings' weights.
    """

    def __init__(self, customers: np.ndarray, discount: float, rng: np.random.Generator):
        self.discount, self.rng = discount, rng
        self.tables = (customers > 0).astype(np.int64)
        # Only dishes with two customers or more can take up several tables.
        self.many = np.flatnonzero(customers > 1)
        self.customers = customers[self.many]
        self.openings = None

    def _draw(self, opening: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For the second table, the third and so on: which dishes have it, and how many customers sat before it."""
        at, seated, openings = np.arange(len(self.many)), np.ones(len(self.many)), []
        while len(at):
            chance = self.rng.beta(opening[at], seated - self.discount * (len(openings) + 1))
            # The number of customers who join a table before one opens another.
            joined = np.floor(np.log(self.rng.random(len(at))) / np.log1p(-np.clip(chance, 1e-300, 1 - 1e-16)))
            open_at = seated + joined
            opens = open_at < self.customers[at]
            at, open_at = at[opens], open_at[opens]
            if len(at):
                openings.append((at, open_at))
            seated = open_at + 1
            more = seated < self.customers[at]
            at, seated = at[more], seated[more]
        return openings

    def _weights(self, openings: list, opening: np.ndarray) -> np.ndarray:
        """Log of each seating's true probability over that of drawing it, up to a constant."""
        total, start = np.zeros(len(self.many)), np.ones(len(self.many))
        for tables, (at, open_at) in enumerate(openings, 1):
            base = opening[at] - self.discount * tables
            total[at] += log_gamma(open_at + 1 + base) - log_gamma(start[at] + base)
            start[at] = open_at + 1
        tables = 1 + np.bincount(np.concatenate([[], *[at for at, _ in openings]]).astype(int), minlength=len(self.many))
        base = opening - self.discount * tables
        return total + log_gamma(self.customers + base) - log_gamma(start + base)

    def sweep(self, opening: np.ndarray) -> np.ndarray:
        """Seat all customers anew, given each dish's weight of a new table, and return the numbers of tables."""
        opening = opening[self.many]
        new, old = self._draw(opening), self.openings
        if old is not None:
            gain = self._weights(new, opening) - self._weights(old, opening)
            taken = np.log(self.rng.random(len(gain))) < gain
            empty = (np.array([], int), np.array([]))
            levels = [(new[i] if i < len(new) else empty, old[i] if i < len(old) else empty) for i in range(max(len(new), len(old)))]
            new = [(np.concatenate([a[taken[a]], b[~taken[b]]]), np.concatenate([x[taken[a]], y[~taken[b]]]))
                   for (a, x), (b, y) in levels]
        self.openings = new
        self.tables[self.many] = 1
        for at, _ in new:
            self.tables[self.many[at]] += 1
        return self.tables


@dataclass
class Totals:
    """What the restaurants hold in all: customers and tables of each context, and of the shared restaurant."""

    customers: np.ndarray
    tables: np.ndarray
    shared_customers: float
    shared_tables: float


@dataclass
class Settings:
    """Discounts of the contexts and of the shared restaurant, the number of known words, and the numbers of sweeps."""

    discount: float
    shared_discount: float
    n_words: int
    burn_in: int
    samples: int
    seed: int


def samples_of(bucket: dict, totals: Totals, settings: Settings, of_round: int) -> Iterator[tuple]:
    """Gibbs sampling of a bucket's seatings, given the totals of the last round.

    Yields, after the burn-in, each pair's tables, and each word's customers and
    tables in the shared restaurant. Equal arguments give equal samples.
    """
    rng = np.random.default_rng([settings.seed, of_round, bucket["bucket"]])
    counts, contexts = bucket["counts"], bucket["contexts"]
    word = np.repeat(np.arange(len(bucket["fanout"])), bucket["fanout"])
    seating = Seating(counts, settings.discount, rng)
    opening = STRENGTH + settings.discount * totals.tables[contexts]
    new_word = (STRENGTH + settings.shared_discount * totals.shared_tables) / (settings.n_words + 1)
    tables = seating.tables
    for sweep in range(settings.burn_in + settings.samples):
        shared = np.bincount(word, tables, minlength=len(bucket["fanout"]))
        upper = Seating(shared, settings.shared_discount, rng)
        upper.sweep(np.full(len(shared), new_word))
        shared_tables = upper.sweep(np.full(len(shared), new_word))
        likely = (shared - settings.shared_discount * shared_tables + new_word) / (STRENGTH + totals.shared_customers)
        tables = seating.sweep(opening * likely[word])
        if sweep >= settings.burn_in:
            shared = np.bincount(word, tables, minlength=len(bucket["fanout"]))
            yield tables, shared, np.minimum(shared_tables, shared)


def predictive(bucket: dict, sample: tuple, totals: Totals, settings: Settings) -> np.ndarray:
    """Each pair's probability under one sample, whose own totals are given. All words' add up to 1 in each context."""
    tables, shared, shared_tables = sample
    d, contexts = settings.discount, bucket["contexts"]
    new_word = (STRENGTH + settings.shared_discount * totals.shared_tables) / (settings.n_words + 1)
    likely = (shared - settings.shared_discount * shared_tables + new_word) / (STRENGTH + totals.shared_customers)
    back_off = (STRENGTH + d * totals.tables[contexts]) * np.repeat(likely, bucket["fanout"])
    return (bucket["counts"] - d * tables + back_off) / (STRENGTH + totals.customers[contexts])


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in batch.to_pylist():
            yield {"bucket": row["bucket"], **{name: unpacked(row[name], kind) for name, kind in BUCKET.items()}}


def _summed(buckets: DataFrame, figures, n_rows: int) -> np.ndarray:
    """Add up a matrix of ``n_rows`` times ``CONTEXTS`` figures over all buckets. Its size doesn't grow with the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_rows, CONTEXTS), np.int64)
        for bucket in _buckets(batches):
            total += figures(bucket)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": at, "n": total.ravel()[at]})

    total = np.zeros(n_rows * CONTEXTS, np.int64)
    sums = buckets.mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    total[sums["at"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return total.reshape(n_rows, CONTEXTS)


def _first_figures(bucket: dict) -> np.ndarray:
    """Customers and distinct words of each context; then tokens, words, and how many pairs and words occur once and twice."""
    counts, contexts = bucket["counts"], bucket["contexts"]
    seen = counts > 0
    word = np.repeat(np.arange(len(bucket["fanout"])), bucket["fanout"])
    found_in = np.bincount(word, seen)
    rest = np.zeros(CONTEXTS)
    rest[:6] = (counts.sum(), (found_in > 0).sum(), (counts == 1).sum(), (counts == 2).sum(), (found_in == 1).sum(), (found_in == 2).sum())
    return np.array([np.bincount(contexts, counts, CONTEXTS), np.bincount(contexts, seen, CONTEXTS), rest]).astype(np.int64)


def _discount(once: int, twice: int) -> float:
    """The usual estimate from how many kinds occur once and twice."""
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


def _score_block(table: pa.Table, n_tokens: int, n_words: int) -> pa.Table:
    """Scores of a block's texts from its own row and the buckets' answers."""
    own = table.filter(pc.is_null(table["bucket"]))
    answers = table.filter(pc.is_valid(table["bucket"])).sort_by("bucket")
    places, sizes, fanout = (_joined(own[name], np.uint32)[0] for name in ("places", "sizes", "fanout"))
    counts = np.repeat(_joined(answers["word_counts"], np.int64)[0], fanout)[places]
    base = np.log10((counts + 1) / (n_tokens + n_words + 1))
    scores = _joined(answers["scores"], np.uint16)[0][places] * -SCORE_STEP
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    return pa.table({"id": pc.list_flatten(own["ids"]), "held_out": pc.list_flatten(own["held"]),
                     "n_tokens": sizes.astype(np.int64), "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
                     "train_tokens": np.full(len(sizes), n_tokens), "base_score": np.add.reduceat(base, starts),
                     "score": np.add.reduceat(scores, starts)})


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", rounds: int = 2,
                burn_in: int = 1, samples: int = 3, seed: int = 0) -> DataFrame:
    """Log10 probability of every text under a model of those that are not ``held_out``.

    Words are what ASCII white space separates, with A-Z lower-cased; each text
    ends with one more token. Words that the model never met share one place in
    its vocabulary. Perplexity is ``10 ** (-score / n_tokens)``.

    Returns ``id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens met in
    training), ``train_tokens`` (of all training texts), ``base_score`` (under a
    model of single words with one added to each count) and ``score``. Null and
    empty texts have one token. A null ``held_out`` counts as false. Every row
    counts as a text, whatever its id; other columns are ignored. If all texts
    are held out, every token is unknown.
    """
    content = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).cast("binary").alias("text"),
                          F.coalesce(held_out, F.lit(False)).alias("held"))
    size = content.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(size / BUCKET_BYTES))
    id_type = content.schema["id"].dataType
    counted_schema = T.StructType([T.StructField(*field) for field in (
        ("block", T.LongType()), ("bucket", T.IntegerType()), ("ids", T.ArrayType(id_type)), ("held", T.ArrayType(T.BooleanType())),
        *[(name, T.BinaryType()) for name in ("sizes", "places", *PAGE)])])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            yield from _count_blocks(n_buckets, first.schema.field("id").type)(batch for part in ([first], batches) for batch in part)

    counted = stored(content.mapInArrow(count, counted_schema), "counted-blocks")
    pages = counted.filter("bucket is not null").select("bucket", "block", *PAGE)
    buckets = stored(pages.groupBy("bucket").applyInArrow(merge_pages, BUCKET_SCHEMA), "word-buckets")

    customers, tables, rest = _summed(buckets, _first_figures, 3)
    n_tokens, n_words = int(rest[0]), int(rest[1])
    settings = Settings(_discount(rest[2], rest[3]), _discount(rest[4], rest[5]), n_words, burn_in, samples, seed)
    state = Totals(customers, tables, tables.sum(), n_words)
    for of_round in range(rounds):
        before = state

        def sampled(bucket: dict, given: Totals = before, nth: int = of_round) -> np.ndarray:
            rows = []
            for seats, shared, shared_tables in samples_of(bucket, given, settings, nth):
                rows += [np.bincount(bucket["contexts"], seats, CONTEXTS), np.zeros(CONTEXTS)]
                rows[-1][:2] = shared.sum(), shared_tables.sum()
            return np.array(rows).astype(np.int64)

        sums = _summed(buckets, sampled, 2 * samples)
        drawn = [Totals(customers, sums[2 * i], *sums[2 * i + 1][:2]) for i in range(samples)]
        state = drawn[-1]

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Draw the last round's samples again, now that their totals are known, and average their probabilities."""
        for bucket in _buckets(batches):
            again = samples_of(bucket, before, settings, rounds - 1)
            mean = sum(predictive(bucket, sample, totals, settings) for sample, totals in zip(again, drawn)) / samples
            of_word = np.repeat(np.arange(len(bucket["fanout"])), bucket["fanout"])
            word_counts = np.bincount(of_word, bucket["counts"])
            scores = np.minimum(np.round(np.log10(mean) / -SCORE_STEP), 2 ** 16 - 1)
            pages = np.split(np.cumsum(bucket["steps"], dtype=np.uint32), np.cumsum(bucket["sizes"])[:-1])
            # A page's pairs are in order of their words.
            words = [word[np.diff(word, prepend=-1) > 0] for word in (of_word[page] for page in pages)]
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(bucket["blocks"]), "bucket": pa.array([bucket["bucket"]] * len(pages), pa.int32()),
                "scores": pa.array([packed(scores[page], np.uint16) for page in pages]),
                "word_counts": pa.array([packed(word_counts[word], np.int64) for word in words])})

    answers = buckets.mapInArrow(answer, "block long, bucket int, scores binary, word_counts binary")
    own = counted.filter("bucket is null").select("block", "bucket", "ids", "held", "sizes", "places", "fanout")
    result = T.StructType([content.schema["id"], *[T.StructField(name, kind) for name, kind in (
        ("held_out", T.BooleanType()), ("n_tokens", T.LongType()), ("n_known", T.LongType()), ("train_tokens", T.LongType()),
        ("base_score", T.DoubleType()), ("score", T.DoubleType()))]])
    return own.unionByName(answers, allowMissingColumns=True).groupBy("block").applyInArrow(
        lambda table: _score_block(table, n_tokens, n_words), result)
