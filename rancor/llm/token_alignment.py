"""Align the tokens that two tokenizers make of the same text.

Both token sequences spell the same bytes. Where a token of each ends at the same
byte, the text can be cut; between two neighbouring cuts lies a group of tokens
that only belong together as a whole. Cuts are found by dividing: the first ones
on either side of an interval's middle are looked up by bisection and enclose a
group, and the intervals left and right of it are divided further. No token is
looked at twice. Many texts are divided at once, level by level.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from rancor.llm.common import byte_characters, stored
from rancor.llm.pieces import WORD_START

#: How the byte-level tokenizer splits text before it merges bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts are aligned together until they have this many characters.
BATCH_CHARS = 2_000_000
PIECE_SPACE = "▁"
#: A link is one number: the B id, shifted by this many bits, plus the A id.
B_SHIFT = 32

FIGURES = [T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups")]
COLUMNS = [*FIGURES, T.StructField("groups", T.StringType()),
           *[T.StructField(name, T.ArrayType(T.LongType())) for name in ("links", "link_counts")]]


class Vocabularies:
    """The two tokenizers, the bytes of each of their tokens, and the ids as text with what may follow them."""

    def __init__(self, byte_file: str, piece_file: str):
        with open(byte_file, encoding="utf-8") as file:
            content = json.load(file)
        to_byte = byte_characters()
        special = {token["id"] for token in content["added_tokens"]}
        ranks = {bytes(map(to_byte.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if i not in special}
        self.byte_level = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_file=piece_file)
        self.bytes_a = dict(zip(ranks.values(), ranks))
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes_b = [bytes([int(name[3:-1], 16)]) if self.pieces.is_byte(i) else name.replace(PIECE_SPACE, " ").encode()
                        for i, name in enumerate(names)]
        # No token of the split pattern spans a word start; a piece may, if its model was trained so.
        self.by_word = not any(PIECE_SPACE in name.lstrip(PIECE_SPACE) for name in names)
        self.size_a, self.size_b = max(self.bytes_a) + 1, len(names)
        self.lengths_a = np.array([len(self.bytes_a.get(i, b"")) for i in range(self.size_a)])
        self.lengths_b = np.array([len(token) for token in self.bytes_b])
        self.written = [f"{i}{end}" for i in range(self.size_a) for end in ",|"] + \
                       [f"{i}{end}" for i in range(self.size_b) for end in (",", ";", "")]

    def split(self, text: str) -> list[str]:
        """The text's words, each of which has its own tokens. An empty text has none."""
        return [] if not text else WORD_START.split(text) if self.by_word else [text]

    def tokens(self, words: list[str]) -> list[tuple[list[int], list[int]]]:
        """Both tokenizers' ids of a space and each word, or none where they don't spell exactly that."""
        both = zip(words, map(self.byte_level.encode_ordinary, map(" ".__add__, words)), self.pieces.encode(words, num_threads=1))
        # The first tokenizer takes bytes as they are; the second one may change or drop characters.
        return [(a, b) if b"".join(map(self.bytes_b.__getitem__, b)) == f" {word}".encode() else ([], []) for word, a, b in both]


@lru_cache(maxsize=1)
def vocabularies(byte_file: str, piece_file: str) -> Vocabularies:
    return Vocabularies(byte_file, piece_file)


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The places in ``ends_a`` of all ends that are in ``ends_b`` too, in order.

    ``last`` are the places of the texts' last tokens, which are shared.
    """
    def nearest(at: np.ndarray, stop: np.ndarray, step: int) -> np.ndarray:
        """Go from ``at`` towards ``stop`` until an end is shared."""
        moving = np.flatnonzero(at != stop)
        while len(moving):
            ends = ends_a[at[moving]]
            moving = moving[ends_b[np.searchsorted(ends_b, ends)] != ends]
            at[moving] += step
            moving = moving[at[moving] != stop[moving]]
        return at

    low, high = np.concatenate([[0], last + 1])[:len(last)], last
    cuts = [last]
    while len(low):
        middle = (low + high) // 2
        right = nearest(middle.copy(), high, 1)
        left = nearest(middle - 1, low - 1, -1)
        cuts += [right[right < high], left[left >= low]]
        has_left, has_right = left > low, right + 1 < high
        low, high = (np.concatenate([low[has_left], right[has_right] + 1]),
                     np.concatenate([left[has_left], high[has_right]]))
    return np.sort(np.concatenate(cuts))


def align_words(words: list[str], both: Vocabularies) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str], np.ndarray]:
    """Each word's numbers of tokens and groups, its groups as text, and the links of all words in turn.

    Words that one of the tokenizers can't spell have no groups. A link is the
    B id times ``both.size_a`` plus the A id; there is one to a group.
    """
    ids = both.tokens(words)
    n_a, n_b = (np.array([len(x[side]) for x in ids], dtype=np.int64) for side in (0, 1))
    a, b = (np.fromiter(chain.from_iterable(x[side] for x in ids), np.int64) for side in (0, 1))
    ends_a, ends_b = np.cumsum(both.lengths_a[a]), np.cumsum(both.lengths_b[b])
    last_a, last_b = (np.cumsum(n)[n > 0] - 1 for n in (n_a, n_b))

    cuts = shared_cuts(ends_a, ends_b, last_a)
    cuts_b = np.searchsorted(ends_b, ends_a[cuts])
    n_groups = np.bincount(np.repeat(np.arange(len(words)), n_a)[cuts], minlength=len(words))

    # Each group's ids in turn: those of the first tokenizer, then those of the second.
    after_a, after_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    after_a[cuts], after_b[cuts_b], after_b[last_b] = 1, 1, 2
    sizes_a, sizes_b = np.diff(cuts, prepend=-1), np.diff(cuts_b, prepend=-1)
    place_a = np.arange(len(a)) + np.repeat(np.cumsum(sizes_b) - sizes_b, sizes_a)
    place_b = np.arange(len(b)) + np.repeat(np.cumsum(sizes_a), sizes_b)
    written = np.empty(len(a) + len(b), np.int64)
    written[place_a] = 2 * a + after_a
    written[place_b] = 2 * both.size_a + 3 * b + after_b
    parts = map(both.written.__getitem__, written.tolist())
    groups = ["".join(islice(parts, n)) for n in (n_a + n_b).tolist()]
    # No token is empty, so exactly one token of each side ends at a cut.
    return n_a, n_b, n_groups, groups, b[cuts_b] * both.size_a + a[cuts]


def align(texts: list[str], both: Vocabularies) -> dict[str, pa.Array]:
    """The values of ``COLUMNS`` for a batch of texts.

    Tokens of both tokenizers end where a word does. So each distinct word of
    the batch is aligned once, and texts are put together from their words.
    """
    split = [both.split(text) for text in texts]
    document = np.repeat(np.arange(len(texts)), [len(words) for words in split])
    numbers: defaultdict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    used = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, len(document))
    *figures, groups, links = align_words(list(numbers), both)
    n_links = figures[-1]

    spelled = np.ones(len(texts), dtype=bool)
    spelled[document[n_links[used] == 0]] = False
    used, document = used[spelled[document]], document[spelled[document]]
    totals = [np.bincount(document, n[used], len(texts)).astype(np.int64) for n in figures]
    written = map(groups.__getitem__, used.tolist())
    joined = [";".join(islice(written, n)) for n in np.bincount(document, minlength=len(texts)).tolist()]

    sizes = n_links[used]
    places = np.arange(sizes.sum()) + np.repeat((np.cumsum(n_links) - n_links)[used] - (np.cumsum(sizes) - sizes), sizes)
    pairs = both.size_a * both.size_b
    keys, counts = np.unique(np.repeat(document, sizes) * pairs + links[places], return_counts=True)
    offsets = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * pairs), pa.int32())
    linked_b, linked_a = np.divmod(keys % pairs, both.size_a)
    return {**dict(zip(("n_a", "n_b", "n_groups"), map(pa.array, totals))), "groups": pa.array(joined, pa.string()),
            "links": pa.ListArray.from_arrays(offsets, pa.array((linked_b << B_SHIFT) + linked_a)),
            "link_counts": pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64)))}


def _batches(texts: list[str]) -> Iterator[slice]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BATCH_CHARS or i + 1 == len(texts):
            yield slice(start, i + 1)
            start, size = i + 1, 0


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups and links of each text's tokens.

    ``byte_file`` is a byte-level vocabulary of the ``tokenizers`` library (A)
    and ``piece_file`` a SentencePiece model (B). A gets the text after a space,
    which B adds itself.

    Returns ``id``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``, the
    ``groups`` as text (``a1,a2|b1;a3|b2,b3``, by ids) and the ``links``: pairs
    of tokens that end together, with ``link_counts``. Null and empty texts have
    no tokens, nor have texts that one of the tokenizers can't spell. Every row
    gets its own result, whatever its id; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies(byte_file, piece_file)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in _batches(texts):
                ids = batch.column(0).slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_pydict({"id": ids, **align(texts[part], both)})

    content = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    return content.mapInArrow(run, T.StructType([content.schema["id"], *COLUMNS]))


def rate_links(aligned: DataFrame, row: str = "row") -> DataFrame:
    """``n_links``, ``n_best`` and ``count_sum`` of each aligned text that has links, by a unique number ``row``.

    A link counts as often as its pair of ids is linked in all texts. It is one
    of the best if no other pair with the same B id counts more.
    """
    links = aligned.select(row, F.inline(F.arrays_zip(F.col("links").alias("link"), F.col("link_counts").alias("n"))))
    counts = stored(links.groupBy("link").agg(F.sum("n").alias("total"))
                    .withColumn("b", F.shiftright("link", B_SHIFT)), "link-counts")
    highest = counts.groupBy("b").agg(F.max("total").alias("highest"))
    rated = stored(counts.join(highest, "b").select("link", "total", (F.col("total") == F.col("highest")).alias("best")),
                   "rated-links")
    return links.join(rated, "link").groupBy(row).agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("total")).alias("count_sum"))
