"""Encode whole texts with a ``tokenizers`` file, looking up words that were met before.

Distinct words dominate the cost of encoding, and texts repeat most of theirs.
So a Python worker encodes white-space separated words one by one and remembers
the ids of all but long ones. That gives the ids of encoding the text in one go
for byte-level tokenizers that lower-case, drop white space and split letters
from punctuation.

Most words are plain Latin letters, which only need merging. ``tiktoken`` does
that several times faster than the tokenizer. It knows no mark for the end of a
word, so a blank stands for it, which no word holds.
"""

from __future__ import annotations

from functools import lru_cache
from string import punctuation
from struct import pack

import tiktoken
from tokenizers import Tokenizer

from rancor.llm.common import byte_characters

WORD_END = "</w>"
#: Letters up to this one have one form only, and are lower-cased alike everywhere.
LAST_LATIN = "\u024f"
#: Longer words seldom recur, and texts without blanks would fill the memory with them.
LONGEST_KEPT = 32
#: Texts on which a tokenizer that treats words otherwise gives itself away.
PROBES = ("Two  words, THEN more!", "it's 3.14\tor\nnaïve 漢字?! (a-b)", "...end|of|it;",
          "Unquestionably misrepresented hippopotamuses")


class WordEncoder(dict):
    """Maps a word to its ids, as little-endian unsigned 32-bit bytes. Starts afresh after ``max_words``."""

    def __init__(self, tokenizer_file: str, max_words: int = 600_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.max_words = max_words
        to_byte = byte_characters()
        ranks = {bytes(map(to_byte.__getitem__, token.removesuffix(WORD_END))) + b" " * token.endswith(WORD_END): i
                 for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if to_byte.keys() >= set(token)}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{tokenizer_file} isn't byte-level")
        self.merged = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        for text in PROBES:
            if self.encode(text) != self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids):
                raise ValueError(f"{tokenizer_file} doesn't encode texts word by word")

    def __missing__(self, word: str) -> bytes:
        letters, lower = word.rstrip(punctuation), word.lower()
        if letters != word and letters.isalpha():
            ids = self[letters] + self[word[len(letters):]]
        elif lower.isalpha() and max(lower) <= LAST_LATIN:
            ids = self._bytes(self.merged(f"{lower} "))
        else:
            ids = self._bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.max_words:
                self.clear()
            self[word] = ids
        return ids

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker, which later tasks use again."""
    return WordEncoder(tokenizer_file)
