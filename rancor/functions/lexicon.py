"""The fixed toxic keyword list and the predicates built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 toxic keywords of the weak labeller, in their original order.
TOXIC_WORDS: tuple[str, ...] = (
    "idiot", "stupid", "hate", "kill", "die", "racist", "moron",
    "dumb", "loser", "trash", "scum", "fool", "jerk", "bastard",
    "terrible", "awful", "disgusting", "pathetic", "worthless",
)


def _words(words: Sequence[str]) -> Column:
    return F.array(*[F.lit(w) for w in words]).cast("array<string>")


def any_keyword(tokens: Column, words: Sequence[str] = TOXIC_WORDS) -> Column:
    """True when some token equals some keyword exactly (whole tokens only)."""
    if not words:
        return F.lit(False)
    return F.coalesce(F.arrays_overlap(tokens, _words(words)), F.lit(False))


def keyword_label(tokens: Column, words: Sequence[str] = TOXIC_WORDS) -> Column:
    """Weak label: 1.0 on a keyword match, else 0.0 (also for null tokens)."""
    return F.when(any_keyword(tokens, words), F.lit(1.0)).otherwise(F.lit(0.0))


def keyword_hits(tokens: Column, words: Sequence[str] = TOXIC_WORDS) -> Column:
    """Number of tokens equal to a keyword, repeats counted; a toxicity score."""
    lex = _words(words)
    return F.coalesce(F.size(F.filter(tokens, lambda t: F.array_contains(lex, t))), F.lit(0))
