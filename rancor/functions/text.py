"""Text normalisation and tokenization as Spark column expressions.

"Whitespace" throughout is Java's ``\\s`` class: space, tab, newline, vertical
tab, form feed and carriage return.  Nothing here leaves the JVM, so every
expression is fused into whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delete "http" and the run of non-whitespace after it, even mid-word.
URL_PATTERN = r"http\S+"
# Delete every character that is not a-z or whitespace; nothing is spaced.
NON_LETTER_PATTERN = r"[^a-z\s]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(body: Column | str,
               url_pattern: str = URL_PATTERN,
               drop_pattern: str = NON_LETTER_PATTERN) -> Column:
    """Lower-case, strip http URLs, delete all but a-z and whitespace.

    ``'idiot,moron'`` becomes ``'idiotmoron'`` and ``'café'`` becomes ``'caf'``;
    no trimming is done and a null body stays null.
    """
    lowered = F.lower(_col(body))
    no_urls = F.regexp_replace(lowered, url_pattern, "")
    return F.regexp_replace(no_urls, drop_pattern, "")


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace (all six characters, not just spaces)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def has_text(text: Column | str) -> Column:
    """True when the text holds at least one non-whitespace character."""
    return _col(text).rlike(r"\S")


def tokenize_words(text: Column | str) -> Column:
    """Maximal runs of non-whitespace characters, in order; never empty strings."""
    return F.regexp_extract_all(_col(text), F.lit(r"(\S+)"), 1)


def tokenize_space(text: Column | str) -> Column:
    """Split at every single space; empty tokens are kept, other whitespace does not split."""
    return F.split(_col(text), " ", -1)


def tokenize_char(text: Column | str) -> Column:
    """Lower-case and split at each single whitespace character.

    Leading and inner empty tokens stay, trailing ones are dropped, a text made
    only of separators gives an empty list and the empty string gives ``['']``.
    """
    t = F.lower(_col(text))
    body = F.regexp_replace(t, r"\s+$", "")
    return (F.when(t == "", F.array(F.lit("")))
            .when(~t.rlike(r"\S"), F.array().cast("array<string>"))
            .otherwise(F.split(body, r"\s", -1)))
