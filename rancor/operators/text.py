"""Text preparation, tokenization and token statistics."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rancor.functions import text as tx
from rancor.operators.sampling import first_rows
from rancor.operators.versions import latest_versions

TOKEN_MODES = ("words", "space", "char")


def clean_comments(latest: DataFrame, key: str = "comment_id", body: str = "body") -> DataFrame:
    """``key, clean_text`` for every row, null bodies giving null text."""
    return latest.select(key, tx.clean_text(body).alias("clean_text"))


def prepare_comments(latest: DataFrame, body: str = "body",
                     keep: tuple[str, ...] = ("comment_id", "forum_id", "created_utc"),
                     max_rows: int | None = None, order_key: str = "comment_id") -> DataFrame:
    """Rows with usable text and their cleaned, trimmed ``clean_text``.

    A row is kept when its body is not null and its cleaned text holds a
    non-whitespace character.  Placeholders such as ``[deleted]`` stay (they
    clean to ``deleted``).  ``max_rows`` optionally caps the output to the
    first rows by ``order_key``; it is off by default.
    """
    # The cleaned text is wrapped in a one-element array, filtered by its length
    # and emitted with inline: the cleaning regexes run once per row.  A plain
    # filter over the cleaning projection would be pushed below it by the
    # optimizer and evaluate them a second time.
    cleaned = F.array(F.struct(tx.strip_whitespace(tx.clean_text(body)).alias("clean_text")))
    usable = F.filter(cleaned, lambda c: F.length(c["clean_text"]) > 0)
    prepared = latest.where(F.col(body).isNotNull()).select(*keep, F.inline(usable))
    if max_rows is not None:
        prepared = first_rows(prepared, max_rows, order_key)
    return prepared


def prepare_latest(comments: DataFrame, keep: tuple[str, ...] = ("comment_id", "forum_id", "created_utc"),
                   key: str = "comment_id", order: str = "retrieved_on", body: str = "body",
                   max_rows: int | None = None) -> DataFrame:
    """Prepared rows straight from raw comment rows: latest version, usable text.

    Text is cleaned on the map side, before the latest-version shuffle, and
    only ``clean_text`` (not ``body``) travels through it.  The non-blank
    filter then sits above the window and reads the column, so the cleaning
    regexes run once per row; a filter directly over the cleaning projection
    would be pushed below it by the optimizer and evaluate them twice.
    ``max_rows`` optionally keeps only the first rows by ``key``; it is off by
    default.
    """
    cols = list(dict.fromkeys([*keep, key, order]))
    cleaned = comments.select(*cols, tx.strip_whitespace(tx.clean_text(body)).alias("clean_text"))
    latest = latest_versions(cleaned, key, order)
    prepared = latest.where(F.length("clean_text") > 0)
    if max_rows is not None:
        prepared = first_rows(prepared, max_rows, key)
    return prepared.select(*keep, "clean_text")


def latest_values(comments: DataFrame, values: dict[str, Column],
                  keep: tuple[str, ...] = ("comment_id", "forum_id", "created_utc"),
                  key: str = "comment_id", order: str = "retrieved_on", body: str = "body") -> DataFrame:
    """The rows of :func:`prepare_latest` with ``values`` in place of their text.

    ``values`` are computed from the column ``clean_text`` before the
    latest-version shuffle, which therefore carries them and no text.
    """
    cols = list(dict.fromkeys([*keep, key, order]))
    cleaned = comments.select(*cols, tx.strip_whitespace(tx.clean_text(body)).alias("clean_text"))
    small = cleaned.select(*cols, (F.length("clean_text") > 0).alias("_usable"),
                           *[value.alias(name) for name, value in values.items()])
    return latest_versions(small, key, order).where("_usable").select(*keep, *values)


def tokenize(df: DataFrame, mode: str = "words", text: str = "clean_text",
             out: str = "tokens") -> DataFrame:
    """Add ``out``: ``words`` (whitespace runs, default), ``space`` (every single
    space, empties kept) or ``char`` (each whitespace character, trailing
    empties dropped)."""
    if mode == "words":
        expr = tx.tokenize_words(text)
    elif mode == "space":
        expr = tx.tokenize_space(text)
    elif mode == "char":
        expr = tx.tokenize_char(text)
    else:
        raise ValueError(f"unknown token mode {mode!r}; use one of {TOKEN_MODES}")
    return df.withColumn(out, expr)


def remove_stopwords(df: DataFrame, tokens: str = "tokens", out: str = "filtered",
                     stop_words: list[str] | None = None) -> DataFrame:
    """Drop tokens equal, ignoring case, to a stop word; order and repeats stay.

    The default list is Spark's built-in English list.  Its words with an
    apostrophe cannot match cleaned text, so ``dont`` and ``im`` stay.
    """
    remover = StopWordsRemover(inputCol=tokens, outputCol=out, caseSensitive=False)
    if stop_words is not None:
        remover.setStopWords(stop_words)
    return remover.transform(df)


def count_tokens(tokenized: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Each row once for each of its distinct tokens, with ``token`` and ``occurrences`` in place of ``tokens``.

    Tokens are counted within their row: sorted, equal ones stand side by side.
    So no task has to hold the tokens of many rows.
    """
    kept = [c for c in tokenized.columns if c != tokens]
    placed = F.transform("_sorted", lambda token, at: F.struct(token.alias("token"), at.alias("at")))
    starts = F.filter(placed, lambda x: (x["at"] == 0) | (x["token"] != F.get("_sorted", x["at"] - 1)))
    end = F.size("_sorted")
    counts = F.transform("_starts", lambda x, i: F.struct(
        x["token"].alias("token"),
        (F.coalesce(F.get("_starts", i + 1)["at"], end) - x["at"]).cast("bigint").alias("occurrences")))
    return (tokenized.select(*kept, F.sort_array(tokens).alias("_sorted")).withColumn("_starts", starts)
            .select(*kept, F.inline(counts)))


def token_document_frequency(tokenized: DataFrame, tokens: str = "tokens") -> DataFrame:
    """``token, docs, occurrences`` over all comments, of which each has one row.

    Tokens are counted within each comment first, then added up with partial
    aggregation, so even a token found in every comment moves only one row per
    task, and a task's memory holds its distinct tokens only.
    """
    return (count_tokens(tokenized.select(tokens), tokens).groupBy("token")
            .agg(F.count(F.lit(1)).alias("docs"), F.sum("occurrences").alias("occurrences")))


def top_tokens(tokenized: DataFrame, k: int = 100, tokens: str = "tokens") -> DataFrame:
    """The ``k`` most frequent tokens with their occurrence counts.

    Counts are exact: a per-token aggregate with map-side combining is already
    cheap, and the top-k runs as a per-partition heap merged at the end.
    """
    counts = (tokenized.select(F.explode(tokens).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")))
    return counts.orderBy(F.col("occurrences").desc(), F.col("token")).limit(k)
