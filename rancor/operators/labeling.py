"""Weak keyword labels and the class balance they give."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rancor.functions import lexicon as lx
from rancor.functions import text as tx


def with_keyword_labels(prepared: DataFrame, text: str = "clean_text",
                        words: Sequence[str] = lx.TOXIC_WORDS) -> DataFrame:
    """Add ``label_space`` (space tokens, the flag) and ``label_words`` (word tokens)."""
    return prepared.withColumns({
        "label_space": lx.keyword_label(tx.tokenize_space(text), words),
        "label_words": lx.keyword_label(tx.tokenize_words(text), words),
    })


def with_flag(prepared: DataFrame, text: str = "clean_text", out: str = "flag",
              words: Sequence[str] = lx.TOXIC_WORDS) -> DataFrame:
    """Add the keyword flag (1.0/0.0) from the space tokens of ``text``."""
    return prepared.withColumn(out, lx.keyword_label(tx.tokenize_space(text), words))


def with_keyword_score(prepared: DataFrame, text: str = "clean_text", out: str = "score",
                       words: Sequence[str] = lx.TOXIC_WORDS) -> DataFrame:
    """Add the keyword hit count of the space tokens as a double score."""
    return prepared.withColumn(out, lx.keyword_hits(tx.tokenize_space(text), words).cast("double"))


def toxic_comments(labelled: DataFrame, label: str = "label_space",
                   cols: Sequence[str] = ("comment_id", "clean_text")) -> DataFrame:
    return labelled.where(F.col(label) == 1.0).select(*cols)


def class_balance(labelled: DataFrame, label: str = "label_space") -> DataFrame:
    """One row ``total, toxic, non_toxic``; empty input gives zeros."""
    return (labelled.agg(F.count(F.lit(1)).alias("total"),
                         F.count_if(F.col(label) == 1.0).alias("toxic"))
            .select("total", "toxic", (F.col("total") - F.col("toxic")).alias("non_toxic")))


def lexicon_terms(lexicon: DataFrame) -> DataFrame:
    """Distinct ``list_name, term`` with cleaned, trimmed terms; blank ones and those with inner blanks are left out.

    Terms are cleaned like comment text, so case stops mattering and 'Müll'
    matches a body 'müll' (both clean to 'mll').
    """
    return (lexicon.select("list_name", tx.strip_whitespace(tx.clean_text("term")).alias("term"))
            .where((F.length("term") > 0) & ~F.col("term").rlike(r"\s")).distinct())


def label_by_lists(prepared: DataFrame, lexicon: DataFrame,
                   key: str = "comment_id", text: str = "clean_text") -> DataFrame:
    """One row per comment and list: ``label`` 1.0 when a word token is a term of the list.

    Tokens meet the terms in a join, so a lexicon may have any size. Only the
    names of its lists come to the driver.
    """
    names = sorted(r["list_name"] for r in lexicon.select("list_name").distinct().collect())
    if not names:
        return prepared.sparkSession.createDataFrame([], f"{key} bigint, list_name string, label double")
    hits = (prepared.select(key, F.explode(F.array_distinct(tx.tokenize_words(text))).alias("term"))
            .join(lexicon_terms(lexicon), "term")
            .groupBy(key).agg(F.collect_set("list_name").alias("_hits")))
    found = F.coalesce(F.array_contains("_hits", F.col("list_name")), F.lit(False))
    return (prepared.select(key).join(hits, key, "left")
            .select(key, "_hits", F.explode(F.array(*map(F.lit, names))).alias("list_name"))
            .select(key, "list_name", found.cast("double").alias("label")))
