"""Toxicity scores: boosted trees over a few dense features of each text, with isotonic calibration.

The features are rates, so that long and short texts compare: hits of a lexicon,
how often a second-person word stands near a hit, capitals, exclamation and
question marks, and words disguised with digits or symbols. The lexicon itself
is learned from the labelled texts. It lists words and first letters of words,
because insults in inflected and compounding languages often share only a stem.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rancor.llm.common import stored

#: How many first letters of a word are tried as a lexicon entry. Entries for whole words end in "$".
STEM_LETTERS = (4, 5, 6)
#: The rows are dealt into so many folds for fitting.
FOLDS = 3
#: "You" and "your" in English, German, French and Spanish.
SECOND_PERSON = frozenset((
    "you your yours yourself du dich dir dein deine deiner deinen ihr euch euer "
    "tu te toi ton ta tes vous votre vos tú ti tus usted ustedes").split())
NEAR = 5
WORD = re.compile(r"[^\W\d_]+")
CAPITAL = re.compile(r"[A-Z]")
#: Digits or symbols between letters, such as in "st4pid".
DISGUISE = re.compile(r"(?<=[^\W\d_])[0134578@$!*]+(?=[^\W\d_])")
PLAIN_LETTERS = str.maketrans("0134578@$!", "oieastbasi", "*")


class Lexicon(dict):
    """Maps a lower-case word to the largest log odds of the entries that fit it, or 0."""

    def __init__(self, entries: dict[str, float], max_words: int = 500_000):
        super().__init__()
        self.entries, self.max_words = entries, max_words

    def __missing__(self, word: str) -> float:
        get = self.entries.get
        weight = max(get(word + "$", 0.0), *[get(word[:n], 0.0) for n in STEM_LETTERS])
        if len(self) >= self.max_words:
            self.clear()
        self[word] = weight
        return weight


def text_features(text: str, lexicon: Lexicon) -> list[float]:
    """The dense features of one text; all zero for a text without words."""
    lowered = text.lower()
    words = WORD.findall(lowered)
    if not words:
        return [0.0] * 8
    weights = list(map(lexicon.__getitem__, words))
    total = sum(weights)
    hits = [i for i, weight in enumerate(weights) if weight] if total else []
    addressed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    disguised = [word for word in lowered.split() if DISGUISE.search(word)] if DISGUISE.search(lowered) else []
    unmasked = sum(lexicon[word.translate(PLAIN_LETTERS).strip(".,;:?")] > 0 for word in disguised)
    n = len(words)
    return [len(hits) / n, math.log1p(len(hits)), total / n, addressed / n, unmasked / n,
            len(CAPITAL.findall(text)) / n, (text.count("!") + text.count("?")) / n, len(disguised) / n]


def with_features(docs: DataFrame, text: str, lexicons: list[dict[str, float]], which: Column,
                  output: str) -> DataFrame:
    """Add the feature vector that the lexicon numbered ``which`` gives for each text."""
    @F.pandas_udf("array<double>")
    def features(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known = [Lexicon(entries) for entries in lexicons]
        for texts, numbers in batches:
            yield pd.Series([text_features(t, known[i]) for t, i in zip(texts, numbers)])

    return docs.withColumn(output, array_to_vector(features(F.coalesce(F.col(text), F.lit("")), which.cast("int"))))


def learn_lexicons(labelled: DataFrame, fold: Column, max_terms: int = 1000, min_docs: int = 4,
                   min_log_odds: float = 2.5) -> list[dict[str, float]]:
    """Words and word starts that mark texts with ``label`` 1, with their log odds.

    The list holds a lexicon without each fold's rows, then one of all rows,
    each of at most ``max_terms`` entries. The words are counted once for all.
    """
    parts = [F.col("fold") != f for f in range(FOLDS)] + [F.lit(True)]
    toxic = [F.sum(F.when(part, F.col("label")).otherwise(0)).alias(f"toxic{i}") for i, part in enumerate(parts)]
    clean = [F.sum(F.when(part, 1 - F.col("label")).otherwise(0)).alias(f"clean{i}") for i, part in enumerate(parts)]
    rows = labelled.select("label", "text", fold.alias("fold"))
    sizes = rows.agg(*toxic, *clean).first()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    entries = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(
        F.concat(w, F.lit("$")), *[F.left(w, F.lit(n)) for n in STEM_LETTERS]))))
    counts = stored(rows.select("label", "fold", F.explode(entries).alias("term")).groupBy("term").agg(*toxic, *clean)
                    .filter(F.col(f"toxic{FOLDS}") >= min_docs), "toxicity-terms")
    lexicons = []
    for i in range(len(parts)):
        odds = (F.log((F.col(f"toxic{i}") + 0.5) / (sizes[f"toxic{i}"] + 1))
                - F.log((F.col(f"clean{i}") + 0.5) / (sizes[f"clean{i}"] + 1)))
        best = (counts.filter(F.col(f"toxic{i}") >= min_docs).select("term", f"toxic{i}", odds.alias("log_odds"))
                .filter(F.col("log_odds") >= min_log_odds).orderBy(F.desc(f"toxic{i}"), "term").limit(max_terms))
        lexicons.append({row["term"]: row["log_odds"] for row in best.collect()})
    return lexicons


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float

    def score(self, docs: DataFrame, text: str = "text", output: str = "score") -> DataFrame:
        """Add ``output``, the calibrated probability that a text is toxic.

        Whole texts count; null texts score as empty ones. A column named
        ``output`` is replaced, all others stay.
        """
        if self.trees is None:
            return docs.withColumn(output, F.lit(self.base_rate))
        found = self.trees.transform(with_features(docs, text, [self.lexicon], F.lit(0), "__features"))
        scored = self.calibration.transform(found.withColumn("__raw", vector_to_array("__probability")[1]))
        within = F.least(F.greatest(F.col("__score"), F.lit(0.0)), F.lit(1.0))
        return scored.withColumn(output, within).drop(
            "__features", "__margins", "__probability", "__prediction", "__raw", "__score")


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str, label: str = "toxic",
                   max_rows: int = 200_000) -> DataFrame:
    """``docs`` with their labels of 0 or 1, as many as :func:`fit_toxicity` uses.

    The labels are chosen before they meet the texts. There are about
    ``max_rows`` at most, so they are broadcast and no text is shuffled.
    Repeated labels count once; null keys have none. A column of ``docs`` with
    the label's name is replaced.
    """
    chosen = labels.filter(F.col(label).isin(0, 1)).select(key, label).distinct()
    n = chosen.count()
    if n > max_rows:
        chosen = chosen.filter(_draw(key) / 3 < 1_000_000 * max_rows / n)
    return docs.drop(label).join(F.broadcast(chosen), key)


def _draw(key: str) -> Column:
    """A number below 3,000,000 for each key: its remainder by three deals folds, the rest draws samples."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(3_000_000))


def fit_toxicity(labelled: DataFrame, key: str, text: str = "text", label: str = "toxic",
                 max_rows: int = 200_000, n_trees: int = 20, depth: int = 3) -> ToxicityModel:
    """Fit on rows with ``label`` 0 or 1; other rows are ignored.

    Rows are dealt into three folds by a hash of ``key``. Each fold's features
    come from a lexicon of the other folds, so the trees don't trust entries
    that only fit the rows they were found in. Two folds train the trees and the
    third calibrates them. The fit uses about ``max_rows`` rows, chosen by that
    hash when there are more. Without rows of both classes, every text scores
    the share of toxic rows (0 without rows).
    """
    rows = (labelled.filter(F.col(label).isin(0, 1))
            .select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("double").alias("label"),
                    _draw(key).alias("draw")))
    n = rows.count()
    if n > max_rows:
        rows = rows.filter(F.col("draw") / 3 < 1_000_000 * max_rows / n)
    rows = stored(rows.coalesce(16), "toxicity-labelled")
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("toxic")).first()
    base_rate = totals["toxic"] / max(1, totals["n"])
    fold = F.col("draw") % FOLDS
    both_classes = [row["fold"] for row in rows.groupBy(fold.alias("fold")).agg(
        F.count_distinct("label").alias("n")).filter("n = 2").collect()]
    if len(both_classes) < FOLDS:
        return ToxicityModel({}, None, None, base_rate)
    *without_fold, lexicon = learn_lexicons(rows, fold)
    featured = stored(with_features(rows, "text", without_fold, fold, "__features").drop("text"),
                      "toxicity-features").coalesce(4)
    trees = (GBTClassifier(featuresCol="__features", labelCol="label", predictionCol="__prediction",
                           maxIter=n_trees, maxDepth=depth, stepSize=0.3, seed=7)
             .setRawPredictionCol("__margins").setProbabilityCol("__probability")).fit(featured.filter(fold != 0))
    raw = trees.transform(featured.filter(fold == 0)).withColumn("__raw", vector_to_array("__probability")[1])
    calibration = IsotonicRegression(featuresCol="__raw", labelCol="label", predictionCol="__score").fit(raw)
    return ToxicityModel(lexicon, trees, calibration, base_rate)
