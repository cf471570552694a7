"""Quality rules for web text: word statistics of each text, and boilerplate lines of each host.

A site repeats its menus, notices and footers over many pages. Such lines are
found by counting, for each host, in how many different documents a line
occurs. They are removed, and a document with hardly any text of its own left is
rejected.

Copies of one text are not boilerplate; another step removes them. Pages of a
template and edited copies of an article both share most of their text, but a
page has lines of its own, while an edited line still has runs of words in common
with the other copies. So documents are told apart by the lines that don't recur
on the host, not even edited. Those without such a line count once if they share
the smallest and the largest hash of their three-word windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rancor.llm.common import SPACE_CLASS, ascii_lower, row_key, stored, strip_ascii
from rancor.llm.line_dedup import without_lines

SYMBOLS = "[#*$%&|<>]"


def _after_first(values: Column) -> Column:
    return F.slice(values, 2, F.size(values))


def _windows(hashes: Column) -> Column:
    """A hash for each window of three words, from the words' hashes."""
    pairs = F.zip_with(hashes, _after_first(hashes), lambda a, b: F.xxhash64(a, b))
    windows = F.zip_with(pairs, _after_first(_after_first(hashes)), lambda ab, c: F.xxhash64(ab, c))
    return F.slice(windows, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))


def _line_keys(text: Column, host: Column) -> Column:
    """Figures of each line that isn't blank. Its ``runs`` tell whether it is an edited copy.

    They are the eight smallest hashes of its five-word windows. Few edits change all of them, and few unrelated
    lines share one. A line of fewer words has its own hash instead. All hashes differ from host to host.
    """
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(
        strip_ascii(ascii_lower(line)).alias("key"), i.alias("position"), F.char_length(line).alias("chars")))
    hashed = F.transform(F.filter(lines, lambda x: x["key"] != ""), lambda x: F.struct(
        F.xxhash64(x["key"], host).alias("hash"), x["position"].alias("position"), x["chars"].alias("chars"),
        F.transform(F.split(x["key"], SPACE_CLASS + "+"), lambda w: F.xxhash64(w)).alias("words")))
    threes = F.transform(hashed, lambda x: x.dropFields("words").withField("w", _windows(x["words"])))

    def smallest(x: Column) -> Column:
        fives = F.zip_with(x["w"], _after_first(_after_first(x["w"])), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b, host)))
        return F.slice(F.sort_array(F.array_compact(fives)), 1, 8)

    return F.transform(threes, lambda x: x.dropFields("w").withField(
        "runs", F.when(F.size(x["w"]) > 2, smallest(x)).otherwise(F.array(x["hash"]))))


def _with_word_counts(docs: DataFrame, text: Column) -> DataFrame:
    """Add the word statistics, and ``__windows``: a hash for each window of three words.

    Arrays that a later expression needs more than once become columns first,
    so that Spark computes each of them once.
    """
    stripped = strip_ascii(text)
    split = docs.withColumns({
        "__words": F.when(stripped == "", F.array().cast("array<string>"))
                    .otherwise(F.split(stripped, SPACE_CLASS + "+")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "__lines": F.filter(F.split(text, "\n"), lambda line: strip_ascii(line) != ""),
    })
    hashed = split.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.char_length(F.array_join("__words", "")).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__hashes": F.transform("__words", lambda w: F.xxhash64(w)),
    }).drop("__words", "__lines")
    windowed = hashed.withColumn("__windows", _windows(F.col("__hashes")))
    w = F.col("__windows")
    placed = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    repeats = F.size(w) > F.size(F.array_distinct(w))
    sorted_windows = windowed.withColumn("__sorted", F.when(repeats, placed)).drop("__hashes")
    s = F.col("__sorted")
    neighbours = F.zip_with(s, _after_first(s), lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.array_compact(neighbours))))
    found = sorted_windows.withColumn("__starts", starts).drop("__sorted")
    # A repeated window covers three words, or fewer where the next repeated one begins sooner.
    covered = F.zip_with(F.col("__starts"), _after_first(F.col("__starts")),
                         lambda at, after: F.least(F.lit(3), F.coalesce(after - at, F.lit(3))))
    total = F.aggregate(covered, F.lit(0), lambda sofar, n: sofar + n)
    return found.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("__starts")


def _boilerplate(figures: DataFrame, min_docs: int) -> DataFrame:
    """The ``hash`` of each line that at least ``min_docs`` different documents of its host have.

    Every step keeps few lines for the next. Only texts with a line that many
    texts have can hold boilerplate, so only their other lines are compared.
    """
    n = F.count(F.lit(1)).alias("n")
    often = F.col("n") >= min_docs
    pages = figures.select("page", "sketch", "lines")
    # Rows are counted first, as that moves hashes only; then different texts.
    frequent = stored(pages.select(F.explode(F.array_distinct("lines.hash")).alias("hash")).groupBy("hash").agg(n)
                      .filter(often).select("hash"), "frequent-lines")
    held = stored(pages.select("page", F.explode("lines.hash").alias("hash")).join(frequent, "hash").distinct(), "frequent-line-pages")
    common = stored(held.groupBy("hash").agg(n).filter(often).select("hash"), "common-lines")
    held = held.join(common, "hash", "left_semi")
    holders = stored(held.select("page").distinct(), "common-line-pages")

    # The pages grow with the table, so they are never broadcast.
    compared = F.transform("lines", lambda x: F.struct(x["hash"].alias("hash"), x["runs"].alias("runs")))
    texts = stored(pages.select("page", "sketch", compared.alias("lines")).join(holders.hint("merge"), "page", "left_semi")
                   .dropDuplicates(["page"]), "host-texts")
    lines = texts.select("page", F.explode(F.array_distinct("lines")).alias("x")).select("page", "x.hash", "x.runs")
    others = lines.join(common, "hash", "left_anti")
    # The runs of common lines recur as often as these do.
    of_common = lines.join(common, "hash", "left_semi").groupBy("hash").agg(F.first("runs").alias("runs"))
    recurring = stored(others.select(F.explode("runs").alias("run")).groupBy("run").agg(n).filter(often).select("run")
                       .union(of_common.select(F.explode("runs").alias("run"))).distinct()
                       .withColumn("recurs", F.lit(True)), "recurring-runs")
    own = (others.select("page", "hash", F.explode("runs").alias("run")).join(recurring, "run", "left")
           .groupBy("page", "hash").agg(F.max("recurs").alias("recurs")).filter("recurs IS NULL")
           .groupBy("page").agg(F.xxhash64(F.sort_array(F.collect_set("hash"))).alias("own")))
    origins = texts.select("page", "sketch").join(own, "page", "left").select("page", F.coalesce("own", "sketch").alias("origin"))
    return held.join(origins, "page").select("hash", "origin").distinct().groupBy("hash").agg(n).filter(often).select("hash")


def _host_row(docs: DataFrame, doc_id: str, text: str, host: str) -> Column:
    return row_key(docs, doc_id, text).withField("host", docs[host])


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                  min_words: int = 50, max_repeated_percent: int = 50, min_line_docs: int = 10,
                  min_own_share: float = 0.2) -> DataFrame:
    """One row of figures and a verdict for each document.

    Returns ``id``, ``text_hash``, ``host`` (together the row's key), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` (words in
    three-word windows that occur twice or more), ``base_failed``, ``own_share``,
    ``boilerplate`` (the positions of such lines, from 0) and ``kept``. A document fails the base rules with fewer than ``min_words``
    words or more than ``max_repeated_percent`` of them repeated.

    A line is boilerplate of a host when it occurs in at least ``min_line_docs``
    of the host's different documents, however many the host has; lines are
    compared without white space at their ends and without regard to A-Z case. A document is depleted when other lines hold less than
    ``min_own_share`` of its characters.

    Null and empty texts have no words and fail. Rows with a null host form one
    host. Repeated rows get a row each, with the same verdict.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    base = docs.select(_host_row(docs, doc_id, text, host).alias("row"), F.col(host).alias("host"), content.alias("content"))
    counted = _with_word_counts(base, F.col("content")).withColumns({
        "page": F.xxhash64("row.hash", "host"),
        "lines": _line_keys(F.col("content"), F.col("host")),
        "sketch": F.when(F.size("__windows") > 0, F.xxhash64(F.array_min("__windows"), F.array_max("__windows")))
                   .otherwise(F.xxhash64("content")),
    }).drop("__windows", "content", "host")

    def total(chars: str) -> Column:
        return F.aggregate(chars, F.lit(0).cast("long"), lambda sofar, n: sofar + n)

    figures = stored(counted.withColumn("chars", total("lines.chars")), "line-quality")
    boilerplate = stored(_boilerplate(figures, min_line_docs), "boilerplate-lines")
    removed = (figures.select("row", F.explode(F.transform("lines", lambda x: x.dropFields("runs"))).alias("x"))
               .select("row", "x.hash", F.struct("x.position", "x.chars").alias("place"))
               .join(boilerplate, "hash", "left_semi")
               .groupBy("row").agg(F.sort_array(F.collect_set("place")).alias("removed")))
    common = F.coalesce(total("removed.chars"), F.lit(0))
    judged = (figures.drop("lines", "page", "sketch").join(removed, "row", "left")
              .withColumn("own_share", F.when(F.col("chars") > 0, 1 - common / F.col("chars")).otherwise(0.0)))
    base_failed = ((F.col("n_words") < min_words)
                   | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    return judged.select(
        F.col("row.id").alias("id"), F.col("row.hash").alias("text_hash"), "row.host",
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), "own_share",
        F.coalesce("removed.position", F.array().cast("array<int>")).alias("boilerplate"),
        (~base_failed & (F.col("own_share") >= min_own_share)).alias("kept"))


def keep_good_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                        **rules) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, their texts without the host's boilerplate lines."""
    kept = (judge_quality(docs, doc_id, text, host, **rules).filter("kept")
            .select(F.struct("id", F.col("text_hash").alias("hash"), "host").alias("__row"),
                    F.col("boilerplate").alias("__removed")).dropDuplicates(["__row"]))
    cleaned = F.when(F.size("__removed") > 0, without_lines(F.split(text, "\n"), F.col("__removed"))).otherwise(F.col(text))
    return (docs.withColumn("__row", _host_row(docs, doc_id, text, host))
            .join(kept, "__row").withColumn(text, cleaned).drop("__row", "__removed"))
