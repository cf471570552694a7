"""Laws of the text operators (property-based) and error bounds of approximate jobs."""

from __future__ import annotations

import math
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rancor.functions import text as tx
from rancor.plans import activity, text
from rancor.plans.sql_common import PREPARED_CTE, WS
from rancor.sources.csv_io import read_text_csv, write_text_csv
from tests.conftest import duck

# Letters, the six whitespace characters, punctuation, a URL fragment and non-ASCII.
ALPHABET = list("abcxyzABC \t\n\x0b\x0c\r.,!'é☃") + ["http", "://", "idiot", "die"]
texts = st.lists(st.sampled_from(ALPHABET), max_size=25).map("".join)


def _run(spark, values, *exprs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return df.select("i", "v", *exprs).orderBy("i").collect()


@settings(max_examples=15, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_token_laws(spark, values):
    clean = tx.clean_text("v")
    rows = _run(spark, values, clean.alias("c"),
                tx.tokenize_words(clean).alias("w"), tx.tokenize_space(clean).alias("s"),
                tx.tokenize_char(clean).alias("ch"), tx.clean_text(clean).alias("cc"))
    for r in rows:
        assert r.cc == r.c
        assert " ".join(r.s) == r.c and len(r.s) == r.c.count(" ") + 1
        assert all(not any(ch in t for ch in " \t\n\x0b\x0c\r") for t in r.w)
        assert " ".join(r.w) == " ".join(r.c.split()) if r.c.strip(" \t\n\x0b\x0c\r") else r.w == []
        if r.c:
            assert [t for t in r.ch if t] == r.w


def test_distinct_author_estimates_within_bounds(spark, sf001):
    got = {r.forum_id: (r.rows, r.authors) for r in activity.approx_distinct_authors_per_forum(spark, sf001).collect()}
    exact = duck("SELECT forum_id, count(*) AS rows, count(DISTINCT author) AS authors FROM comments GROUP BY 1",
                 sf001)
    within_10 = 0
    for rec in exact.itertuples(index=False):
        rows, est = got[rec.forum_id]
        assert rows == rec.rows
        err = abs(est - rec.authors) / rec.authors
        assert err <= 0.30
        within_10 += err <= 0.10
    assert within_10 >= 0.95 * len(exact)


def test_length_quantiles_within_rank_tolerance(spark, sf001):
    lengths = duck("WITH " + PREPARED_CTE + " SELECT forum_id, length(body) AS n FROM prepared", sf001)
    got = {r.forum_id: r for r in activity.comment_length_quantiles(spark, sf001).collect()}
    for forum, group in lengths.groupby("forum_id"):
        values = sorted(group["n"].tolist())
        row = got[forum]
        assert row.comments == len(values)
        slack = max(1, math.floor(0.01 * len(values)))
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ideal = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - ideal) for k in ranks) <= slack, (forum, q, est)


def test_top_tokens_match_exact_counts(spark, sf001):
    exact = duck("WITH " + PREPARED_CTE + f""", t AS (SELECT unnest(regexp_extract_all(clean_text,
                 '[^{WS[1:-1]}]+')) AS token FROM prepared)
                 SELECT token, count(*) AS n FROM t GROUP BY 1 ORDER BY n DESC, token""", sf001)
    counts = dict(zip(exact["token"], exact["n"]))
    kth = exact["n"].iloc[99]
    got = {r.token: r.occurrences for r in text.approx_top_tokens(spark, sf001).collect()}
    assert len(got) == 100
    for token, n in got.items():
        assert abs(n - counts[token]) <= 0.01 * counts[token]
        assert counts[token] >= 0.95 * kth
    for token, n in counts.items():
        if n >= 1.05 * kth:
            assert token in got


def test_char_tokens_drop_only_trailing_empties(spark, sf001):
    rows = text.tokenize_char(spark, sf001).join(text.tokenize_words(spark, sf001).withColumnRenamed(
        "tokens", "w"), "comment_id")
    bad = rows.where(F.filter("tokens", lambda t: t != "") != F.col("w"))
    assert bad.count() == 0


# Made-up text built from the characters that break naive CSV handling.
CSV_PIECES = ['"', "'", ",", "\\", "\n", "\r", "\r\n", "\t", "\x0b", " ", "a", "é", "☃", "\\N", '""', ";"]
csv_texts = st.one_of(st.none(), st.lists(st.sampled_from(CSV_PIECES), max_size=12).map("".join))


@settings(max_examples=10, deadline=None)
@given(st.lists(csv_texts, min_size=1, max_size=30))
def test_csv_round_trip_is_lossless(spark, values):
    schema = T.StructType([T.StructField("comment_id", T.LongType()), T.StructField("body", T.StringType())])
    df = spark.createDataFrame(list(enumerate(values)), schema)
    path = tempfile.mkdtemp(prefix="rancor-csv-", dir="/tmp") + "/c"
    write_text_csv(df, path)
    back = {r.comment_id: r.body for r in read_text_csv(spark, path, schema).collect()}
    assert back == dict(enumerate(values))
