"""Jobs: cleaning, preparation, tokenization, stop words, keyword labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rancor.functions import lexicon
from rancor.functions import text as tx
from rancor.operators import labeling as lb
from rancor.operators import text as tops
from rancor.operators.sampling import head_sample
from rancor.operators.versions import dedupe_rows
from rancor.plans import corpus
from rancor.plans.sql_common import CLEAN_EXPR, FLAGGED_CTE, LATEST_CTE, PREPARED_CTE, WS
from rancor.sources import tables


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """``comment_id, clean_text`` for every latest comment, null bodies included."""
    return tops.clean_comments(corpus.latest(spark, folder))


CLEANED_TEXT_SQL = "WITH " + LATEST_CTE + "\nSELECT comment_id, " + \
    CLEAN_EXPR.format(col="body") + " AS clean_text FROM latest"


def prepare_comments(spark: SparkSession, folder: str) -> DataFrame:
    """The input set of all text jobs: usable comments with cleaned, trimmed text."""
    return corpus.prepared(spark, folder)


PREPARED_COMMENTS_SQL = "WITH " + PREPARED_CTE + \
    "\nSELECT comment_id, forum_id, created_utc, clean_text FROM prepared"


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens (whitespace runs) of each prepared comment."""
    return tops.tokenize(corpus.prepared(spark, folder, ["comment_id"]), "words").select("comment_id", "tokens")


WORD_TOKENS_SQL = "WITH " + PREPARED_CTE + \
    f"\nSELECT comment_id, regexp_extract_all(clean_text, '[^{WS[1:-1]}]+') AS tokens FROM prepared"


def tokenize_space(spark: SparkSession, folder: str) -> DataFrame:
    """Single-space tokens of each prepared comment, empty tokens kept."""
    return tops.tokenize(corpus.prepared(spark, folder, ["comment_id"]), "space").select("comment_id", "tokens")


SPACE_TOKENS_SQL = "WITH " + PREPARED_CTE + \
    "\nSELECT comment_id, string_split(clean_text, ' ') AS tokens FROM prepared"


def tokenize_char(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens split at each single whitespace character, trailing empties dropped."""
    return tops.tokenize(corpus.prepared(spark, folder, ["comment_id"]), "char").select("comment_id", "tokens")


CHAR_TOKENS_SQL = "WITH " + PREPARED_CTE + f""",
parts AS (SELECT comment_id, regexp_split_to_array(lower(clean_text), '{WS}') AS a FROM prepared)
SELECT comment_id,
       CASE WHEN list_max(list_filter(range(1, len(a) + 1), lambda i: a[i] <> '')) IS NULL
            THEN CAST([] AS VARCHAR[])
            ELSE a[1:list_max(list_filter(range(1, len(a) + 1), lambda i: a[i] <> ''))] END AS tokens
FROM parts"""


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens without English stop words; order and repeats kept."""
    words = tops.tokenize(corpus.prepared(spark, folder, ["comment_id"]), "words")
    return tops.remove_stopwords(words).select("comment_id", "filtered")


def keyword_label(spark: SparkSession, folder: str) -> DataFrame:
    """``label_space`` (the flag) and ``label_words`` of each prepared comment."""
    return corpus.usable(spark, folder, ["comment_id"],
                         label_space=lexicon.keyword_label(tx.tokenize_space("clean_text")),
                         label_words=lexicon.keyword_label(tx.tokenize_words("clean_text")))


KEYWORD_LABELS_SQL = "WITH " + FLAGGED_CTE + \
    f"""\nSELECT comment_id, flag AS label_space,
       CASE WHEN list_has_any(regexp_extract_all(clean_text, '[^{WS[1:-1]}]+'),
                              ['idiot', 'stupid', 'hate', 'kill', 'die', 'racist', 'moron', 'dumb',
                               'loser', 'trash', 'scum', 'fool', 'jerk', 'bastard', 'terrible',
                               'awful', 'disgusting', 'pathetic', 'worthless'])
            THEN 1.0 ELSE 0.0 END AS label_words
FROM flagged"""


def keyword_label_by_list(spark: SparkSession, folder: str) -> DataFrame:
    """One label per comment and keyword list of the lexicon table."""
    return lb.label_by_lists(corpus.prepared(spark, folder, ["comment_id"]), tables.lexicon(spark, folder))


LIST_LABELS_SQL = "WITH " + PREPARED_CTE + ",\n" + f"""terms AS (
  SELECT DISTINCT list_name, t FROM (
    SELECT list_name, {"regexp_replace({c}, '^[ \\t\\n\\v\\f\\r]+|[ \\t\\n\\v\\f\\r]+$', '', 'g')".format(
        c=CLEAN_EXPR.format(col="term"))} AS t FROM lexicon)
  WHERE t IS NOT NULL AND length(t) > 0 AND NOT regexp_matches(t, '{WS}')),
lists AS (SELECT DISTINCT list_name FROM lexicon),
toks AS (SELECT DISTINCT comment_id, unnest(regexp_extract_all(clean_text, '[^{WS[1:-1]}]+')) AS t
         FROM prepared),
hits AS (SELECT DISTINCT toks.comment_id, terms.list_name FROM toks JOIN terms ON toks.t = terms.t)
SELECT p.comment_id, l.list_name,
       CASE WHEN h.comment_id IS NULL THEN 0.0 ELSE 1.0 END AS label
FROM prepared p CROSS JOIN lists l
LEFT JOIN hits h ON h.comment_id = p.comment_id AND h.list_name = l.list_name"""


def toxic_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared comments flagged by the keyword label."""
    return lb.toxic_comments(lb.with_flag(corpus.prepared(spark, folder, ["comment_id"])), label="flag")


TOXIC_COMMENTS_SQL = "WITH " + FLAGGED_CTE + \
    "\nSELECT comment_id, clean_text FROM flagged WHERE flag = 1.0"


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """One row: total, toxic and non-toxic prepared comments under the keyword label."""
    return lb.class_balance(corpus.flagged(spark, folder, ["comment_id"]), label="flag")


CLASS_BALANCE_SQL = "WITH " + FLAGGED_CTE + """
SELECT count(*) AS total, count(*) FILTER (WHERE flag = 1.0) AS toxic,
       count(*) FILTER (WHERE flag = 0.0) AS non_toxic FROM flagged"""


def token_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct word token: comments containing it and total occurrences."""
    words = tops.tokenize(corpus.prepared(spark, folder, ["comment_id"]), "words")
    return tops.token_document_frequency(words)


TOKEN_DOCUMENT_FREQUENCY_SQL = "WITH " + PREPARED_CTE + f""",
toks AS (SELECT comment_id, unnest(regexp_extract_all(clean_text, '[^{WS[1:-1]}]+')) AS token
         FROM prepared)
SELECT token, count(DISTINCT comment_id) AS docs, count(*) AS occurrences FROM toks GROUP BY token"""


def approx_top_tokens(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent word tokens over all prepared comments."""
    words = tops.tokenize(corpus.prepared(spark, folder, ["comment_id"]), "words")
    return tops.top_tokens(words, k)


TOP_TOKENS_SQL = "WITH " + PREPARED_CTE + f""",
t AS (SELECT unnest(regexp_extract_all(clean_text, '[^{WS[1:-1]}]+')) AS token FROM prepared)
SELECT token, count(*) AS occurrences FROM t GROUP BY token ORDER BY occurrences DESC, token LIMIT 100"""


def dedupe_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows of the raw dumps: exact repeats once, differing re-crawls all kept."""
    return dedupe_rows(tables.comments(spark, folder))


DEDUPED_COMMENTS_SQL = "SELECT DISTINCT * FROM comments"


def latest_comment_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per comment: its most recently crawled state, all columns."""
    return corpus.latest(spark, folder)


LATEST_VERSIONS_SQL = "WITH " + LATEST_CTE + "\nSELECT * FROM latest"


def sample_comments(spark: SparkSession, folder: str, n: int = 50_000) -> DataFrame:
    """Head sample: the first ``n`` latest comments by id that have a body."""
    return head_sample(corpus.latest(spark, folder), n)


HEAD_SAMPLE_SQL = "WITH " + LATEST_CTE + """
SELECT comment_id, body FROM (SELECT * FROM latest ORDER BY comment_id LIMIT 50000)
WHERE body IS NOT NULL"""
