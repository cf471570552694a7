"""Common table expressions for the reference SQL of the jobs.

The reference SQL states in plain DuckDB SQL what a job returns, over views
named after the tables (``comments``, ``forums``, ``annotations``,
``lexicon``); the tests compare each job with it.  Whitespace is spelled out
as the six characters ``[ \\t\\n\\v\\f\\r]`` because regex dialects disagree on
``\\s``.
"""

WS = r"[ \t\n\v\f\r]"

# One row per comment: its latest crawled state (null retrieved_on oldest).
LATEST_CTE = """latest AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id
                                 ORDER BY retrieved_on DESC NULLS LAST) AS _rn
    FROM comments) WHERE _rn = 1)"""

# Lower-case, drop http URLs, keep a-z and whitespace (no trimming).
CLEAN_EXPR = (
    r"regexp_replace(regexp_replace(lower({col}), 'http[^ \t\n\v\f\r]+', '', 'g'), "
    r"'[^a-z \t\n\v\f\r]', '', 'g')"
)

TRIM_EXPR = r"regexp_replace({col}, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')"

# Latest rows with usable text and their cleaned, trimmed text.
PREPARED_CTE = LATEST_CTE + """,
prepared AS (
  SELECT * FROM (
    SELECT comment_id, forum_id, created_utc, link_id, parent_id, author, dump_month, body,
           """ + TRIM_EXPR.format(col=CLEAN_EXPR.format(col="body")) + """ AS clean_text
    FROM latest WHERE body IS NOT NULL) WHERE length(clean_text) > 0)"""

LEXICON_LIST = ("['idiot', 'stupid', 'hate', 'kill', 'die', 'racist', 'moron', 'dumb', "
                "'loser', 'trash', 'scum', 'fool', 'jerk', 'bastard', 'terrible', 'awful', "
                "'disgusting', 'pathetic', 'worthless']")

# Prepared rows with the keyword flag over space tokens.
FLAGGED_CTE = PREPARED_CTE + """,
flagged AS (
  SELECT *, CASE WHEN list_has_any(string_split(clean_text, ' '), """ + LEXICON_LIST + """)
                 THEN 1.0 ELSE 0.0 END AS flag
  FROM prepared)"""

# Majority truth per comment from valid, latest-per-annotator votes.
TRUTH_CTE = """votes AS (
  SELECT comment_id, annotator_id, arg_max(toxic, annotated_at) AS toxic
  FROM annotations WHERE toxic IN (0, 1) GROUP BY comment_id, annotator_id),
truth AS (
  SELECT comment_id, count(*) AS votes, count(*) FILTER (WHERE toxic = 1) AS toxic_votes,
         CASE WHEN 2 * count(*) FILTER (WHERE toxic = 1) > count(*) THEN 1
              WHEN 2 * count(*) FILTER (WHERE toxic = 1) < count(*) THEN 0 END AS truth
  FROM votes GROUP BY comment_id)"""

# Prepared comments with known truth, keyword hit-count score and prediction.
EVAL_CTE = PREPARED_CTE + ",\n" + TRUTH_CTE + """,
eval AS (
  SELECT p.comment_id, p.forum_id, p.clean_text, CAST(t.truth AS DOUBLE) AS label,
         CAST(len(list_filter(string_split(p.clean_text, ' '),
                              lambda x: list_contains(""" + LEXICON_LIST + """, x))) AS DOUBLE) AS score
  FROM prepared p JOIN truth t ON p.comment_id = t.comment_id
  WHERE t.truth IS NOT NULL),
scored AS (SELECT *, CASE WHEN score > 0 THEN 1.0 ELSE 0.0 END AS prediction FROM eval)"""


def split_draw(key_sql: str, seed: int) -> str:
    """Unsigned 32-bit draw from the first 8 hex digits of md5('<seed>:<key>')."""
    return f"CAST(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8)) AS BIGINT)"


# --- hash buckets -------------------------------------------------------------
# The buckets of HashingTF: MurmurHash3 x86 32-bit with seed 42 over the
# token's bytes, read as a signed integer, non-negative remainder.  Cleaned
# tokens are ASCII, so a character's code is its byte.  32-bit arithmetic is
# done on UBIGINT and masked.

_MASK = 4294967295


def _rotl(x: str, r: int) -> str:
    return f"(((({x}) << {r}) | (({x}) >> {32 - r})) & {_MASK})"


def _mix_k(k: str) -> str:
    return f"(({_rotl(f'(({k}) * 3432918353) & {_MASK}', 15)} * 461845907) & {_MASK})"


def _byte(t: str, pos: str) -> str:
    return f"CAST(unicode(substr({t}, {pos}, 1)) AS UBIGINT)"


def _block(t: str, i: str) -> str:
    return " + ".join(f"({_byte(t, f'4 * {i} + {j + 1}')} << {8 * j})" for j in range(4))


def hash_bucket_ctes(source: str, prefix: str = "hb", width: int = 10000) -> str:
    """CTEs ending in ``<prefix>_bucketed(token, bucket)`` for the distinct tokens of ``source``."""
    tail = " + ".join(f"(CASE WHEN n % 4 > {j} THEN {_byte('token', f'4 * (n // 4) + {j + 1}')} ELSE 0 END << {8 * j})"
                      for j in range(3))
    return f"""{prefix}_blocks AS (
  SELECT token,
         list_reduce(list_prepend(CAST(42 AS UBIGINT),
                                  list_transform(range(0, length(token) // 4), lambda i: {_mix_k(_block('token', 'i'))})),
                     lambda h, k: (({_rotl('xor(h, k)', 13)} * 5 + 3864292196) & {_MASK})) AS h0,
         length(token) AS n
  FROM (SELECT DISTINCT token FROM {source})),
{prefix}_tail AS (
  SELECT token, n, CASE WHEN n % 4 = 0 THEN h0 ELSE xor(h0, {_mix_k(tail)}) END AS h1 FROM {prefix}_blocks),
{prefix}_f1 AS (SELECT token, xor(h1, CAST(n AS UBIGINT)) AS h FROM {prefix}_tail),
{prefix}_f2 AS (SELECT token, (xor(h, h >> 16) * 2246822507) & {_MASK} AS h FROM {prefix}_f1),
{prefix}_f3 AS (SELECT token, (xor(h, h >> 13) * 3266489909) & {_MASK} AS h FROM {prefix}_f2),
{prefix}_f4 AS (SELECT token, xor(h, h >> 16) AS h FROM {prefix}_f3),
{prefix}_bucketed AS (
  SELECT token, CAST((((CASE WHEN h >= 2147483648 THEN CAST(h AS BIGINT) - 4294967296 ELSE CAST(h AS BIGINT) END)
                       % {width}) + {width}) % {width} AS INTEGER) AS bucket
  FROM {prefix}_f4)"""


# Space tokens of prepared comments, their buckets and per-comment term counts.
TERM_COUNTS_CTE = PREPARED_CTE + """,
space_tokens AS (SELECT comment_id, unnest(string_split(clean_text, ' ')) AS token FROM prepared),
""" + hash_bucket_ctes("space_tokens", "tok") + """,
term_counts AS (
  SELECT s.comment_id, b.bucket, CAST(count(*) AS DOUBLE) AS tf
  FROM space_tokens s JOIN tok_bucketed b ON s.token = b.token
  GROUP BY s.comment_id, b.bucket),
idf AS (
  SELECT CAST(r.range AS INTEGER) AS bucket, CAST(coalesce(d.doc_freq, 0) AS BIGINT) AS doc_freq,
         ln(((SELECT count(*) FROM prepared) + 1.0) / (coalesce(d.doc_freq, 0) + 1.0)) AS idf
  FROM range(10000) r
  LEFT JOIN (SELECT bucket, count(*) AS doc_freq FROM term_counts GROUP BY bucket) d ON r.range = d.bucket)"""
