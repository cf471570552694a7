"""Text jobs against their reference SQL over the sf0.01 tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from rancor.plans import text as jobs
from tests.conftest import assert_same_rows, duck

CASES = [
    (jobs.clean_text, jobs.CLEANED_TEXT_SQL),
    (jobs.prepare_comments, jobs.PREPARED_COMMENTS_SQL),
    (jobs.tokenize_words, jobs.WORD_TOKENS_SQL),
    (jobs.tokenize_space, jobs.SPACE_TOKENS_SQL),
    (jobs.tokenize_char, jobs.CHAR_TOKENS_SQL),
    (jobs.approx_top_tokens, jobs.TOP_TOKENS_SQL),
    (jobs.keyword_label, jobs.KEYWORD_LABELS_SQL),
    (jobs.keyword_label_by_list, jobs.LIST_LABELS_SQL),
    (jobs.toxic_comments, jobs.TOXIC_COMMENTS_SQL),
    (jobs.class_balance, jobs.CLASS_BALANCE_SQL),
    (jobs.token_document_frequency, jobs.TOKEN_DOCUMENT_FREQUENCY_SQL),
    (jobs.dedupe_comments, jobs.DEDUPED_COMMENTS_SQL),
    (jobs.latest_comment_versions, jobs.LATEST_VERSIONS_SQL),
    (jobs.sample_comments, jobs.HEAD_SAMPLE_SQL),
]


@pytest.mark.parametrize("tables_dir", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, tables_dir, job, sql):
    folder = os.path.join(data_root, tables_dir)
    assert_same_rows(job(spark, folder), duck(sql, folder))
