"""Ingest of dump files: each is checked once, and bad rows lie apart from valid ones. All rows are made up."""

from __future__ import annotations

import pytest

from rancor.plans.ingest import ingest_dumps, read_ingested, scan_corpus
from rancor.sources.tables import COMMENTS_SCHEMA, check_files_fit


def dump(spark, path, month, bodies, first_id=0):
    rows = [{"comment_id": first_id + i, "forum_id": 1, "body": body, "dump_month": month} for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, COMMENTS_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return path


def test_files_that_fit_are_opened_once(spark, scratch):
    january = dump(spark, f"{scratch}/2024-01", "2024-01", ["a", "b"])
    ledger = f"{scratch}/checked"
    assert check_files_fit(spark, [january], COMMENTS_SCHEMA, ledger) == 1
    february = dump(spark, f"{scratch}/2024-02", "2024-02", ["c"])
    assert check_files_fit(spark, [january, february], COMMENTS_SCHEMA, ledger) == 1
    assert check_files_fit(spark, [january, february], COMMENTS_SCHEMA, ledger) == 0
    # Another declaration means that every file is opened again.
    assert check_files_fit(spark, [january], COMMENTS_SCHEMA[:1], ledger) == 1
    assert scan_corpus(spark, [january, february], ledger).count() == 3


def test_files_that_do_not_fit_stay_unchecked(spark, scratch):
    bad = f"{scratch}/bad"
    spark.range(3).selectExpr("cast(id AS string) AS comment_id").coalesce(1).write.parquet(bad)
    for _ in range(2):
        with pytest.raises(ValueError, match="comment_id is string, declared bigint"):
            check_files_fit(spark, [bad], COMMENTS_SCHEMA[:1], f"{scratch}/checked")


def test_quarantine_has_its_own_folder_and_is_replaced_with_its_month(spark, scratch):
    forums = spark.createDataFrame([(1,)], "forum_id bigint")
    root = f"{scratch}/out"
    january = dump(spark, f"{scratch}/in/1", "2024-01", ["fine", None])
    february = dump(spark, f"{scratch}/in/2", "2024-02", [None, " "], 10)
    assert [row.comment_id for row in ingest_dumps(spark, [january, february], forums, root).collect()] == [0]
    assert spark.read.parquet(f"{root}/table=comments").count() == 1
    assert {(row.comment_id, row.problem) for row in read_ingested(spark, root, "quarantine").collect()} == {
        (1, "null_body"), (10, "null_body"), (11, "blank_body")}
    mended = dump(spark, f"{scratch}/in/3", "2024-01", ["fine", "mended"])
    assert ingest_dumps(spark, [mended], forums, root).count() == 2
    assert {row.comment_id for row in read_ingested(spark, root, "quarantine").collect()} == {10, 11}


def test_ingest_of_no_rows(spark, scratch):
    empty = dump(spark, f"{scratch}/in", "2024-01", [])
    assert ingest_dumps(spark, [empty], spark.createDataFrame([], "forum_id bigint"), f"{scratch}/out").isEmpty()
