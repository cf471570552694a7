"""The command-line entry point runs a named job on a table folder."""

from __future__ import annotations

import pytest

from rancor.__main__ import main


def test_cli_shows_a_job(spark, sf0001, capsys):
    main(["text.class_balance", sf0001])
    out = capsys.readouterr().out
    assert "total" in out and "non_toxic" in out


def test_cli_writes_a_job(spark, sf0001, scratch):
    main(["activity.late_arrivals", sf0001, "--out", f"{scratch}/late"])
    assert spark.read.parquet(f"{scratch}/late").count() == 2


def test_cli_rejects_a_bare_name(spark, sf0001):
    with pytest.raises(SystemExit):
        main(["class_balance", sf0001])
