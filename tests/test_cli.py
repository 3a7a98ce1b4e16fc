"""The command-line runner."""

import pytest

from streamtally.__main__ import main, named_jobs


def test_lists_jobs(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert "popularity_top_k" in names and "kafka_word_count" in names
    assert set(names) == set(named_jobs())


def test_runs_a_job_and_refuses_an_existing_output(spark, small_dir, tmp_path):
    out = str(tmp_path / "top5")
    main(["popularity_top_k", small_dir, "--out", out])
    assert spark.read.parquet(out).count() == 5
    with pytest.raises(Exception):
        main(["popularity_top_k", small_dir, "--out", out])
